"""Flatten, individually validate, clean and load deputy detail documents."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.lists import print_list
from civiclake.functions.numbers import parse_digits, variant_to_integer
from civiclake.functions.quoting import quote
from civiclake.functions.text import clean_text
from civiclake.operators.cleaning import sanitize_column_names, sanitize_values_except
from civiclake.operators.contracts import IS_INVALID, IS_VALID, Check, reasons, validate
from civiclake.plans.ingestion.apis import (
    DEPUTY_LANDING,
    REPLAY_LOAD_TIME,
    Apis,
    LoggedApis,
)
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import (
    DEPUTY_CONTRACT,
    DEPUTY_FIELDS,
    PROTECTED_COLUMNS,
    deputy_document_schema,
)
from civiclake.session import cached
from civiclake.sources.delimited import write_csv
from civiclake.sources.json_documents import object_fields
from civiclake.sources.lake import Lake, add_load_metadata

_DOCUMENT_COLUMNS = ("deputy_id", "file_name", "response_id", "fetched_at", "payload")


def digits_once_cleaned(text: str) -> str:
    """SQL for the integer in text that is only digits once cleaned, such as ``123.456.789-09``."""
    return parse_digits(clean_text(text))


def flatten_documents(
    documents_df: DataFrame, integer_type: str = "string"
) -> DataFrame:
    """Flatten the deputy fields into columns named by JSON path, and add ``has_object``."""
    schema = deputy_document_schema(integer_type)
    flattened_df = object_fields(documents_df, "dados", schema)
    return flattened_df.withColumn("redeSocial", F.expr(print_list("redeSocial")))


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Add typed fields and ``reasons`` to landed documents; only invalid ones keep the payload."""
    flattened_df = sanitize_column_names(
        flatten_documents(documents_df, integer_type="variant")
    )
    validated_df = validate(
        flattened_df,
        DEPUTY_CONTRACT,
        lambda value: variant_to_integer(value, digits_once_cleaned),
    )
    missing_record_reasons = reasons({Check("dados", "is_object"): "true"})
    return validated_df.selectExpr(
        "* EXCEPT (has_object, payload, reasons)",
        f"if({IS_INVALID}, payload, NULL) AS payload",
        f"if(has_object, reasons, {missing_record_reasons}) AS reasons",
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the cleaned fields of the valid documents, with their lineage columns."""
    accepted_df = validated_df.filter(IS_VALID).drop("payload", "reasons")
    return sanitize_values_except(accepted_df, PROTECTED_COLUMNS)


def get_rejected_documents(validated_df: DataFrame) -> DataFrame:
    """Return the rejected documents with their full payload and failure reasons."""
    return validated_df.filter(IS_INVALID).select(*_DOCUMENT_COLUMNS, "reasons")


def to_raw_rows(
    records_df: DataFrame, loaded_at: datetime, *extra_columns: str
) -> DataFrame:
    """Project cleaned records to the schema of the raw deputy table."""
    rows_df = records_df.selectExpr(
        *extra_columns, *DEPUTY_CONTRACT.names, "file_name AS arquivo_origem"
    )
    return add_load_metadata(rows_df, loaded_at)


@contextmanager
def fresh_records(lake: Lake, apis: Apis, ids: DataFrame) -> Iterator[DataFrame]:
    """Fetch and land the documents for ``ids``, quarantine invalid ones and yield valid records.

    Documents landed by earlier runs are included, so former deputies keep their record.
    """
    landed_df = DEPUTY_LANDING.land(lake, apis.deputy_details(ids))
    with cached(validate_documents(landed_df)) as validated_df:
        lake.folder("quarantine", "deputy_documents").replace(
            get_rejected_documents(validated_df)
        )
        yield get_accepted_records(validated_df)


def load_deputies(
    lake: Lake, apis: Apis, ids: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Replace ``raw.deputies_raw`` with the ``fresh_records``, and read it back."""
    with fresh_records(lake, apis, ids) as records_df:
        return lake.publish_table(
            "raw", "deputies_raw", to_raw_rows(records_df, loaded_at)
        )


def ingest_deputies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land, validate, clean and load the logged record of each deputy in the id table."""
    ids = read_input(spark, data_dir, "deputy_ids")
    lake = Lake.at(spark, lake_dir)
    return load_deputies(lake, LoggedApis(spark, data_dir, lake), ids, REPLAY_LOAD_TIME)


def stage_deputy_documents(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flatten every landed deputy document into staged CSV files, without cleaning or validation.

    Documents that contain no record are quarantined.
    """
    lake = Lake.at(spark, lake_dir)
    landed_df = DEPUTY_LANDING.land(
        lake, LoggedApis(spark, data_dir, lake).deputy_details()
    )
    with cached(flatten_documents(landed_df)) as flattened_df:
        missing_record_df = flattened_df.filter("NOT has_object").select(
            *_DOCUMENT_COLUMNS
        )
        lake.folder("quarantine", "documents_without_record").replace(missing_record_df)
        records_df = flattened_df.filter("has_object").selectExpr(
            "deputy_id", *map(quote, DEPUTY_FIELDS)
        )
        write_csv(records_df, lake.path("staging", "deputies"))
    return sanitize_column_names(records_df)
