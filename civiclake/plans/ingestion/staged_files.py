"""Ingest staged deputy files: semicolon-delimited CSV whose headers vary between files.

Each job reads the ``deputy_csv_files`` table, which has one row per file, or the files in
``files_dir`` if it is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.numbers import is_plain_decimal, parse_integer
from civiclake.functions.text import sanitize_name
from civiclake.operators.cleaning import sanitize_values_except
from civiclake.operators.columns import with_pushdown_barrier
from civiclake.operators.contracts import Check, apply_quality_gate, reasons, validate
from civiclake.plans.ingestion.apis import REPLAY_LOAD_TIME
from civiclake.plans.ingestion.deputies import to_raw_rows, digits_once_cleaned
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import DEPUTY_CONTRACT, PROTECTED_COLUMNS
from civiclake.session import cached
from civiclake.sources.delimited import read_by_header, read_headers
from civiclake.sources.files import read_text_files, add_file_key
from civiclake.sources.lake import Lake


def validate_files(files_df: DataFrame) -> DataFrame:
    """Parse files into typed records, with record and header validation failures in ``reasons``."""
    records_df = read_by_header(files_df, DEPUTY_CONTRACT.names, sanitize_name)
    duplicate_name_reasons = reasons(
        {Check("header", "distinct_names"): "repeats_names"}
    )
    missing_column_reasons = "transform(missing_columns, column_name -> (column_name, 'present' AS check_name))"
    return validate(records_df, DEPUTY_CONTRACT, _to_integer).selectExpr(
        "* EXCEPT (repeats_names, missing_columns, reasons)",
        f"concat({duplicate_name_reasons}, {missing_column_reasons}, if(has_record, reasons, array())) AS reasons",
    )


def _to_integer(text: str) -> str:
    """Build SQL to parse an integer. Plain decimals skip cleaning, which turns ``57.0`` to 570."""
    return f"if({is_plain_decimal(text)}, {parse_integer(text)}, {digits_once_cleaned(text)})"


def load_files(lake: Lake, files_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Replace ``raw.deputies_raw`` with the records of the sound files; quarantine the rest."""
    with cached(validate_files(files_df)) as validated_df:
        accepted_df, _, failed_files_df = apply_quality_gate(validated_df, "file_name")
        failure_reasons_df = failed_files_df.selectExpr(
            "file_name", "batch_reasons AS reasons"
        )
        lake.folder("quarantine", "deputy_files").replace(
            files_df.join(failure_reasons_df, "file_name")
        )
        cleaned_df = sanitize_values_except(
            accepted_df.filter("has_record"), PROTECTED_COLUMNS
        )
        return lake.publish_table(
            "raw", "deputies_raw", to_raw_rows(cleaned_df, loaded_at)
        )


def load_staged_deputies(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Clean and validate each staged file, and load those that pass."""
    files_df = _read_files(spark, data_dir, files_dir)
    return load_files(Lake.at(spark, lake_dir), files_df, REPLAY_LOAD_TIME)


def scan_files_with_key(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Return every staged file with the deputy id parsed from its file name prefix."""
    return add_file_key(_read_files(spark, data_dir, files_dir))


def read_staged_records(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Read the records of all staged files into one table of raw strings."""
    records_df = read_by_header(
        _read_files(spark, data_dir, files_dir),
        DEPUTY_CONTRACT.names,
        lambda name: f"lower(replace({name}, '.', '_'))",
    )
    return records_df.filter("has_record").select("file_name", *DEPUTY_CONTRACT.names)


def header_names(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """List each column name in the staged files with its sanitized forms and collision count."""
    # Most files share a header, so sanitize the names once per distinct header.
    headers_df = (
        read_headers(_read_files(spark, data_dir, files_dir)).groupBy("header").count()
    )
    sanitized_df = with_pushdown_barrier(
        headers_df, clean_names=f"transform(header, n -> {sanitize_name('n')})"
    )
    names_df = sanitized_df.selectExpr(
        "*", "explode(array_distinct(array_remove(header, ''))) AS raw_name"
    )
    return (
        with_pushdown_barrier(
            names_df,
            clean_name=sanitize_name("raw_name"),
            compact_name=sanitize_name("raw_name", case="upper", symbols="remove"),
        )
        .withColumn(
            "clashes", F.expr("size(filter(clean_names, n -> n = clean_name)) > 1")
        )
        .groupBy("raw_name", "clean_name", "compact_name")
        .agg(
            F.expr("sum(count) AS n_files"),
            F.expr("sum(if(clashes, count, 0)) AS n_clashes"),
        )
    )


def _read_files(spark: SparkSession, data_dir: str, files_dir: str | None) -> DataFrame:
    if files_dir is None:
        return read_input(spark, data_dir, "deputy_csv_files")
    return read_text_files(spark, files_dir, "csv_text")
