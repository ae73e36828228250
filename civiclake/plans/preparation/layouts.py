"""Flatten nested JSON documents and unpivot wide exports into rows."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.documents import parse_json
from civiclake.operators.cleaning import nans_to_nulls, sanitize_column_names
from civiclake.operators.columns import rename_by_regex, select_by_name
from civiclake.operators.reshape import (
    drop_null_rows,
    explode_entries,
    flatten_structs,
    unpivot,
)
from civiclake.plans.ingestion.alignment import parse_entries
from civiclake.plans.ingestion.apis import LoggedApis
from civiclake.plans.inputs import read_input
from civiclake.sources.json_documents import list_items, object_fields

_DEPUTY_SUMMARY_COLUMNS = ("id", "afavor", "n", "total")
_QUARTER_MARKER = "trimestral"
_COLUMN_DATE_PATTERN = r"([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})"
_OFFICE_SCHEMA = (
    "gabinete struct<predio: string, sala: string, andar: string, telefone: string>"
)


def drop_quarterly_vote_counts(wide_df: DataFrame) -> DataFrame:
    """Drop the quarterly vote count columns from a wide alignment table."""
    return select_by_name(wide_df, without=_QUARTER_MARKER, unless="total")


def unpivot_quarters(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one row per deputy and quarter column, keeping null values.

    Quarter columns are detected by name, so new ones need no code change. A quarter column with no
    date in its name raises an error.
    """
    percentages_df = drop_quarterly_vote_counts(drop_null_rows(wide_df, ["id"]))
    renamed_df = rename_by_regex(
        nans_to_nulls(percentages_df),
        _QUARTER_MARKER,
        _COLUMN_DATE_PATTERN,
        r"\1-\2-\3",
    )
    quarter_columns = [
        name for name in renamed_df.columns if name not in percentages_df.columns
    ]
    return unpivot(
        renamed_df,
        _DEPUTY_SUMMARY_COLUMNS,
        quarter_columns,
        "trimestre",
        "perc_governismo",
    )


def unpivot_quarter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide alignment export to one row per deputy and quarter."""
    return unpivot_quarters(read_input(spark, data_dir, "alignment_wide"))


def percentage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide alignment export, keeping only the percentage column for each quarter."""
    return drop_quarterly_vote_counts(read_input(spark, data_dir, "alignment_wide"))


def dated_percentage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide alignment export with quarterly percentages renamed to ``perc_<date>``."""
    percentages_df = percentage_columns(spark, data_dir)
    return rename_by_regex(
        percentages_df, _QUARTER_MARKER, _COLUMN_DATE_PATTERN, r"perc_\1_\2_\3"
    )


def quarterly_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide alignment export's vote counts to one row per deputy and count column."""
    wide_df = read_input(spark, data_dir, "alignment_wide")
    count_columns = wide_df.drop(*drop_quarterly_vote_counts(wide_df).columns).columns
    return unpivot(wide_df, ["id"], count_columns, "column_name", "votes")


def roster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pagination links from the latest version of each roster page."""
    pages_df = LoggedApis(spark, data_dir).roster_pages().select("pagina", "payload")
    return list_items(pages_df, "links", "rel string, href string")


def personal_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw legal name and birth details from each deputy's latest API document."""
    documents_df = (
        LoggedApis(spark, data_dir).deputy_details().select("deputy_id", "payload")
    )
    details_schema = (
        "nomeCivil string, dataNascimento string, municipioNascimento string"
    )
    details_df = object_fields(documents_df, "dados", details_schema).filter(
        "has_object"
    )
    return sanitize_column_names(details_df.drop("payload", "has_object"))


def offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested office struct in each deputy's latest document into columns."""
    documents_df = LoggedApis(spark, data_dir).deputy_details()
    payload_expr = parse_json(
        "payload", f"dados struct<ultimoStatus: struct<{_OFFICE_SCHEMA}>>"
    )
    parsed_df = documents_df.selectExpr("deputy_id", f"{payload_expr}.dados AS dados")
    return sanitize_column_names(flatten_structs(parsed_df))


def alignment_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries in the latest version of each alignment page as unvalidated strings."""
    pages_df = parse_entries(LoggedApis(spark, data_dir).alignment_pages())
    return explode_entries(pages_df, "entries").select(
        "pagina", *_DEPUTY_SUMMARY_COLUMNS
    )
