"""Ingest the roster of sitting deputies and build the id table that drives the detail fetches."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.numbers import parse_digits, variant_to_integer
from civiclake.operators.cleaning import sanitize_column_names
from civiclake.operators.columns import map_columns
from civiclake.plans.ingestion.apis import ROSTER_LANDING, Apis, LoggedApis
from civiclake.sources.delimited import write_csv
from civiclake.sources.json_documents import list_items
from civiclake.sources.lake import Lake

_ROSTER_ENTRY_SCHEMA = (
    "id variant, uri string, nome string, siglaPartido string, siglaUf string,"
    " idLegislatura variant"
)


def parse_roster_pages(pages_df: DataFrame) -> DataFrame:
    """Parse the pages into one row per listed deputy; non-integer ids become null."""
    entries_df = list_items(
        pages_df.select("pagina", "payload"), "dados", _ROSTER_ENTRY_SCHEMA
    )
    return map_columns(
        sanitize_column_names(entries_df),
        lambda value: variant_to_integer(value, parse_digits),
        ["id", "idlegislatura"],
    )


def id_table_path(lake: Lake) -> str:
    return lake.path("params", "deputy_ids")


def load_roster(lake: Lake, apis: Apis) -> DataFrame:
    """Land the roster pages and overwrite the lake's id table with the listed deputies."""
    roster_df = parse_roster_pages(ROSTER_LANDING.land(lake, apis.roster_pages()))
    write_csv(roster_df, id_table_path(lake))
    return roster_df


def ingest_roster(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the logged roster of sitting deputies and store it as the id table."""
    return load_roster(Lake.at(spark, lake_dir), LoggedApis(spark, data_dir))
