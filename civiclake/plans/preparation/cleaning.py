"""Text cleaning and export of the staged deputy records."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.cleaning import (
    fold_accents,
    sanitize_values,
    sanitize_values_except,
)
from civiclake.plans.inputs import read_input
from civiclake.plans.schemas import PROTECTED_COLUMNS
from civiclake.sources.delimited import read_csv, write_csv
from civiclake.sources.lake import Lake

_NAME_COLUMNS = ("nomecivil", "ultimostatus_nomeeleitoral")


def fold_staged_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert names, birthplaces and status notes to ASCII for accent-insensitive search."""
    columns = (*_NAME_COLUMNS, "municipionascimento", "ultimostatus_descricaostatus")
    staged_df = read_input(spark, data_dir, "deputies_staged")
    return fold_accents(staged_df.select("file_name", *columns), columns)


def sanitize_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names, slugify birthplaces and education levels, and uppercase remarks."""
    slug_columns = ("municipionascimento", "escolaridade")
    return (
        read_input(spark, data_dir, "deputies_staged")
        .select("file_name", *_NAME_COLUMNS, *slug_columns, "observacao")
        .transform(sanitize_values, _NAME_COLUMNS)
        .transform(sanitize_values, slug_columns, case="lower", spaces="replace")
        .transform(sanitize_values, ["observacao"], symbols="keep")
    )


def sanitize_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all staged columns except links, emails, phone numbers and dates."""
    return sanitize_values_except(
        read_input(spark, data_dir, "deputies_staged"), PROTECTED_COLUMNS
    )


def export_staged_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the staged records as semicolon-delimited CSV and read the files back."""
    staged_df = read_input(spark, data_dir, "deputies_staged")
    export_path = write_csv(
        staged_df, Lake.at(spark, lake_dir).path("exports", "deputies_staged")
    )
    return read_csv(spark, export_path, staged_df.schema)
