"""Column-level conversions used by the warehouse, each returned alongside its source value."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.dates import parse_date, quarter_start
from civiclake.functions.numbers import pad_identifier, round_to_int
from civiclake.plans.inputs import read_input


def padded_taxpayer_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the leading zeros lost when taxpayer numbers (CPF) were stored as integers."""
    deputies_df = read_input(spark, data_dir, "deputies_raw")
    return deputies_df.selectExpr(
        "id", "cpf AS cpf_number", f"{pad_identifier('cpf')} AS cpf"
    )


def life_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deputies' birth and death dates from strings."""
    return read_input(spark, data_dir, "deputies_raw").selectExpr(
        "id",
        "datanascimento",
        f"{parse_date('datanascimento')} AS data_nascimento",
        "datafalecimento",
        f"{parse_date('datafalecimento')} AS data_falecimento",
    )


def calendar_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each raw alignment row's date to the start of its calendar quarter."""
    return read_input(spark, data_dir, "alignment_raw").selectExpr(
        "id",
        "data_carga",
        "trimestre AS date_text",
        f"{quarter_start(parse_date('trimestre'))} AS trimestre",
    )


def whole_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each raw quarterly percentage to an integer using half-even rounding."""
    return read_input(spark, data_dir, "alignment_raw").selectExpr(
        "id",
        "data_carga",
        "perc_governismo",
        f"{round_to_int('perc_governismo')} AS perc_governismo_trimestre",
    )


def race_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the tracker's race categories, preserving accents."""
    crosswalk_df = read_input(spark, data_dir, "crosswalk_raw")
    return crosswalk_df.selectExpr(
        "id_parlamentar_voz", "raca AS raca_text", "upper(raca) AS raca"
    )
