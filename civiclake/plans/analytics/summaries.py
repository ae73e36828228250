"""Overall alignment aggregated by state, party and demographics, counting each deputy once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date
from civiclake.functions.numbers import round_to_int
from civiclake.functions.text import blank_to_null
from civiclake.operators.joins import join_dimension
from civiclake.operators.reshape import unpivot
from civiclake.plans.current import (
    PARTY_COLUMN_MAP,
    STATE_COLUMN_MAP,
    get_latest_deputies,
    get_overall_percentages,
)
from civiclake.plans.inputs import read_input

_STARS_COLUMN = "transparenciaparlamentar_estrelas"


def alignment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alignment by state and party, with subtotals for each and a chamber-wide total."""
    grain_expr = """CASE grouping_id() WHEN 0 THEN 'state_party' WHEN 1 THEN 'state'
                                  WHEN 2 THEN 'party' ELSE 'chamber' END"""
    return (
        _read_deputies_with_alignment(
            spark, data_dir, **STATE_COLUMN_MAP | PARTY_COLUMN_MAP
        )
        .cube("uf_atual", "partido_atual")
        .agg(
            F.expr(f"{grain_expr} AS grain"),
            F.expr("count(*) AS n_deputies"),
            F.expr("avg(perc_governismo) AS mean_perc"),
            F.expr("int(min(perc_governismo)) AS min_perc"),
            F.expr("int(max(perc_governismo)) AS max_perc"),
        )
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def alignment_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean alignment and share of seats per demographic category.

    The attributes are sex, education, birth decade, race and transparency star rating.
    """
    deputies = _read_deputies_with_alignment(
        spark,
        data_dir,
        sexo="sexo",
        escolaridade="escolaridade",
        decada=f"string(year({parse_date('datanascimento')}) DIV 10 * 10)",
    )
    max_stars_expr = (
        f"max(if({_STARS_COLUMN} >= 0 AND {_STARS_COLUMN} <= 5, {_STARS_COLUMN}, NULL))"
    )
    tracker_attributes = (
        read_input(spark, data_dir, "crosswalk_raw")
        .groupBy(F.expr("id_parlamentar AS id"))
        .agg(
            F.expr(f"min({blank_to_null('upper(raca)')}) AS raca"),
            F.expr(f"string({round_to_int(max_stars_expr)}) AS estrelas"),
        )
    )
    attribute_columns = ["sexo", "escolaridade", "decada", "raca", "estrelas"]
    enriched_deputies = deputies.join(tracker_attributes, "id", "left")
    return (
        unpivot(
            enriched_deputies,
            ["perc_governismo"],
            attribute_columns,
            "attribute",
            "category",
        )
        .groupBy("attribute", "category")
        .agg(
            F.expr("count(*) AS n_deputies"),
            F.expr("avg(perc_governismo) AS mean_perc"),
        )
        .selectExpr(
            "attribute",
            "category",
            "n_deputies",
            "n_deputies / sum(n_deputies) OVER (PARTITION BY attribute) AS share",
            "mean_perc",
        )
    )


def _read_deputies_with_alignment(
    spark: SparkSession, data_dir: str, **columns: str
) -> DataFrame:
    """Read the deputies with a valid overall percentage (0 to 100) and their latest attributes."""
    alignment = read_input(spark, data_dir, "alignment_raw").filter(
        "total >= 0 AND total <= 100"
    )
    percentages = get_overall_percentages(
        alignment, read_input(spark, data_dir, "crosswalk_raw")
    )
    deputies = get_latest_deputies(
        read_input(spark, data_dir, "deputies_raw"), **columns
    )
    return join_dimension(percentages, deputies, "id")
