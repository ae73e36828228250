"""Quarterly comparisons of each deputy's alignment with their party and the chamber.

Percentages are integers from 0 to 100, so exact medians and ranks need only a count per value,
regardless of how many deputies a party or quarter has.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import quarter_index
from civiclake.operators.groups import with_group_aggregates
from civiclake.plans.current import read_party_series


def party_alignment_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, median and standard deviation of alignment per party and quarter."""
    return (
        read_party_series(spark, data_dir)
        .groupBy("partido_atual", "trimestre")
        .agg(
            F.expr("count(*) AS n_deputies"),
            F.expr("avg(perc_governismo_trimestre) AS mean_perc"),
            F.expr("median(perc_governismo_trimestre) AS median_perc"),
            F.expr("stddev_pop(perc_governismo_trimestre) AS stddev_perc"),
        )
    )


def alignment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank deputies by alignment in each quarter, both chamber-wide and within their party."""
    series = read_party_series(spark, data_dir)
    value_counts = series.groupBy(
        F.expr("trimestre AS quarter"),
        F.expr("partido_atual AS party"),
        F.expr("perc_governismo_trimestre AS value"),
    ).count()

    def count_preceding(partition_by: str, direction: str) -> str:
        window_spec = f"ORDER BY value {direction} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return (
            f"coalesce(sum(count) OVER (PARTITION BY {partition_by} {window_spec}), 0)"
        )

    ranks = value_counts.selectExpr(
        "quarter",
        "party",
        "value",
        f"1 + {count_preceding('quarter', 'DESC')} AS chamber_rank",
        f"if(party IS NULL, NULL, 1 + {count_preceding('quarter, party', 'DESC')}) AS party_rank",
        f"{count_preceding('quarter', 'ASC')} / sum(count) OVER (PARTITION BY quarter) AS share_below",
    )
    join_condition = "trimestre = quarter AND partido_atual <=> party AND perc_governismo_trimestre <=> value"
    return series.join(ranks, F.expr(join_condition)).select(
        "id",
        "trimestre",
        "partido_atual",
        "perc_governismo_trimestre",
        "chamber_rank",
        "party_rank",
        "share_below",
    )


def add_party_median(series: DataFrame) -> DataFrame:
    """Add ``party_median``, the median alignment for the row's party and quarter."""
    return with_group_aggregates(
        series,
        ["partido_atual", "trimestre"],
        party_median="median(perc_governismo_trimestre)",
    )


def party_dissidents(
    spark: SparkSession, data_dir: str, min_gap: float = 25, min_quarters: int = 2
) -> DataFrame:
    """Find runs of consecutive quarters where a deputy deviates from the party's median alignment.

    A run must last at least ``min_quarters``, with an absolute gap of at least ``min_gap`` in each.
    """
    members = read_party_series(spark, data_dir).filter("partido_atual IS NOT NULL")
    gaps = add_party_median(members).selectExpr(
        "*", "abs(perc_governismo_trimestre - party_median) AS gap"
    )
    # Gaps and islands: the quarter index minus the row number is constant within a run.
    run_id_expr = f"{quarter_index('trimestre')} - row_number() OVER (PARTITION BY id ORDER BY trimestre)"
    return (
        gaps.filter(gaps.gap >= min_gap)
        .withColumn("run", F.expr(run_id_expr))
        .groupBy("id", "partido_atual", "run")
        .agg(
            F.expr("min(trimestre) AS first_quarter"),
            F.expr("max(trimestre) AS last_quarter"),
            F.expr("count(*) AS n_quarters"),
            F.expr("avg(gap) AS mean_abs_gap"),
        )
        .filter(F.col("n_quarters") >= min_quarters)
        .select(
            "id",
            "first_quarter",
            "last_quarter",
            "partido_atual",
            "n_quarters",
            "mean_abs_gap",
        )
    )
