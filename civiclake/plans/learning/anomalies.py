"""Detect anomalous values, revisions and loads that suggest errors in the source data.

Baselines are estimated from the data using medians, which stay robust until errors make up half of
the data. Every ``score`` is the deviation from the baseline in standard deviations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import parse_date, quarter_index
from civiclake.operators.cleaning import nans_to_nulls
from civiclake.operators.groups import with_group_aggregates
from civiclake.operators.joins import join_crosswalk
from civiclake.plans.analytics.history import find_revisions
from civiclake.plans.analytics.parties import add_party_median
from civiclake.plans.current import (
    get_distinct_id_mappings,
    get_valid_quarterly_rows,
    read_party_series,
)
from civiclake.plans.inputs import read_input
from civiclake.session import run_concurrently
from civiclake.storage import materialize

# Z-scores that bound the central 50% and 90% of a normal distribution.
_HALF_WITHIN, _MOST_WITHIN = 0.6745, 1.645
# Valid loads can differ by a vote or two, which is roughly this many percentage points.
_MIN_LOAD_SPREAD = 2.0
_MIN_VALUES_PER_LOAD = 5
_MAX_LOADS_PER_GROUP = 1000

_LOAD_KEY = ("arquivo_origem", "data_carga")
_FINDING_COLUMNS = (
    "finding",
    "id_deputado_congresso",
    "id_deputado_radar",
    "trimestre",
    *_LOAD_KEY,
    "observed",
    "expected",
    "score",
)


def score_quarters(series_df: DataFrame) -> DataFrame:
    """Score each current value against the party median plus the deputy's typical offset from it.

    The offset is a five-quarter rolling median, which tracks sustained shifts but ignores spikes.
    """
    gaps_df = add_party_median(series_df).selectExpr(
        "*", "perc_governismo_trimestre - party_median AS gap"
    )
    window = (
        "PARTITION BY id ORDER BY trimestre ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING"
    )
    comparison_df = (
        gaps_df.selectExpr(
            "*", f"sort_array(collect_list(gap) OVER ({window})) AS nearby"
        )
        .filter("size(nearby) >= 3")
        .selectExpr(
            "'unusual_quarter' AS finding",
            "id AS id_deputado_congresso",
            "trimestre",
            "data_carga",
            "double(perc_governismo_trimestre) AS observed",
            f"greatest(0D, least(100D, party_median + {_sorted_median_expr('nearby')})) AS expected",
        )
    )
    return _add_robust_score(comparison_df, ["trimestre"])


def score_revisions(alignment_df: DataFrame) -> DataFrame:
    """Score the size of each revision against other revisions made with the same lag in quarters."""
    comparison_df = find_revisions(alignment_df).selectExpr(
        "'unusual_revision' AS finding",
        "id AS id_deputado_radar",
        "trimestre",
        "data_carga",
        "new_value AS observed",
        "old_value AS expected",
        f"{quarter_index('data_carga')} - {quarter_index('trimestre')} AS age",
    )
    return _add_robust_score(comparison_df, ["age"]).drop("age")


def score_loads(alignment_df: DataFrame) -> DataFrame:
    """Score each load's invalid row count against the count expected from the overall rate."""
    is_invalid = (
        f"id IS NULL OR {parse_date('trimestre')} IS NULL"
        " OR perc_governismo < 0 OR perc_governismo > 100"
    )
    loads_df = (
        nans_to_nulls(alignment_df)
        .groupBy(*_LOAD_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"double(count_if({is_invalid})) AS observed"),
        )
    )
    baseline_rate = loads_df.selectExpr("sum(observed) / sum(n_rows)").scalar()
    # Anscombe transform: for a Poisson count, sqrt(count + 3/8) has a standard deviation near 0.5.
    return loads_df.withColumn("expected", F.col("n_rows") * baseline_rate).selectExpr(
        "'unusual_load' AS finding",
        "* EXCEPT (n_rows)",
        "2 * (sqrt(observed + 0.375) - sqrt(expected + 0.375)) AS score",
    )


def score_disagreements(alignment_df: DataFrame) -> DataFrame:
    """Score each load by its median absolute deviation from nearby loads for the same quarters.

    Detects loads that have valid types but systematically wrong values: scaled, inverted, shifted,
    zeroed or assigned to the wrong deputies. With three or more loads, the consensus is their
    median. With only two, the later load is compared with the earlier one; these comparisons are
    used only when the load has too few values with a median consensus.
    """
    consensus_df = _add_consensus(alignment_df).filter("consensus IS NOT NULL")
    distance = "abs(value - consensus)"
    loads_df = consensus_df.groupBy(*_LOAD_KEY).agg(
        F.expr(f"""CASE WHEN count_if(is_voted) >= {_MIN_VALUES_PER_LOAD}
                     THEN {_quantile_expr(f"if(is_voted, {distance}, NULL)", 0.5)}
                     WHEN count(*) >= {_MIN_VALUES_PER_LOAD} THEN {_quantile_expr(distance, 0.5)}
                END AS observed""")
    )
    loads_df = materialize(loads_df.filter("observed IS NOT NULL"), "load-distances")
    median_distance = loads_df.selectExpr(_quantile_expr("observed", 0.5)).scalar()
    spread = f"greatest(expected / {_HALF_WITHIN}, {_MIN_LOAD_SPREAD})"
    return loads_df.withColumn("expected", median_distance).selectExpr(
        "'contradicted_load' AS finding",
        "*",
        f"(observed - expected) / {spread} AS score",
    )


def alignment_anomalies(
    spark: SparkSession, data_dir: str, min_score: float = 4.0
) -> DataFrame:
    """Return anomalous deputy quarters, revisions and loads, each with its source file.

    ``observed`` and ``expected`` are percentages, except for ``unusual_load`` (invalid row counts)
    and ``contradicted_load`` (distance from other loads in percentage points).
    """
    alignment_df = read_input(spark, data_dir, "alignment_raw")
    id_mappings_df = get_distinct_id_mappings(
        read_input(spark, data_dir, "crosswalk_raw")
    )
    series_df = read_party_series(spark, data_dir)
    scored_dfs = run_concurrently(
        spark,
        lambda: score_quarters(series_df),
        lambda: score_revisions(alignment_df),
        lambda: score_disagreements(alignment_df),
        lambda: score_loads(alignment_df),
    )
    quarters_df, revisions_df, *load_dfs = (
        df.filter(df.score >= min_score) for df in scored_dfs
    )
    valid_df = get_valid_quarterly_rows(alignment_df)
    mapped_df = join_crosswalk(valid_df, id_mappings_df, "id", "radar_id", "chamber_id")
    finding_dfs = [
        _add_source_file(quarters_df, mapped_df, "id_deputado_congresso"),
        _add_source_file(revisions_df, valid_df, "id_deputado_radar"),
        *load_dfs,
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), finding_dfs
    )
    return union_df.select(*_FINDING_COLUMNS)


def screen_unchecked_loads(
    spark: SparkSession, data_dir: str, min_score: float = 4.0
) -> DataFrame:
    """Flag unreviewed loads that conflict with other loads, before any of them is accepted.

    ``distance`` is a load's median distance from the others in percentage points. If too few of its
    values overlap with another load, the distance is null and the load is ``unconfirmed``. The
    ``contradicted`` rows can be passed to ``withdraw_loads``.
    """
    alignment_df = read_input(spark, data_dir, "alignment_unchecked")
    row_counts_df = alignment_df.groupBy(*_LOAD_KEY).agg(F.expr("count(*) AS n_rows"))
    return row_counts_df.join(
        score_disagreements(alignment_df), list(_LOAD_KEY), "left"
    ).selectExpr(
        *_LOAD_KEY,
        "n_rows",
        "observed AS distance",
        "score",
        f"""CASE WHEN score >= {min_score} THEN 'contradicted'
                 WHEN score IS NULL THEN 'unconfirmed' ELSE 'plausible' END AS verdict""",
    )


def _add_consensus(alignment_df: DataFrame) -> DataFrame:
    """Return each load's ``value`` per radar id and quarter, with nearby loads' ``consensus``.

    Loads of frequently reloaded deputies are hashed into buckets to bound the window partition size.
    """
    versions_df = (
        get_valid_quarterly_rows(alignment_df.filter("id IS NOT NULL"))
        .groupBy("id", "trimestre", *_LOAD_KEY)
        .agg(F.expr("max(perc_governismo) AS value"))
    )
    with_bucket_count_df = with_group_aggregates(
        versions_df,
        ["id", "trimestre"],
        n_sets=f"ceil(count(*) / {_MAX_LOADS_PER_GROUP})",
    )
    load_window = f"""PARTITION BY id, trimestre, pmod(xxhash64({", ".join(_LOAD_KEY)}), n_sets)
                  ORDER BY data_carga, arquivo_origem"""
    rolling_window = f"{load_window} ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING"
    return with_bucket_count_df.selectExpr(
        *_LOAD_KEY,
        "value",
        f"lag(value) OVER ({load_window}) AS previous",
        f"sort_array(collect_list(value) OVER ({rolling_window})) AS nearby",
    ).selectExpr(
        *_LOAD_KEY,
        "value",
        "size(nearby) >= 3 AS is_voted",
        f"if(size(nearby) >= 3, {_sorted_median_expr('nearby')}, previous) AS consensus",
    )


def _add_source_file(
    findings_df: DataFrame, source_df: DataFrame, id_column: str
) -> DataFrame:
    """Add the source file whose value at the same load time is closest to the observed value."""
    join_keys = [id_column, "trimestre", "data_carga"]
    closest_file = (
        "min(struct(abs(perc_governismo - observed), arquivo_origem)).arquivo_origem"
    )
    return (
        findings_df.join(source_df.withColumnRenamed("id", id_column), join_keys)
        .groupBy(*findings_df.columns)
        .agg(F.expr(f"{closest_file} AS arquivo_origem"))
    )


def _add_robust_score(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Add ``score``: the absolute error divided by a robust estimate of the group's spread.

    The spread is estimated from the 90th percentile error, capped at three times the median-based
    estimate, and is at least 1.
    """
    abs_error = "abs(observed - expected)"
    median_spread = f"{_quantile_expr(abs_error, 0.5)} / {_HALF_WITHIN}"
    tail_spread = f"{_quantile_expr(abs_error, 0.9)} / {_MOST_WITHIN}"
    spread = f"greatest(least({tail_spread}, 3 * {median_spread}), 1D)"
    materialized_df = materialize(df, "expectations")
    return with_group_aggregates(
        materialized_df, group_columns, spread=spread
    ).selectExpr("* EXCEPT (spread)", f"{abs_error} / spread AS score")


def _quantile_expr(value_expr: str, quantile: float) -> str:
    """Build SQL for an exact quantile, rounding values to one decimal to bound memory use."""
    return f"percentile(rint({value_expr} * 10), {quantile}) / 10"


def _sorted_median_expr(sorted_array: str) -> str:
    size = f"size({sorted_array})"
    return f"({sorted_array}[({size} - 1) DIV 2] + {sorted_array}[{size} DIV 2]) / 2"
