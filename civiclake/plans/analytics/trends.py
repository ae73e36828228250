"""Time series analyses per radar id. Each series is small, with at most one row per quarter."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans.current import build_radar_series
from civiclake.plans.inputs import read_input
from civiclake.plans.profiles import materialize_profiles

_TIME_WINDOW = "PARTITION BY id ORDER BY trimestre"


def alignment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly alignment with forward-filled gaps, deltas and a one-year moving average."""
    fill_end_expr = (
        f"coalesce(add_months(lead(trimestre) OVER ({_TIME_WINDOW}), -3), trimestre)"
    )
    fill_ranges = build_radar_series(
        read_input(spark, data_dir, "alignment_raw")
    ).selectExpr(
        "id",
        "trimestre AS measured",
        "perc_governismo_trimestre AS carried_perc",
        f"{fill_end_expr} AS last_covered",
    )
    dense_series = fill_ranges.selectExpr(
        "*", "explode(sequence(measured, last_covered, INTERVAL 3 MONTHS)) AS trimestre"
    ).selectExpr("*", "if(trimestre = measured, carried_perc, NULL) AS value")
    return dense_series.selectExpr(
        "id",
        "trimestre",
        "value AS perc_governismo_trimestre",
        "carried_perc",
        f"value - lag(value) OVER ({_TIME_WINDOW}) AS swing",
        f"avg(value) OVER ({_TIME_WINDOW} ROWS 3 PRECEDING) AS moving_mean",
    )


def adjusted_alignment(
    spark: SparkSession, data_dir: str, n_passes: int = 10
) -> DataFrame:
    """Estimate each deputy's alignment level, controlling for quarter fixed effects.

    Each iteration sets every level to the deputy's mean value net of quarter effects, then every
    effect to the quarter's mean value net of deputy levels. Effects are initialized to 0.
    """
    profiles = materialize_profiles(
        build_radar_series(read_input(spark, data_dir, "alignment_raw"))
    )
    # The final iteration's levels depend on the effects from the previous iteration.
    effects = _estimate_quarter_effects(profiles, n_passes - 1)
    map_entries = ", ".join(
        f"DATE '{quarter}', {effect!r}D" for quarter, effect in effects.items()
    )
    effect_expr = f"cast(map({map_entries}) AS map<date, double>)[quarter]"
    total_effect_expr = (
        f"aggregate(map_keys(percentages), 0D, (sum, quarter) -> sum + {effect_expr})"
    )
    return profiles.selectExpr(
        "id",
        "n_quarters",
        "mean_perc AS raw_mean",
        f"mean_perc - {total_effect_expr} / n_quarters AS adjusted_mean",
    )


def _estimate_quarter_effects(profiles: DataFrame, n_passes: int) -> dict:
    """Return each quarter's effect after ``n_passes`` iterations, scanning the data only once.

    Substituting the levels reduces an iteration to ``effects = residuals + weights @ effects``.
    ``residuals[i]`` is the mean deviation of quarter i's values from its deputies' own means, and
    ``weights[i, j]`` is the average weight of quarter j in those means.
    """
    deputy_quarters = profiles.selectExpr(
        "map_keys(percentages) AS quarters",
        "mean_perc",
        "explode(percentages) AS (quarter, value)",
    )
    pair_stats = (
        deputy_quarters.selectExpr("*", "explode(quarters) AS other")
        .groupBy("quarter", "other")
        .agg(
            F.expr("sum(1 / size(quarters)) AS weight"),
            F.expr("avg(value - mean_perc) AS surplus"),
        )
        .collect()
    )
    quarter_to_idx = {
        quarter: idx
        for idx, quarter in enumerate(sorted({row.quarter for row in pair_stats}))
    }
    weights = np.zeros((len(quarter_to_idx), len(quarter_to_idx)))
    residuals = np.zeros(len(quarter_to_idx))
    for row in pair_stats:
        weights[quarter_to_idx[row.quarter], quarter_to_idx[row.other]] = row.weight
        if row.quarter == row.other:
            residuals[quarter_to_idx[row.quarter]] = row.surplus
    weights /= weights.sum(axis=1, keepdims=True)
    effects = np.zeros(len(quarter_to_idx))
    for _ in range(n_passes):
        effects = residuals + weights @ effects
    return dict(zip(quarter_to_idx, effects.tolist(), strict=True))
