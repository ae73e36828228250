"""Forecast each deputy's alignment one quarter ahead.

Quarterly percentages are modeled as a slowly changing level plus noise. The model learns how
strongly the next value reverts from the last one towards the deputy's recent and long-run means,
and towards the 50% midpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.columns import alias_expressions
from civiclake.operators.fitting import fit_ridge_regression
from civiclake.plans.current import build_radar_series
from civiclake.plans.inputs import read_input
from civiclake.sources.lake import Lake
from civiclake.storage import materialize

_TIME_WINDOW = "PARTITION BY id ORDER BY trimestre"

# Each feature is a mean-reversion target minus the current value; ``drift`` is the intercept.
_FEATURES = {
    "to_last_two": f"avg(value) OVER ({_TIME_WINDOW} ROWS 1 PRECEDING) - value",
    "to_last_four": f"avg(value) OVER ({_TIME_WINDOW} ROWS 3 PRECEDING) - value",
    "to_own_mean": f"avg(value) OVER ({_TIME_WINDOW} ROWS UNBOUNDED PRECEDING) - value",
    "to_middle": "50D - value",
    "drift": "1D",
}

# Comparable to a few training rows: stabilizes fits on tiny datasets and is negligible on real ones.
_RIDGE_PENALTY = 100.0


def forecast_next_quarter(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Forecast the latest quarter using only earlier ones, and return predicted and actual values.

    Writes the weights, the model RMSE and the last-value baseline RMSE to ``models/forecast``.
    """
    series_df = build_radar_series(read_input(spark, data_dir, "alignment_raw"))
    features_df = materialize(
        series_df.withColumnRenamed("perc_governismo_trimestre", "value").selectExpr(
            "id",
            "trimestre",
            "value",
            *alias_expressions(_FEATURES),
            f"lead(trimestre) OVER ({_TIME_WINDOW}) AS next_quarter",
            f"lead(value) OVER ({_TIME_WINDOW}) AS next_value",
        ),
        "forecast-steps",
    )
    latest_quarter = F.lit(features_df.agg(F.max("trimestre")).first()[0]).cast("date")
    is_training = F.coalesce(features_df.next_quarter < latest_quarter, F.lit(False))
    training_df = features_df.filter(is_training)
    weights = fit_ridge_regression(
        training_df, [*_FEATURES], "next_value - value", _RIDGE_PENALTY
    )
    weight_exprs = {
        name: f"{weight!r}D" for name, weight in zip(_FEATURES, weights, strict=True)
    }

    predicted_change = " + ".join(
        f"{weight} * {name}" for name, weight in weight_exprs.items()
    )
    forecasts_df = features_df.filter(
        (features_df.trimestre < latest_quarter) & ~is_training
    ).select(
        "id",
        latest_quarter.alias("trimestre"),
        F.expr("value AS previous_perc"),
        F.expr("next_value AS actual_perc"),
        F.expr(
            f"greatest(0D, least(100D, value + {predicted_change})) AS predicted_perc"
        ),
    )
    metrics_df = forecasts_df.groupBy("trimestre").agg(
        F.expr("count(actual_perc) AS n_tested"),
        F.expr("sqrt(avg(pow(predicted_perc - actual_perc, 2))) AS rmse"),
        F.expr("sqrt(avg(pow(previous_perc - actual_perc, 2))) AS last_value_rmse"),
    )
    model_df = metrics_df.selectExpr(
        "*", f"struct({', '.join(alias_expressions(weight_exprs))}) AS weights"
    )
    Lake.at(spark, lake_dir).folder("models", "forecast").replace(model_df)
    return forecasts_df
