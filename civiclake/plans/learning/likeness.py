"""Voting similarity models: nearest neighbours, voting bloc clustering and party prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators.fitting import cross_val_predict, fit_k_means, nearest_centroid
from civiclake.operators.neighbours import nearest_neighbours
from civiclake.plans.current import build_radar_series, read_party_series
from civiclake.plans.inputs import read_input
from civiclake.plans.profiles import (
    collect_quarters,
    materialize_profiles,
    add_feature_vectors,
)
from civiclake.session import create_small_dataframe
from civiclake.sources.lake import Lake


def similar_deputies(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each deputy's ``k`` approximate nearest neighbours by quarterly alignment.

    Each distance is at most 1.2 times that of the exact neighbour of the same rank, plus one point.
    """
    profiles_df = materialize_profiles(
        build_radar_series(read_input(spark, data_dir, "alignment_raw"))
    )
    return nearest_neighbours(
        add_feature_vectors(profiles_df, collect_quarters(profiles_df)),
        k,
        1.2,
        margin=1,
    )


def alignment_blocs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, n_blocs: int = 4
) -> DataFrame:
    """Cluster deputies into voting blocs, ignoring party; bloc 1 is the most government-aligned.

    Writes each bloc's quarterly means to ``models/bloc_means`` for use by ``assign_blocs``.
    """
    profiles_df = materialize_profiles(
        build_radar_series(read_input(spark, data_dir, "alignment_raw"))
    )
    quarters = collect_quarters(profiles_df)
    vectors_df = add_feature_vectors(profiles_df, quarters)
    cluster_expr, centroids = fit_k_means(
        vectors_df, n_blocs, _quantile_bucket_expr(profiles_df, n_blocs)
    )

    # Missing quarters are imputed with the deputy's mean, so a centroid's average equals the average
    # ``mean_perc`` of its members.
    ranked_clusters = sorted(
        range(len(centroids)), key=lambda index: -sum(centroids[index])
    )
    bloc_means = [
        (bloc, quarter, mean)
        for bloc, index in enumerate(ranked_clusters, 1)
        for quarter, mean in zip(quarters, centroids[index], strict=True)
    ]
    model_df = create_small_dataframe(
        spark, bloc_means, "bloc int, trimestre date, mean_perc double"
    )
    Lake.at(spark, lake_dir).folder("models", "bloc_means").replace(model_df)
    bloc = f"int(array_position(array({', '.join(map(str, ranked_clusters))}), {cluster_expr})) AS bloc"
    return vectors_df.selectExpr("id", "n_quarters", "mean_perc", bloc)


def assign_blocs(series_df: DataFrame, bloc_means_df: DataFrame) -> DataFrame:
    """Assign each ``id`` in the series to the ``bloc`` with the nearest stored centroid."""
    centroids = bloc_means_df.toPandas().pivot(
        index="bloc", columns="trimestre", values="mean_perc"
    )
    vectors_df = add_feature_vectors(
        materialize_profiles(series_df), list(centroids.columns)
    )
    return vectors_df.selectExpr(
        "id", f"1 + {nearest_centroid(centroids.to_numpy().tolist())} AS bloc"
    )


def _quantile_bucket_expr(profiles_df: DataFrame, n_buckets: int) -> str:
    """Build SQL that assigns deputies to zero-based, roughly equal-sized mean alignment buckets."""
    # Rounding to two decimals leaves 10,001 possible means, bounding an exact percentile's memory.
    scaled_mean = "rint(mean_perc * 100)"
    quantiles = ", ".join(
        f"{bucket / n_buckets}D" for bucket in range(1, n_buckets + 1)
    )
    bounds = profiles_df.selectExpr(
        f"percentile({scaled_mean}, array({quantiles}))"
    ).first()[0] or [0]
    return " + ".join(f"int({scaled_mean} > {bound})" for bound in bounds)


def predict_party(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict each deputy's party from their votes, to suggest missing parties and flag stale ones.

    No prediction uses the deputy's own party label, so ``models/party_accuracy`` holds out-of-sample
    accuracy: one row per party, plus an overall row with a null party.
    """
    profiles_df = materialize_profiles(
        read_party_series(spark, data_dir), "partido_atual"
    )
    vectors_df = add_feature_vectors(profiles_df, collect_quarters(profiles_df))
    predictions_df = cross_val_predict(
        vectors_df, "partido_atual", "predicted_party"
    ).select("id", "partido_atual", "predicted_party")
    accuracy_df = (
        predictions_df.where("partido_atual IS NOT NULL")
        .selectExpr("partido_atual", "int(predicted_party = partido_atual) AS hit")
        .rollup("partido_atual")
        .agg(F.expr("count(*) AS n_deputies"), F.expr("avg(hit) AS accuracy"))
    )
    Lake.at(spark, lake_dir).folder("models", "party_accuracy").replace(accuracy_df)
    return predictions_df
