"""Deterministic fitting of small models on large tables.

Each fit needs only sums, which Spark aggregates, so the data collected to the driver scales with
the model size. Sums use decimal or integer types, because floating-point sums depend on row order,
and nothing is sampled. Results are independent of partitioning, cluster size and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.columns import with_pushdown_barrier
from civiclake.operators.vectors import to_matrix

Centroids = list[list[float]]

_NO_CLUSTER = "-1"


def _deterministic_sum(expr: str) -> str:
    return f"double(sum(cast(bigint(rint(({expr}) * 1e6)) AS decimal(18, 0)))) / 1e6"


def _nearest_centroid_struct(centroids: Centroids) -> str:
    """Return SQL for the squared ``distance`` and index (``place``) of the nearest centroid.

    Distances are measured from the ``vector`` column. The centroids form a single constant array,
    so a new iteration does not compile new code.
    """
    arrays = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs = "zip_with(vector, centre, (x, y) -> (x - y) * (x - y))"
    candidate = (
        f"(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x) AS distance, place)"
    )
    return f"array_min(transform(array({arrays}), (centre, place) -> {candidate}))"


def nearest_centroid(centroids: Centroids) -> str:
    """Return SQL for the 0-based index of the centroid nearest to ``vector``; lowest on ties."""
    return f"{_nearest_centroid_struct(centroids)}.place"


class Clustering(NamedTuple):
    """A k-means result: SQL for each row's 0-based ``cluster``, and the centroids (``means``)."""

    cluster: str
    means: Centroids


def fit_k_means(
    vectors: DataFrame, k: int, initial_assignment: str, tolerance: float = 0.01
) -> Clustering:
    """Run k-means on the ``vector`` column.

    Returns fewer than ``k`` clusters only if there are fewer than ``k`` distinct vectors.
    ``initial_assignment`` is a SQL expression for each row's starting cluster. Iteration stops when
    the fraction of rows nearer to another centroid than to their own is at most ``tolerance``.
    Every reassignment lowers the within-cluster sum of squares, which guarantees convergence.
    """
    means, _ = _compute_centroids(vectors, initial_assignment, before=_NO_CLUSTER)
    if not means:
        return Clustering("0", [])
    assignment = _NO_CLUSTER
    while True:
        centroids = _reseed_empty_clusters(vectors, means, k)
        new_assignment = nearest_centroid(centroids)
        new_means, reassigned_ratio = _compute_centroids(
            vectors, new_assignment, before=assignment
        )
        if reassigned_ratio <= tolerance and centroids == means:
            return Clustering(assignment, means)
        # An empty cluster leaves a gap in the indices, so that assignment cannot be returned.
        assignment = new_assignment if len(new_means) == len(centroids) else _NO_CLUSTER
        means = new_means


def _compute_centroids(
    vectors: DataFrame, assignment: str, before: str
) -> tuple[Centroids, float]:
    """Return the non-empty clusters' means and the fraction of rows reassigned since ``before``."""
    sums = (
        with_pushdown_barrier(vectors, _cluster=assignment, _before=before)
        .selectExpr("_cluster", "_before", "posexplode(vector) AS (axis, x)")
        .groupBy("_cluster", "axis")
        .agg(
            F.expr(_deterministic_sum("x")),
            F.count("*"),
            F.expr("count_if(_cluster != _before)"),
        )
        .collect()
    )
    means: dict[int, list[float]] = {}
    n_total = n_reassigned = 0
    for cluster_id, _, total, count, reassigned in sorted(sums):
        means.setdefault(cluster_id, []).append(total / count)
        n_total = n_total + count
        n_reassigned = n_reassigned + reassigned
    return list(means.values()), n_reassigned / max(n_total, 1)


def _reseed_empty_clusters(
    vectors: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed empty clusters with the vectors farthest from their nearest centroid."""
    while len(centroids) < k:
        (farthest,) = vectors.selectExpr(
            f"max(({_nearest_centroid_struct(centroids)} AS nearest, vector))"
        ).first()
        if farthest.nearest.distance < 1e-9:
            break
        centroids = [*centroids, farthest.vector]
    return centroids


def fit_ridge_regression(
    df: DataFrame, features: Sequence[str], target: str, alpha: float = 1.0
) -> list[float]:
    """Return the ridge coefficient of each SQL feature expression, or zeros for empty input."""
    products = [f"({x}) * ({y})" for x in features for y in (*features, target)]
    sums = df.selectExpr(
        *(f"coalesce({_deterministic_sum(x)}, 0)" for x in products)
    ).first()
    moments = np.reshape(sums, (len(features), -1))
    regularised_gram = moments[:, :-1] + alpha * np.eye(len(features))
    return np.linalg.solve(regularised_gram, moments[:, -1]).tolist()


@dataclass(frozen=True)
class _Discriminant:
    """A linear discriminant analysis (LDA) model with per-class means and a shared covariance."""

    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray
    ) -> "_Discriminant":
        means = sums / counts.clip(1)[:, None]
        covariance = (products - sums.T @ means) / max(counts.sum(), 1) + np.eye(
            len(products)
        )
        weights = np.linalg.solve(covariance, means.T)
        log_priors = np.where(counts > 0, np.log(counts.clip(1)), -np.inf)
        return cls(weights, log_priors - (means * weights.T).sum(axis=1) / 2)

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.weights + self.offsets).argmax(axis=1)


def cross_val_predict(
    df: DataFrame, label_col: str, prediction_col: str, n_folds: int = 10
) -> DataFrame:
    """Add out-of-fold LDA predictions of the string column ``label_col`` from ``vector``.

    Rows are assigned to folds by a hash of ``id``, and each fold is predicted by a model trained on
    the others, which prevents label leakage. Vectors are rounded to integers. Unlabelled rows also
    get a prediction.
    """
    rounded = "transform(vector, x -> bigint(rint(x)))"
    folds_df = df.selectExpr(
        "*", f"pmod(xxhash64(id), {n_folds}) AS _fold", f"{rounded} AS _whole"
    )
    labelled_df = folds_df.filter(F.col(label_col).isNotNull()).select(
        "_fold", label_col, "_whole", F.posexplode("_whole").alias("axis", "x")
    )
    label_sums = (
        labelled_df.groupBy("_fold", label_col, "axis")
        .agg(F.count("*"), F.sum("x"))
        .collect()
    )
    if not label_sums:
        return df.withColumn(prediction_col, F.lit(None).cast("string"))
    product_sums = (
        labelled_df.selectExpr(
            "_fold", "axis", "x", "posexplode(_whole) AS (other_axis, y)"
        )
        .groupBy("_fold", "axis", "other_axis")
        .agg(F.expr("sum(x * y)"))
        .collect()
    )

    labels = sorted({row[label_col] for row in label_sums})
    label_index = {label: i for i, label in enumerate(labels)}
    n_dims = 1 + max(row.axis for row in label_sums)
    counts = np.zeros((n_folds, len(labels)))
    sums = np.zeros((n_folds, len(labels), n_dims))
    products = np.zeros((n_folds, n_dims, n_dims))
    for fold, label, axis, count, total in label_sums:
        counts[fold, label_index[label]], sums[fold, label_index[label], axis] = (
            count,
            total,
        )
    for fold, axis, other_axis, total in product_sums:
        products[fold, axis, other_axis] = total
    models = [
        _Discriminant.fit(
            *(stat.sum(axis=0) - stat[fold] for stat in (counts, sums, products))
        )
        for fold in range(n_folds)
    ]

    @F.arrow_udf("string")
    def predict(fold: pa.Array, vector: pa.Array) -> pa.Array:
        folds = fold.to_numpy()
        vectors = to_matrix(vector)
        predictions = np.zeros(len(fold), int)
        for fold_id, model in enumerate(models):
            predictions[folds == fold_id] = model.predict(vectors[folds == fold_id])
        return pa.array(labels).take(predictions)

    return folds_df.withColumn(prediction_col, predict("_fold", "_whole")).drop(
        "_fold", "_whole"
    )
