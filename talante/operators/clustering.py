"""K-means text clustering on L2-normalized TF-IDF vectors."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talante.cluster import cached, collect_small, materialize
from talante.functions import vectors
from talante.operators.counts import TermCounts, sum_by_bucket
from talante.operators.features import Featurizer, scale_vector

# The fraction of rows that must be assigned to their nearest centroid for a fit to converge.
_CONVERGENCE_THRESHOLD = 0.97
_MAX_ATTEMPTS = 4
# Floating-point tolerance for comparing squared distances.
_TOLERANCE = 1e-9


def cluster(
    texts: DataFrame, featurizer: Featurizer, key: str, k: int = 8, seed: int = 0
) -> DataFrame:
    """Return the `cluster_id` and the `squared_distance` to its centroid for each `key`.

    Texts with an all-zero TF-IDF vector are excluded. Using individual texts as initial centroids
    leaves most short texts in one catch-all cluster, so k-means is initialized from a clustering by
    cosine distance. If MLlib leaves a cluster empty, the fit is retried with more initialization
    steps. The result has fewer than `k` clusters only if there are fewer distinct vectors.
    """
    with (
        cached(featurizer.with_tf(texts).select(key, "tf")) as features,
        cached(
            _with_unit_vectors(features, featurizer.width).select(key, "point")
        ) as points,
    ):
        if points.isEmpty():
            return points.select(
                key, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("squared_distance")
            )
        for attempt in range(_MAX_ATTEMPTS):
            estimator = KMeans(
                k=k,
                seed=seed + attempt,
                initSteps=2 * 2**attempt,
                maxIter=10 * 2**attempt,
                # The block solver fails when it finds fewer than k distinct points.
                solver="row",
                distanceMeasure="cosine",
                featuresCol="point",
                predictionCol="cluster_id",
            )
            initial_df = estimator.fit(points).transform(points)
            result_df, actual_k = _run_kmeans(initial_df, k, featurizer.width)
            if (
                actual_k == k
                or result_df.filter(F.col("squared_distance") > _TOLERANCE).isEmpty()
            ):
                return result_df.select(key, "cluster_id", "squared_distance")
    raise RuntimeError(f"k-means did not find {k} clusters in {_MAX_ATTEMPTS} attempts")


def _run_kmeans(assigned_df: DataFrame, k: int, width: int) -> tuple[DataFrame, int]:
    """Run k-means to convergence. Return the assignments and the number of non-empty clusters."""
    is_stable = F.col("squared_distance") <= F.col("nearest") + _TOLERANCE
    while True:
        centroids = _compute_centroids(assigned_df, k, width)
        distances_df = materialize(_with_distances(assigned_df, centroids))
        if (
            distances_df.agg(F.avg(is_stable.cast("int"))).first()[0]
            >= _CONVERGENCE_THRESHOLD
        ):
            return distances_df, len(centroids)
        assigned_df = distances_df.withColumn("cluster_id", F.col("nearest_id"))


def _with_unit_vectors(features: DataFrame, width: int) -> DataFrame:
    """Add the unit TF-IDF vector `point`, fitting the IDF on `features`. Drops all-zero rows."""
    idf = TermCounts.of(features.withColumn("label", F.lit("")), width).idf
    # Max-normalizing the counts first gives "malo" and "malo malo" bitwise-identical vectors.
    df = scale_vector(features, np.sign(idf), "tf", "counted")
    df = df.filter(F.array_max(vectors.sparse_values(F.col("counted"))) > 0)
    df = Normalizer(p=np.inf, inputCol="counted", outputCol="relative").transform(df)
    df = scale_vector(df, idf, "relative", "weighted")
    return Normalizer(p=2.0, inputCol="weighted", outputCol="point").transform(df)


def _compute_centroids(
    assigned_df: DataFrame, k: int, width: int
) -> dict[int, np.ndarray]:
    """Return the centroid of each non-empty cluster, keyed by cluster ID."""
    sums_df = sum_by_bucket(assigned_df.withColumnRenamed("point", "tf"), "cluster_id")
    table = collect_small(sums_df, "pairs of cluster and bucket")
    # The sentinel bucket that counts texts (-1) indexes the extra last column.
    sums = np.zeros((k, width + 1))
    sums[table["cluster_id"].to_numpy(), table["bucket"].to_numpy()] = table[
        "occurrences"
    ]
    return {
        cluster_id: row[:-1] / row[-1] for cluster_id, row in enumerate(sums) if row[-1]
    }


def _with_distances(
    assigned_df: DataFrame, centroids: dict[int, np.ndarray]
) -> DataFrame:
    """Add the squared distances to the assigned and nearest centroids, and the `nearest_id`."""
    centres = np.array(list(centroids.values()))

    def distance(centroid: Column, squared_norm: Column) -> Column:
        return F.aggregate(
            "entries",
            1 + squared_norm,
            lambda acc, entry: acc - 2 * entry["amount"] * centroid[entry["bucket"]],
        )

    sq_norms = vectors.array_literal((centres**2).sum(axis=1))
    assigned_pos = F.array_position(F.lit(list(centroids)), F.col("cluster_id")).cast(
        "int"
    )
    nearest_pos = F.array_position("distances", F.array_min("distances"))
    return (
        assigned_df.withColumn("entries", vectors.entries(F.col("point")))
        .withColumn(
            "distances", F.zip_with(vectors.array_literal(centres), sq_norms, distance)
        )
        .withColumns(
            {
                "squared_distance": F.greatest(
                    F.element_at("distances", assigned_pos), F.lit(0.0)
                ),
                "nearest": F.array_min("distances"),
                "nearest_id": F.element_at(
                    F.lit(list(centroids)), nearest_pos.cast("int")
                ),
            }
        )
        .drop("entries", "distances")
    )
