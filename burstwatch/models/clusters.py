"""K-means clustering of hosts by volume, burstiness and click behaviour."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from burstwatch.operators.profiles import BEHAVIOUR_FEATURES
from burstwatch.sources.folders import materialize


def fit_clusters(
    hosts: DataFrame, num_clusters: int, num_restarts: int = 8
) -> DataFrame:
    """Fit k-means and return one row: per-feature ``mean`` and ``scale``, and scaled ``centres``.

    Hosts with identical features are aggregated into one weighted point. K-means only finds local
    optima, so it runs with several seeds in parallel and the lowest-cost model is kept.
    """

    def compute_scale(name: str) -> Column:
        return when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)

    scaling = hosts.agg(
        array(*(coalesce(avg(name), lit(0.0)) for name in BEHAVIOUR_FEATURES)),
        array(*map(compute_scale, BEHAVIOUR_FEATURES)),
    ).first()
    points = materialize(
        hosts.groupBy(array(*_scale_features(*scaling)).alias("point")).agg(
            count("*").alias("hosts")
        )
    )
    centroids = [row["point"] for row in points.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        vectors = points.select(array_to_vector("point").alias("features"), "hosts")

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=num_clusters, weightCol="hosts", seed=seed).fit(vectors)

        with ThreadPoolExecutor(num_restarts) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(hosts.sparkSession)(fit_kmeans), seed
                )
                for seed in range(num_restarts)
            ]
        best_model = min(
            (future.result() for future in futures),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    return hosts.sparkSession.range(1, numPartitions=1).select(
        lit(scaling[0]).alias("mean"),
        lit(scaling[1]).alias("scale"),
        lit(sorted(centroids)).cast("array<array<double>>").alias("centres"),
    )


def assign_clusters(hosts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centroid. Ids increase with volume."""
    params = model.first()
    point = _scale_features(params["mean"], params["scale"])
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(point, centroid))
            for centroid in params["centres"]
        )
    ).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return hosts.withColumn("cluster_id", nearest_index.cast("int"))


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col(name) - mean) * scale
        for name, mean, scale in zip(BEHAVIOUR_FEATURES, means, scales)
    ]
