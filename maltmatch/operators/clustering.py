"""K-means clustering of profiles into taste segments."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltmatch.operators.factor_model import FactorModel
from maltmatch.operators.training import SEED
from maltmatch.workspace import cached, materialize

_VECTORS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 4
_MAX_STARTS = 10


def cluster_profiles(model: FactorModel, k: int = 8, seed: int = SEED) -> DataFrame:
    """Return ``(profile_name, segment, distance)``, with the distance to the segment's centroid.

    Identical vectors are deduplicated and weighted by their count. A fit that leaves a segment
    empty is retried with the next seed; after ten attempts, the job fails rather than return fewer
    segments.
    """
    n_profiles = model.profiles.count()
    if not n_profiles:
        return model.profiles.selectExpr(
            "profile_name", "0 AS segment", "0D AS distance"
        )

    # K-means initialization depends on partitioning and row order, so make both deterministic.
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_profiles / _VECTORS_PER_PARTITION))
    points = (
        model.profiles.groupBy("factors")
        .agg(F.count("*").alias("copies"))
        .repartition(n_partitions, F.xxhash64("factors"))
        .sortWithinPartitions("factors")
        .withColumn("features", array_to_vector("factors"))
    )
    kmeans = KMeans(k=k, maxIter=100, weightCol="copies", predictionCol="segment")
    with cached(points):
        expected_clusters = min(k, points.count())
        for attempt in range(_MAX_STARTS):
            kmeans_model = kmeans.setSeed(seed + attempt).fit(points)
            if (
                sum(size > 0 for size in kmeans_model.summary.clusterSizes)
                == expected_clusters
            ):
                break
        else:
            raise RuntimeError(
                f"{_MAX_STARTS} starts each left one of {expected_clusters} segments empty"
            )

    features = model.profiles.withColumn("features", array_to_vector("factors"))
    assignments = materialize(
        kmeans_model.transform(features).select("profile_name", "segment", "factors")
    )
    factor_indices = range(model.n_factors)
    mean_exprs = [F.expr(f"avg(factors[{i}]) AS centre{i}") for i in factor_indices]
    centroids = materialize(assignments.groupBy("segment").agg(*mean_exprs))
    squared_distance = " + ".join(
        f"pow(factors[{i}] - centre{i}, 2)" for i in factor_indices
    )
    return assignments.join(centroids, "segment").selectExpr(
        "profile_name", "segment", f"sqrt({squared_distance}) AS distance"
    )
