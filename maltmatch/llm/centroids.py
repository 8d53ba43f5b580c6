"""K-means clustering of embeddings (Lloyd, 1982), using integer arithmetic and a VA-file index.

Vectors are materialized once alongside their approximations and never shuffled, so reading a full
vector needs no join. In each iteration, :mod:`maltmatch.llm.va_file` uses only the approximations
to select candidate centroids. Exact distances are compared only when there are several candidates.
Cluster sums are aggregated in the same task, only the centroids are collected to the driver, and
integer sums make the result independent of partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maltmatch.functions.arrays import to_list_array, to_matrix
from maltmatch.llm.batches import to_binary_array, flatten_values
from maltmatch.llm.columns import nested_literal
from maltmatch.llm.va_file import CELL_BITS, Cells, DistanceTables
from maltmatch.workspace import materialize, release_tables


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return ``(vec_id, vector)``, with each ``embedding`` multiplied by ``scale`` and floored.

    Rows are dropped if the embedding is null, has the wrong dimension, or has a null, NaN or
    infinite component. A vector whose norm is large enough for distances to overflow 64 bits fails
    the job with an error that includes its id.
    """
    squared_norm = F.expr("aggregate(scaled, 0D, (sum, x) -> sum + x * x)")
    overflow_message = F.format_string(
        "vector %s is too long for this scale", F.col("vec_id")
    )
    vector = F.when(
        squared_norm <= 2.0**60 / math.sqrt(dimensions),
        F.transform("scaled", lambda x: F.floor(x)),
    ).otherwise(F.raise_error(overflow_message))
    return (
        embeddings.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter(F.size("embedding") == dimensions)
        .filter(F.forall("embedding", lambda x: F.abs(x) < math.inf))
        .withColumn("scaled", F.transform("embedding", lambda x: x * scale))
        .select("vec_id", vector.cast("array<int>").alias("vector"))
    )


@dataclass(frozen=True)
class ClusteringResult:
    """The result of :func:`cluster_vectors`, as two materialized DataFrames.

    ``members`` has ``(vec_id, cluster, distance, fetched)``, where ``distance`` is the squared
    distance to the centroid and ``fetched`` is whether the assignment required the full vector.
    ``clusters`` has ``(cluster, centroid, size, inertia)``, where ``inertia`` is the sum of the
    members' distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    points: DataFrame,
    n_clusters: int,
    passes: int,
    seed: int,
    cell_bits: int = CELL_BITS,
) -> ClusteringResult:
    """Run k-means on the output of :func:`quantize_embeddings`.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``seed:vec_id``. Each of the
    ``passes`` assigns every vector to its nearest centroid, breaking ties by the lower cluster id,
    and updates each centroid to the floored mean of its vectors. Empty clusters keep their
    centroid. A final assignment follows the last pass. ``cell_bits`` affects only performance.

    Duplicate rows are counted separately, including during initialization, where rows that share an
    id are ordered by vector and null ids sort last. With fewer rows than ``n_clusters``, each row
    becomes a centroid, so empty input returns empty results.
    """
    if n_clusters < 1 or passes < 0:
        raise ValueError(
            "clustering needs a centroid or more, and passes cannot be negative"
        )
    index = VectorFile.build(points, cell_bits)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sorted_df = index.rows.select("vec_id", "vector").orderBy(
        sample_key.asc_nulls_last(), "vector"
    )
    seeds = [row.vector for row in sorted_df.take(n_clusters)]
    centroids = np.array(seeds, np.int64).reshape(len(seeds), len(index.cells.edges))
    for _ in range(passes):
        previous = centroids
        centroids = index.means(centroids)
        if np.array_equal(previous, centroids):
            break
    assigned_df = index.assigned(centroids)
    members_df = materialize(
        assigned_df.select("vec_id", "cluster", "distance", "fetched")
    )
    release_tables(index.rows)

    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_table = pa.table(
        {"cluster": cluster_ids, "centroid": to_list_array(centroids)}
    )
    stats_df = members_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters_df = points.sparkSession.createDataFrame(centroid_table).join(
        stats_df, "cluster", "left"
    )
    return ClusteringResult(members_df, materialize(clusters_df.fillna(0)))


@dataclass(frozen=True)
class VectorFile:
    """A VA-file index: materialized ``(vec_id, vector, approximation)`` rows and their cells."""

    rows: DataFrame
    cells: Cells

    @classmethod
    def build(cls, points: DataFrame, cell_bits: int = CELL_BITS) -> "VectorFile":
        points = materialize(points.select("vec_id", "vector"))
        cells = Cells.fit(points, cell_bits)

        @F.arrow_udf("binary")
        def approximate(vectors: pa.Array) -> pa.Array:
            packed = cells.approximate(to_matrix(vectors))
            return to_binary_array(
                packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
            )

        indexed_df = materialize(
            points.withColumn("approximation", approximate("vector"))
        )
        release_tables(points)
        return cls(indexed_df, cells)

    def assigned(self, centroids: np.ndarray) -> DataFrame:
        """Assign rows to the nearest centroid, adding ``cluster``, ``distance`` and ``fetched``."""
        cells = self.cells
        centroids_lit = nested_literal(centroids.tolist(), "array<array<long>>")

        @F.arrow_udf("array<int>")
        def find_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = DistanceTables(cells, centroids)
            for batch in batches:
                row_indices, candidates = tables.candidates(
                    flatten_values(batch)[0].reshape(len(batch), -1)
                )
                offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
                yield pa.ListArray.from_arrays(
                    offsets.astype(np.int32), candidates.astype(np.int32)
                )

        def squared_distance(cluster: Column) -> Column:
            squares = F.zip_with(
                "vector", centroids_lit[cluster], lambda x, c: (x - c) * (x - c)
            )
            return F.aggregate(squares, F.lit(0).cast("long"), lambda acc, x: acc + x)

        def with_distance(cluster: Column) -> Column:
            return F.struct(
                squared_distance(cluster).alias("distance"), cluster.alias("cluster")
            )

        candidates = F.col("candidates")
        needs_vector = F.size(candidates) > 1
        nearest = F.array_min(F.transform(candidates, with_distance)).cluster
        return (
            self.rows.withColumn("candidates", find_candidates("approximation"))
            .withColumn(
                "cluster", F.when(needs_vector, nearest).otherwise(candidates[0])
            )
            .withColumns(
                {
                    "distance": squared_distance(F.col("cluster")),
                    "fetched": needs_vector,
                }
            )
        )

    def means(self, centroids: np.ndarray) -> np.ndarray:
        """Run one k-means iteration and return the updated centroids."""
        totals = (
            self.assigned(centroids)
            .select("cluster", F.posexplode("vector").alias("dimension", "value"))
            .groupBy("cluster", "dimension")
            .agg(F.sum("value"), F.count("*"))
            .toArrow()
        )
        cluster, dimension, total, size = (
            column.to_numpy() for column in totals.columns
        )
        updated = centroids.copy()
        updated[cluster, dimension] = total // size
        return updated
