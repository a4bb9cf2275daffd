"""Exact clustering around centroids of whole numbers, with most distances left out.

Vectors are turned once into the axes of their principal components.  The
leading coordinates and the length of the rest are stored beside each vector:
the distance within the leading axes and the difference of the two lengths
never exceed the true distance from a centroid.  Only centroids that this
bound does not rule out are compared, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.memory import release_memory
from haulbook.llm.nearest import scaled, usable
from haulbook.llm.staging import staged
from haulbook.llm.tiles import matrix

# Coordinates stored beside each vector.
LEADING = 16
# Rows that a task holds as arrays at once.
ROWS = 10_000
# Keeps rounding from ruling out a centroid: an error of a distance, as a share of the largest coordinate.
SLACK = 1e-12
LONG_MAX = np.iinfo(np.int64).max


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def points_of(batch: pa.RecordBatch) -> np.ndarray:
    return matrix(pa.chunked_array([batch["embedding"]]))


def principal_axes(vectors: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all vectors, and their leading principal axes as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in slices(batches):
            points = np.column_stack([points_of(batch).astype(np.float64), np.ones(len(batch))])
            total += points.T @ points
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1)), pa.array(list(total))], ["i", "sums"])

    sums = (
        vectors.select("embedding").mapInArrow(moments, "i long, sums array<double>")
        .select("i", F.posexplode("sums").alias("j", "sum")).groupBy("i", "j").agg(F.sum("sum").alias("sum")).collect()
    )
    total = np.zeros((length + 1, length + 1))
    for i, j, value in sums:
        total[i, j] = value
    count = max(1.0, total[-1, -1])
    mean = total[-1, :-1] / count
    _, axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :LEADING]


def turned(points: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading coordinates, then the length of what they leave."""
    points = points.astype(np.float64) - mean
    leading = points @ axes
    rest = np.linalg.norm(points - leading @ axes.T, axis=1)
    return np.column_stack([leading, rest])


def nearest_centroids(
    points: np.ndarray, short: np.ndarray, centroids: np.ndarray, short_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest centroid, ties to the smaller number, and the squared distance to it."""
    edge = max(abs(int(x)) for a in (points, centroids) for x in (a.max(initial=0), a.min(initial=0)))
    # Sums that could pass 64 bits are built from unbounded whole numbers.
    kind = np.int64 if 4 * edge * edge * points.shape[1] <= LONG_MAX else object
    points, centroids = points.astype(kind), centroids.astype(kind)
    slack = SLACK * max(np.abs(short).max(initial=0), np.abs(short_centroids).max(initial=0))
    bounds = np.stack([np.sqrt(((short - c) ** 2).sum(axis=1)) for c in short_centroids], axis=1)
    bounds = np.maximum(0, bounds * (1 - SLACK) - slack) ** 2
    cluster = bounds.argmin(axis=1)
    distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
    for i, centroid in enumerate(centroids):
        near = np.flatnonzero((bounds[:, i] <= distance) & (cluster != i))
        away = ((points[near] - centroid) ** 2).sum(axis=1)
        closer = (away < distance[near]) | ((away == distance[near]) & (i < cluster[near]))
        cluster[near[closer]], distance[near[closer]] = i, away[closer]
    return cluster, distance


def sums_per_cluster(points: np.ndarray, cluster: np.ndarray, count: int) -> list[np.ndarray]:
    """Each cluster's number of points and componentwise sums, as unbounded whole numbers."""
    high, low = points >> 32, points & 0xFFFFFFFF
    own = [cluster == i for i in range(count)]
    return [
        np.append(high[o].sum(axis=0).astype(object) * (1 << 32) + low[o].sum(axis=0).astype(object), int(o.sum()))
        for o in own
    ]


def cluster_vectors(vectors: DataFrame, length: int, count: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """Cluster vectors of `length` whole numbers around `count` centroids.

    The centroids start as the vectors whose `seed:vec_id` has the smallest
    SHA-256, in that order.  Each round assigns every vector to the nearest
    centroid and moves the centroids that have vectors to their mean, rounded
    down.  Then vectors are assigned once more.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia (sums
    of distances) and centroid_sha256, one row per vector of that length, also
    for repeated ones.  Null vectors and those with null components are left
    out.  Vectors without vec_id belong to a cluster but start none unless
    there are too few others.  With fewer vectors than centroids, each starts
    one.  Numbers beyond a long become the largest long.
    """
    held = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")).filter(
        (F.size("embedding") == length) & ~F.exists("embedding", lambda x: x.isNull())
    )
    mean, axes = principal_axes(held, length)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.append_column("short", pa.array(list(turned(points_of(batch), mean, axes))))

    rows = staged(held.mapInArrow(shorten, "vec_id long, embedding array<long>, short array<double>"), "turned-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = rows.orderBy(order, "embedding").limit(count).select("embedding").collect()
    centroids = np.array([r["embedding"] for r in first], np.int64).reshape(-1, length)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points, short = points_of(batch), matrix(pa.chunked_array([batch["short"]]))
        return points, *nearest_centroids(points, short, centroids, turned(centroids, mean, axes))

    def moved(centroids: np.ndarray) -> np.ndarray:
        """The centroids after one round; what comes to the driver is one row per component."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(length + 1, object) for _ in centroids]
            for batch in slices(batches):
                points, cluster, _ = assigned(batch, centroids)
                total = [a + b for a, b in zip(total, sums_per_cluster(points, cluster, len(centroids)), strict=True)]
            sums = pa.array([[Decimal(int(x)) for x in t] for t in total], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), sums], ["cluster", "sums"])

        sums = (
            rows.mapInArrow(add_up, "cluster long, sums array<decimal(38,0)>")
            .select("cluster", F.posexplode("sums").alias("place", "sum"))
            .groupBy("cluster", "place").agg(F.sum("sum").alias("sum")).collect()
        )
        total = {(cluster, place): int(value) for cluster, place, value in sums}
        return np.array([
            [total[i, j] // total[i, length] for j in range(length)] if total.get((i, length)) else own
            for i, own in enumerate(centroids.tolist())
        ], np.int64).reshape(-1, length)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(np.minimum(distance, LONG_MAX).astype(np.int64))],
                ["vec_id", "cluster", "distance"],
            )

    found = staged(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per centroid.
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    known = vectors.sparkSession.createDataFrame(
        [(r["cluster"], within_long(r["own"]), within_long(sum(s["own"] for s in sums)), digests[r["cluster"]]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])


def within_long(value: Decimal) -> int:
    return min(int(value), int(LONG_MAX))


def run_clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all embeddings of 64 finite components in a folder of tables, in 64ths."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").filter(usable(F.col("embedding")))
    return cluster_vectors(rows.select("vec_id", scaled(F.col("embedding"), 64).alias("embedding")), length=64)
