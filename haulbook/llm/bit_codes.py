"""Approximate search by inner product over randomly rotated one-bit codes.

A vector, less a common centre, is turned by a fixed random rotation and only
the signs of its coordinates are kept, packed into bytes, with two correction
scalars.  The signs and the first scalar estimate the inner product with any
query; the second bounds the error of nearly all estimates.  Only vectors
whose upper bound reaches a query's k-th highest lower bound are compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.memory import release_memory
from haulbook.llm.nearest import usable
from haulbook.llm.staging import staged
from haulbook.llm.tiles import in_tiles, matrix, merged, ranked

# Bits of a code for each component of the vector.
BITS = 2
# Vectors whose mean is the common centre.  Any centre is right; a good one keeps errors small.
CENTRE_SAMPLE = 4096
# Estimates are off by less than this many standard errors for all but about 1 in 20 pairs.
ERRORS = 1.9
# Queries estimated at once within a tile.
SLICE = 128


@cache
def rotation(length: int) -> np.ndarray:
    """A fixed random rotation into as many dimensions as a code has bits, a multiple of 8."""
    bits = -(-BITS * length // 8) * 8
    return np.linalg.qr(np.random.default_rng(length).normal(size=(bits, length)))[0].T


def centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """The mean vector of each length within a sample chosen by a hash of the ids."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_SAMPLE).select("embedding").collect()
    by_length: dict[int, list] = {}
    for (vector,) in sample:
        by_length.setdefault(len(vector), []).append(vector)
    return {length: np.mean(rows, axis=0) for length, rows in by_length.items()}


def encoded(points: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, and the scalars of estimate and error, of the rows of an array."""
    points = points - centre
    size = np.linalg.norm(points, axis=1)
    turned = points @ rotation(points.shape[1])
    bits = turned.shape[1]
    # How far along its own direction the code points: 0.8 for most vectors.
    along = np.abs(turned).sum(axis=1) / np.maximum(size, 1e-300) / np.sqrt(bits)
    scale = np.where(size > 0, size / np.maximum(along, 1e-300), 0)
    error = scale * np.sqrt(np.maximum(0, 1 - along**2)) / np.sqrt(max(1, bits - 1))
    return np.packbits(turned > 0, axis=1), scale / np.sqrt(bits), error


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """An index of all vectors: vec_id, embedding, row, code, scale and error, written once.

    Rows without vec_id, and vectors that are null, empty, zero or hold null or
    non-finite components, are left out.  Repeated rows are all kept.
    """
    held = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )
    means = centres(held)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = pa.Table.from_batches([batch]).filter(pa.array(lengths == length))
                code, scale, error = encoded(matrix(own["embedding"]), means.get(int(length), 0.0))
                own = own.append_column("code", pa.array([c.tobytes() for c in code], pa.binary()))
                own = own.append_column("scale", pa.array(scale)).append_column("error", pa.array(error))
                yield from own.combine_chunks().to_batches()

    index = held.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        encode, "vec_id long, embedding array<double>, row long, code binary, scale double, error double"
    )
    return staged(index, "vector-codes")


def nearest_in_tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Each query's k highest inner products among those that the error bounds don't rule out."""
    release_memory()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(left) and len(right):
        points, ids = matrix(right["embedding"]), right["vec_id"].to_numpy()
        scale, error = right["scale"].to_numpy(), right["error"].to_numpy()
        turn = rotation(points.shape[1])
        codes = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(codes, axis=1).T.astype(np.float32) * 2 - 1
    for start in range(0, len(left) if len(right) else 0, SLICE):
        own = left.slice(start, SLICE)
        asked, queries = own["query_id"].to_numpy(), matrix(own["embedding"])
        # A query's length does not change which vectors are nearest.
        directions = queries / np.linalg.norm(queries, axis=1)[:, None]
        estimate = ((directions @ turn).astype(np.float32) @ signs) * scale
        other = asked[:, None] != ids
        last = max(0, len(ids) - k)
        least = np.partition(np.where(other, estimate - ERRORS * error, -np.inf), last, axis=1)[:, last, None]
        chosen = other & (estimate + ERRORS * error >= least)
        for i, query in enumerate(queries):
            near = np.flatnonzero(chosen[i])
            # Row by row, so that equal vectors get equal sums.
            score = (points[near] * query).sum(axis=1)
            best = ranked(np.zeros(len(near)), -score, ids[near], k)
            found.append((np.full(len(best), asked[i]), ids[near[best]], score[best]))
    return pa.table({n: np.concatenate([f[i] for f in found]) for i, n in enumerate(("query_id", "vec_id", "score"))})


def search(queries: DataFrame, index: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors of an index nearest to each query: query_id, rank from 1, vec_id, score.

    `queries` are rows of an index as well.  The score is the inner product of
    the vectors themselves; ties go to the smaller id.  A query never meets
    rows of its own id, and only vectors of its own length.  Repeated query ids
    ask once, with the smallest vector; repeated vectors are all found.  However
    many vectors the bounds leave, all are compared; a true neighbour is only
    missed where its estimate is off by more than its bound.
    """
    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
    lists = in_tiles(asked, index).applyInArrow(
        lambda left, right: nearest_in_tile(left, right, k), "query_id long, vec_id long, score double"
    )
    return merged(lists, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def run_approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Index all embeddings of a folder of tables and find the 20 nearest of every twentieth id."""
    index = encode_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return search(index.filter(F.col("vec_id") % 20 == 0), index)
