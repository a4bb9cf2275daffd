"""Exact top-k search by inner product.

Queries and vectors are dealt into blocks.  Each pair of blocks is one tile:
a matrix product followed by a partial selection of every query's best.  The
tiles' short lists are then merged in a tree, MERGE_WIDTH shards at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
VECTOR_BLOCK = 16_384
# Queries multiplied at once within a tile.
SLICE = 256
MERGE_WIDTH = 16
# Sums of products stay whole in double precision below this.
EXACT = 2**53
LONG = np.iinfo(np.int64)


def scaled(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; what a long cannot hold becomes the nearest long."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(embedding: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(embedding) > 0) & ~F.exists(embedding, odd), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def best_of_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest products of each query with the vectors of other ids, ties to the smaller id."""
    if queries.empty or vectors.empty:
        return pd.DataFrame(columns=["query_id", "shard", "vec_id", "score"])
    left, right = matrix(queries["query"]), matrix(vectors["embedding"])
    bound = largest(left) * largest(right) * left.shape[1]
    kind = np.float64 if bound < EXACT else np.int64 if bound <= LONG.max else object
    left, right = left.astype(kind), right.astype(kind).T
    ids, own = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    found = []
    for start in range(0, len(own), SLICE):
        asked = own[start : start + SLICE]
        scores = left[start : start + SLICE] @ right
        if kind is object:
            scores = np.clip(scores, LONG.min, LONG.max).astype(np.int64)
        others = asked[:, None] != ids[None, :]
        scores[~others] = -np.inf if kind is np.float64 else LONG.min
        last = max(0, scores.shape[1] - k)
        least = np.partition(scores, last, axis=1)[:, last]
        row, col = np.nonzero((scores >= least[:, None]) & others)
        value = scores[row, col].astype(np.int64)
        order = np.lexsort((ids[col], ~value, row))
        row, col, value = row[order], col[order], value[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({
            "query_id": asked[row[keep]], "shard": vectors["shard"].iat[0],
            "vec_id": ids[col[keep]], "score": value[keep],
        }))
    return pd.concat(found)


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Both frames hold vec_id and embedding (whole numbers).  Returns query_id,
    rank from 1, vec_id and score.  A query never meets rows of its own id,
    and only vectors of its own length.  Repeated query ids ask once, with the
    smallest vector; repeated vectors are all candidates.  Null ids take no part.
    Products are exact; those beyond a long count as the nearest long.
    """
    queries = queries.filter("vec_id IS NOT NULL").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("query")
    )
    vectors = vectors.filter("vec_id IS NOT NULL").select("vec_id", "embedding")
    blocks = queries.count() // QUERY_BLOCK + 1
    shards = vectors.count() // VECTOR_BLOCK + 1
    place = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("*", F.size("query").alias("length"), place("query_id", blocks).alias("block"), every(shards).alias("shard"))
    held = vectors.select("*", F.size("embedding").alias("length"), place("vec_id", shards).alias("shard"), every(blocks).alias("block"))
    tile = ["length", "block", "shard"]
    lists = asked.groupBy(*tile).cogroup(held.groupBy(*tile)).applyInPandas(
        lambda left, right: best_of_tile(left, right, k),
        "query_id long, shard int, vec_id long, score long",
    )
    while True:
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGE_WIDTH).cast("int"))
        best = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        shards = (shards - 1) // MERGE_WIDTH + 1
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def run_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Search all embeddings of a folder of tables for the 5 best of every fiftieth id."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").filter(usable(F.col("embedding")))
    vectors = rows.select("vec_id", scaled(F.col("embedding")).alias("embedding"))
    return top_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
