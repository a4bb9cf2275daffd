"""Hold stated queries against all vectors in tiles of bounded size.

Queries are dealt into blocks and vectors into shards; every block meets every
shard once.  A tile answers with a short list for each query, and the lists of
all tiles merge into one by rank.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

BLOCK = 8192
SHARD = 16_384


def parts(rows: DataFrame, family: Column, size: int) -> Column:
    """The number of parts of about `size` rows that a row's family is dealt into."""
    counts = rows.groupBy(family.alias("family")).count().collect()
    return reduce(
        lambda found, r: found.when(family == r["family"], r["count"] // size + 1), counts, F.when(F.lit(False), 1)
    ).otherwise(1)


def in_tiles(queries: DataFrame, vectors: DataFrame, family: Column | None = None) -> PandasCogroupedOps:
    """Queries and vectors cogrouped by tile.

    Both hold `embedding`; queries hold a distinct query_id, and vectors a `row`
    that numbers them, so that repeated ones spread evenly.  Only those of equal
    length meet and, if given, of the same family: a column of both frames with
    few distinct values.
    """
    family = F.lit(0) if family is None else family
    blocks, shards = parts(queries, family, BLOCK), parts(vectors, family, SHARD)
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda name, n: F.pmod(F.xxhash64(name), n).cast("int")
    keys = {"_family": family, "_length": F.size("embedding")}
    asked = queries.withColumns(keys).withColumn("_block", own("query_id", blocks)).withColumn("_shard", every(shards))
    held = vectors.withColumns(keys).withColumn("_shard", own("row", shards)).withColumn("_block", every(blocks))
    tile = [*keys, "_block", "_shard"]
    return asked.groupBy(*tile).cogroup(held.groupBy(*tile))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length and without nulls as the rows of an array."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def ranked(row: np.ndarray, order: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's k entries of lowest `order`, ties to the smaller id; the first come first."""
    places = np.lexsort((ids, order, row))
    row = row[places]
    return places[np.arange(len(row)) - np.searchsorted(row, row) < k]


def merged(lists: DataFrame, keys: list[str], k: int, vec_id: str = "vec_id") -> DataFrame:
    """The k entries of highest score for each key, with their `rank` from 1.

    Each partition keeps its own k first, so what is shuffled stays short.
    """
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), vec_id)
    return lists.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
