"""Pack documents into shards of near equal bytes without parting equal texts.

Best-fit decreasing: groups of equal texts, largest first, enter the shard
with the least room that still holds them.  The capacity is the smallest for
which the wanted number of shards is enough, or it is given.  Large groups are
placed one by one.  Small ones are first gathered by their hash into parcels,
so the packing handles a bounded number of items per shard.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.llm.staging import staged

# Parcels at least, and for each shard.
PARCELS = 4096
SHARD_PARCELS = 64
# A group over this part of the mean shard is placed on its own: at most that many groups per shard.
LARGE_PART = 200
SLICE_ROWS = 20_000
ROW_BYTES = 8


class RoomTree:
    """Open shards by the room they have left: a balanced search tree (treap)."""

    def __init__(self) -> None:
        self._root: list | None = None
        self._random = random.Random(0)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Nodes below `key`, and the others.  A node is [key, priority, left, right]."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[1] < right[1]:
            left[3] = self._join(left[3], right)
            return left
        right[2] = self._join(left, right[2])
        return right

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self._root, (room, shard))
        node = [(room, shard), self._random.random(), None, None]
        self._root = self._join(self._join(left, node), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least `size`."""
        left, right = self._split(self._root, (size, -1))
        best = right
        while best is not None and best[2] is not None:
            best = best[2]
        if best is not None:
            _, right = self._split(right, (best[0][0], best[0][1] + 1))
        self._root = self._join(left, right)
        return best and best[0]


def pack(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item: best-fit decreasing; an item over the capacity gets its own shard."""
    places, rooms, shards = [0] * len(sizes), RoomTree(), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = rooms.take(sizes[item])
        if found is None:
            found, shards = (max(capacity, sizes[item]), shards), shards + 1
        room, places[item] = found
        rooms.add(room - sizes[item], places[item])
    return places


def pack_evenly(sizes: Sequence[int], shards: int) -> list[int]:
    """Pack into at most `shards` shards of the smallest capacity that allows it."""
    low = max([0, -(-sum(sizes) // shards), *sizes])
    high, best = 2 * low, pack(sizes, 2 * low)
    while low < high:
        middle = (low + high) // 2
        places = pack(sizes, middle)
        if max(places, default=0) < shards:
            high, best = middle, places
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 24, capacity: int | None = None) -> DataFrame:
    """Assign every document to a shard and a place in it.

    One row per input row: doc_id, size (UTF-8 bytes plus 8), text_crc32, law
    (`bytes`: sizes near equal), shard from 0, slot (gapless from 0 within a
    shard) and grown_shard (null: the shards are packed anew when their number
    changes).  Equal texts share a shard; a null text counts as empty.  A text
    that is repeated beyond a shard's mean makes that shard larger.  With a
    `capacity` in bytes, as few shards as the packing needs replace `shards`.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = staged(
        docs.select(
            "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"),
        ),
        "shard-sizes",
    )
    total, rows = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    if capacity:
        shards = max(1, -(-total // capacity))
    parcels = max(PARCELS, SHARD_PARCELS * shards)
    key = ["group", "text_crc32"]
    groups = sized.groupBy(*key).agg(F.sum("size").alias("bytes"))
    large = groups.filter(F.col("bytes") > total / (shards * LARGE_PART)).orderBy(*key).collect()
    chosen = spark.createDataFrame(
        [(g["group"], g["text_crc32"], i) for i, g in enumerate(large)], "`group` long, text_crc32 long, large int"
    )
    parcel = F.pmod("group", F.lit(parcels)).cast("int")
    parted = sized.join(F.broadcast(chosen), key, "left").withColumn(
        "item", F.coalesce(F.col("large") + parcels, parcel)
    )
    items = parted.groupBy("item").agg(F.sum("size").alias("bytes")).orderBy("item").collect()
    sizes = [i["bytes"] for i in items]
    places = pack(sizes, capacity) if capacity else pack_evenly(sizes, shards)
    placed = spark.createDataFrame(
        [(i["item"], shard) for i, shard in zip(items, places, strict=True)], "item int, shard int"
    )
    # Slots are numbered within slices of a shard, so that no task orders a whole shard.
    slices = rows // (shards * SLICE_ROWS) + 1
    put = parted.join(F.broadcast(placed), "item").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int")
    )
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = put.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", *key, "size"))
    return (
        put.withColumn("within", within)
        .join(starts, ["shard", "slice"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("start") + F.col("within") - 1).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents of a folder of tables into 24 shards."""
    return shard_documents(spark.read.parquet(f"{root}/documents.parquet"))
