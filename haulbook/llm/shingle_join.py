"""Exact similarity join of texts by the Jaccard overlap of their word n-grams.

Equal sets are joined first.  Of the others, each set lists its rarest n-grams
in an index: with so many of them missing, no other set can overlap enough.
The lists are divided into blocks of similar set size, and a set skips the
blocks that its position in the list rules out.  Sets that meet in a list form
groups.  Within a group the overlaps of one set with all others are counted
through the n-grams' lists; for a set highly similar to one already counted,
they are derived from that one's by the few n-grams in which the two differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.components import connected_components
from haulbook.llm.counting import bits_of, hash_totals, in_blocks
from haulbook.llm.memory import release_memory
from haulbook.llm.staging import staged
from haulbook.llm.words import Words, chunks, mix, window_hashes

# Upper bytes of a hash by which rarity is counted; the sets themselves use all 64 bits.
RARITY_BYTES = 5
# Sets that one task joins.  Larger groups are cut into parts and joined part by part.
CELL_SETS = 2000
# Lists of more than 2**SPLIT_BITS texts find their smallest member in two steps.
SPLIT_BITS = 12


def shingle_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """The distinct hashes of each text's n-grams, sorted.

    Words are lower-cased (A-Z).  A text of fewer than n words has one shingle
    of all its words, a text without words none.
    """
    for _, data in chunks(texts):
        words = Words(data, lower=True)
        hashes = words.hashes()
        for a, b in zip(words.bounds, words.bounds[1:], strict=False):
            yield np.unique(window_hashes(hashes[a:b], min(n, b - a))) if b > a else hashes[:0]


def least_overlap(size: int, other: int, percent: int) -> int:
    """Common members that sets of these sizes need to reach the similarity."""
    return -(-percent * (size + other) // (100 + percent))


def index_entry(found: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The members a set is indexed under and their places, rarest first.

    Members of no other text have no list.  A partner has at least `percent` of
    this set's size, so it shares one of these members or too few.
    """
    size = len(found)
    places = np.arange(size - least_overlap(size, -(-percent * size // 100), percent) + 1)
    chosen = np.lexsort((found, bits))[: len(places)]
    shared = bits[chosen] > 0
    return chosen[shared], places[shared]


def indexed_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """One row per text: doc_id, n_shingles, set_id, its index entry, and its members that others share."""
    blocks, buckets = in_blocks(docs.select(F.col("doc_id").cast("long"), "text"))
    blocks = blocks.select("block", "row.doc_id", "text")

    def members(texts: list[str | None]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts, n)])

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        sets = list(shingle_sets(table["text"].to_pylist(), n))
        bits = bits_of(np.concatenate(sets), answers, RARITY_BYTES) if len(answers) else np.zeros(0, np.uint8)
        rows, at = [], 0
        for found in sets:
            own, at = bits[at : at + len(found)], at + len(found)
            chosen, places = index_entry(found, own, percent) if len(found) else (found.astype(int),) * 2
            rows.append((
                len(found), int(mix(np.array([mix(found).sum()], np.uint64)).view(np.int64)[0]),
                found[chosen].view(np.int64), places.astype(np.int32), own[chosen].astype(np.int32),
                found[own > 0].tobytes() if len(chosen) else b"",
            ))
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
        names = ["n_shingles", "set_id", "members", "places", "bits", "shared"]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        return pa.table([table["doc_id"], *columns], names=["doc_id", *names])

    answers = hash_totals(blocks, buckets, members, RARITY_BYTES)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        describe,
        "doc_id long, n_shingles int, set_id long, members array<long>, places array<int>, bits array<int>, shared binary",
    )


def meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of set ids that join all sets which meet in a block of an index list."""
    step = math.log(100 / percent)
    size_class = F.floor(F.log("n_shingles") / step + 1e-9).cast("int")
    # With this many members from here on, the set can only match sets up to `most`.
    rest = F.col("n_shingles") - F.col("entry.places")
    most = rest * ((100 + percent) / percent) - F.col("n_shingles")
    reaches = most + 1e-6 >= F.exp((F.col("class") + 1 - 1e-9) * step) - 1
    entries = (
        sets.select("set_id", "n_shingles", size_class.alias("class"),
                    F.explode(F.arrays_zip("members", "places", "bits")).alias("entry"))
        .select("set_id", F.col("entry.members").alias("member"), F.col("entry.bits").alias("bits"),
                F.explode(F.when(reaches, F.array("class", F.col("class") + 1)).otherwise(F.array("class"))).alias("class"))
    )
    parts = F.pow(F.lit(2), F.greatest(F.col("bits") - SPLIT_BITS, F.lit(0))).cast("long")
    entries = entries.withColumn("part", F.pmod(F.xxhash64("set_id"), parts))
    lists = entries.groupBy("member", "class", "part", "bits")
    heads = lists.agg(F.min("set_id").alias("head"), F.collect_set("set_id").alias("sets"))
    near = heads.filter(F.size("sets") > 1).select("head", F.explode("sets").alias("set_id"))
    first = heads.filter(F.col("bits") > SPLIT_BITS).groupBy("member", "class").agg(
        F.min("head").alias("head"), F.collect_set("head").alias("sets")
    )
    return near.union(first.select("head", F.explode("sets"))).filter("head != set_id").distinct()


def link_cell(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the smallest id among the sets that links within this cell join it to."""
    count = len(ids)
    lengths = np.array([len(s) for s in sets])
    _, lists, width = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(count), lengths)[np.argsort(lists, kind="stable")]
    ends = np.cumsum(width)
    own = np.split(lists, np.cumsum(lengths)[:-1])

    def holders(members: np.ndarray) -> np.ndarray:
        """How many of the given members each set has."""
        spans = width[members]
        shift = np.repeat(ends[members] - np.cumsum(spans), spans)
        return np.bincount(owners[shift + np.arange(len(shift))], minlength=count)

    labels, counted = np.arange(count), {}
    nearest, common = np.full(count, -1), np.zeros(count, np.int64)
    for i in range(count):
        j = nearest[i]
        if j >= 0 and lengths[i] + lengths[j] - 2 * common[i] < lengths[i] // 4:
            gained = np.setdiff1d(own[i], own[j], assume_unique=True)
            lost = np.setdiff1d(own[j], own[i], assume_unique=True)
            overlap = counted[j] + holders(gained) - holders(lost)
        else:
            overlap = holders(own[i])
            closer = overlap > common
            closer[: i + 1] = False
            if closer.any():
                counted[i] = overlap
                nearest[closer], common[closer] = i, overlap[closer]
        linked = (100 + percent) * overlap >= percent * (sizes + sizes[i])
        linked[i] = True
        joined = np.unique(labels[linked])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    smallest = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(smallest, labels, ids)
    return smallest[labels]


def linked_sets(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of set ids that connect exactly the sets which links connect.

    `groups` gives the group (component) of each set id.  Small groups share
    cells.  A large group is cut into parts of about CELL_SETS and every two
    parts meet in a cell.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    cells = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // CELL_SETS + 1
    parts = F.ceil(F.col("size") / CELL_SETS).cast("int")
    part = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda x: F.struct(F.least(x, F.col("part")).alias("a"), F.greatest(x, F.col("part")).alias("b")),
    )
    placed = (
        groups.withColumnRenamed("id", "set_id").join(sizes, "component").withColumn("part", part)
        .withColumn("pair", F.explode(others))
        .withColumn("cell", F.when(parts > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(cells))))
        .select("set_id", "cell", "pair.a", "pair.b")
    )

    def join(table: pa.Table) -> pa.Table:
        release_memory()
        ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        shared = table["shared"].to_pylist()
        members = [np.frombuffer(shared[i], np.uint64) for i in first]
        labels = link_cell(ids, table["n_shingles"].to_numpy()[first].astype(np.int64), members, percent)
        return pa.table({"set_id": ids, "near": labels})

    return (
        sets.select("set_id", "n_shingles", "shared").join(placed, "set_id")
        .groupBy("cell", "a", "b").applyInArrow(join, "set_id long, near long")
    )


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts whose n-gram sets have a Jaccard similarity of `percent` or more.

    One row per input row: doc_id, n_shingles and component_id, the smallest
    doc_id that links reach (its own without links).  A text without words is
    linked with nothing.  Rows without doc_id get no component_id of their own.
    """
    # Ids may be absent or repeated, so rows are told apart by a number of their own.
    numbered = indexed_sets(docs, n, percent).withColumn("row", F.monotonically_increasing_id())
    found = staged(numbered, "shingle-sets")
    filled = found.filter("n_shingles > 0")
    firsts = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"))
    single = filled.filter(F.size("members") > 0).join(firsts.select("set_id", "row"), ["set_id", "row"])
    groups = connected_components(meetings(single, percent))
    classes = connected_components(linked_sets(single, groups, percent))
    reached = (
        firsts.join(classes.withColumnRenamed("id", "set_id"), "set_id", "left")
        .withColumn("class", F.coalesce("component", "set_id"))
    )
    smallest = reached.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = reached.join(smallest, "class").select("set_id", "component_id")
    return (
        found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(named, "set_id", "left")
        .select("doc_id", F.col("n_shingles").cast("long"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Join all documents of a folder of tables by their 3-word shingles at a similarity of 0.9."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90)
