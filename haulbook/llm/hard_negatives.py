"""Mine hard negatives: vectors of another label that score almost as high as a positive.

Tiles of anchors and candidates are multiplied by Strassen's method on whole
numbers, so scores are exact.  A first pass keeps each anchor's best vectors
of its own label; it only visits candidates whose label can match.  The
second keeps, for each of these positives, the best vectors of other labels
within its window of scores.  Both kinds of lists are short and merge across
tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.memory import release_memory
from haulbook.llm.staging import staged
from haulbook.llm.tiles import in_tiles, matrix, merged, ranked

# Anchors multiplied at once within a tile.
SLICE = 128
# Matrices with a side of at most this length are not divided further.
LEAF = 32
# Labels are dealt into this many families for the search of positives.
FAMILIES = 16
LONG = np.iinfo(np.int64)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of whole numbers by seven half-sized ones.

    Odd sides are padded with zeros.  Sums may pass the range of 64 bits on
    the way: they wrap around and come back, as long as the product fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.zeros((2 * m, 2 * n), a.dtype)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    for left, right, added, taken in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = strassen(left, right)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return out[:rows, :columns]


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A plain product; in floating point where that is exact, which is much faster."""
    if a.dtype == np.int64 and largest(a) * largest(b) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def largest(a: np.ndarray) -> int:
    return max(int(a.max(initial=0)), -int(a.min(initial=0)))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of `a` and `b`; those beyond 64 bits become the nearest long."""
    if largest(a) * largest(b) * a.shape[1] <= LONG.max:
        return strassen(a, b.T)
    return np.clip(strassen(a.astype(object), b.T.astype(object)), LONG.min, LONG.max).astype(np.int64)


def least_score(positive: np.ndarray, percent: int) -> np.ndarray:
    """The smallest whole number that is at least `percent` of each score, without overflow."""
    whole, rest = np.divmod(positive, 100)
    return whole * percent - (-rest * percent) // 100


def hard_negatives(
    anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels that score `percent` to 100% of it.

    Both frames hold vec_id, label and embedding (whole numbers); other columns
    are ignored.  Scores are inner products; ties go to the smaller id.  An
    anchor's positives are its `positives` best vectors of the same label.
    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score
    and negative_score; an anchor or positive without any has no row.

    Rows with a null id, label, vector or component take no part.  Rows with
    the anchor's own id are never its candidates.  Repeated anchor ids ask
    once, with the smallest vector; repeated vectors are all candidates.
    Vectors of different length don't meet.
    """
    family = F.pmod(F.xxhash64("label"), F.lit(FAMILIES)).cast("int")
    whole = lambda df: df.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<long>")
    ).filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL)")
    vectors = staged(
        whole(vectors).withColumn("row", F.monotonically_increasing_id()).withColumn("family", family), "labelled-vectors"
    )
    asked = staged(
        whole(anchors).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("embedding", "label")).alias("a"))
        .select("query_id", "a.*").withColumn("family", family),
        "anchors",
    )

    def positive_lists(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for own, ids, same, scores in scored_slices(left, right):
            allowed = same & (own["query_id"].to_numpy()[:, None] != ids)
            scores[~allowed] = LONG.min
            last = max(0, len(ids) - positives)
            row, col = np.nonzero(allowed & (scores >= np.partition(scores, last, axis=1)[:, last, None]))
            value = scores[row, col]
            kept = ranked(row, ~value, ids[col], positives)
            found.append((own["query_id"].to_numpy()[row[kept]], ids[col[kept]], value[kept]))
        return columns(found, ["query_id", "vec_id", "score"])

    def window_lists(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for own, ids, same, scores in scored_slices(left, right):
            anchor = own["query_id"].to_numpy()
            count = own["positives"].combine_chunks().value_lengths().to_numpy()
            goals = own["positives"].combine_chunks().flatten()
            goal_ids, goal = (goals.field(name).to_numpy() for name in ("vec_id", "score"))
            first = np.cumsum(count) - count
            least = least_score(goal, percent)
            near = ~same & (scores >= np.minimum.reduceat(least, first)[:, None])
            row, col = np.nonzero(near & (scores <= np.maximum.reduceat(goal, first)[:, None]))
            value = scores[row, col]
            for i in range(count.max()):
                place = first[row] + np.minimum(i, count[row] - 1)
                inside = np.flatnonzero((i < count[row]) & (value >= least[place]) & (value <= goal[place]))
                kept = inside[ranked(row[inside], ~value[inside], ids[col[inside]], negatives)]
                to = place[kept]
                found.append((anchor[row[kept]], goal_ids[to], i + 0 * to, ids[col[kept]], goal[to], value[kept]))
        return columns(found, ["anchor_id", "positive_id", "place", "negative_id", "positive_score", "score"])

    best = in_tiles(asked, vectors, F.col("family")).applyInArrow(positive_lists, "query_id long, vec_id long, score long")
    goals = merged(best, ["query_id"], positives).groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")
    )
    asked = staged(asked.join(goals, "query_id"), "anchors-with-positives")
    windows = in_tiles(asked, vectors).applyInArrow(
        window_lists,
        "anchor_id long, positive_id long, place long, negative_id long, positive_score long, score long",
    )
    # Positives that repeat an id are told apart by their place.
    return merged(windows, ["anchor_id", "place"], negatives, "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )


def scored_slices(left: pa.Table, right: pa.Table):
    """Some anchors at a time: their rows, all ids, which labels are equal, and all scores."""
    release_memory()
    if not len(left) or not len(right):
        return
    points, ids, labels = matrix(right["embedding"]), right["vec_id"].to_numpy(), right["label"].to_numpy()
    for start in range(0, len(left), SLICE):
        own = left.slice(start, SLICE)
        same = own["label"].to_numpy()[:, None] == labels
        yield own, ids, same, exact_products(matrix(own["embedding"]), points)


def columns(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    empty = np.zeros(0, np.int64)
    return pa.table({name: np.concatenate([empty, *(f[i] for f in found)]) for i, name in enumerate(names)})
