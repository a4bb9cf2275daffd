"""Link all embeddings whose cosine similarity reaches a threshold, exactly.

Vectors of length one have a cosine of at least c exactly when their distance
is at most sqrt(2 - 2c).  They are held in a cover tree: the nodes of each
level cover their vectors with half the radius of the level above, and every
node's centre is the centre of one of its children.  Two trees are walked
together; a pair of nodes is left out when the distance of the centres exceeds
the threshold by more than both covering radii.  What remains is compared by
matrix products.

The top level is fitted on a bounded sample and held against all vectors, so
its covering radii hold for every one.  Its cells are cut into parts, and each
pair of parts that may hold links is one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.components import connected_components
from haulbook.llm.nearest import usable
from haulbook.llm.staging import staged

# Vectors the top level is fitted on, and the most cells it has.
TOP_SAMPLE = 2048
TOP_CELLS = 32
PART = 4096
# Nodes of fewer vectors, or of more children, are not divided.
LEAF = 256
CHILDREN = 64
# Keeps rounding from leaving out a pair.
SLACK = 1e-9


@dataclass
class Node:
    """Vectors within `radius` of the vector `centre`."""

    centre: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ centre)))


def cover(points: np.ndarray, members: np.ndarray, radius: float, most: int) -> list[Node] | None:
    """Nodes of at most this radius over the members, or None if it takes more than `most`."""
    nodes = []
    while len(members):
        if len(nodes) == most:
            return None
        away = distances(points[members], points[members[0]])
        near = away <= radius
        near[0] = True
        nodes.append(Node(int(members[0]), members[near], float(away[near].max())))
        members = members[~near]
    return nodes


def cover_tree(points: np.ndarray, members: np.ndarray, level: float = 2.0) -> Node:
    """The tree over the members; `level` is the radius that the node may have."""
    node = Node(int(members[0]), members, float(distances(points[members], points[members[0]]).max()))
    while len(members) > LEAF and level > SLACK:
        level /= 2
        children = cover(points, members, level, CHILDREN)
        if children is None:
            break
        if len(children) > 1:
            node.children = [cover_tree(points, c.members, level) for c in children]
            break
    return node


def close_leaves(left: Node, right: Node, a: np.ndarray, b: np.ndarray, reach: float) -> Iterator[tuple[Node, Node]]:
    """Pairs of leaves that may hold vectors within `reach`; for one tree, each pair once."""
    pairs = [(left, right)]
    while pairs:
        x, y = pairs.pop()
        if x is y:
            if x.children:
                pairs += [(c, d) for i, c in enumerate(x.children) for d in x.children[i:]]
            else:
                yield x, y
            continue
        if distances(a[x.centre][None], b[y.centre])[0] > reach + x.radius + y.radius + SLACK:
            continue
        if x.children and (not y.children or x.radius >= y.radius):
            pairs += [(c, y) for c in x.children]
        elif y.children:
            pairs += [(x, c) for c in y.children]
        else:
            yield x, y


def joined_ids(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through the links of a matrix."""
    most = np.iinfo(np.int64).max
    while True:
        rows = np.minimum(left, np.where(linked, right, most).min(axis=1))
        columns = np.minimum(right, np.where(linked, rows[:, None], most).min(axis=0))
        if (rows == left).all() and (columns == right).all():
            return rows, columns
        left, right = rows, columns


def links_between(
    a: np.ndarray, b: np.ndarray, ids: tuple[np.ndarray, np.ndarray], copies: tuple[np.ndarray, np.ndarray], least: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """ids, number of vectors linked and smallest id reached, for the linked vectors of two parts.

    When both parts are the same array, each vector's link with itself is left out.
    """
    one = a is b
    left = cover_tree(a, np.arange(len(a)))
    right = left if one else cover_tree(b, np.arange(len(b)))
    for x, y in close_leaves(left, right, a, b, np.sqrt(2 - 2 * least)):
        linked = a[x.members] @ b[y.members].T >= least
        if x is y:
            np.fill_diagonal(linked, False)
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(rows):
            continue
        linked = linked[np.ix_(rows, columns)]
        rows, columns = x.members[rows], y.members[columns]
        low, high = joined_ids(linked, ids[0][rows], ids[1][columns])
        yield ids[0][rows], linked @ copies[1][columns], low
        if x is not y:
            yield ids[1][columns], copies[0][rows] @ linked, high


def top_level(points: np.ndarray) -> np.ndarray:
    """Centres of the finest level with at most TOP_CELLS nodes over the sample."""
    nodes, level = cover(points, np.arange(len(points)), 2.0, TOP_CELLS), 1.0
    while level > 0.1 and (finer := cover(points, np.arange(len(points)), level, TOP_CELLS)):
        nodes, level = finer, level / 2
    return points[[n.centre for n in nodes]]


def in_cells(vectors: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """Normalised vectors with the cell of the top level they are in and their distance from its centre."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(TOP_SAMPLE).select("vector").collect()
    by_length: dict[int, list] = {}
    for (vector,) in sample:
        by_length.setdefault(len(vector), []).append(vector)
    tops = {}
    centres: list[np.ndarray] = []
    for length, rows in sorted(by_length.items()):
        found = top_level(np.array(rows) / np.linalg.norm(rows, axis=1)[:, None])
        tops[length] = (len(centres), found)
        centres += list(found)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, cells, away = [], [], []
            for vector in batch["vector"]:
                point = vector.values.to_numpy()
                point = point / np.linalg.norm(point)
                first, own = tops.get(len(point), (-len(point), point[None]))
                gaps = distances(own, point)
                packed.append(point.tobytes())
                cells.append(first + int(gaps.argmin()))
                away.append(float(gaps.min()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copies"], pa.array(packed, pa.binary()), pa.array(cells, pa.int32()),
                 pa.array(away, pa.float64())],
                ["id", "copies", "point", "cell", "away"],
            )

    return vectors.mapInArrow(assign, "id long, copies long, point binary, cell int, away double"), centres


def linked_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """id, links, near: for every linked vector of (id, copies, vector) its links within one task."""
    placed, centres = in_cells(vectors)
    placed = staged(placed, "embedding-cells")
    # One row per cell: a bounded number, as the top level is.
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("size")).collect()
    reach = np.sqrt(2 - 2 * least) + SLACK
    partners = []
    for a in cells:
        for b in cells:
            known = a["cell"] >= 0 and b["cell"] >= 0 and len(centres[a["cell"]]) == len(centres[b["cell"]])
            gap = distances(centres[a["cell"]][None], centres[b["cell"]])[0] if known else np.inf
            if a["cell"] == b["cell"] or gap <= reach + a["radius"] + b["radius"]:
                partners.append((a["cell"], a["size"] // PART + 1, b["cell"], b["size"] // PART + 1))
    spark = vectors.sparkSession
    plan = spark.createDataFrame(partners, "cell int, parts long, other int, other_parts long")
    own = F.struct("cell", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    other = F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))
    tiles = (
        placed.join(F.broadcast(plan), "cell")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1)))
        .select("id", "copies", "point", (own <= other).alias("first"), (own == other).alias("same"),
                F.least(own, other).alias("a"), F.greatest(own, other).alias("b"))
    )

    def compare(table: pa.Table) -> pa.Table:
        points = np.stack([np.frombuffer(p, np.float64) for p in table["point"].to_pylist()])
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        first = table["first"].to_numpy()
        found = []
        if table["same"][0].as_py():
            found = list(links_between(points, points, (ids, ids), (copies, copies), least))
        elif first.any() and not first.all():
            sides = [first, ~first]
            a, b = (points[s] for s in sides)
            found = list(links_between(a, b, [ids[s] for s in sides], [copies[s] for s in sides], least))
        empty = np.zeros(0, np.int64)
        columns = [np.concatenate([empty, *(f[i] for f in found)]) for i in range(3)]
        return pa.table(dict(zip(("id", "links", "near"), columns, strict=True)))

    return tiles.groupBy("a", "b").applyInArrow(compare, "id long, links long, near long")


def embedding_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Group the embeddings linked by a cosine similarity of at least `least`.

    One row per input row of (vec_id, embedding): vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id that links reach)
    and kept (whether the row has that id).  Vectors that are null, zero, or
    hold null or non-finite components link with nothing, nor do vectors of
    different length or without vec_id.  Equal vectors are compared once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(),
               F.col("embedding").cast("array<double>")).alias("vector"),
    )
    distinct = staged(
        rows.filter(F.col("vector").isNotNull()).groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "vector"),
        "distinct-embeddings",
    )
    links = staged(linked_vectors(distinct.select("id", "copies", "vector"), least), "embedding-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select("id", "near")).withColumnRenamed("component", "component_id")
    named = (
        distinct.join(counts, "id", "left").join(groups, "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def run_embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Link all embeddings of a folder of tables at a cosine similarity of 0.9."""
    return embedding_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
