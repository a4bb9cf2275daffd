"""Hard negatives, centroids and bit codes against brute force, on rows built here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from haulbook.llm import bit_codes, centroids, hard_negatives, tiles

SCHEMA = "vec_id long, embedding array<double>, label int, row string, score string, family string"
DRAW = np.random.default_rng(8)


def table(spark, vectors, labels, schema=SCHEMA):
    return spark.createDataFrame([(i, v, x, "own", "own", "own") for i, (v, x) in enumerate(zip(vectors, labels, strict=True))], schema)


def whole_vectors(count=600, size=300):
    points = DRAW.integers(-size, size, (count, 12))
    points[50:250] = points[7]  # many copies
    points[300:420] = points[9] + DRAW.integers(-9, 9, (120, 12))
    return points.tolist()


def brute_negatives(rows, anchors, k=5, percent=80):
    found = set()
    for a in anchors:
        others = sorted(((-sum(x * y for x, y in zip(a[1], v, strict=True)), i, x) for i, v, x in rows if i != a[0] and len(v) == len(a[1])))
        for p, positive, _ in [o for o in others if o[2] == a[2]][:k]:
            near = [o for o in others if o[2] != a[2] and percent * -p <= 100 * -o[0] <= 100 * -p][:k]
            found |= {(a[0], positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 41), (128, 64, 301), (0, 5, 3)])
def test_strassen_equals_the_plain_product(shape):
    m, k, n = shape
    a, b = DRAW.integers(-999, 999, (m, k)), DRAW.integers(-999, 999, (k, n))
    assert (hard_negatives.strassen(a, b) == a @ b).all()
    # Sums wrap around on the way, but the products fit 64 bits.
    a, b = a << 22, b << 15
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_products_beyond_a_long_become_the_nearest_long():
    big = np.array([[2**40] * 64, [-(2**40)] * 64, [1] * 64])
    most = np.iinfo(np.int64)
    assert hard_negatives.exact_products(big, big).tolist() == [
        [most.max, most.min, 2**46], [most.min, most.max, -(2**46)], [2**46, -(2**46), 64]
    ]


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK", 10)
    monkeypatch.setattr(tiles, "SHARD", 130)
    vectors = [*whole_vectors(), None, [], [None] * 12, [5, 5], [6, 6], [3] * 12]
    labels = [int(x) for x in DRAW.integers(0, 3, len(vectors) - 1)] + [None]
    rows = [(i, v, x) for i, (v, x) in enumerate(zip(vectors, labels, strict=True)) if v and v[0] is not None and x is not None]
    frame = table(spark, [v and [None if x is None else float(x) for x in v] for v in vectors], labels)
    got = hard_negatives.hard_negatives(frame.filter("vec_id % 9 = 0"), frame).collect()
    want = brute_negatives(rows, [r for r in rows if r[0] % 9 == 0])
    assert want and set(map(tuple, got)) == want and len(got) == len(want)
    assert hard_negatives.hard_negatives(frame.limit(0), frame).count() == 0
    assert hard_negatives.hard_negatives(frame, frame.limit(0)).count() == 0


def brute_clusters(points, count, rounds=3):
    """Plain Python on whole numbers of any size."""
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    middle = [points[i] for i in order[:count]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for left in range(rounds, -1, -1):
        own = {i: min((away(p, c), n) for n, c in enumerate(middle)) for i, p in points.items()}
        for n in range(len(middle) if left else 0):
            members = [points[i] for i, (_, m) in own.items() if m == n]
            if members:
                middle[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    inertia = [sum(d for d, m in own.values() if m == n) for n in range(len(middle))]
    long = lambda x: min(x, 2**63 - 1)
    return {(i, n, d, long(inertia[n]), long(sum(inertia)), digest[n]) for i, (d, n) in own.items()}


@pytest.mark.parametrize(("count", "size"), [(16, 300), (16, 2), (700, 50), (5, 2**27)])
def test_clusters_match_plain_python(spark, count, size):
    vectors = [*whole_vectors(size=size), None, [], [1] * 11, [None] * 12]
    frame = table(spark, [v and [None if x is None else float(x) for x in v] for v in vectors], [0] * len(vectors))
    got = centroids.cluster_vectors(frame, length=12, count=count).collect()
    assert set(map(tuple, got)) == brute_clusters(dict(enumerate(vectors[:600])), count)
    assert len(got) == 600


def test_no_vectors_have_no_clusters(spark):
    assert centroids.cluster_vectors(table(spark, [None, [1.0]], [0, 0]), length=12).count() == 0


def test_bit_codes_find_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(tiles, "SHARD", 700)
    points = DRAW.normal(size=(2000, 32)) + 0.5
    points[900:1300] = points[40]  # many copies
    points[1300:1500] = points[41] + DRAW.normal(size=(200, 32)) / 10
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32, [1.0, 2.0], [1e30] * 31 + [0.0]]
    frame = table(spark, [*points.tolist(), *odd], [0] * (2000 + len(odd)))
    index = bit_codes.encode_vectors(frame)
    assert index.count() == 2002
    got = {}
    for r in bit_codes.search(index.filter("vec_id % 20 = 0"), index).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 2000, 20))
    held = np.vstack([points, [[1e30] * 31 + [0.0]]])
    ids = np.append(np.arange(2000), 2007)
    hits = 0
    for query, found in got.items():
        scores = (held * points[query]).sum(axis=1)
        scores[query] = -np.inf
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits += len(set(best) & {i for i, _ in found.values()})
        assert sorted(found) == list(range(1, 21))
        for vec_id, score in found.values():
            assert score == pytest.approx(scores[np.flatnonzero(ids == vec_id)[0]], rel=1e-12)
    assert hits >= 0.97 * 20 * len(got)
    assert bit_codes.search(index.limit(0), index).count() == 0
    assert bit_codes.encode_vectors(frame.limit(0)).count() == 0
