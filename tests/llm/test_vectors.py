"""Vector searches and archive audits against brute force, on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.llm import embedding_links, fixity, nearest
from haulbook.llm.components import connected_components
from haulbook.llm.staging import staged

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(700, 8))
    points[300:500] = points[3] + 0.25 * draw.normal(size=(200, 8))
    points[500:520] = points[7]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    rows = [*([float(x) for x in p] for p in points), *odd]
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows)], SCHEMA)


def test_embedding_links_match_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(embedding_links, "PART", 150)
    monkeypatch.setattr(embedding_links, "LEAF", 20)
    points = np.array([r.embedding for r in vectors.orderBy("vec_id").limit(700).collect()])
    points /= np.linalg.norm(points, axis=1)[:, None]
    linked = points @ points.T >= 0.9
    np.fill_diagonal(linked, False)
    near = np.arange(700)
    for _ in range(700):
        near = np.minimum(near, np.where(linked, near, 700).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.embedding_duplicates(vectors).collect()}
    want = {i: (int(linked[i].sum()), int(near[i]), bool(near[i] == i)) for i in range(700)}
    assert got == want | {i: (0, i, True) for i in range(700, 707)}
    assert embedding_links.embedding_duplicates(vectors.limit(0)).count() == 0


def test_top_products_match_a_full_sort(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 40)
    rows = vectors.filter(nearest.usable(F.col("embedding"))).select(
        "vec_id", nearest.scaled(F.col("embedding")).alias("embedding")
    )
    held = {r.vec_id: np.array(r.embedding) for r in rows.collect()}
    want = []
    for i in (i for i in held if i % 50 == 0):
        scores = [(-int(held[i] @ v), j) for j, v in held.items() if j != i and len(v) == len(held[i])]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:5], 1)]
    got = nearest.top_products(rows.filter("vec_id % 50 = 0"), rows)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_products_of_huge_vectors_are_exact(spark):
    rows = [(0, [1e7, 1.0, 0.0]), (1, [1e7, 0.0, 1.0]), (2, [1e7, 3.0, 0.0]), (3, [1e30, 0.0, 0.0]), (4, [2e30, 0.0, 0.0]), (5, [-1e30, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>")
    whole = frame.select("vec_id", nearest.scaled(F.col("embedding")).alias("embedding"))
    found = nearest.top_products(whole.filter("vec_id = 0"), whole).collect()
    square, most = (256 * 10**7) ** 2, 2**63 - 1
    # Beyond a long, scores are equal and ids decide.
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [
        (3, most), (4, most), (2, square + 3 * 256**2), (1, square), (5, -most - 1)
    ]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(9, 9)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


def test_audit_finds_the_damaged_records(spark, monkeypatch):
    pages = spark.createDataFrame(
        [(i, f"http://example.org/{i}", f"<p>{i}</p>") for i in range(300)] + [(None, None, None)],
        "page_id long, url string, html string",
    )
    first = staged(fixity.archive_records(pages.coalesce(2)), "test-archive")
    for _, rows in first.toPandas().groupby("file"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].tolist() == rows["record"].map(len).tolist()
    # Deliberately damaged for the test: one record is changed, one cut short and one lost.
    page = lambda i: F.col("page_id").eqNullSafe(F.lit(i))
    second = first.filter(~page(9)).withColumns({
        "record": F.when(page(7), F.lit(b"broken")).otherwise(F.col("record")),
        "length": F.when(page(8), F.col("length") - 1).otherwise(F.col("length")),
    })
    found = fixity.audit(first, second).collect()
    assert sorted((r.page_id, r.fault) for r in found) == [(7, "changed"), (8, "changed"), (9, "missing")]
    places = {r.page_id: (r.file, r.offset, r.length) for r in first.collect()}
    assert all(places[r.page_id] == (r.file, r.offset, r.length) for r in found)
    assert {(r.page_id, r.fault) for r in fixity.audit(second, first).collect()} == {(7, "changed"), (8, "changed"), (9, "added")}
    assert fixity.audit(first, first).count() == 0
    monkeypatch.setattr(fixity, "RANGE_BYTES", 300)
    assert sorted(fixity.audit(first, second).collect()) == sorted(found)
