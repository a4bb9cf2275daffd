"""The whole corpus pipeline on rows built here."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_one_row_of_every_group_of_copies_stays(spark, scratch_dir):
    draw = random.Random(4)
    text = lambda: " ".join(f"w{draw.randrange(5000)}" for _ in range(120))
    repeated, absent, near, shared, lone = (text() for _ in range(5))
    rows = [(1, repeated)] * 3 + [(None, absent)] * 2 + [(2, near), (3, f"{near} end"), (3, shared), (None, lone), (None, f"{near} last")]
    docs = spark.createDataFrame([(i, t, "web", len(t)) for i, t in rows], "doc_id long, text string, source string, n_chars int")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    want = [(1, repeated), (None, absent), (2, near), (3, shared), (None, lone)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
    # One source makes up the whole mix, so each text is taken once and whole.
    out = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=str) == sorted(want, key=str)


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    draw = random.Random(6)
    names = ["key", "last_key", "score", "row", "_row", "_block", "block", "n_words", "n_removed", "document", "offending", "copy", "limit"]
    rows = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(80)), "web", *[f"own {n} {i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'`{n}` string' for n in names)}")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch_dir)
        assert sorted(map(tuple, out.select(*docs.columns).collect())) == sorted(rows), name
        assert out.columns == docs.columns or name == "byte_bpe"
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0, name
