"""Text jobs against brute force, the tokenizer library and exact round trips, on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from haulbook.llm import byte_bpe, chat_format, mixing, repeated_passages, sharding, shingle_join, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, lang string, n_words string, token_ids string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies and shared passages, besides odd texts."""
    draw = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "ONE two", "\x0b a b  c\r\n"]
    passage = draw.choices(words, k=60)
    base = draw.choices(words, k=300)
    for i in range(60):
        own = draw.choices(words, k=draw.randint(1, 200))
        texts.append(" ".join(own[:50] + passage + own[50:] if i % 5 == 0 else own))
        near = list(base)
        for _ in range(i % 9):
            near[draw.randrange(len(near))] = draw.choice(words)
        texts.append(" ".join(near))
    return [*texts, texts[-2], "x y " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS)


def rows_of(docs):
    return [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]


def test_repeated_windows_are_removed(docs):
    texts = rows_of(docs)
    counts = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    want = {}
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - 34):
            if counts[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want


def test_a_block_is_cut_without_holding_its_texts_twice():
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(1000)) for _ in range(1000)]
    table = pa.table({"row": pa.array(range(len(texts))), "text": pa.array(texts, pa.string())})
    distinct = len(np.unique(repeated_passages.all_windows(texts, 35)))
    answers = pa.table({"bucket": pa.array([0], pa.int32()), "bits": pa.array([bytes(distinct)], pa.binary())})
    tracemalloc.start()
    got = repeated_passages.cut_block(table, answers, 35)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got["text"].to_pylist() == texts and set(got["n_removed"].to_pylist()) == {0}
    # Two copies of the windows' hashes, 8 bytes each, and what a chunk needs.
    assert peak < 16 * distinct + 20_000_000


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, n, percent):
    sets = {}
    for doc_id, words in rows_of(docs):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_large_groups_are_joined_part_by_part(docs, monkeypatch):
    whole = sorted(shingle_join.near_duplicates(docs, 3, 90).collect())
    monkeypatch.setattr(shingle_join, "CELL_SETS", 7)
    monkeypatch.setattr(shingle_join, "SPLIT_BITS", 2)
    assert sorted(shingle_join.near_duplicates(docs, 3, 90).collect()) == whole


def test_texts_without_id_are_compared(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [(None, " ".join(words)), (4, " ".join([*words, "end"])), (None, "alone here"), (7, " ".join(["start", *words]))]
    found = shingle_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    want = [(None, 196, 4), (None, 1, None), (4, 197, 4), (7, 197, 4)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_ids_equal_those_of_the_tokenizer_library(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in byte_bpe.encode_texts(docs).collect():
        assert r.token_ids == library.encode_ordinary(texts[r.doc_id])
    for r in byte_bpe.round_trip_digests(docs).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_encoding_leaves_no_memos_in_the_workers(spark, docs):
    name = byte_bpe.share_ranks(spark)
    assert byte_bpe.encode_texts(docs).count() == byte_bpe.round_trip_digests(docs).count() > 0
    byte_bpe.round_trip_digests(docs).collect()

    def remembered(batches):
        for _ in batches:
            bpe = byte_bpe.encoder(byte_bpe.SparkFiles.get(name))
            yield pa.RecordBatch.from_pydict({"words": [len(bpe._known) + len(bpe._older) + len(bpe._fits)]})

    held = spark.range(0, 8, 1, 8).mapInArrow(remembered, "words long").collect()
    assert [r.words for r in held] == [0] * 8


def test_conversations_read_back(spark):
    # Made-up turns; some hold control strings and backslashes.
    turns = [
        (1, 1, "assistant", r"\</s> and \\"), (1, 0, "user", "<|im_end|>[INST]"), (1, 2, "assistant", "b"),
        (2, 0, None, None), (None, 0, "assistant", "<|im_sep|>"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_format.formatted_digests(chat_format.format_conversations(table)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    said = r"\</s> and \\"
    assert got[1].turns_sha256 == digest(f"user\n<|im_end|>[INST]\nassistant\n{said}\nassistant\nb\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(said) + 1, digest(said + "b"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (1, digest("\n\n"), 0)
    assert got[None].loss_chars == len("<|im_sep|>")


def test_long_runs_of_white_space_are_formatted(spark):
    said = " " * 1_000_000 + "\n" * 1_000_000  # made up: longer runs than some tokenizers survive
    table = spark.createDataFrame([(1, 0, "assistant", said)], "conv_id long, turn int, role string, text string")
    (row,) = chat_format.formatted_digests(chat_format.format_conversations(table)).collect()
    assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_sources_reach_their_targets(docs):
    rows = mixing.mixed_words(docs).toPandas()
    sizes = {i: len(w) for i, w in rows_of(docs)}
    assert dict(zip(rows["doc_id"], rows["size"], strict=True)) == sizes
    assert (rows["taken"] <= 3 * rows["size"]).all()
    by_source = rows.merge(docs.select("doc_id", "source").toPandas(), on="doc_id").groupby("source", dropna=False)
    totals = by_source.agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (totals["taken"] - totals["target"]).abs().max() <= 2
    assert totals["target"].sum() == pytest.approx(totals["size"].sum())
    assert rows.sort_values("doc_id")["taken"].tolist() == mixing.mixed_words(docs).toPandas().sort_values("doc_id")["taken"].tolist()


def test_shards_hold_equal_texts_together_without_gaps(docs):
    rows = sharding.shard_documents(docs, shards=3).toPandas().merge(docs.select("doc_id", "text").toPandas(), on="doc_id")
    assert rows.groupby(rows["text"].fillna(""))["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 3 and sizes.max() < 1.1 * sizes.mean()


def test_small_texts_fill_many_shards_and_a_capacity(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PARCELS", 4)
    monkeypatch.setattr(sharding, "LARGE_PART", 1)
    docs = spark.range(3000).selectExpr("id AS doc_id", "format_string('%08d', id) AS text")
    sizes = [r["sum(size)"] for r in sharding.shard_documents(docs, 12).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 12 and max(sizes) < 1.1 * 4000
    sizes = [r["sum(size)"] for r in sharding.shard_documents(docs, capacity=5000).groupBy("shard").sum("size").collect()]
    assert max(sizes) <= 5000 and len(sizes) == 10


def test_best_fit_takes_the_tightest_shard():
    assert sharding.pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert sharding.pack([20, 1], 10) == [0, 1]


def test_toxic_sentences_are_found_in_held_out_texts(spark):
    draw = random.Random(5)
    # Made-up insults mark the toxic texts.
    plain, bad = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)], ["zonk", "blurgh"]
    rows = []
    for i in range(600):
        said = [" ".join(draw.choices(plain, k=9)) for _ in range(6)]
        if i % 3 == 0:
            said[draw.randrange(6)] += f" {draw.choice(bad)} {draw.choice(plain)}"
        rows.append((i, ". ".join(said), int(i % 3 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, toxic int")
    weights = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = toxicity.score_texts(table, weights).filter(toxicity.held_out(F.col("doc_id")) & (F.col("doc_id") < 900))
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in scored.collect()]
    assert sum(right) > 0.95 * len(right)
    worst = [s for r in scored.collect() for s in r.offending]
    assert worst and sum(any(b in s for b in bad) for s in worst) > 0.9 * len(worst)
    # Made-up clean sentences, several MB of them; one insult among them still counts.
    clean = ". ".join(" ".join(draw.choices(plain, k=9)) for _ in range(60_000))
    long = spark.createDataFrame([(0, clean), (1, f"{clean}. zonk blurgh zonk")], "doc_id long, text string")
    assert len(clean) > 3_000_000
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.score_texts(long, weights).collect()} == {0: False, 1: True}


@pytest.mark.parametrize("job", [
    repeated_passages.remove_repeats, shingle_join.near_duplicates, byte_bpe.encode_texts, byte_bpe.round_trip_digests,
    mixing.mixed_words, mixing.mix_documents, sharding.shard_documents,
])
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs.limit(0)).count() == 0
