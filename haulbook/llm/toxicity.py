"""Score texts for toxicity by their worst sentences, learnt from labels of whole texts.

A text is toxic if any of its sentences is: with p the probability of a
sentence, the text's is 1 - product(1 - p), the noisy-or.  Sentence scores are
linear in hashed words and word beginnings, so inflected and compound forms
count too.  Only labels of texts are needed to train them, and afterwards the
sentences with a high score are the offending ones.

A sentence's probability is a high power of a logistic function, so it falls
off fast, and once the toxic texts are learnt, the fit goes on with clean texts
weighing much more.  Harmless sentences then add up to next to nothing, however
long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.llm.memory import release_memory
from haulbook.llm.words import Words, chunks

# Labelled texts of each class that a model is fitted on at most, and their size together.
TRAINING_TEXTS = 3000
TRAINING_BYTES = 20_000_000
FEATURE_BITS = 20
PREFIXES = (None, 4, 5)
# Rounds of fitting, first with clean texts weighing as much as toxic ones, then STRICT times as much.
EPOCHS = 60
STRICT_EPOCHS = 30
STRICT = 150.0
# A sentence of unknown words has this logit; its probability is the logistic function's value to the power.
START = -2.0
POWER = 8
FOLDS = 5
LEAST_TEXTS = 3
# Features handled at once while fitting.
SLICE = 1 << 18


@dataclass
class Sentences:
    """Hashed features of the sentences of some texts."""

    features: np.ndarray  # each sentence's distinct features, sentence by sentence
    starts: np.ndarray  # each sentence's first feature
    texts: np.ndarray  # each sentence's text
    spans: np.ndarray  # first and last byte of each sentence's words within its text


def sentences(data: list[bytes]) -> Sentences:
    """The sentences with words of a list of texts; they end at . ! ? or a line feed."""
    words = Words(data, lower=True, letters=True)
    ends = (words.data == 46) | (words.data == 33) | (words.data == 63) | (words.data == 10)
    text = np.repeat(np.arange(len(data)), np.diff(words.bounds))
    number = np.cumsum(ends)[words.starts]
    first = np.ones(len(text), bool)
    first[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    last = np.append(starts[1:], len(text))[: len(starts)] - 1
    spans = np.stack([words.starts[starts], words.ends[last]], axis=1) - words.text_starts[text[starts]][:, None]
    shift = np.uint64(64 - FEATURE_BITS)
    hashes = [(words.hashes(p) * np.uint64(2 * i + 1)) >> shift for i, p in enumerate(PREFIXES)]
    # A word that is said again and again counts once.
    sentence = (np.cumsum(first) - 1).astype(np.uint64) << np.uint64(FEATURE_BITS)
    distinct = np.unique(np.concatenate([sentence | h for h in hashes]))
    held = np.searchsorted(distinct, np.arange(len(starts), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return Sentences((distinct & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), held, text[starts], spans)


def logits(found: Sentences, weights: np.ndarray) -> np.ndarray:
    if not len(found.starts):
        return np.zeros(0)
    return np.add.reduceat(weights[found.features], found.starts) + START


def probability(z: np.ndarray) -> np.ndarray:
    """How likely each sentence is toxic."""
    return np.minimum(np.exp(-POWER * np.logaddexp(0, -z)), 1 - 1e-12)


def noisy_or(p: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """For each text, minus the logarithm of the probability that no sentence is toxic."""
    return np.bincount(texts, -np.log1p(-p), minlength=count)


def fit(
    texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, rate: float = 0.3, sparsity: float = 0.5
) -> np.ndarray:
    """Feature weights that make the noisy-or of each text's sentences match its label.

    `texts` has each text's features and where those of each sentence start.  Features of fewer than LEAST_TEXTS texts keep the weight 0,
    and so does every feature whose gradient stays below `sparsity`.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    if not toxic.any() or toxic.all():
        return weights
    holders = np.zeros(len(weights), np.int32)
    for features, _ in texts:
        holders[np.unique(features)] += 1
    used = np.flatnonzero(holders >= LEAST_TEXTS)
    number = np.full(len(weights), -1, np.int32)
    number[used] = np.arange(len(used))
    # Parallel arrays, filled text by text: the features in use and the sentence each stands in.
    size = sum(len(features) for features, _ in texts)
    flat, sentence, end, count = np.empty(size, np.int32), np.empty(size, np.int32), 0, 0
    for features, starts in texts:
        own = number[features]
        place = np.repeat(np.arange(count, count + len(starts), dtype=np.int32), np.diff(np.append(starts, len(own))))
        start, end = end, end + int((own >= 0).sum())
        flat[start:end], sentence[start:end] = own[own >= 0], place[own >= 0]
        count += len(starts)
    flat, sentence = flat[:end], sentence[:end]
    text = np.repeat(np.arange(len(texts)), [len(starts) for _, starts in texts])
    parts = [slice(i, i + SLICE) for i in range(0, len(flat), SLICE)]
    total = lambda keys, values, at, size: sum(np.bincount(keys[p], values[at[p]], minlength=size) for p in parts)
    own, squares = np.zeros(len(used)), np.full(len(used), 1e-2)
    for clean in [1.0] * EPOCHS + [STRICT] * STRICT_EPOCHS if parts else []:
        z = total(sentence, own, flat, count) + START
        p = probability(z)
        none = noisy_or(p, text, len(toxic))
        pull = np.where(toxic, -1 / np.maximum(np.expm1(none), 1e-300), clean)
        slope = total(flat, pull[text] * POWER * p / (1 + np.exp(z)) / (1 - p), sentence, len(used))
        squares += slope * slope
        step = rate / np.sqrt(squares)
        own -= step * slope
        own = np.sign(own) * np.maximum(0, np.abs(own) - step * sparsity)
    weights[used] = own
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a row belongs to the fifth of the ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """doc_id, text and label of up to `per_class` texts of each class, chosen by a hash of the id.

    They end with the one that reaches TRAINING_BYTES.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    # At most two times `per_class` rows, so they fit on every executor.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return texts.withColumn("before", F.sum(F.octet_length("text")).over(before)).filter(
        F.coalesce("before", F.lit(0)) < TRAINING_BYTES
    )


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS) -> np.ndarray:
    """Fit the weights on a bounded sample of labelled texts outside the held-out fifth."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, toxic = batch["doc_id"].to_pylist(), batch["toxic"].to_pylist()
            for first, data in chunks(batch["text"].to_pylist()):
                found = sentences(data)
                bounds = np.searchsorted(found.texts, np.arange(len(data) + 1))
                edges = np.append(found.starts, len(found.features))
                parts = [(edges[a], edges[b], found.starts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first : first + len(data)], pa.int64()),
                     pa.array(toxic[first : first + len(data)], pa.int32()),
                     pa.array([found.features[a:b].tobytes() for a, b, _ in parts], pa.binary()),
                     pa.array([(s - a).astype("<i4").tobytes() for a, _, s in parts], pa.binary())],
                    ["doc_id", "toxic", "features", "starts"],
                )

    rows = (
        training_texts(docs, labels, per_class)
        .select("doc_id", F.col("toxic").cast("int"), "text")
        .mapInArrow(describe, "doc_id long, toxic int, features binary, starts binary")
        .toArrow()
    )
    texts = [
        (np.frombuffer(f.as_buffer(), np.int32), np.frombuffer(s.as_buffer(), np.int32))
        for f, s in zip(rows["features"], rows["starts"], strict=True)
    ]
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    weights = fit([texts[i] for i in order], rows["toxic"].to_numpy().astype(bool)[order])
    del rows, texts
    release_memory()
    return weights


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add to every row `score`, from 0 to 1, and `offending`: the sentences that are toxic on their own.

    All columns are kept; those of these two names are replaced.  A text
    without words has the score 0.  Works row by row without a shuffle.
    """
    docs = docs.drop("score", "offending")
    model = weights.astype(np.float32)
    schema = docs.withColumns({
        "score": F.lit(None).cast("double"), "offending": F.lit(None).cast("array<string>")
    }).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            scores, offending = [], []
            for _, data in chunks(batch["text"].to_pylist()):
                found = sentences(data)
                p = probability(logits(found, model))
                scores.append(-np.expm1(-noisy_or(p, found.texts, len(data))))
                bad: list[list[str]] = [[] for _ in data]
                for i in np.flatnonzero(p >= 0.5):
                    text, (a, b) = found.texts[i], found.spans[i]
                    bad[text].append(data[text][a:b].decode("utf-8", "replace"))
                offending += bad
            out = batch.append_column("score", pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()))
            yield out.append_column("offending", pa.array(offending, pa.list_(pa.string())))

    return docs.mapInArrow(score, schema)


def run_scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labels of a folder of tables and score all its documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    weights = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_texts(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("offending").alias("n_offending"),
    )
