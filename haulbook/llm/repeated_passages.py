"""Remove passages that occur more than once in a corpus.

Every window of WINDOW consecutive words gets a Rabin-Karp hash.  Spark counts
the hashes of all windows of all texts; overlapping windows with a count over
one merge into maximal intervals, whose words are removed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from haulbook.llm.counting import answered_bits, hash_totals, in_blocks, strings
from haulbook.llm.memory import release_memory
from haulbook.llm.words import Words, chunks, window_hashes

WINDOW = 35


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows that lie within one text."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    starts = np.flatnonzero(text[width - 1 :] == text[: max(0, len(text) - width + 1)])
    return starts, window_hashes(words.hashes(), width)[starts]


def all_windows(texts: Iterable[str | None], width: int) -> np.ndarray:
    found = [windows(Words(data), width)[1] for _, data in chunks(texts)]
    return np.concatenate([np.zeros(0, np.uint64), *found])


def repeated_windows(texts: Iterable[str | None], width: int, answers: pa.Table) -> np.ndarray:
    """The sorted hashes of a block's windows that occur more than once in the corpus."""
    found = all_windows(texts, width)
    found.sort()
    first = np.ones(len(found), bool)
    np.not_equal(found[1:], found[:-1], out=first[1:])
    return found[first][answered_bits(answers) > 0]


def among(hashes: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which hashes are among some sorted ones."""
    if not len(some):
        return np.zeros(len(hashes), bool)
    return some[np.minimum(np.searchsorted(some, hashes), len(some) - 1)] == hashes


def covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which words lie in the maximal intervals that the given windows merge into."""
    steps = np.zeros(n_words + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:-1] > 0


def cut_block(table: pa.Table, answered: pa.Table, width: int) -> pa.Table:
    """A block's rows and texts without the words that repeated windows cover.

    A block is large: beside it, only its repeated hashes and one chunk of its texts are held at a time.
    """
    release_memory()
    repeated = repeated_windows(strings(table["text"]), width, answered)
    kept, n_words, n_removed = [], [], []
    for _, data in chunks(strings(table["text"])):
        words = Words(data)
        starts, hashes = windows(words, width)
        gone = covered(starts[among(hashes, repeated)], width, len(words.starts))
        kept.append(pa.array(words.joined(~gone), pa.string()))
        n_words.append(np.diff(words.bounds))
        n_removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[words.bounds]))
    return pa.table({
        "row": table["row"], "text": pa.chunked_array(kept, pa.string()),
        "n_words": pa.array(np.concatenate(n_words), pa.int64()),
        "n_removed": pa.array(np.concatenate(n_removed), pa.int64()),
    })


def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Cut every word that a repeated window of `width` words covers.

    Returns all columns of `docs` with `text` replaced by the words that stay,
    joined by one space, then n_words and n_removed; columns of those names are
    replaced.  A null text has no words and becomes empty.  All copies of a
    passage go, also those within one text.  Two different windows are taken
    for equal only if their 64-bit hashes agree.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    blocks, buckets = in_blocks(docs.select(*[F.col(f"`{c}`") for c in names]))
    answers = hash_totals(blocks, buckets, lambda texts: all_windows(texts, width))
    schema = StructType([blocks.schema["row"]]).add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    out = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda table, answered: cut_block(table, answered, width), schema
    )
    return out.select(*["text" if c == "text" else F.col(f"row.`{c}`").alias(c) for c in names], "n_words", "n_removed")


def run_removed_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from all documents of a folder of tables; digests of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
