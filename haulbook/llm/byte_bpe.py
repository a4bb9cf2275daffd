"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern and each piece is
merged on its own.  Instead of merging pair by pair, an Aho-Corasick automaton
over the vocabulary (bytes written as Latin-1 characters) lists the tokens that
start at each byte.  The encoder takes the longest one that may follow the
token before it and steps back when none fits.  Two tokens may stand side by
side exactly when merging their joined bytes gives the same two tokens; the
answers are remembered.  Every position is left at most once for good, so the
time is linear in the piece, and the ids equal those of pairwise merging.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from haulbook.llm.memory import release_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern means it.  Pieces never cross the bounds that WORDS draws.
BLANK = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Remembered words, and token pairs.  Of words, those used since the memo last filled up stay.
MEMO_SIZE = 250_000
# Longer pieces are rare and large, so they are not remembered.
MEMO_PIECE = 64
# Rows encoded at once, so that few texts and ids are held beside the batch they came in.
SLICE_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes texts to the ids that merging by rank gives, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        self.words = re.compile(WORDS)
        self.token = {rank: data for data, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for data, rank in ranks.items():
            self.automaton.add_word(data.decode("latin-1"), (len(data), rank))
        self.automaton.make_automaton()
        self.forget()
        size = max(self.token, default=-1) + 1
        self._lengths = np.zeros(size, np.int64)
        for rank, data in self.token.items():
            self._lengths[rank] = len(data)
        self._starts = np.concatenate(([0], np.cumsum(self._lengths)))
        self._bytes = np.frombuffer(b"".join(self.token.get(i, b"") for i in range(size)), np.uint8)

    def forget(self) -> None:
        """Drop the remembered words and token pairs; they take several times the memory of the vocabulary."""
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _merged(self, data: bytes) -> list[int]:
        """Merge pair by pair; only used on the joined bytes of two tokens."""
        ranks, none = self.ranks, len(self.ranks) + 1
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while joined and (rank := min(joined)) < none:
            at = joined.index(rank)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = ranks.get(parts[at] + parts[at + 1], none)
        return [ranks[p] for p in parts]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether the second id may directly follow the first in an encoding."""
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) >= MEMO_SIZE:
                self._fits.clear()
            known = self._fits[pair] = self._merged(self.token[pair[0]] + self.token[pair[1]]) == [*pair]
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        text = data.decode("latin-1")
        fits = self._fits
        # Most pieces are done when the longest match at each step suits its neighbours.
        ids = [rank for _, (_, rank) in self.automaton.iter_long(text)]
        if all([fits[pair] if pair in fits else self.fits(pair) for pair in zip(ids, ids[1:], strict=False)]):
            return ids
        starting: list[list[tuple[int, int]]] = [[] for _ in data]
        for end, (length, rank) in self.automaton.iter(text):
            starting[end - length + 1].append((length, rank))  # ends ascend, so the longest is last
        ids = []
        at = 0
        while at < len(data):
            options = starting[at]
            while options:
                length, rank = options.pop()
                # A position whose tokens are used up leads nowhere.
                if (at + length == len(data) or starting[at + length]) and (not ids or self.fits((ids[-1], rank))):
                    ids.append(rank)
                    at += length
                    break
            else:
                if not ids:
                    raise ValueError("the vocabulary lacks single bytes of the text")
                at -= len(self.token[ids.pop()])
        return ids

    def _packed(self, piece: str) -> bytes:
        known = self._known.get(piece)
        if known is None:
            known = self._older.get(piece)
            if known is None:
                inner = self.pieces.findall(piece)
                if len(inner) > 1:
                    known = b"".join(map(self._packed, inner))
                else:
                    ids = self.encode_piece(piece.encode("utf-8", "replace"))
                    known = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= MEMO_PIECE:
                if len(self._known) >= MEMO_SIZE:
                    self._older, self._known = self._known, {}
                self._known[piece] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens."""
        return np.frombuffer(b"".join(map(self._packed, self.words.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(self._starts[ids] - (ends - lengths), lengths) + np.arange(total)
        return self._bytes[source].tobytes()


@cache
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, built once per Python process."""
    return BytePairEncoder(read_ranks(path))


@contextmanager
def task_encoder(path: str) -> Iterator[BytePairEncoder]:
    """The encoder for one task.  Spark reuses the process for other work, so what it remembers goes with the task."""
    release_memory()
    bpe = encoder(path)
    try:
        yield bpe
    finally:
        bpe.forget()
        release_memory()


def share_ranks(spark: SparkSession, ranks_path: str | None = None) -> str:
    """Send the rank file to every executor and return the name it has there.

    The path defaults to the 50,000-token file in the folder TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_ROWS; an empty batch gives none."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `token_ids` (array<int>) to every row; a null text has no tokens.

    All other columns are kept; a column that is already called `token_ids` is replaced.
    Works row by row without a shuffle, so hot sources and copies don't matter.
    """
    name = share_ranks(docs.sparkSession, ranks_path)
    others = docs.drop("token_ids")
    schema = StructType([*others.schema.fields]).add("token_ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(SparkFiles.get(name)) as bpe:
            for batch in in_slices(batches):
                ids = [bpe.encode(t or "").astype(np.int32) for t in batch["text"].to_pylist()]
                yield batch.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))

    return others.mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every text and return digests of both directions.

    One row per input row: doc_id, n_tokens, ids_sha256 (ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (bytes decoded from the ids).
    A null text counts as empty.  Ids never leave the task, so nothing is shuffled.
    """
    name = share_ranks(docs.sparkSession, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(SparkFiles.get(name)) as bpe:
            for batch in in_slices(batches):
                counts, ids_hex, decoded_hex = [], [], []
                for text in batch["text"].to_pylist():
                    ids = bpe.encode(text or "")
                    counts.append(len(ids))
                    ids_hex.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    decoded_hex.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_hex, pa.string()),
                     pa.array(decoded_hex, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def run_round_trip_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents of a folder of tables and decode them again."""
    return round_trip_digests(spark.read.parquet(f"{root}/documents.parquet"))
