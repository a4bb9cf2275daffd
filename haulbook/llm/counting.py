"""Count 64-bit hashes over a whole corpus and tell each text how common its own are.

Texts are dealt into blocks.  A block sends each of its distinct hashes once,
with its count there, packed into one binary value for each bucket of the hash
range.  A bucket adds up the counts and answers every block with one byte per
hash: the bits of the total beyond the first.  So a hash that occurs in a third
of all texts costs one entry per block, and a block finds the answers in the
order in which it sent the hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.memory import release_memory

# Text in a block, and text whose hashes one bucket counts.
BLOCK_BYTES = 8_000_000
BUCKET_BYTES = 16_000_000
# A bucket's hashes are added up in this many ranges, one after the other.
RANGES = 16

Hashes = Callable[[Iterable[str | None]], np.ndarray]


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Each text with its `block` and its other columns as one struct `row`, and a number of buckets.

    Rows are dealt by a hash of doc_id and text, so a lost task finds the same rows again.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(block.alias("block"), "text", others.alias("row")), size // BUCKET_BYTES + 1


def strings(texts: pa.ChunkedArray) -> Iterator[str | None]:
    """The texts of a column one by one, so that they are never all held a second time."""
    return (text.as_py() for text in texts)


def bucket_edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted 64-bit hashes."""
    bounds = [(i << 64) // buckets for i in range(1, buckets)]
    return np.concatenate(([0], np.searchsorted(hashes, np.array(bounds, np.uint64)), [len(hashes)]))


def pack(hashes: np.ndarray, width: int) -> bytes:
    """The upper `width` bytes of each hash."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, 8 - width :] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel().astype(np.uint64)


def hash_totals(blocks: DataFrame, buckets: int, hashes: Hashes, width: int = 8) -> DataFrame:
    """The answers to every block: block, bucket and one byte per distinct hash.

    `hashes` gives the hashes of a block's texts, repeats included.  Only their
    upper `width` bytes are compared.  The byte is 0 for a total of 1, 1 for 2
    and 3, 2 for 4 to 7 and so on.
    """

    def send(table: pa.Table) -> pa.Table:
        release_memory()
        found, counts = np.unique(cut(hashes(strings(table["text"])), width), return_counts=True)
        edges = bucket_edges(found, buckets)
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(spans), pa.int32()),
            "bucket": pa.array([i for i, _, _ in spans], pa.int32()),
            "hashes": pa.array([pack(found[a:b], width) for _, a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in spans], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        release_memory()
        sent = [unpack(x.as_py(), width) for x in table["hashes"]]
        counts = [np.frombuffer(x.as_buffer(), "<u4") for x in table["counts"]]
        bits = [np.empty(len(x), np.uint8) for x in sent]
        low, high = min(int(x[0]) for x in sent), max(int(x[-1]) for x in sent)
        inner = np.array([low + (high - low) * i // RANGES for i in range(1, RANGES)], np.uint64)
        edges = [np.concatenate(([0], np.searchsorted(x, inner), [len(x)])) for x in sent]
        for i in range(RANGES):
            own = [slice(e[i], e[i + 1]) for e in edges]
            found = np.concatenate([x[o] for x, o in zip(sent, own, strict=True)])
            _, place = np.unique(found, return_inverse=True)
            total = np.bincount(place, np.concatenate([c[o] for c, o in zip(counts, own, strict=True)]))
            answers = (np.frexp(total)[1].astype(np.uint8) - np.uint8(1))[place]
            ends = np.cumsum([o.stop - o.start for o in own])
            for part, o, end in zip(bits, own, ends, strict=True):
                part[o] = answers[end - (o.stop - o.start) : end]
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "bits": pa.array([x.tobytes() for x in bits], pa.binary()),
        })

    sent = blocks.groupBy("block").applyInArrow(send, "block int, bucket int, hashes binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, bits binary")


def cut(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hashes with all but their upper `width` bytes cleared."""
    return hashes if width == 8 else hashes & np.uint64(((1 << 8 * width) - 1) << (64 - 8 * width))


def answered_bits(answers: pa.Table) -> np.ndarray:
    """The answered bytes of a block's distinct hashes, in ascending order of these."""
    order = np.argsort(answers["bucket"].to_numpy()) if len(answers) else []
    return np.frombuffer(b"".join(answers["bits"][int(i)].as_buffer() for i in order), np.uint8)


def bits_of(hashes: np.ndarray, answers: pa.Table, width: int = 8) -> np.ndarray:
    """The answered byte of every hash of a block, in the order of `hashes`."""
    _, place = np.unique(cut(hashes, width), return_inverse=True)
    return answered_bits(answers)[place]
