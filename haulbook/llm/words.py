"""Words and word-window hashes of whole batches of texts, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are joined into one byte array, so a batch
costs a fixed number of array passes however many words it has.  All hashes
are polynomials modulo 2**64 (Rabin-Karp): they need no table of words and
are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

np.seterr(over="ignore")

# Odd multipliers, so that both have an inverse modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
# Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 700_000
SPACE = 0x20


@lru_cache(maxsize=8)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    if length:
        steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; at least `length` of them."""
    return _powers(base, 1 << max(12, int(length).bit_length()))[:length]


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about `limit` bytes at a time, with the first one's number."""
    first, held, size = 0, [], 0
    for n, text in enumerate(texts):
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and size + len(data) > limit:
            yield first, held
            first, held, size = n, [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield first, held


class Words:
    """The words of some texts: where each starts and ends, and which text it is in.

    `bounds[i]` to `bounds[i + 1]` are the numbers of text i's words.  With
    `letters`, every ASCII character other than a letter parts words as well.
    """

    def __init__(self, texts: list[bytes], lower: bool = False, letters: bool = False):
        self.data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
        if lower:
            upper = (self.data >= 65) & (self.data <= 90)
            self.data = self.data + upper.astype(np.uint8) * np.uint8(32)
        blank = (self.data == SPACE) | ((self.data >= 9) & (self.data <= 13))
        if letters:
            blank = self.data < 128
            blank &= ((self.data | 32) < 97) | ((self.data | 32) > 122)
        inside = np.concatenate(([False], ~blank, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        self.text_starts = np.concatenate(([0], np.cumsum(lengths)))
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, or per word's first `prefix` bytes."""
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, len(self.data))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        shift = powers(inverse(BYTE_BASE), len(self.data) + 1)
        ends = self.ends if prefix is None else np.minimum(self.ends, self.starts + prefix)
        return mix((sums[ends] - sums[self.starts]) * shift[self.starts])

    def joined(self, keep: np.ndarray) -> list[str]:
        """Each text's chosen words, joined by one space."""
        starts, ends = self.starts[keep], self.ends[keep]
        steps = np.zeros(len(self.data) + 2, np.int8)
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends + 1, -1)  # with the blank after the word
        data = self.data.copy()
        data[ends] = SPACE
        data = data[np.cumsum(steps, dtype=np.int8)[: len(data)] > 0].tobytes()
        sizes = np.concatenate(([0], np.cumsum(ends - starts + 1)))
        bounds = sizes[np.concatenate(([0], np.cumsum(keep)))[self.bounds]]
        return [data[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every `width` consecutive word hashes, by one rolling sum."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(words * powers(WORD_BASE, len(words)), dtype=np.uint64))
    )
    return mix((sums[width:] - sums[:-width]) * powers(inverse(WORD_BASE), n))
