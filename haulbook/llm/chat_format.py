"""Format conversations as token ids with a loss mask.

Each role and text is encoded on its own and the ids of the control strings
are put between them, so nothing that a text holds can turn into a control
id.  Control strings inside texts are escaped as well, which keeps the
formatted text readable by programs that only see characters.  The loss mask
is a running sum over +1 where an assistant's text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.byte_bpe import BytePairEncoder, read_ranks, share_ranks

# A turn is TURN role SEPARATOR text END.
TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of this and other common templates, in the order of their reserved ids.
CONTROLS = (TURN, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_CONTROL = "|".join(map(re.escape, CONTROLS))
_TO_ESCAPE = re.compile(rf"(?<!\\)(\\*)({_CONTROL}|\Z)")


def escape(text: str) -> str:
    """Put a backslash before control strings; backslashes before them or at the end are doubled."""
    return _TO_ESCAPE.sub(lambda m: 2 * m[1] + (m[2] and "\\" + m[2]), text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _TO_ESCAPE.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


class ChatFormat:
    """Turns (role, text) pairs into ids and a mask, and reads them back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first = max(ranks.values()) + 1
        self.ids = {control: self.first + i for i, control in enumerate(CONTROLS)}
        self.encoder = BytePairEncoder(ranks)

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a conversation and, for each, whether it counts for the loss."""
        turn, separator, end = ([self.ids[control]] for control in (TURN, SEPARATOR, END))
        encode = self.encoder.encode
        parts, learned = [], []
        for role, text in turns:
            parts += [turn, encode(escape(role)), separator, encode(escape(text)), end]
            learned.append(role == LEARNED_ROLE)
        bounds = np.cumsum([0, *map(len, parts)])
        steps = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(steps, bounds[3::5], learned)
        np.subtract.at(steps, bounds[4::5], learned)
        return np.concatenate(parts).astype(np.int32), np.cumsum(steps)[:-1] > 0

    def text(self, ids: np.ndarray) -> str:
        """The text of ids that hold no control id."""
        return self.encoder.decode(ids).decode("utf-8", "replace")

    def formatted(self, ids: np.ndarray) -> str:
        """The text of a whole conversation, with its control strings."""
        controls = np.flatnonzero(ids >= self.first)
        texts = [self.text(ids[a + 1 : b]) for a, b in zip(controls, [*controls[1:], len(ids)], strict=True)]
        return "".join(CONTROLS[ids[c] - self.first] + text for c, text in zip(controls, texts, strict=True))

    def read_back(self, ids: np.ndarray, mask: np.ndarray) -> tuple[list[tuple[str, str]], list[str]]:
        """The turns of formatted ids, and the texts under the mask."""
        controls = np.flatnonzero(ids >= self.first)
        inner = [
            unescape(self.text(ids[a + 1 : b])) for a, b in zip(controls[:-1], controls[1:], strict=True)
        ]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
        learned = [unescape(self.text(ids[a:b])) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return list(zip(inner[::3], inner[1::3], strict=True)), learned


@cache
def chat_format(path: str) -> ChatFormat:
    """The format over a rank file, built once per Python process."""
    return ChatFormat(read_ranks(path))


def format_conversations(conversations: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, token_ids, loss_mask, formatted text.

    Rows follow `turn` (nulls first, ties by role and text).  Null roles and
    texts count as empty; rows without conv_id form one conversation.  A task
    holds one conversation at a time, which must fit in memory as it is one row.
    """
    name = share_ranks(conversations.sparkSession, ranks_path)
    rows = (
        conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = chat_format(SparkFiles.get(name))
        turns = (t for b in batches for t in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for conv_id, own in groupby(turns, key=lambda t: t[0]):
            ids, mask = chat.assemble([(role or "", text or "") for _, role, text in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([ids], pa.list_(pa.int32())),
                 pa.array([mask], pa.list_(pa.bool_())), pa.array([chat.formatted(ids)])],
                ["conv_id", "token_ids", "loss_mask", "formatted"],
            )

    return rows.mapInArrow(
        assemble, "conv_id long, token_ids array<int>, loss_mask array<boolean>, formatted string"
    )


def formatted_digests(formatted: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Read formatted conversations back and return counts and digests of what they hold.

    One row per conversation: conv_id, n_turns, turns_sha256 (role, line feed,
    text, line feed of every turn), loss_chars and loss_sha256 (the texts under
    the mask), formatted_chars.
    """
    name = share_ranks(formatted.sparkSession, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = chat_format(SparkFiles.get(name))
        for batch in batches:
            rows = []
            for ids, mask, text in zip(batch["token_ids"], batch["loss_mask"], batch["formatted"], strict=True):
                ids = ids.values.to_numpy()
                turns, learned = chat.read_back(ids, mask.values.to_numpy(zero_copy_only=False))
                whole, loss = "".join(f"{role}\n{said}\n" for role, said in turns), "".join(learned)
                rows.append((
                    len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                    hashlib.sha256(loss.encode()).hexdigest(), len(text.as_py()),
                ))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", *names])

    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
