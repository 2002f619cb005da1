"""Formatting conversations as token sequences with a loss mask.

A turn is assembled from tokens, not from text: its role and its text are encoded
separately, and reserved ids, which no text can produce, are spliced in as marks:

    BEGIN role tokens BODY text tokens END

The loss mask covers the text tokens of the trained roles.  Marks also have a written form
for people and for tools that read plain text.  Where a text holds such a control string
itself, a backslash is put before it, and backslashes that were there already are doubled,
so that the written form can be undone as well.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.texts import map_batches

# How the marks BEGIN, BODY and END are written; each holds a control string.
MARKS = ("### ", ":\n", "\n</turn>\n")
CONTROL_STRINGS = ("###", "</turn>")
TRAINED_ROLES = ("assistant",)
# The pattern that cuts text into the units of byte-level encodings with 50,000 merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
# A run of backslashes is tried from its start only.
_TO_ESCAPE = re.compile(rf"(?<!\\)(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"(?<!\\)(\\+)({_CONTROL})")
# The encoder fails on far longer runs of one kind.  Tokens of parts give the same text.
AT_ONCE = 100_000


def escape(text: str) -> str:
    """Put a backslash before control strings; double the backslashes in front of them."""
    return _TO_ESCAPE.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


class TurnFormat:
    """Encodes and reads turns with one vocabulary of byte-pair ranks."""

    def __init__(self, ranks_path: str | None = None):
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        with open(path, "rb") as lines:
            self.ranks = lines.read()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}  # tasks build their own encoder

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
        return tiktoken.Encoding("turns", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def marks(self) -> tuple[int, int, int]:
        """Reserved ids of BEGIN, BODY and END: the first ones after the vocabulary's."""
        first = self.encoder.max_token_value + 1
        return first, first + 1, first + 2

    def tokens_of(self, text: str) -> list[int]:
        """Token ids of a text, encoded in parts if it is very long."""
        return [token for i in range(0, len(text), AT_ONCE) for token in self.encoder.encode_ordinary(text[i:i + AT_ONCE])]

    def encode(self, role: str | None, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a turn and their loss mask (0 or 1)."""
        begin, body, end = self.marks
        head, content = self.tokens_of(escape(role or "")), self.tokens_of(escape(text or ""))
        tokens = np.array([begin, *head, body, *content, end], dtype=np.int32)
        change = np.zeros(len(tokens), dtype=np.int8)
        if role in TRAINED_ROLES:
            change[len(head) + 2] += 1
            change[-1] -= 1
        return tokens, np.cumsum(change, dtype=np.int8)

    def text_of(self, tokens: np.ndarray) -> str:
        return self.encoder.decode_bytes(tokens.tolist()).decode("utf-8")

    def read(self, tokens: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, str]:
        """Role, text, text under the loss mask, and the written form of one encoded turn."""
        body = int(np.argmax(tokens == self.marks[1]))
        head, content = self.text_of(tokens[1:body]), self.text_of(tokens[body + 1:-1])
        written = MARKS[0] + head + MARKS[1] + content + MARKS[2]
        return unescape(head), unescape(content), unescape(self.text_of(tokens[loss == 1])), written


def format_turns(turns: DataFrame, form: TurnFormat | None = None) -> DataFrame:
    """``conv_id, turn, tokens, loss`` for every row of ``turns`` (``conv_id, turn, role, text``).

    Null roles and texts count as empty.  A conversation's token sequence is its turns' in
    order; turns are encoded on their own, so one huge conversation is shared among tasks.
    """
    form = form or TurnFormat()

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        made = [form.encode(role, text) for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        ends = np.cumsum([0] + [len(tokens) for tokens, _ in made]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(part) if made else np.array([], kind))
                 for part, kind in (([t for t, _ in made], np.int32), ([m for _, m in made], np.int8))]
        yield {"conv_id": batch.column(0), "turn": batch.column(1), "tokens": lists[0], "loss": lists[1]}

    return map_batches(turns, ["conv_id", "turn", "role", "text"], work,
                       "conv_id long, turn long, tokens array<int>, loss array<tinyint>")


class _Digest:
    """What has been read of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss_chars, self.chars = 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, trained: str, written: str) -> None:
        self.turns += 1
        self.all.update(f"{role}\n{text}\n".encode())
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.chars += len(written)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, form: TurnFormat | None = None) -> DataFrame:
    """One row per conversation with counts and digests of what its tokens say.

    The tokens are decoded and unescaped turn by turn.  A digest depends on the order of all
    turns, so one task reads a conversation, but as a stream: it never holds more than a
    batch of turns.  Turns with the same number are read in the order of their tokens.
    """
    form = form or TurnFormat()
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        current, digest = None, None
        for batch in batches:
            rows = []
            tokens, loss = batch.column(1), batch.column(2)
            for i, conv_id in enumerate(batch.column(0).to_pylist()):
                if digest is None or conv_id != current:
                    if digest:
                        rows.append(digest.row(current))
                    current, digest = conv_id, _Digest()
                digest.add(*form.read(tokens[i].values.to_numpy(), loss[i].values.to_numpy()))
            if rows:
                yield pack(rows)
        if digest:
            yield pack([digest.row(current)])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "tokens")
    return ordered.select("conv_id", F.col("tokens"), F.col("loss")).mapInArrow(run, schema)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what reading them back gives."""
    form = TurnFormat()
    return read_back(format_turns(turns, form), form)
