"""Encoding texts with a byte-pair vocabulary that marks word ends, and decoding them.

Merging starts from a word's single characters.  A segment tree holds the rank of every pair of
neighbours; its root names the leftmost pair of the lowest rank.  That pair becomes one token, the
three places it touches are updated on their way up to the root, and this goes on until no
neighbours can be merged.  A word of ``n`` characters so costs ``n log n`` steps, however long it is.

Normalising and cutting into words follow the rules in the vocabulary's own file.  Both work inside
the parts between white space, so each distinct part of a batch is solved once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm.texts import binary, map_batches
from tradeflow.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
BATCH = 1000  # texts, or parts of texts, encoded at once
REMEMBERED = 500_000  # words whose tokens a process keeps


def merge_pairs(tokens: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbours until none can be merged, always the leftmost pair of the lowest rank.

    ``merges`` maps two tokens to their pair's rank and the token that they become.
    """
    count = len(tokens)
    if count < 2:
        return tokens
    tokens = tokens[:]
    size = 1 << (count - 1).bit_length()
    nothing = len(merges) * size
    after, before = list(range(1, count + 1)), list(range(-1, count))
    # A leaf is rank * size + place, so that the least one is also the leftmost.
    tree = [nothing] * (2 * size)
    for i, pair in enumerate(zip(tokens, tokens[1:])):
        if pair in merges:
            tree[size + i] = merges[pair][0] * size + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    while tree[1] < nothing:
        left = tree[1] % size
        right = after[left]
        next_one, last_one = after[right], before[left]
        tokens[left] = token = merges[tokens[left], tokens[right]][1]
        tokens[right] = -1
        after[left] = next_one
        before[next_one] = left
        changes = [(right, None), (left, merges.get((token, tokens[next_one])) if next_one < count else None)]
        if last_one >= 0:
            changes.append((last_one, merges.get((tokens[last_one], token))))
        for place, found in changes:
            at = size + place
            value = found[0] * size + place if found else nothing
            while tree[at] != value:
                tree[at] = value
                if at > 1:
                    beside = tree[at ^ 1]
                    if beside < value:
                        value = beside
                    at >>= 1
    return [t for t in tokens if t >= 0]


class _Rules:
    """What a vocabulary file says, ready for use in one process."""

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        self.numbers: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.merges = {(self.numbers[a], self.numbers[b]): (rank, self.numbers[a + b]) for rank, (a, b) in enumerate(pairs)}
        library = Tokenizer.from_str(content)
        self.normalise = library.normalizer.normalize_str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        reserved = library.get_added_tokens_decoder()
        self.reserved = {token.content: number for number, token in reserved.items()}
        self.reserved_pattern = re.compile("(" + ("|".join(map(re.escape, self.reserved)) or "(?!)") + ")")
        self.not_plain = re.compile(self.reserved_pattern.pattern + r"|\s")
        spoken = self.numbers | self.reserved
        table = [b""] * (max(spoken.values()) + 1)
        for token, number in spoken.items():
            table[number] = b" " + token.encode()
        self.spoken = pa.array(table, pa.large_binary())
        self.solved: dict[str, list[int]] = {}  # by word

    def merge(self, word: str) -> list[int]:
        """Token numbers of one word."""
        tokens = self.solved.get(word)
        if tokens is None:
            tokens = merge_pairs([self.numbers[c] for c in (*word[:-1], word[-1] + self.word_end)], self.merges)
            if len(word) < 100:
                self.solved[word] = tokens
        return tokens

    def solve(self, part: str) -> list[int]:
        """Token numbers of a part of a text, reserved tokens included."""
        made: list[int] = []
        for piece in self.reserved_pattern.split(part):
            if piece in self.reserved:
                made.append(self.reserved[piece])
            elif piece:
                made += [token for word, _ in self.cut(self.normalise(piece)) for token in self.merge(word)]
        return made

    def solve_all(self, parts: list[str]) -> list[list[int]]:
        """Token numbers of each of ``parts``."""
        if len(self.solved) > REMEMBERED:
            self.solved.clear()
        made: list[list[int]] = [[] for _ in parts]
        plain = []
        for i, part in enumerate(parts):
            if self.not_plain.search(part):
                made[i] = self.solve(part)
            elif part:
                plain.append(i)
        # The others are normalised and cut at once; white space keeps them apart.
        together = self.normalise(" ".join([parts[i] for i in plain]))
        ends = accumulate(len(part) + 1 for part in together.split(" "))
        places, end = iter(plain), 0
        for word, (start, _) in self.cut(together):
            while start >= end:
                at, end = next(places), next(ends)
            made[at] += self.merge(word)
        return made


_rules = lru_cache(maxsize=2)(_Rules)  # worker processes outlive tasks


class Vocabulary:
    """A byte-pair vocabulary in the JSON form of the ``tokenizers`` library.

    Strings of its reserved tokens count as these tokens where a text holds them.
    """

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
            self.content = file.read()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token numbers of UTF-8 texts; null and empty texts have none."""
        rules = _rules(self.content)
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, b"").cast(pa.string()))
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        own = [tokens for i in range(0, len(distinct), BATCH) for tokens in rules.solve_all(distinct[i:i + BATCH])]
        spelled = pa.array(own, pa.list_(pa.int32())).take(coded.indices)
        return pa.ListArray.from_arrays(spelled.offsets.take(parts.offsets), spelled.values)

    def decode(self, encoded: pa.ListArray) -> list[bytes]:
        """The tokens that lists of numbers stand for, joined by spaces."""
        spoken = _rules(self.content).spoken.take(encoded.values)
        ends = np.frombuffer(spoken.buffers()[1], np.int64)[encoded.offsets.to_numpy()].tolist()
        text = memoryview(spoken.buffers()[2] or b"")
        return [bytes(text[start + 1:end]) for start, end in zip(ends, ends[1:])]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``, from its whole text.

    Null, empty and blank texts have no ids and decode to an empty text.  Repeated rows stay, and
    other columns take no part.  Each text is worked on where it is read; nothing is shuffled.
    """
    vocabulary = vocabulary or Vocabulary()

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        for i in range(0, batch.num_rows, BATCH):
            part = batch.slice(i, BATCH)
            ids = vocabulary.encode(binary(part.column(1)))
            yield {"doc_id": part.column(0), "ids": ids, "decoded": pa.array(vocabulary.decode(ids), pa.binary())}

    return map_batches(docs, ["doc_id", "text"], work, "doc_id long, ids array<int>, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of their numbers and of the decoded text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
