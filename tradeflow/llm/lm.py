"""Scoring texts with a log-bilinear language model.

A token's probability is that of its class after the preceding tokens' classes, times its
share of the class.  The classes are the commonest words, one each, and groups of words with
the same ending.  The log-bilinear network predicts the class: it adds up the vectors of the
preceding classes, each weighted by its distance, and compares the sum with every class's
own vector.  It is trained in numpy with noise-contrastive estimation on all documents, in
the tasks that read them; scoring normalises over all classes, with one matrix product for many tokens.

Word counts cover the whole corpus and stay distributed.  Only a bounded number of the most
frequent words travels to the tasks that read the texts; the other words of a document meet
their counts in a join.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.texts import map_batches, utf8
from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import read_table

END = b""  # closes every text; no word is empty
COMMON = 63
ENDINGS = 128
CLASSES = 1 + COMMON + ENDINGS  # the end, common words, endings
START = CLASSES  # stands before a text's first token
CONTEXT = 3
WEIGHTS = ("given", "distance", "wanted", "bias")


class ClassPredictor:
    """The log-bilinear network over classes."""

    def __init__(self, frequency: np.ndarray, width: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.noise = (frequency + 1) / (frequency + 1).sum()
        self.given = rng.standard_normal((CLASSES + 1, width)) * 0.1
        self.distance = np.ones((CONTEXT, width)) / CONTEXT
        self.wanted = rng.standard_normal((CLASSES, width)) * 0.1
        self.bias = np.log(self.noise)
        for k in WEIGHTS:
            setattr(self, k, getattr(self, k).astype(np.float32))

    def slopes(self, context: np.ndarray, true: np.ndarray, false: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the noise-contrastive loss: tell each true class from the ``false`` ones."""
        expected = np.log(len(false) * self.noise).astype(self.bias.dtype)
        vectors = self.given[context]
        sums = np.einsum("ijk,jk->ik", vectors, self.distance)
        on_true = _logistic((sums * self.wanted[true]).sum(axis=1) + self.bias[true] - expected[true]) - 1
        on_false = _logistic(sums @ self.wanted[false].T + self.bias[false] - expected[false])
        into = on_true[:, None] * self.wanted[true] + on_false @ self.wanted[false]
        return {"given": sum(_sum_rows(context[:, j], into, CLASSES + 1) * d for j, d in enumerate(self.distance)),
                "distance": np.einsum("ijk,ik->jk", vectors, into),
                "wanted": _sum_rows(true, on_true[:, None] * sums, CLASSES) + _sum_rows(false, on_false.T @ sums, CLASSES),
                "bias": np.bincount(true, on_true, CLASSES) + np.bincount(false, on_false.sum(axis=0), CLASSES)}

    def train(self, contexts: np.ndarray, classes: np.ndarray, steps: int = 2000, batch: int = 1024) -> None:
        """Train on batches drawn at random, in steps that shrink to nothing."""
        rng = np.random.default_rng(0)
        descent = Descent(self, noise=96)
        for step in range(1, steps + 1):
            picked = rng.integers(len(classes), size=batch)
            descent.step(contexts[picked], classes[picked], 0.02 * (1 - step / (steps + 1)))

    def log_chances(self, contexts: np.ndarray, classes: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """Natural log-probability of each class after its context, normalised over all classes."""
        parts = [(self.given * d).astype(np.float32) for d in self.distance]
        wanted, bias = np.ascontiguousarray(self.wanted.T, np.float32), self.bias.astype(np.float32)
        out = np.empty(len(classes))
        for i in range(0, len(classes), at_once):
            context, true = contexts[i:i + at_once], classes[i:i + at_once]
            logits = sum(part[context[:, j]] for j, part in enumerate(parts)) @ wanted
            logits += bias
            hit = logits[np.arange(len(true)), true]
            out[i:i + at_once] = hit - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out


class Descent:
    """Steps of a predictor against its slopes, each weight's by the size of its own (Adam)."""

    def __init__(self, model: ClassPredictor, noise: int = 24):
        self.model, self.noise, self.steps = model, noise, 0
        self.rng = np.random.default_rng(0)
        self.mean, self.square = ({k: np.zeros_like(getattr(model, k)) for k in WEIGHTS} for _ in range(2))

    def step(self, contexts: np.ndarray, classes: np.ndarray, rate: float) -> None:
        self.steps += 1
        false = self.rng.choice(CLASSES, self.noise, p=self.model.noise)
        for k, slope in self.model.slopes(contexts, classes, false).items():
            g = slope / len(classes)
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            fall = np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-8
            getattr(self.model, k)[...] -= rate * self.mean[k] / (1 - 0.9 ** self.steps) / fall


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _sum_rows(at: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """A matrix of ``count`` rows to which each of ``rows`` is added at its place."""
    marks = np.zeros((count, len(at)), rows.dtype)  # a product with marks is much faster than np.add.at
    marks[at, np.arange(len(at))] = 1
    return marks @ rows


def with_context(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' preceding classes, nearest first, and their own."""
    start = np.full(CONTEXT, START)
    padded = np.concatenate([part for d in documents for part in (start, d)])
    own = np.concatenate([np.arange(len(d)) + at for d, at in
                          zip(documents, np.cumsum([0] + [len(d) + CONTEXT for d in documents]) + CONTEXT)])
    return np.stack([padded[own - i] for i in range(1, CONTEXT + 1)], axis=1), padded[own]


def ending_class(word: bytes) -> int:
    """Class of a word that is not among the common ones."""
    return 1 + COMMON + crc32(word[-2:]) % ENDINGS


@dataclass
class Lexicon:
    """Counts of the most frequent words, and totals of all words by class."""

    frequent: dict[bytes, int]  # word -> position in the arrays below
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def words(self) -> int:
        return int(self.class_words.sum())

    def read(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Positions (-1: not frequent) and classes of a text's tokens, and its other words."""
        words = (text or b"").lower().split()
        words.append(END)
        at = np.fromiter(map(self.frequent.get, words, repeat(-1)), np.int64, len(words))
        missing = np.nonzero(at < 0)[0]
        classes = self.classes[at]
        rest = [words[i] for i in missing]
        classes[missing] = np.fromiter(map(ending_class, rest), np.int64, len(rest))
        return at, classes, rest


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` (binary, long) over the whole texts, the end of each text included."""
    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        seen: Counter = Counter()
        for text in utf8(batch.column(0)):
            seen.update((text or b"").lower().split())
        seen[END] += batch.num_rows
        yield {"word": list(seen), "n": list(seen.values())}

    return map_batches(docs, ["text"], work, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(counts: DataFrame, frequent_words: int = 200_000) -> Lexicon:
    """Summarise ``count_words`` for the tasks; at most ``frequent_words`` words and the end are collected."""
    size = F.floor(F.log2("n") * 16).cast("int")
    held, least = 0, 1 << 30
    for step, words in sorted(counts.groupBy(size).count().collect(), reverse=True):
        if held + words > frequent_words:
            break
        held, least = held + words, step
    top = sorted(((-n, bytes(word)) for word, n in counts.where((size >= least) | (F.length("word") == 0)).collect()))
    common = [word for _, word in top if word != END][:COMMON]
    numbers = {END: 0} | {word: i for i, word in enumerate(common, 1)}
    # -1 in a text's positions reads the last entry, which is replaced by the word's own.
    classes = np.array([numbers.get(word, -1) if word in numbers else ending_class(word) for _, word in top] + [0])
    known = F.create_map(*[F.lit(x) for word, i in numbers.items() for x in (word.hex(), i)])
    by_ending = F.lit(1 + COMMON) + F.crc32(F.substring("word", -2, 2)) % ENDINGS
    totals = (counts.groupBy(F.coalesce(F.try_element_at(known, F.lower(F.hex("word"))), by_ending).cast("int").alias("class"))
              .agg(F.sum("n"), F.count(F.lit(1))).collect())
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, n, distinct in totals:
        tokens[number], words[number] = n, distinct
    return Lexicon({word: i for i, (_, word) in enumerate(top)}, np.array([-n for n, _ in top] + [0]), classes, tokens, words)


def fit_predictor(docs: DataFrame, lexicon: Lexicon, first_docs: int = 1500) -> ClassPredictor:
    """Train the network on all of ``docs``.

    About ``first_docs`` documents, picked by a hash of their id, give it a first shape, so
    that all tasks start from the same one.  Each task then trains its own copy on every token
    that it reads, and the copies are averaged, weighted by their tokens.
    """
    model = ClassPredictor(lexicon.class_tokens)
    share = first_docs / max(1, lexicon.class_tokens[0])  # ends of texts: the number of documents
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        yield {"doc_id": batch.column(0),
               "classes": [lexicon.read(text)[1].astype(np.uint8).tobytes() for text in utf8(batch.column(1))]}

    first = map_batches(docs.where(draw < share), ["doc_id", "text"], work, "doc_id long, classes binary")
    read = [np.frombuffer(bytes(row["classes"]), np.uint8).astype(np.int64) for row in first.orderBy("doc_id", "classes").collect()]
    if read:
        model.train(*with_context(read))
    return _refined(model, docs, lexicon)


def _refined(model: ClassPredictor, docs: DataFrame, lexicon: Lexicon, rate: float = 0.001, batch: int = 4096,
             at_once: int = 1000) -> ClassPredictor:
    """The average of copies of ``model`` that each saw all tokens of one partition of ``docs`` once."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = copy.deepcopy(model), 0
        descent = Descent(own)
        for rows in batches:
            for i in range(0, rows.num_rows, at_once):
                contexts, classes = with_context([lexicon.read(t)[1] for t in utf8(rows.column(0).slice(i, at_once))])
                order = descent.rng.permutation(len(classes))
                for part in np.array_split(order, -(-len(order) // batch)):
                    descent.step(contexts[part], classes[part], rate)
                seen += len(classes)
        if seen:
            # The number of tokens stands behind the weights.
            values = np.append(np.concatenate([getattr(own, k).ravel() for k in WEIGHTS]).astype(np.float64), 1.0) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["place", "value"])

    sums = docs.select("text").mapInArrow(train, "place int, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    if sums:
        values = np.array([value for _, value in sums])
        ends = np.cumsum([getattr(model, k).size for k in WEIGHTS])
        for k, part in zip(WEIGHTS, np.split(values[:-1] / values[-1], ends[:-1])):
            getattr(model, k)[...] = part.reshape(getattr(model, k).shape)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, lexicon: Lexicon, model: ClassPredictor) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row, log10 of the whole text.

    ``base_score`` takes each token by its smoothed count alone, ``score`` by the model.  Null
    texts count as empty: one token, the end.
    """
    per_class = np.log10(lexicon.class_tokens + lexicon.class_words + 1)
    logs = np.log10(lexicon.counts + 1.0)
    # The last entry is read for words whose counts come with the join.
    logs[-1] = 0.0

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        read = [lexicon.read(text) for text in utf8(batch.column(1))]
        if not read:
            return
        ends = np.cumsum([0] + [len(at) for at, _, _ in read])
        total = lambda values: np.add.reduceat(values, ends[:-1])
        fit = np.empty(int(ends[-1]))
        for i in range(0, len(read), 100):
            contexts, classes = with_context([c for _, c, _ in read[i:i + 100]])
            part = slice(ends[i], ends[min(i + 100, len(read))])
            fit[part] = model.log_chances(contexts, classes) / np.log(10) - per_class[classes]
        at = np.concatenate([a for a, _, _ in read])
        yield {"doc_id": batch.column(0), "n_tokens": np.diff(ends), "known": total((at >= 0).astype(np.int64)),
               "count_logs": total(logs[at]), "class_logs": total(fit),
               "rest": [b" ".join(rest) for _, _, rest in read]}

    scored = (map_batches(docs, ["doc_id", "text"], work,
                          "doc_id long, n_tokens long, known long, count_logs double, class_logs double, rest binary")
              .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    rest = (scored.where("length(rest) > 0").select("row", F.explode(F.split(F.col("rest").cast("string"), " ")).alias("word"))
            .select("row", F.col("word").cast("binary").alias("word")))
    looked_up = (rest.join(counts, "word").groupBy("row")
                 .agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    zero = F.lit(0)
    count_logs = F.col("count_logs") + F.coalesce("more_logs", zero)
    return (scored.join(looked_up, "row", "left")
            .select("doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
                    (count_logs - F.col("n_tokens") * F.lit(float(np.log10(lexicon.tokens + lexicon.words + 1)))).alias("base_score"),
                    (count_logs + F.col("class_logs")).alias("score")))


def held_out_documents(doc_id: Column) -> Column:
    """One in seven, by checksum; rows without an id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out ones."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = held_out_documents(F.col("doc_id"))
    training = docs.where(~held_out)
    counts = count_words(training).checkpoint()
    lexicon = build_lexicon(counts)
    scored = score_texts(docs, counts, lexicon, fit_predictor(training, lexicon))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(lexicon.tokens).cast("long").alias("train_tokens"), "base_score", "score")
