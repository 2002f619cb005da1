"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte position with a distribution over languages; a document's
distribution is the mean of its positions'.  It is trained in numpy by backpropagation
through time on short spans of labelled documents.  Whole texts are read: each is cut into
spans, and all spans of a batch advance together, one byte a step.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.texts import map_batches, utf8
from tradeflow.sources.tables import read_table

SPAN = 48
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|): shaped like tanh and several times cheaper, which decides the speed."""
    below = np.abs(x)
    below += np.float32(1)
    return np.divide(x, below, out=below)


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    """Derivative of the gate (1 + squash(x)) / 2 by x, from the gate's value."""
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


class ByteGru:
    """A gated recurrent network in each direction and a softmax over their joint state.

    Arrays are laid out as (units, spans), so that a gate is one contiguous block.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        normal = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        # Per direction: input weights of every byte value with the bias in it, and recurrent ones.
        self.weights = {f"in{d}": normal(3 * hidden, 256, by=0.3) for d in (0, 1)}
        self.weights |= {f"re{d}": normal(3 * hidden, hidden, by=hidden ** -0.5) for d in (0, 1)}
        self.weights |= {"out": normal(len(languages), 2 * hidden, by=0.3), "bias": np.zeros((len(languages), 1), np.float32)}

    def _run(self, spans: np.ndarray, direction: int, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``spans`` (steps, spans), aligned with the bytes."""
        h, (steps, count) = self.hidden, spans.shape
        table, recurrent = self.weights[f"in{direction}"], self.weights[f"re{direction}"]
        state = np.zeros((h, count), np.float32)
        states = np.empty((steps, h, count), np.float32)
        for t in range(steps) if direction == 0 else range(steps - 1, -1, -1):
            given = np.take(table, spans[t], axis=1)
            kept = recurrent @ state
            gates = _squash(given[:2 * h] + kept[:2 * h])
            gates *= np.float32(0.5)
            gates += np.float32(0.5)
            update, reset = gates[:h], gates[h:]
            fresh = _squash(given[2 * h:] + reset * kept[2 * h:])
            if trace is not None:
                trace.append((t, state, update, reset, fresh, kept[2 * h:]))
            state = fresh + update * (state - fresh)
            states[t] = state
        return states

    def _chances(self, states: np.ndarray) -> np.ndarray:
        logits = self.weights["out"] @ states + self.weights["bias"]
        scaled = np.exp(logits - logits.max(axis=-2, keepdims=True))
        return scaled / scaled.sum(axis=-2, keepdims=True)

    def positions(self, spans: np.ndarray) -> np.ndarray:
        """Distribution over languages at each byte: (steps, languages, spans)."""
        return self._chances(np.concatenate([self._run(spans, 0), self._run(spans, 1)], axis=1))

    def gradients(self, spans: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over all positions of equally labelled spans."""
        h = self.hidden
        traces: tuple[list, list] = ([], [])
        states = np.concatenate([self._run(spans, d, traces[d]) for d in (0, 1)], axis=1)
        error = self._chances(states)
        error[:, labels, np.arange(spans.shape[1])] -= 1
        error /= spans.size
        made = {"out": np.einsum("tls,ths->lh", error, states), "bias": error.sum(axis=(0, 2))[:, None]}
        back = self.weights["out"].T @ error
        for d in (0, 1):
            recurrent = self.weights[f"re{d}"]
            d_table, d_recurrent = np.zeros_like(self.weights[f"in{d}"]), np.zeros_like(recurrent)
            flow = np.zeros((h, spans.shape[1]), np.float32)
            for t, before, update, reset, fresh, kept in reversed(traces[d]):
                flow = flow + back[t, d * h:(d + 1) * h]
                d_fresh = flow * (1 - update) * (1 - np.abs(fresh)) ** 2
                d_update = flow * (before - fresh) * _gate_slope(update)
                d_reset = d_fresh * kept * _gate_slope(reset)
                into = np.concatenate([d_update, d_reset, d_fresh])
                through = np.concatenate([d_update, d_reset, d_fresh * reset])
                np.add.at(d_table.T, spans[t], into.T)
                d_recurrent += through @ before.T
                flow = flow * update + recurrent.T @ through
            made |= {f"in{d}": d_table, f"re{d}": d_recurrent}
        return made

    def train(self, spans: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 192, rate: float = 0.02,
              seed: int = 0) -> None:
        """Adam over random batches of ``spans`` (spans, steps)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            picked = rng.integers(len(spans), size=batch)
            for k, g in self.gradients(np.ascontiguousarray(spans[picked].T), labels[picked]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                fall = np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9 ** step) / fall).astype(np.float32)

    def read(self, texts: list[bytes], at_once: int = 8192) -> np.ndarray:
        """Mean distribution over the positions of each text; all texts must have a byte."""
        sizes = np.array([len(t) for t in texts])
        spans_of = -(-sizes // SPAN)
        owner = np.repeat(np.arange(len(texts)), spans_of)
        filled = np.zeros(int(spans_of.sum()) * SPAN, np.uint8)
        starts = np.concatenate([[0], np.cumsum(spans_of)[:-1]]) * SPAN
        for text, start in zip(texts, starts):
            filled[start:start + len(text)] = np.frombuffer(text, np.uint8)
        spans = filled.reshape(-1, SPAN)
        real = np.minimum(SPAN, np.repeat(sizes, spans_of) - (np.arange(len(owner)) - np.repeat(starts // SPAN, spans_of)) * SPAN)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(spans), at_once):
            chances = self.positions(np.ascontiguousarray(spans[i:i + at_once].T))
            counted = np.arange(SPAN)[:, None] < real[i:i + at_once]
            np.add.at(total, owner[i:i + at_once], np.einsum("tls,ts->sl", chances, counted.astype(np.float32)))
        return total / sizes[:, None]


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def fit_language_model(labelled: DataFrame, docs_per_language: int = 400, spans_per_doc: int = 12) -> ByteGru | None:
    """Train on ``doc_id, text, lang``; None if no row has a language and a letter.

    The network is fitted to a bounded sample: about ``docs_per_language`` documents of each
    language, picked by a hash of their id, and up to ``spans_per_doc`` spans evenly spaced
    over each of them.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(docs_per_language / n))]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Spans are cut in the tasks, so a few very long texts do not reach this process whole.
    def cut(batch: pa.RecordBatch) -> Iterable[dict]:
        found = [(i, lang, text[start:start + SPAN])
                 for i, text, lang in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist())
                 if has_letter(text)
                 for start in np.unique(np.linspace(0, max(0, len(text) - SPAN), spans_per_doc).astype(int)).tolist()]
        if found:
            yield dict(zip(("doc_id", "lang", "span"), map(list, zip(*found))))

    sample = map_batches(rows.where(draw < share), ["doc_id", "text", "lang"], cut, "doc_id long, lang string, span binary")
    taken = sample.orderBy("doc_id", "lang", "span").toPandas()
    if taken.empty:
        return None
    languages = sorted(taken["lang"].unique())
    model = ByteGru(languages)
    spans = np.stack([np.frombuffer(bytes(s).ljust(SPAN, b" "), np.uint8) for s in taken["span"]])
    # Every language counts alike, however many documents it has.
    labels = taken["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    rng = np.random.default_rng(0)
    even = np.concatenate([rng.choice(np.nonzero(labels == i)[0], 4000) for i in range(len(languages))])
    model.train(spans[even], labels[even])
    return model


def identify(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    A null text, a text without a letter, or a missing model gives ``und`` with score 0.
    """
    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        texts = utf8(batch.column(1))
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if model and t and has_letter(t)]
        waiting = iter(known)
        while part := list(islice(waiting, 500)):
            for i, chances in zip(part, model.read([texts[i] for i in part])):
                best = int(np.argmax(chances))
                names[i], scores[i] = model.languages[best], min(1.0, float(chances[best]))
        yield {"doc_id": batch.column(0), "lang_pred": names, "score": scores}

    return map_batches(docs, ["doc_id", "text"], work, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; every fifth by checksum is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
