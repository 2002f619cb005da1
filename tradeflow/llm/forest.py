"""Quality rules: an isolation forest over rule statistics of documents.

Each document is described by what simple text rules measure: its words, symbols, repeated
lines and phrases, capitals, punctuation.  Isolation trees split a small random sample of
documents at random until each stands alone; documents that random splits isolate after few
steps are anomalous.  Labelled rows say which statistics tell bad documents from good ones, and
from which score on a document counts as bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.texts import map_batches, utf8
from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SPACES = b" \t\n\v\f\r"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_PUNCTUATION = b"!?;:()[]{}\"'/\\@=_+-"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "capital_share", "digit_share", "punctuation_share",
          "word_length")
# What the trees split on if no labelled rows can tell.
_USUAL = ("symbol_share", "repeat_share", "capital_share", "punctuation_share", "word_length")
STATISTICS = ", ".join([f"{c} long" for c in COUNTS] + [f"{s} double" for s in SHARES])


def _without(text: bytes, characters: bytes) -> int:
    """How many of ``characters`` the text holds."""
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words covered by a window of ``window`` words that the text holds twice or more."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    starts = np.fromiter((seen[run] > 1 for run in runs), bool, len(runs))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[i:len(runs) + i] |= starts
    return int(covered.sum())


def statistics_of(text: bytes | None) -> tuple:
    """The rule statistics of one UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    n = len(words)
    characters = len(text) - _without(text, bytes(range(128, 192)))  # continuation bytes
    word_chars = characters - _without(text, _SPACES)
    symbols = _without(text, SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    upper = _without(text, _UPPER)
    chars = max(1, word_chars)
    return (n, word_chars, symbols, dup_lines, repeats, symbols / chars, dup_lines / max(1, len(lines)),
            repeats / max(1, n), upper / max(1, upper + _without(text, _LOWER)), _without(text, _DIGITS) / chars,
            _without(text, _PUNCTUATION) / chars, word_chars / max(1, n))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the rule statistics of every row's whole text."""
    names = (*COUNTS, *SHARES)

    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        columns = zip(*map(statistics_of, utf8(batch.column(1)))) if batch.num_rows else [[]] * len(names)
        yield {"doc_id": batch.column(0), **dict(zip(names, map(list, columns)))}

    return map_batches(docs, ["doc_id", "text"], work, f"doc_id long, {STATISTICS}")


class IsolationForest:
    """Random trees in arrays: ``feature < 0`` marks a leaf, whose depth is in ``value``."""

    def __init__(self, sample: np.ndarray, trees: int = 100, tree_rows: int = 256, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(min(tree_rows, max(2, len(sample)))))))
        size = 2 ** (self.depth + 1) - 1
        self.feature = np.full((trees, size), -1, dtype=np.int16)
        self.value = np.zeros((trees, size))
        self.usual = _mean_path(min(tree_rows, len(sample)))
        for t in range(trees):
            rows = sample[rng.choice(len(sample), min(tree_rows, len(sample)), replace=False)]
            self._grow(t, 0, 0, rows, rng)

    def _grow(self, t: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.nonzero(high > low)[0]
        if depth == self.depth or len(rows) <= 1 or not len(varied):
            self.value[t, node] = depth + _mean_path(len(rows))
            return
        f = int(rng.choice(varied))
        cut = rng.uniform(low[f], high[f])
        self.feature[t, node], self.value[t, node] = f, cut
        below = rows[:, f] < cut
        self._grow(t, 2 * node + 1, depth + 1, rows[below], rng)
        self._grow(t, 2 * node + 2, depth + 1, rows[~below], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row from 0 to 1: 2 to the power of minus its relative mean path."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 2 - (rows[every, f] < value[node]))
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _mean_path(n: int) -> float:
    """Mean depth at which an unsuccessful search in a random tree of ``n`` rows ends."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def _features(columns: dict[str, np.ndarray], names: tuple[str, ...]) -> np.ndarray:
    """The named statistics as the trees split them.

    Shares go in as logarithms, since the step from none to a few per cent matters more than
    the next one.
    """
    return np.stack([columns[name] if name == "word_length" else np.log(0.02 + columns[name]) for name in names], axis=1)


def choose_statistics(columns: dict[str, np.ndarray], good: np.ndarray, grown: np.ndarray, max_good_rejected: float,
                      at_most: int = 4000, trees: int = 50) -> tuple[str, ...]:
    """The statistics with which a forest rejects most bad rows at the same limit for good ones.

    Starts from all and leaves out one after the other, as long as that rejects more.  A
    forest is grown on the rows ``grown`` and tried on ``at_most`` rows of each kind.
    """
    tried = [rows[::-(-len(rows) // at_most)] for rows in (np.nonzero(good)[0], np.nonzero(~good)[0])]

    def rejected(names: tuple[str, ...]) -> int:
        rows = _features(columns, names)
        forest = IsolationForest(rows[grown], trees)
        usual, bad = (forest.score(rows[part]) for part in tried)
        return int((bad > np.sort(usual)[-1 - int(max_good_rejected * len(usual))]).sum())

    names, most = SHARES, rejected(SHARES)
    while len(names) > 1:
        found, fewer = max(((rejected(rest), rest) for rest in (tuple(n for n in names if n != out) for out in names)), key=lambda x: x[0])
        if found <= most:
            break
        names, most = fewer, found
    return names


@dataclass
class QualityModel:
    """A forest, the statistics it splits on and the anomaly score from which a document is rejected."""

    forest: IsolationForest
    statistics: tuple[str, ...]
    threshold: float

    def verdicts(self, stats: DataFrame) -> DataFrame:
        """``stats`` rows as ``doc_id``, the five counts, ``base_failed``, ``kept``, ``anomaly``."""
        def work(batch: pa.RecordBatch) -> Iterable[dict]:
            if not batch.num_rows:
                return
            columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in (*COUNTS, *SHARES)}
            anomaly = self.forest.score(_features(columns, self.statistics))
            failed = base_failed(columns["n_words"], columns["n_repeat_words"])
            yield {"doc_id": batch.column("doc_id"), **{name: columns[name] for name in COUNTS},
                   "base_failed": failed, "kept": ~failed & (anomaly < self.threshold), "anomaly": anomaly}

        return map_batches(stats, ["doc_id", *COUNTS, *SHARES], work,
                           "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                           + ", base_failed boolean, kept boolean, anomaly double")


def base_failed(n_words, n_repeat_words):
    """The fixed rule: too few words, or most of them in repeated phrases."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def fit_quality_model(stats: DataFrame, labels: DataFrame, sample_rows: int = 20_000, bad_share: float = 0.03,
                      max_good_rejected: float = 0.005) -> QualityModel:
    """Grow the forest on labelled rows and calibrate its threshold.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The trees see at most about
    ``sample_rows`` good rows, picked by a hash of their id, and so many bad ones that these
    stay rare (``bad_share``), as isolation needs.  What they split on is chosen with up to
    ``sample_rows`` bad rows.  The threshold is the lowest that rejects at
    most ``max_good_rejected`` of all good rows; it is counted over every labelled row that
    passes the fixed rule.  Without labelled good rows the forest is grown on all rows and
    only the fixed rule rejects.
    """
    passed = stats.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    good = F.col("quality") == 1
    rated = (passed.join(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
             .select(good.alias("good"), "doc_id", *COUNTS, *SHARES))
    counts = {row["good"]: row["count"] for row in rated.groupBy("good").count().collect()}
    calibrated = counts.get(True, 0) > 0
    if not calibrated:
        rated, counts = passed.withColumn("good", F.lit(True)), {True: max(1, passed.count())}
    wanted = min(sample_rows, counts[True])
    bad = max(1, counts.get(False, 0))
    chance = F.when(F.col("good"), F.lit(wanted / counts[True])).otherwise(F.lit(sample_rows / bad))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = (rated.where(draw < chance).orderBy("doc_id", *COUNTS)
              .select("good", (F.col("good") | (draw < F.lit(wanted * bad_share / bad))).alias("grown"), *SHARES).toPandas())
    columns = {name: sample[name].to_numpy() for name in SHARES}
    good_rows, grown = sample["good"].to_numpy(bool), sample["grown"].to_numpy(bool)
    statistics = choose_statistics(columns, good_rows, grown, max_good_rejected) if good_rows.any() and not good_rows.all() else _USUAL
    rows = _features(columns, statistics)[grown]
    forest = IsolationForest(rows if len(rows) else np.zeros((1, len(statistics))))
    if not calibrated:
        return QualityModel(forest, statistics, np.inf)
    scored = QualityModel(forest, statistics, np.inf).verdicts(rated.where("good"))
    steps = 1000
    seen = dict(scored.groupBy(F.floor(F.col("anomaly") * steps).alias("step")).count().collect())
    allowed, step = max_good_rejected * counts[True], steps + 1
    while step > 0 and (allowed := allowed - seen.get(step - 1, 0)) >= 0:
        step -= 1
    return QualityModel(forest, statistics, step / steps)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs``, from a model fitted on its labelled rows.

    Null and empty texts have no words and fail the fixed rule.  Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = rule_statistics(docs).checkpoint()
    return fit_quality_model(stats, labels).verdicts(stats)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass; rows without a ``doc_id`` cannot be named and stay."""
    rejected = judge_documents(docs, labels).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the quality verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
