"""Mixing sources to target weights by balanced (cube-method) sampling.

Each source gets a target size.  Its documents are taken ``target / size`` times each: the
whole part for certain, the fraction as an inclusion probability.  The cube method then
turns the probabilities into decisions: it moves those of three documents at a time along
the direction that changes neither their expected number nor their expected words, until
one reaches 0 or 1.  A source's totals of documents and words so stay balanced.  The last
dozen documents are landed together, by the outcome nearest to both totals.

Blocks of bounded size are balanced side by side; what they leave open is balanced in the
next pass, so a source that holds most rows is shared among many tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.texts import WORD_PATTERN
from tradeflow.operators.ordering import global_row_number
from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
_SETTLED = 1e-9
_SENT_SOURCES = 10_000
_LANDING = 12  # documents of a source whose outcomes are tried out together at the end


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """``source, source_size, documents, target`` per source of ``sized`` (``source, size``).

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` of all words by them.  No target exceeds ``most_repeats`` times its
    source's size; what is cut is shared among the others by weight, again and again.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    numbered = global_row_number(sources, [F.col("source").isNull(), F.col("source")], "n")
    cap = F.col("source_size") * F.lit(float(most_repeats))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("n") - 1) % len(weights) + 1).cast("int"))
    table = numbered.select("source", "source_size", "documents", cap.alias("cap"), weight.alias("weight")).checkpoint()
    wanted = float(table.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level = 0.0  # words per unit of weight; only grows as sources reach their caps
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        cut, open_weight = table.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (cut or 0.0)) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return table.select("source", "source_size", "documents", F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def balance(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Inclusion probabilities after the flight: all but two at most are 0 or 1.

    The sums of ``chances`` and of ``sizes * chances`` do not change.  With ``land`` the
    flight leaves out the last ``_LANDING`` documents, and what is open is then decided so
    that both sums come nearest to what they were.
    """
    p = chances.astype(float).tolist()
    size = sizes.astype(float).tolist()
    undecided = [i for i in range(len(p)) if _SETTLED < p[i] < 1 - _SETTLED]
    in_flight = undecided[:-_LANDING] if land else undecided
    draws = iter(rng.random(len(p)).tolist())
    active: list[int] = []
    for i in in_flight:
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        step = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / s if s > 0 else p[k] / -s for k, s in zip(active, step) if s)
        down = min(p[k] / s if s > 0 else (1 - p[k]) / -s for k, s in zip(active, step) if s)
        move = up if next(draws) * (up + down) < down else -down
        for k, s in zip(active, step):
            p[k] += move * s
        active = [k for k in active if _SETTLED < p[k] < 1 - _SETTLED]
    if land and undecided:
        _land(p, size, active + undecided[-_LANDING:])
    settled = np.array(p)
    return np.where(settled <= _SETTLED, 0.0, np.where(settled >= 1 - _SETTLED, 1.0, settled))


def _land(p: list[float], size: list[float], rest: list[int]) -> None:
    """Decide the few documents of ``rest`` by trying every outcome."""
    chance, words = np.array([p[k] for k in rest]), np.array([size[k] for k in rest])
    outcomes = np.arange(1 << len(rest))[:, None] >> np.arange(len(rest)) & 1
    moved = outcomes - chance
    off = np.abs(moved @ words) / max(1.0, words.mean()) + 0.1 * np.abs(moved.sum(axis=1))
    for k, taken in zip(rest, outcomes[np.argmin(off)]):
        p[k] = float(taken)


def _fly(block: pd.DataFrame) -> pd.DataFrame:
    """Balance one block; ``land`` tells whether it holds all that its source has left open."""
    block = block.sort_values(["spread", "key", "size"], kind="stable").reset_index(drop=True)
    rng = np.random.default_rng(abs(int(block["spread"].iloc[0])))
    block["chance"] = balance(block["size"].to_numpy(), block["chance"].to_numpy(), rng, bool(block["land"].iloc[0]))
    return block


def _key(of: str = "") -> Column:
    """The ``doc_id``, or a hash of the row's text and source where it has none."""
    return F.coalesce(F.col(f"{of}doc_id").cast("long"), F.xxhash64(f"{of}text", f"{of}source"))


def _joined(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source's row in the checkpointed table ``sources``.

    Sources are few as a rule, and then sent to all tasks; more than ``_SENT_SOURCES`` meet
    their rows in a shuffle, in which large sources are split.
    """
    named = sources.withColumnRenamed("source", "of")
    named = F.broadcast(named) if sources.count() <= _SENT_SOURCES else named
    return rows.join(named, rows["source"].eqNullSafe(named["of"])).drop("of")


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = 1.5,
        most_repeats: float = 2.0, block_rows: int = 4096) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id, source, size, source_size, target, times, key`` with one row per row of
    ``docs``: ``size`` is the number of words (0 for null), ``times`` the number of copies, and
    ``key`` the ``doc_id`` or, without one, a hash of the text and source.
    Choices depend on the rows alone, so a rerun takes the same documents.  A source without
    a word has target 0; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select("doc_id", _key().alias("key"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
                        .alias("size")).checkpoint()
    targets = source_targets(sized, weights, total_share, most_repeats).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (_joined(sized, targets)
            .withColumn("whole", F.floor(rate + F.lit(_SETTLED)).cast("long"))
            .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
            .withColumn("spread", F.xxhash64("key", "size")))
    done, open_rows = [], rows
    crowded = True
    while crowded:
        held = open_rows.groupBy("source").agg(F.count(F.lit(1)).alias("held")).checkpoint()
        crowded = (held.agg(F.max("held")).first()[0] or 0) > block_rows
        blocks = F.ceil(F.col("held") / F.lit(block_rows))
        # A source lands as soon as one block holds all of its open rows, however many others have.
        flown = (_joined(open_rows, held)
                 .withColumn("block", F.pmod(F.col("spread"), blocks)).withColumn("land", blocks == 1).drop("held")
                 .groupBy("source", "block").applyInPandas(_fly, _in_blocks(rows)).drop("block", "land").checkpoint())
        done.append(flown.where("chance in (0D, 1D)") if crowded else flown)
        open_rows = flown.where("chance not in (0D, 1D)")
    done = reduce(DataFrame.unionByName, done)
    return done.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("whole") + F.col("chance").cast("long")).alias("times"), "key")


def _in_blocks(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", block bigint, land boolean"


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Rows that share a ``doc_id``, or have none and share text and source, also share the
    largest of their counts.
    """
    name = [F.col("doc_id").isNull().alias("unnamed"), F.col("key").alias("row_key")]
    times = mix(docs, **options).where("times > 0").groupBy(*name).agg(F.max("times").cast("int").alias("times"))
    copies = times.select("unnamed", "row_key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy")).alias("copies")
    taken = docs.alias("docs")
    same = ((F.col("docs.doc_id").isNull() == F.col("copies.unnamed"))
            & (_key("docs.") == F.col("copies.row_key")))
    return taken.join(copies, same).select("docs.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")
