"""Finding stretches of a text that repeat with a period, and collapsing them.

A run is a stretch of words with smallest period ``p``, at least ``TIMES`` periods long, that no
neighbouring word extends.  Every run holds its own smallest rotation (a Lyndon word) of length
``p``, and at one of its places that is also the longest Lyndon word starting there, under the
order of the words or under the opposite order.  Those longest Lyndon words come from the grouping
phase of Baier's suffix sorter: it splits groups of suffixes until each group's common prefix is
the Lyndon word that its suffixes start with.  Both orders are sorted so, and each Lyndon word
followed by an equal one is extended to both sides as far as words one period apart agree.

Only stretches in which every short word sequence occurs twice in the text can hold a run; others
are left out before sorting.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.texts import map_batches, utf8

SHORTEST = 24  # words
TIMES = 3
# A run is at least two periods and this many words long, so such sequences occur in it twice.
SEQUENCE = 8
AT_ONCE = 1000  # texts


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place of ``symbols``."""
    by_symbol: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols, 1):
        by_symbol.setdefault(symbol, []).append(place)
    # Groups of suffixes, their common prefix's length, and their neighbours in the order.
    members = [by_symbol[s] for s in sorted(by_symbol)]
    width = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * (len(symbols) + 1)
    for g, places in enumerate(members):
        for place in places:
            group[place] = g
    found = [0] * (len(symbols) + 1)
    # Leads to the nearest place, here or before, whose group still waits; 0 stands before the text.
    waiting = list(range(len(symbols) + 1))
    highest = len(members) - 1
    while highest >= 0:
        size = width[highest]
        current = [place for place in members[highest] if group[place] == highest]
        for place in current:
            found[place] = size
            waiting[place] = place - 1
        followed: dict[int, int] = {}  # how often this group's prefix follows a lower suffix's own
        for place in current:
            at = waiting[place]
            while waiting[at] != at:
                waiting[at] = at = waiting[waiting[at]]
            if at:
                followed[at] = followed.get(at, 0) + 1
            waiting[place] = at
        split: dict[tuple[int, int], list[int]] = {}
        for place, times in followed.items():
            split.setdefault((group[place], times), []).append(place)
        last = -1
        for old, times in sorted(split):
            # More repeats mean a higher suffix; all of them come right above the rest of their group.
            under = len(members) - 1 if last == old else old
            new = len(members)
            members.append(split[old, times])
            width.append(width[old] + times * size)
            below.append(under)
            above.append(above[under])
            below[above[under]] = above[under] = new
            for place in members[new]:
                group[place] = new
            last = old
        highest = below[highest]
    return found[1:]


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of both arrays are equal."""
    at, size, most = 0, 32, min(len(a), len(b))
    while at < most:
        end = min(most, at + size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, size = end, 2 * size
    return most


def find_runs(words: np.ndarray, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of the numbered ``words``, by start and period.

    A run is at least ``shortest`` words and ``times`` periods long; ``times`` is 3 or more.
    """
    places = np.arange(len(words))
    runs = set()
    for order in (words, -words):
        period = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        fits = places + 2 * period <= len(words)
        at, p = places[fits], period[fits]
        # A second equal word must follow: compare its ends and its middle first.
        same = (words[at] == words[at + p]) & (words[at + p - 1] == words[at + 2 * p - 1]) & (words[at + p // 2] == words[at + p + p // 2])
        seen: dict[int, int] = {}  # by period, up to where words one period apart have been compared
        for i, q in zip(at[same].tolist(), p[same].tolist()):
            if i < seen.get(q, 0):
                continue
            stop = i + _agree(words[i:], words[i + q:])
            start = i - _agree(words[:i][::-1], words[q:i + q][::-1])
            seen[q] = stop
            if stop + q - start >= max(shortest, times * q):
                runs.add((start, stop + q - start, q))
    return sorted(runs)


def _stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Places from where to where runs may lie; ``texts`` numbers each word's text."""
    count = len(words) - SEQUENCE + 1
    if count < 1:
        return []
    spread = np.random.default_rng(0).integers(1 << 63, size=SEQUENCE, dtype=np.uint64) | np.uint64(1)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    key = texts[:count].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    for i, factor in enumerate(spread):
        key += mixed[i:count + i] * factor
    # Equal sequences have equal keys; a chance meeting of others only adds a place to look at.
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(count + 2, dtype=np.int8)
    twice[order[1:][same] + 1] = 1
    twice[order[:-1][same] + 1] = 1
    inside = texts[:count] == texts[SEQUENCE - 1:]
    twice[1:-1] &= inside
    change = np.diff(twice)
    starts, stops = np.nonzero(change == 1)[0], np.nonzero(change == -1)[0] + SEQUENCE - 1
    long = stops - starts >= SHORTEST
    return list(zip(starts[long].tolist(), stops[long].tolist()))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, kept`` for every row of ``docs``, from its whole text.

    ``runs`` lists start, length and period of each run, in words, by start and period; ``kept`` is
    the text (UTF-8 words joined by spaces) with only the first period of each run.  A word in
    several runs stays only if it is in the first period of all of them.  Null and empty texts have no words and
    no runs.  Repeated rows stay, and other columns take no part.
    """
    def work(batch: pa.RecordBatch) -> Iterable[dict]:
        for i in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(i, AT_ONCE)
            split = [(text or b"").split() for text in utf8(part.column(1))]
            first = list(accumulate(map(len, split), initial=0))
            coded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
            texts = np.repeat(np.arange(len(split)), np.diff(first))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for start, stop in _stretches(coded, texts):
                text = int(texts[start])
                runs[text] += [(start - first[text] + at, length, period) for at, length, period in find_runs(coded[start:stop].astype(np.int64))]
            for text, found in enumerate(runs):
                if found:
                    repeats = np.zeros(len(split[text]) + 1, np.int64)
                    for start, length, period in found:
                        repeats[start + period] += 1
                        repeats[start + length] -= 1
                    split[text] = [split[text][i] for i in np.nonzero(np.cumsum(repeats[:-1]) == 0)[0].tolist()]
            yield {"doc_id": part.column(0), "kept": list(map(b" ".join, split)),
                   "runs": [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]}

    return map_batches(docs, ["doc_id", "text"], work,
                       "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept binary")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, the one with the most repeats, and digests of all runs and the collapsed text."""
    found = collapse_runs(docs)
    # The first run of those with the greatest length / period.
    most = F.aggregate("runs", F.element_at("runs", 1),
                       lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256")))
