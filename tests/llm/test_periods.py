"""Runs of repeating words against a search by brute force."""

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeflow.llm import periods

SYMBOLS = st.lists(st.integers(0, 3), max_size=30)


def plain_runs(words, shortest, times):
    """Try each period in turn, and keep a stretch if no smaller period fits it."""
    runs = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            part = words[start:stop + period]
            if len(part) >= max(shortest, times * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                runs.append((start, len(part), period))
            start = max(stop, start + 1)
    return sorted(runs)


@given(SYMBOLS)
def test_longest_lyndon_words(symbols):
    ends = [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) for i in range(len(symbols))]
    assert periods.lyndon_lengths(symbols) == [end - i for i, end in enumerate(ends)]


@given(SYMBOLS, st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(0, 6), SYMBOLS)
def test_runs(before, part, times, after):
    words = before + part * times + after
    for shortest, least in ((3, 3), (8, 3), (2, 4)):
        assert periods.find_runs(np.array(words, dtype=np.int64), shortest, least) == plain_runs(words, shortest, least)


def expected_row(doc_id, text):
    words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = plain_runs(words, 24, 3) if len(set(words)) < 40 else []
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def test_documents(spark, odd_documents, no_documents):
    rng = random.Random(3)
    texts = ["x " * 24, "x " * 23, "a b " * 12 + "c", "q\n" + "a b c d e f g h " * 3, "a b c d e f g h " * 2 + "a b c d e f g", None, "", "x " * 30 + "y x " * 20]
    for _ in range(40):
        part = [rng.choice("abc") for _ in range(rng.randint(1, 12))]
        texts.append(" ".join(rng.choices("abcd", k=rng.randint(0, 20)) + part * rng.randint(1, 9) + rng.choices("abcd", k=rng.randint(0, 20))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, periods.describe_runs(docs).collect())) == [expected_row(i, text) for i, text in enumerate(texts)]

    rows = periods.describe_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.collapsed_sha256 for r in rows if r.doc_id in (0, 1, 2)} == {hashlib.sha256(b"").hexdigest()}
    assert {r.n_runs for r in rows if r.doc_id == 7} == {1}  # one sign group, over and over
    assert periods.describe_runs(no_documents).count() == 0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=80), min_size=1, max_size=6))
def test_no_run_lies_outside_the_stretches(texts):
    words = np.array([w for text in texts for w in text], dtype=np.int32)
    stretches = periods._stretches(words, np.repeat(np.arange(len(texts)), list(map(len, texts))))
    at = 0
    for text in texts:
        for start, length, _ in plain_runs(text, periods.SHORTEST, periods.TIMES):
            assert any(a <= at + start and at + start + length <= b for a, b in stretches)
        at += len(text)
