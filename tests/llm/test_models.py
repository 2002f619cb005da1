"""Trained models on held-out made-up texts, and exact search against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import sentence
from tradeflow.llm import bitslice, langid, lm

# Two made-up languages that share most letters.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["ak", "ol", "im", "ut", "er"]}


def spoken(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = langid.ByteGru(["a", "b", "c"], hidden=3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    spans, labels = rng.integers(0, 5, (6, 4)).astype(np.uint8), np.array([0, 2, 1, 0])
    loss = lambda: -np.log(model.positions(spans)[:, labels, np.arange(4)]).mean()
    for name, slope in model.gradients(spans, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight = model.weights[name]
        kept = weight[at]
        weight[at] = kept + 1e-3
        above = loss()
        weight[at] = kept - 1e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=0.02), name
        weight[at] = kept


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, spoken(rng, lang), lang) for i in range(300) for lang in [rng.choice(["aa", "bb"])]]
    model = langid.fit_language_model(spark.createDataFrame(rows[:200] + [(None, None, "aa"), (7, "12", None)], "doc_id long, text string, lang string"))
    held = spark.createDataFrame([(i, text) for i, text, _ in rows[200:]] + [(1000, None), (1001, "12 !"), (1002, ""), (1003, spoken(rng, "bb", 30_000))],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in langid.identify(held, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[200:]) >= 97
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_of_odd_rows(odd_documents, no_documents):
    assert langid.identify(odd_documents, langid.fit_language_model(odd_documents)).count() == odd_documents.count()
    assert langid.fit_language_model(no_documents) is None
    assert {r.lang_pred for r in langid.identify(odd_documents, None).collect()} == {"und"}


def scored(docs, training, **options):
    counts = lm.count_words(training).checkpoint()
    lexicon = lm.build_lexicon(counts, **options)
    return {r.doc_id: r for r in lm.score_texts(docs, counts, lexicon, lm.fit_predictor(training, lexicon)).collect()}


@pytest.mark.parametrize("frequent_words", [200_000, 20])
def test_word_scores(spark, frequent_words):
    rng = random.Random(2)
    # Each word is mostly followed by the same next one, which single counts cannot tell.
    chain = sentence(rng, 40).split()
    texts = [" ".join(chain[(start + i) % 40] for i in range(50)) for start in rng.choices(range(40), k=400)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = [None, "", "Never seen\u00a0before", texts[0].upper(), " ".join(chain[5:30])]
    found = scored(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training, frequent_words=frequent_words)
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(asked):
        tokens = [*(text or "").lower().split(" "), ""] if text else [""]
        assert (found[i].n_tokens, found[i].n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
    assert found[3].score > found[3].base_score + 10 and found[4].score > found[4].base_score + 5


def test_word_scores_with_odd_rows(odd_documents, no_documents):
    counts = lm.count_words(odd_documents)
    lexicon = lm.build_lexicon(counts)
    found = lm.score_texts(odd_documents, counts, lexicon, lm.fit_predictor(odd_documents, lexicon))
    assert found.count() == odd_documents.count()
    assert scored(no_documents, no_documents) == {}


def test_network_learns_from_documents_outside_the_first_ones(spark):
    rng = random.Random(4)
    chain = sentence(rng, 40).split()
    follow = lambda step: " ".join(chain[i * step % 40] for i in range(50))
    # Documents are picked by a hash of their id: those without an id never are.
    rows = [(None, follow(3))] * 3000 + [(i, follow(1)) for i in range(3000)]
    training = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    lexicon = lm.build_lexicon(lm.count_words(training))
    first = lm.fit_predictor(training.where("doc_id is not null"), lexicon, first_docs=50)
    both = lm.fit_predictor(training, lexicon, first_docs=50)
    unseen = lm.with_context([lexicon.read(follow(3).encode())[1]])
    assert both.log_chances(*unseen).sum() > first.log_chances(*unseen).sum() + 10


def test_class_chances_sum_to_one():
    model = lm.ClassPredictor(np.arange(lm.CLASSES))
    context = np.repeat([[lm.START, 3, 5]], lm.CLASSES, axis=0)
    assert np.exp(model.log_chances(context, np.arange(lm.CLASSES))).sum() == pytest.approx(1, abs=1e-5)


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((700, 12)).astype(np.float32)
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 12), (900, None), (1000, [float("nan")] * 12), (1100, [1.0, None]), (1200, [float("inf")] * 12), rows[5]]
    table = bitslice.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = bitslice.top_matches(table, table.where("vec_id % 100 = 0"), block_rows=150, block_queries=3).collect()
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 700, 100):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_top_matches_of_few_vectors(spark):
    table = bitslice.integer_vectors(spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (2, [0.5])], "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, bitslice.top_matches(table, table.where("vec_id = 0")).collect())) == [(0, 1, 2, 1024 * 512), (0, 2, 1, -1024 * 1024)]
    none = table.where("vec_id > 5")
    assert bitslice.top_matches(none, none).count() == 0
