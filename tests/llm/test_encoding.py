"""Subword encoding and chat formatting: equal to the vocabularies' own encoders, and exact round trips."""

import hashlib
import os
import random

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.conftest import sentence
from tradeflow.llm import chat, pieces
from tradeflow.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def form():
    return chat.TurnFormat()


def test_pieces_equal_the_vocabularys_encoder(spark):
    rng = random.Random(1)
    texts = ["Hello world", "  two  spaces ", "don't stop; 12345 times!", "\u4e2d\u6587 caf\u00e9 \U0001f600", "x", " ", "tab\tand\nline",
             "unbelievableness internationalisation", *[sentence(rng, 30) for _ in range(5)], "a" * 500]
    texts += ["x;\r\ny", "a \r\n b", "\r\r", "\r\n\r\n{\r}", "a\rb \r", "".join(rng.choices("abcde", k=20_000)), "\u4e2d\U0001f600" * 800]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    found = {r.doc_id: r for r in pieces.encode_documents(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i].ids == model.encode(text), text
        assert found[i].round_trip and found[i].n_tokens == len(found[i].ids)


def test_pieces_with_spaces_anywhere(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "the", "\u00e9", " ", "  ", ",", "7", "\n", "\u2581"], [4, 4, 2, 6, 2, 1, 1, 1, 0.3], k=rng.randint(0, 12)))
             for _ in range(2500)]  # more than are encoded at once
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    found = {r.doc_id: r for r in pieces.encode_documents(docs).collect()}
    assert all(r.round_trip for r in found.values())
    # The vocabulary's own encoder takes a space mark in a text for a space.
    assert [t for i, t in enumerate(texts) if "\u2581" not in t and found[i].ids != model.encode(t)] == []


def test_frequent_parts_of_rare_words_gather_no_documents(spark):
    # Every word is rare, but all share their first part and the comma.
    docs = spark.createDataFrame([(i, f"zzuser,{chr(97 + i % 26) * (2 + i // 26)}") for i in range(300)], "doc_id long, text string")
    vocabulary = pieces.Vocabulary.load()
    ensure_checkpoint_dir(spark)
    pieces.learn_frequent(docs, vocabulary, words=5, atoms=10)
    rare = {r.word: r.keys for r in pieces.rare_atoms(docs.coalesce(1), vocabulary).collect()}
    assert len(rare) > 250 and max(map(len, rare.values())) == 1
    found = pieces.encode_documents(docs, pieces.Vocabulary.load()).collect()
    assert len(found) == 300 and all(r.round_trip for r in found)


def test_pieces_with_odd_rows(odd_documents, no_documents):
    found = pieces.encode_documents(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.round_trip for r in found)
    assert {r.n_tokens for r in found if r.doc_id in (0, 1)} == {0}
    assert pieces.encode_documents(no_documents).count() == 0


def test_best_path_over_scored_pieces(spark):
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -9.0, "c": -1.0, "bc": -1.5, "ca": -2.0}

    def best(word):
        if not word:
            return 0.0, ()
        return max((scores.get(word[:n], -1e6) + rest, (word[:n], *parts)) for n in range(1, 4) if n <= len(word)
                   if n == 1 or word[:n] in scores for rest, parts in [best(word[n:])])

    words = ["a", "abc", "cab", "abcabca", "axb", "bca"]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = pieces.segment(table, spark.createDataFrame(list(scores.items()), "piece string, score double"), merges=False)
    cut = {r.word: r.parts.split("\n") for r in found.collect()}
    assert {w: "".join(parts) for w, parts in cut.items()} == {w: w for w in words}
    # Several paths may be equally good.
    assert {w: sum(scores.get(p, -1e6) for p in parts) for w, parts in cut.items()} == pytest.approx({w: best(w)[0] for w in words})


@given(st.text(st.sampled_from("\\#</turn> a\n")) | st.text())
def test_escaping_is_reversible(text):
    written = chat.escape(text)
    assert chat.unescape(written) == text


def test_long_runs_of_one_character(form):
    turn = " " * 1_000_000 + "\\" * 1_000_000 + "###" + "\U0001f600" * 100_001
    tokens, loss = form.encode("assistant", turn)
    assert form.read(tokens, loss)[:3] == ("assistant", turn, turn)


def test_a_million_letters_in_one_piece(spark):
    docs = spark.createDataFrame([(None, "ab" * 500_000), (None, "rare-zqx words"), (1, None)], "doc_id long, text string")
    assert [r.round_trip for r in pieces.encode_documents(docs).collect()] == [True] * 3


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), st.text(st.sampled_from("\\#</turn> ab"))), max_size=4))
def test_no_text_passes_for_a_mark(form, turns):
    for role, text in turns:
        tokens, loss = form.encode(role, text)
        assert [t for t in tokens.tolist() if t in form.marks] == list(form.marks)
        assert form.read(tokens, loss)[:3] == (role, text, text if role == "assistant" else "")


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings, nulls and repeated turn numbers.
    turns = [(1, 1, "assistant", "### \\</turn>"), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, 0, None, ""), (None, 0, "assistant", "x"),
             (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    found = {r.conv_id: r for r in chat.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("user\nhi\nassistant\n### \\</turn>\nassistant\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (12, digest("### \\</turn>"))
    assert (found[2].n_turns, found[2].loss_chars, found[None].loss_chars, found[3].loss_sha256) == (1, 0, 1, digest("samesame"))
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_conversations(empty).count() == 0
