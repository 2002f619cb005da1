"""Byte-pair encoding: equal to the tokenizers library on any text."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tradeflow.llm import byte_pairs


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary()


PARTS = ["the", "ing", "a", "b", "É", "İ", "Σ", "'s", "'LL", " ", "\n", " ", "\u0085", "\x1c", "中", "😀", "̧", "12", "<|endoftext|>", "<|STARTOFTEXT|>"]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(), min_size=1, max_size=5))
def test_tokens_equal_the_librarys(library, vocabulary, texts):
    found = vocabulary.encode(pa.array([text.encode() for text in texts], pa.binary()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert found.to_pylist() == expected
    assert [text.decode() for text in vocabulary.decode(found)] == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_merges_take_the_leftmost_lowest_pair():
    rng = random.Random(4)
    merges = {}
    for pair in rng.sample([(a, b) for a in range(12) for b in range(12)], 40):
        merges[pair] = (len(merges), rng.randrange(12))
    for _ in range(300):
        tokens = rng.choices(range(4), k=rng.randint(0, 20))
        plain = tokens[:]
        while ranked := [(merges[pair][0], i) for i, pair in enumerate(zip(plain, plain[1:])) if pair in merges]:
            i = min(ranked)[1]
            plain[i:i + 2] = [merges[plain[i], plain[i + 1]][1]]
        assert byte_pairs.merge_pairs(tokens, merges) == plain


def test_a_very_long_word(library, vocabulary):
    word = "".join(random.Random(1).choices("abcde", k=200_000))
    assert vocabulary.encode(pa.array([word.encode()], pa.binary())).to_pylist()[0] == library.encode(word, add_special_tokens=False).ids


def test_documents(spark, odd_documents, no_documents, library, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        expected.append((row.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    found = map(tuple, byte_pairs.document_tokens(spark, str(tmp_path)).collect())
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert byte_pairs.encode_documents(no_documents).count() == 0
