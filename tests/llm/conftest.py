import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, n int, kept string, times int"
VOCABULARY = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "vi") for c in ("", "n", "ra", "st")]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, columns named like the operators' own."""
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "\u2581 a\u2581b", "one", "\u00e9\u4e2d\u6587 \U0001f600\u00a0x", sentence(rng, 120_000), "#$% " * 80]
    texts += [sentence(rng, 70) for _ in range(20)]
    rows = [(i, text, "xx", f"s{i % 3}", len(text or ""), "5", 1, "k", 2) for i, text in enumerate(texts)]
    rows += [(None,) * 9, (None, texts[10], None, None, None, None, None, None, None), (50, texts[10], None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows + rows[8:10], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
