"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [
    None, "", " \n\t ", "word", "two words", "Ünïcödé wörds, 東京 \U0001f600 and more",
    "a b c a b c a b c\na b c a b c a b c\nx\n\nx\ny",
    "same text here, twice in the table", "same text here, twice in the table",
    "tab\tand\x0bvertical\x0cfeed\r\nlines\u00a0with\u2003other spaces",
    "long " * 60_000, "x" * 100_000, "it's they'll  don't   \n\n  12345 ?!?  ",
]


def made_up_texts(n: int = 120, seed: int = 1) -> list[str]:
    """Texts of random words; about half are near copies of an earlier one."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    texts: list[str] = []
    for _ in range(n):
        if texts and rng.random() < 0.5:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = rng.choices(vocabulary, k=rng.randint(40, 300))
            words = [w + "\n" if rng.random() < 0.05 else w for w in words]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under ids that may be NULL or repeat, with columns named like internal ones."""
    rows = [(i, t, i, "a", None, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", 1, "a", None, "x"), (None, None, None, None, None, None), rows[7], rows[4], (4, "another text", 0, "", 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, row string, size int, fingerprint string")


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
