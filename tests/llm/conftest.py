"""Small made-up document tables for the corpus jobs."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs or texts."""
    def build(rows, **columns):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def babble():
    """Invented sentences from a seeded generator."""
    def speak(n, seed=0, syllables=("ka", "lo", "mi", "ner", "to", "su", "pra", "vel", "di", "on")):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))
    return speak


#: Rows that every job has to take: null, empty, blank, one letter, one long word, non-ASCII, repeated rows and ids.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "a"), (5, "x" * 5000), (6, "ÀÉ ß 漢字 🙂 " * 3), (7, "same text"),
            (7, "same text"), (7, "other text under the same id"), (None, "no id"), (None, None), (-5, "a\n\na\r\n")]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD_ROWS)
