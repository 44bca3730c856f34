"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone house winter market silver garden letter window quiet morning paper bridge never always".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if rng.random() < 0.1 else "") + ("\n" if rng.random() < 0.06 else "") for _ in range(words))


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty and blank texts, repeated rows, ties, signs beyond ASCII and a long text."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randint(1, 160)), "en", f"s{i % 4}", 10) for i in range(60)]
    rows += [rows[3], rows[3], (None, rows[4][1], None, None, None), (None, None, None, None, None)]
    rows += [
        (100, "", "en", "s1", 0), (101, " \n\t ", "de", "s2", 4), (102, None, "fr", None, None), (103, "Ünïcode  　 🎉 naïve text\x0b!", "x", "", 3),
        (104, prose(rng, 30_000), "en", "s0", 10**9), (105, "a", None, "s9", -1), (106, "The THE the\r\nthe the The", "en", "s1", 5),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
