"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, at int"


@pytest.fixture
def table(spark):
    """Builds a documents table from ``(doc_id, text)`` or longer rows, with two extra columns."""

    def build(rows):
        full = [
            (r[0], r[1], *(r[2:4] or ("en", "web")), None if r[1] is None else len(r[1]), "x", 7) for r in rows
        ]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture
def prose():
    """``prose(seed, words)``: made-up words, different from seed to seed."""

    def write(seed, words):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choices("abcdeghiklmnorstué", k=rnd.randint(2, 9))) for _ in range(words))

    return write


@pytest.fixture
def odd_rows(prose):
    """NULL, empty, blank, very long and repeated texts, and one with wide characters."""
    return [
        (900, None), (901, ""), (902, " \n\t "), (903, prose(1, 30_000)), (904, "é€😀  x"),
        (905, prose(2, 80)), (905, prose(2, 80)), (906, "one two"), (907, None),
    ]
