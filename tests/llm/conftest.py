from __future__ import annotations

import os

import pytest

#: Invented texts with odd cases: null, empty, blank, control characters, wide spaces, copies and near copies.
BASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
ODD_TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, BASE + " more"), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "ONE"),
    (9, "É accents über ñandú 日本語 👍🏽"), (10, "é accents über ñandú 日本語 👍🏽"), (11, "a\u2003b \u3000 c\x1cd  <|endoftext|>  x"),
    (12, "long text " * 3000), (13, "x" * 9000), (14, "x" * 9000 + "y"), (15, "12345 !!! ???"), (16, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 w13"),
    (17, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 changed"), (17, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12 changed"), (None, BASE), (None, None), (-3, "ünïcode"),
]  # the repeated and missing ids are meant


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    rows = [(i, t, "xx", 0.5, "n", 1) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, name string, row int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def tables_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
