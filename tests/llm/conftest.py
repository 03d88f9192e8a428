import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

#: Odd texts, made up for the tests: nulls, blanks, controls, mixed scripts, ties and one very long text.
LONG = " ".join(f"word{i % 977} über{i % 311}" for i in range(30_000))
ODD_TEXTS = [
    None, "", "   ", "\n\t\n", "x", "One two", "one  TWO", "...", "\x00\x01", "é", "日本語 テキスト", "a b   c", "# $ % & | < >",
    "same line\nsame line\nother\nsame line", "to be or not to be or not to be", "under the MIT license under the MIT licence",
    "Licensed under the Apache License, Version 2.0. CC BY-NC cc-by-nc", "aaaa " * 200, "ab" * 700, LONG, LONG + " end", LONG.upper(),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Each odd text twice, with repeated and null ids and columns whose names operators use too."""
    rows = [(None if i % 11 == 5 else i % 37, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i, "kept", -1)
            for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, items STRING, size INT")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
