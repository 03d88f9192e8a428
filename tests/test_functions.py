"""Golden cases for the column functions (labels, cleaning, tokenizers, keyed draws)."""

import math

import pytest
from pyspark.sql import functions as F

from botsift.functions import keyed, labels
from botsift.functions import text as tx


def one(spark, col, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("out")).first()["out"]


@pytest.mark.parametrize("raw,expected", [("1", 1), (" 0 ", 0), ("1.0", None), ("junk", None), (None, None),
                                          ("2", 2), ("-1", -1), ("+7", 7), ("", None), ("99999999999", None)])
def test_label_as_int(spark, raw, expected):
    assert one(spark, labels.label_as_int("s"), raw) == expected


@pytest.mark.parametrize("raw,expected", [("1", 1), (" 1", 1), ("0 ", 0), ("1.0", None), ("2", None),
                                          ("bot", None), (None, None), ("\t0\n", 0)])
def test_post_class(spark, raw, expected):
    assert one(spark, labels.post_class("s"), raw) == expected


def test_clean_text_example(spark):
    assert one(spark, tx.clean_text("s"), "RT @a: Ciao, l'Italia! #x http://t.co/Ab") == "rt @a ciao l'italia #x httptcoab"


def test_artifacts_deleted_in_order(spark):
    # made-up mis-decoded text for the test
    assert one(spark, tx.strip_artifacts("s"), "a_„Žb mañana") == "ab maana"
    assert one(spark, tx.strip_artifacts("s"), "x_„ñy_„z") == "xyz"


def test_punctuation_keeps_hash_at_apostrophe(spark):
    assert one(spark, tx.strip_punctuation("s"), "#a @b c'd!? e_f [g] {h}") == "#a @b c'd ef g h"


def test_counts(spark):
    row = spark.createDataFrame([("##a b@c.d @e",)], "s string").select(
        tx.word_count("s").alias("w"), tx.char_count("s", "#").alias("h"), tx.char_count("s", "@").alias("m")).first()
    assert (row.w, row.h, row.m) == (3, 2, 2)
    assert one(spark, tx.word_count("s"), "a b c") == 3  # no-break space separates words


CASES = [
    # text, simple, whitespace, nonword
    (" A  b ", ["", "a", "", "b"], ["a", "b"], ["a", "b"]),
    ("", [""], [], []),
    ("  ", [], [], []),
    ("x,y,z", ["x,y,z"], ["x,y,z"], ["x", "y", "z"]),
    ("Perché città #x @y", ["perché", "città", "#x", "@y"], ["perché", "città", "#x", "@y"],
     ["perch", "citt", "x", "y"]),
    ("a b", ["a b"], ["a b"], ["a", "b"]),
]


@pytest.mark.parametrize("text,simple,ws,nonword", CASES)
def test_tokenizers(spark, text, simple, ws, nonword):
    assert one(spark, tx.tokens_simple("s"), text) == simple
    assert one(spark, tx.tokens_whitespace("s"), text) == ws
    assert one(spark, tx.tokens_nonword("s"), text) == nonword
    assert one(spark, tx.tokens_match("s"), text) == nonword


@pytest.mark.parametrize("text", [t for t, *_ in CASES] + ["tab\there\r\nnew\x0bline\x0cfeed end  "])
def test_tokenizers_agree_with_spark_ml(spark, text):
    from pyspark.ml.feature import RegexTokenizer, Tokenizer

    df = spark.createDataFrame([(text,)], "s string")
    simple = Tokenizer(inputCol="s", outputCol="t").transform(df).first()["t"]
    ws = RegexTokenizer(inputCol="s", outputCol="t").transform(df).first()["t"]
    nonword = RegexTokenizer(inputCol="s", outputCol="t", pattern="\\W").transform(df).first()["t"]
    assert one(spark, tx.tokens_simple("s"), text) == simple
    assert one(spark, tx.tokens_whitespace("s"), text) == ws
    assert one(spark, tx.tokens_nonword("s"), text) == nonword


def test_keyed_uniform_known_value(spark):
    u = spark.createDataFrame([(7,)], "id bigint").select(keyed.keyed_uniform("id", "split", 100)).first()[0]
    assert u == pytest.approx(0.2603041718248278, abs=1e-15)


def test_poisson_table_and_counts(spark):
    table = keyed.poisson_cdf_table(0.34)
    assert table[0] == pytest.approx(math.exp(-0.34))
    assert table[-1] > 1 - 2 ** -32
    us = [0.0, 0.5, 0.72, 0.96, 0.9996, 0.999999, 1 - 2 ** -32]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r[0] for r in df.select(keyed.poisson_count(F.col("u"), 0.34)).collect()]

    def least_k(u, mean=0.34):
        k, cdf = 0, math.exp(-mean)
        while cdf < u:
            k += 1
            cdf += math.exp(-mean) * mean ** k / math.factorial(k)
        return k

    assert got == [least_k(u) for u in us]
    assert got[:4] == [0, 0, 1, 2]
