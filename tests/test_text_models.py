"""Vocabulary, naive Bayes and hashing on small corpora built here."""

import math
import struct

import pytest
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.operators import terms as tm
from botsift.operators import textmodel as txm
from botsift.operators.stopwords import StopList

CORPUS = [(1, "love love lol", 0), (2, "love thank", 0), (3, "buy buy buy lol", 1), (4, "buy now", 1)]


@pytest.fixture()
def corpus(spark):
    df = spark.createDataFrame(CORPUS, "tweet_id bigint, text string, class int")
    return df.withColumn("tokens", tx.tokens_whitespace("text"))


@pytest.fixture()
def no_stops(spark):
    return StopList(spark.createDataFrame([], "word string"))


def test_vocabulary_order_and_ties(corpus, no_stops):
    vocab = txm.fit_vocabulary(corpus, ["tweet_id"], F.col("tokens"), no_stops, min_df=1, size=10)
    assert vocab.terms == ["buy", "love", "lol", "now", "thank"]
    small = txm.fit_vocabulary(corpus, ["tweet_id"], F.col("tokens"), no_stops, min_df=2, size=10)
    assert small.terms == ["buy", "love", "lol"]


def test_vocabulary_min_df_counts_posts(corpus, no_stops):
    vocab = txm.fit_vocabulary(corpus, ["tweet_id"], F.col("tokens"), no_stops, min_df=2, size=10)
    rows = {r.term: (r.tf, r.df) for r in vocab.table.collect()}
    assert rows == {"buy": (4, 2), "love": (3, 2), "lol": (2, 2)}


def test_stop_words_ignore_case(spark, corpus):
    stops = StopList(spark.createDataFrame([("LOVE",), (" now",)], "word string"))
    vocab = txm.fit_vocabulary(corpus, ["tweet_id"], F.col("tokens"), stops, min_df=1, size=10)
    assert "love" not in vocab.terms and "now" in vocab.terms  # ' now' has an outer space: no match


def test_naive_bayes_golden(spark, corpus, no_stops):
    vocab = txm.fit_vocabulary(corpus, ["tweet_id"], F.col("tokens"), no_stops, min_df=1, size=10)
    counts = tm.term_counts(corpus, "tweet_id", F.col("tokens"), keep=["class"])
    nb = txm.fit_naive_bayes(counts, corpus, vocab)
    ll = {(r["class"], r.term): math.exp(r.log_likelihood) for r in nb.likelihood.collect()}
    assert [ll[(0, t)] for t in vocab.terms] == pytest.approx([1 / 10, 4 / 10, 2 / 10, 1 / 10, 2 / 10])
    assert [ll[(1, t)] for t in vocab.terms] == pytest.approx([5 / 11, 1 / 11, 2 / 11, 2 / 11, 1 / 11])
    assert nb.prior_delta == pytest.approx(0.0)
    scored = {r.tweet_id: r.probability for r in txm.score_naive_bayes(nb, corpus, counts).collect()}
    assert [scored[i] for i in (1, 2, 3, 4)] == pytest.approx([0.044851, 0.093633, 0.988423, 0.892061], abs=1e-6)


def test_naive_bayes_agrees_with_spark_ml(spark, corpus, no_stops):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizerModel
    from pyspark.ml.functions import vector_to_array

    vocab = txm.fit_vocabulary(corpus, ["tweet_id"], F.col("tokens"), no_stops, min_df=1, size=10)
    counts = tm.term_counts(corpus, "tweet_id", F.col("tokens"), keep=["class"])
    ours = {r.tweet_id: r.probability for r in
            txm.score_naive_bayes(txm.fit_naive_bayes(counts, corpus, vocab), corpus, counts).collect()}
    vec = CountVectorizerModel.from_vocabulary(vocab.terms, inputCol="tokens", outputCol="features").transform(
        corpus.withColumn("label", F.col("class").cast("double")))
    model = NaiveBayes(smoothing=1.0).fit(vec)
    theirs = {r.tweet_id: r.p for r in
              model.transform(vec).select("tweet_id", vector_to_array("probability")[1].alias("p")).collect()}
    assert [ours[i] for i in (1, 2, 3, 4)] == pytest.approx([theirs[i] for i in (1, 2, 3, 4)])


def test_one_class_fails_clearly(spark, corpus, no_stops):
    one = corpus.where("class = 0")
    vocab = txm.fit_vocabulary(one, ["tweet_id"], F.col("tokens"), no_stops, min_df=1, size=10)
    counts = tm.term_counts(one, "tweet_id", F.col("tokens"), keep=["class"])
    with pytest.raises(ValueError, match="both classes"):
        txm.fit_naive_bayes(counts, one, vocab)


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 (x86, 32-bit), as a signed integer."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[n * 4:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashing_buckets_are_murmur3(spark):
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    words = ["", "a", "ab", "abc", "abcd", "abcde", "perché", "#x", "@name", "http://t.co/ab", "😀"]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], "i int, t array<string>")
    dense = HashingTF(inputCol="t", outputCol="v", numFeatures=20).transform(df).select(
        "i", vector_to_array("v").alias("a")).collect()
    for r in dense:
        expected = murmur3_x86_32(words[r.i].encode("utf-8")) % 20
        assert r.a[expected] == 1.0, words[r.i]
