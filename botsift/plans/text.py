"""Text reports: cleaning, counts, tokens, word frequencies, term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.operators import sampling
from botsift.operators import terms as tm
from botsift.plans import duck as _d
from botsift.plans.common import classed_posts, posts, stop_list
from botsift.sources.tables import kept


def strip_artifacts(spark: SparkSession, base: str) -> DataFrame:
    """Post texts with the mis-decoding sequences deleted, in order."""
    return posts(spark, base, "text").select("tweet_id", tx.strip_artifacts("text").alias("text"))


def strip_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Post texts without the 29 punctuation marks ('#', '@', apostrophe kept)."""
    return posts(spark, base, "text").select("tweet_id", tx.strip_punctuation("text").alias("text"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Artifacts, then punctuation deleted, then lower-cased."""
    return posts(spark, base, "text").select("tweet_id", tx.clean_text("text").alias("text"))


def post_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words, '#', '@' and white-space tokens per post, from the raw text."""
    return posts(spark, base, "text").select(
        "tweet_id",
        tx.word_count("text").alias("words"),
        tx.char_count("text", "#").alias("hashtags"),
        tx.char_count("text", "@").alias("mentions"),
        F.size(tx.tokens_whitespace("text")).cast("int").alias("tokens"),
    ).select("tweet_id", *[F.when(F.col("words").isNotNull(), F.col(c)).cast("int").alias(c)
                           for c in ("words", "hashtags", "mentions", "tokens")])


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Words (runs of non-white-space characters) per post, from the raw text."""
    return posts(spark, base, "text").select("tweet_id", tx.word_count("text").alias("words"))


def hashtag_count(spark: SparkSession, base: str) -> DataFrame:
    """'#' characters per post (not well-formed tags)."""
    return posts(spark, base, "text").select("tweet_id", tx.char_count("text", "#").alias("hashtags"))


def mention_count(spark: SparkSession, base: str) -> DataFrame:
    """'@' characters per post (e-mail addresses included)."""
    return posts(spark, base, "text").select("tweet_id", tx.char_count("text", "@").alias("mentions"))


def token_count(spark: SparkSession, base: str) -> DataFrame:
    """White-space tokens per post: the length of its token array, no UDF."""
    p = posts(spark, base, "text")
    return p.select("tweet_id", F.when(F.col("text").isNotNull(), F.size(tx.tokens_whitespace("text")))
                    .cast("int").alias("tokens"))


def _token_rows(spark: SparkSession, base: str, tokenizer) -> DataFrame:
    p = posts(spark, base, "text").where(F.col("text").isNotNull())
    return p.select("tweet_id", F.posexplode(tokenizer("text")).alias("pos", "token")).select(
        "tweet_id", F.col("pos").cast("int"), "token")


def tokenize_simple(spark: SparkSession, base: str) -> DataFrame:
    """Tokens split at every single white-space character (empties kept)."""
    return _token_rows(spark, base, tx.tokens_simple)


def tokenize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Tokens split at white-space runs."""
    return _token_rows(spark, base, tx.tokens_whitespace)


def tokenize_nonword(spark: SparkSession, base: str) -> DataFrame:
    """Tokens split at every character outside [A-Za-z0-9_]."""
    return _token_rows(spark, base, tx.tokens_nonword)


def tokenize_match(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of [A-Za-z0-9_]."""
    return _token_rows(spark, base, tx.tokens_match)


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """White-space tokens without stop words, order and repeats kept."""
    stops = stop_list(spark, base)
    p = posts(spark, base, "text").where(F.col("text").isNotNull())
    exploded = p.select("tweet_id", F.posexplode(tx.tokens_whitespace("text")).alias("p0", "term"))
    kept = stops.drop_from(exploded, "term")
    w = Window.partitionBy("tweet_id").orderBy("p0")
    return kept.select("tweet_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), F.col("term").alias("token"))


def _content_terms(spark: SparkSession, base: str, *columns: str, classed: bool = False,
                   sample_posts: int | None = None) -> DataFrame:
    """Exploded non-stop white-space tokens of the latest posts, one row per occurrence.

    With ``sample_posts``, only that many posts, drawn by keyed random order.
    """
    stops = stop_list(spark, base)
    p = classed_posts(spark, base, "text", *columns) if classed else posts(spark, base, "text", *columns)
    if sample_posts is not None:
        p = sampling.sample_n(p, "tweet_id", sample_posts, 100, "pick")
    keep = [*columns, *(["class"] if classed else [])]
    return stops.drop_from(p.select("tweet_id", *keep, F.explode(tx.tokens_whitespace("text")).alias("term")))


def _top_terms(counts: DataFrame, groups: list[str], k: int) -> DataFrame:
    """Top ``k`` terms by n per group, ties by term; ranks from 1.

    Spark plans this window with a partial top-k before the shuffle, so only
    k rows per group and task are exchanged.
    """
    w = Window.partitionBy(*groups).orderBy(F.col("n").desc(), F.col("term").asc()) if groups else \
        Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_terms_by_class(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-stop words per language and class."""
    t = _content_terms(spark, base, "lang", classed=True).where(
        F.col("lang").isNotNull() & F.col("class").isNotNull())
    counts = t.groupBy("lang", "class", "term").agg(F.count(F.lit(1)).alias("n"))
    return _top_terms(counts, ["lang", "class"], k).select("lang", "class", "rank", "term", "n")


def top_terms_by_class_share(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Words that take a larger share of one class's tokens than of the other's, per language.

    Shares are compared as whole-number products, so ties are exact.
    """
    t = _content_terms(spark, base, "lang", classed=True).where(F.col("lang").isNotNull() & F.col("class").isNotNull())
    counts = t.groupBy("lang", "class", "term").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("lang").agg(*(F.coalesce(F.sum(F.when(F.col("class") == c, F.col("n"))), F.lit(0)).alias(f"all{c}") for c in (0, 1)))
    both = counts.groupBy("lang", "term").agg(
        *(F.coalesce(F.sum(F.when(F.col("class") == c, F.col("n"))), F.lit(0)).alias(f"n{c}") for c in (0, 1))).join(totals, "lang")
    sides = both.select("lang", "term", F.inline(F.array(*(
        F.struct(F.lit(c).alias("class"), F.col(f"n{c}").alias("n"), F.col(f"all{c}").alias("_all"), F.col(f"n{1 - c}").alias("_other"),
                 F.greatest(F.col(f"all{1 - c}"), F.lit(1)).alias("_other_all")) for c in (0, 1)))))
    wide = lambda column: F.col(column).cast("decimal(19,0)")
    ahead = sides.withColumn("_ahead", wide("n") * wide("_other_all") - wide("_other") * wide("_all")).where("_ahead > 0")
    order = Window.partitionBy("lang", "class").orderBy(F.col("_ahead").desc(), F.col("term"))
    return ahead.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "lang", "class", "rank", "term", "n", (F.col("n") / F.col("_all")).alias("share"), (F.col("_other") / F.col("_other_all")).alias("other_share"))


def word_frequencies(spark: SparkSession, base: str, k: int = 200, sample_posts: int | None = None) -> DataFrame:
    """The table behind a word cloud of all posts (or of ``sample_posts`` drawn
    ones): top ``k`` words, weight n / top n."""
    counts = _content_terms(spark, base, sample_posts=sample_posts).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("term")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("term"))  # at most k rows
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n")
    return ranked.select("rank", "term", "n", (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def class_word_clouds(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """One word-cloud table per class: top ``k`` words, weight n / the class's top n."""
    t = _content_terms(spark, base, classed=True).where(F.col("class").isNotNull())
    counts = t.groupBy("class", "term").agg(F.count(F.lit(1)).alias("n"))
    top = _top_terms(counts, ["class"], k)
    return top.select("class", "rank", "term", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy("class"))).cast("double").alias("weight"))


def post_counts_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Mean words, '#' and '@' per post for each class and language."""
    p = classed_posts(spark, base, "text", "lang").where(F.col("text").isNotNull() & F.col("class").isNotNull())
    return p.groupBy("class", "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(tx.word_count("text")).alias("mean_words"),
        F.avg(tx.char_count("text", "#")).alias("mean_hashtags"),
        F.avg(tx.char_count("text", "@")).alias("mean_mentions"),
    )


def repeated_texts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned texts written by two or more distinct accounts.

    Grouping is by (text, user) first -- partial aggregation collapses an
    account's repeats of a text in every task -- then by text.
    """
    p = posts(spark, base, "user_id", "text").where(F.col("text").isNotNull())
    c = p.select("tweet_id", "user_id", tx.squeeze_space(tx.clean_text("text")).alias("text")).where(F.col("text") != "")
    per_author = c.groupBy("text", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_author.groupBy("text").agg(F.count(F.lit(1)).alias("authors"), F.sum("n").alias("posts")) \
        .where(F.col("authors") >= 2)


def approx_distinct_terms(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Exact posts and estimated distinct tokens per language and class.

    Tokens are counted with a mergeable DataSketches HLL sketch (2**lg_k
    buckets, about 0.8% relative standard error at the default).
    """
    p = classed_posts(spark, base, "text", "lang").where(F.col("lang").isNotNull() & F.col("class").isNotNull())
    n_posts = p.groupBy("lang", "class").agg(F.count(F.lit(1)).alias("posts"))
    toks = p.select("lang", "class", F.explode(tx.tokens_whitespace("text")).alias("term"))
    est = toks.groupBy("lang", "class").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", lg_k)).cast("double").alias("distinct_terms"))
    return n_posts.join(est, ["lang", "class"], "left").select(
        "lang", "class", "posts", F.coalesce(F.col("distinct_terms"), F.lit(0.0)).alias("distinct_terms"))


# Term statistics -------------------------------------------------------------

def _post_term_counts(spark: SparkSession, base: str, tokenizer=tx.tokens_whitespace, stop: bool = True,
                      extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(latest posts, per-post term counts) with stop words removed."""
    p = posts(spark, base, "text", *extra)
    toks = tokenizer("text")
    counts = tm.term_counts(p, "tweet_id", toks)
    return p, stop_list(spark, base).drop_from(counts) if stop else counts


def vocabulary_fit(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000) -> DataFrame:
    """The ``size`` most frequent non-stop terms among those in at least ``min_df`` posts."""
    _, counts = _post_term_counts(spark, base)
    return tm.top_vocabulary(tm.corpus_stats(counts), min_df, size)


def count_vectorize(spark: SparkSession, base: str, min_df: int = 5, size: int = 10_000) -> DataFrame:
    """Sparse term counts per post over the fitted vocabulary."""
    _, counts = _post_term_counts(spark, base)
    vocab = tm.top_vocabulary(tm.corpus_stats(counts), min_df, size)
    return tm.vectorize_long(counts, vocab, "tweet_id").select(
        "tweet_id", "idx", "term", F.col("count").cast("bigint"))


def doc_term_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Unpruned matrix: terms of 2+ word characters, indexed alphabetically, with its shape."""
    p = posts(spark, base, "text")
    # The index needs the terms before the matrix can be numbered: posts are tokenized once and their counts kept.
    counts = kept(tm.term_counts(p, "tweet_id", tx.tokens_unicode_words("text")))
    index = kept(tm.alphabetical_index(kept(counts.select("term").distinct())))
    n_docs = p.select(F.count(F.lit(1))).scalar()
    n_terms = index.select(F.count(F.lit(1))).scalar()
    return counts.join(index, "term").select(
        "tweet_id", "idx", "term", F.col("count").cast("bigint"),
        n_docs.cast("bigint").alias("n_docs"), n_terms.cast("bigint").alias("n_terms"))


def idf_fit(spark: SparkSession, base: str) -> DataFrame:
    """ln((N + 1) / (df + 1)) for every non-stop term; N counts all posts."""
    p, counts = _post_term_counts(spark, base)
    n = p.select(F.count(F.lit(1))).scalar()
    return tm.idf_table(tm.corpus_stats(counts), n).select("term", "df", "idf")


def tfidf(spark: SparkSession, base: str, common: int = 50_000) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) per post and term, not normalized.

    Terms found in at least one of ``common`` posts make up most of all texts,
    yet they stay few however many posts there are: ``common`` times the terms
    of an average post at most.  Their weights are broadcast, so that only the
    rare terms are shuffled.
    """
    p, counts = _post_term_counts(spark, base)
    n = p.select(F.count(F.lit(1))).scalar()
    idf = tm.idf_table(tm.corpus_stats(counts), n)
    is_common = F.col("df") * common >= n
    # No weight is null; with that said here, both uses of ``met`` share one broadcast.
    weights = idf.where(is_common & F.col("idf").isNotNull()).select("term", "idf")
    met = counts.join(F.broadcast(weights), "term", "left")
    rare = met.where(F.col("idf").isNull()).drop("idf").join(
        idf.where(~is_common).select("term", "idf").hint("shuffle_hash"), "term")
    return met.where(F.col("idf").isNotNull()).unionByName(rare).select(
        "tweet_id", "term", F.col("count").cast("bigint").alias("tf"),
        (F.col("count") * F.col("idf")).alias("tfidf"))


def hashing_tf(spark: SparkSession, base: str, buckets: int = 20) -> DataFrame:
    """Hashed term counts per post (Spark ML ``HashingTF``, MurmurHash3 seed 42)."""
    from pyspark.ml.feature import HashingTF

    p = posts(spark, base, "text").where(F.col("text").isNotNull()).select(
        "tweet_id", tx.tokens_simple("text").alias("tokens"))
    vec = HashingTF(inputCol="tokens", outputCol="v", numFeatures=buckets).transform(p)
    cells = tm.vector_entries(vec, "v", ["tweet_id"], "bucket", "tf")
    return cells.select("tweet_id", "bucket", F.col("tf").cast("bigint"))


# Reference SQL (DuckDB) ---------------------------------------------------------

STRIP_ARTIFACTS_SQL = f"SELECT tweet_id, {_d.strip_artifacts('text')} AS text FROM {_d.LATEST}"

STRIP_PUNCTUATION_SQL = f"SELECT tweet_id, {_d.strip_punct('text')} AS text FROM {_d.LATEST}"

CLEAN_TEXT_SQL = f"SELECT tweet_id, {_d.clean('text')} AS text FROM {_d.LATEST}"

POST_COUNTS_SQL = f"""
SELECT tweet_id, CAST({_d.word_count()} AS INT) AS words, CAST({_d.char_count('text', '#')} AS INT) AS hashtags,
       CAST({_d.char_count('text', '@')} AS INT) AS mentions, CAST(len({_d.tokens_ws()}) AS INT) AS tokens
FROM {_d.LATEST}
"""


def _token_rows_sql(tokens: str) -> str:
    return (f"SELECT tweet_id, CAST(pos - 1 AS INT) AS pos, toks[pos] AS token FROM "
            f"(SELECT tweet_id, {tokens} AS toks FROM {_d.LATEST} WHERE text IS NOT NULL), "
            f"LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)")


_SIMPLE = (f"CASE WHEN {_d.lower_full('text')} = '' THEN [''] "
           f"WHEN regexp_replace({_d.lower_full('text')}, '{_d.SEP}+$', '') = '' THEN []::VARCHAR[] "
           f"ELSE regexp_split_to_array(regexp_replace({_d.lower_full('text')}, '{_d.SEP}+$', ''), '{_d.SEP}') END")

TOKENIZE_SIMPLE_SQL = _token_rows_sql(_SIMPLE)

TOKENIZE_WHITESPACE_SQL = _token_rows_sql(_d.tokens_ws())

TOKENIZE_NONWORD_SQL = _token_rows_sql(
    f"list_filter(regexp_split_to_array({_d.lower_full('text')}, '[^A-Za-z0-9_]'), lambda t: t <> '')")

TOKENIZE_MATCH_SQL = _token_rows_sql(f"regexp_extract_all({_d.lower_full('text')}, '[A-Za-z0-9_]+')")

REMOVE_STOPWORDS_SQL = f"""
SELECT tweet_id, CAST(row_number() OVER (PARTITION BY tweet_id ORDER BY pos) - 1 AS INT) AS pos, token FROM (
  SELECT tweet_id, pos, toks[pos] AS token FROM
    (SELECT tweet_id, {_d.tokens_ws()} AS toks FROM {_d.LATEST} WHERE text IS NOT NULL),
    LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos))
WHERE token NOT IN (SELECT word FROM {_d.STOP})
"""

TOP_TERMS_BY_CLASS_SQL = f"""
SELECT lang, class, CAST(rank AS INT) AS rank, term, n FROM (
  SELECT lang, class, term, n, row_number() OVER (PARTITION BY lang, class ORDER BY n DESC, term) AS rank
  FROM (SELECT p.lang, {_d.class_of('p.label')} AS class, t.term, count(*) AS n
        FROM {_d.content_terms()} t JOIN {_d.LATEST} p USING (tweet_id)
        WHERE p.lang IS NOT NULL AND {_d.class_of('p.label')} IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 20
"""

WORD_FREQUENCIES_SQL = f"""
SELECT CAST(rank AS INT) AS rank, term, n, n / max(n) OVER () AS weight FROM (
  SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank
  FROM (SELECT term, count(*) AS n FROM {_d.content_terms()} GROUP BY term))
WHERE rank <= 200
"""

CLASS_WORD_CLOUDS_SQL = f"""
SELECT class, CAST(rank AS INT) AS rank, term, n, n / max(n) OVER (PARTITION BY class) AS weight FROM (
  SELECT class, term, n, row_number() OVER (PARTITION BY class ORDER BY n DESC, term) AS rank
  FROM (SELECT {_d.class_of('p.label')} AS class, t.term, count(*) AS n
        FROM {_d.content_terms()} t JOIN {_d.LATEST} p USING (tweet_id)
        WHERE {_d.class_of('p.label')} IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 200
"""

POST_COUNTS_BY_CLASS_SQL = f"""
SELECT {_d.class_of()} AS class, lang, count(*) AS posts, avg({_d.word_count()}) AS mean_words,
       avg({_d.char_count('text', '#')}) AS mean_hashtags, avg({_d.char_count('text', '@')}) AS mean_mentions
FROM {_d.LATEST} WHERE text IS NOT NULL AND {_d.class_of()} IS NOT NULL GROUP BY 1, 2
"""

REPEATED_TEXTS_SQL = f"""
SELECT text, count(DISTINCT user_id) AS authors, count(DISTINCT tweet_id) AS posts FROM (
  SELECT tweet_id, user_id,
         trim(regexp_replace({_d.clean('text')}, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\pZ]+', ' ', 'g'), ' ') AS text
  FROM {_d.LATEST} WHERE text IS NOT NULL)
WHERE text <> '' GROUP BY text HAVING count(DISTINCT user_id) >= 2
"""

_TERM_COUNTS = f"(SELECT tweet_id, term, count(*) AS count FROM {_d.content_terms()} GROUP BY 1, 2)"

_VOCAB = f"""(SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INT) AS idx, term, tf, df FROM (
  SELECT term, sum(count) AS tf, count(*) AS df FROM {_TERM_COUNTS} GROUP BY term HAVING count(*) >= 5
  ORDER BY tf DESC, term LIMIT 10000))"""

VOCABULARY_FIT_SQL = f"SELECT idx, term, CAST(tf AS BIGINT) AS tf, df FROM {_VOCAB}"

COUNT_VECTORIZE_SQL = f"""
SELECT c.tweet_id, v.idx, c.term, c.count FROM {_TERM_COUNTS} c JOIN {_VOCAB} v USING (term)
"""

DOC_TERM_MATRIX_SQL = f"""
WITH c AS (SELECT tweet_id, term, count(*) AS count FROM (
             SELECT tweet_id, unnest(regexp_extract_all({_d.lower_full('text')}, '[\\pL\\pN_]{{2,}}')) AS term
             FROM {_d.LATEST}) GROUP BY 1, 2),
     ix AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS idx
            FROM (SELECT DISTINCT term FROM c))
SELECT c.tweet_id, ix.idx, c.term, c.count, (SELECT count(*) FROM {_d.LATEST}) AS n_docs,
       (SELECT count(*) FROM ix) AS n_terms
FROM c JOIN ix USING (term)
"""

IDF_FIT_SQL = f"""
SELECT term, count(*) AS df, ln(((SELECT count(*) FROM {_d.LATEST}) + 1) / (count(*) + 1)) AS idf
FROM {_TERM_COUNTS} GROUP BY term
"""

TFIDF_SQL = f"""
WITH c AS {_TERM_COUNTS},
     i AS (SELECT term, ln(((SELECT count(*) FROM {_d.LATEST}) + 1) / (count(*) + 1)) AS idf FROM c GROUP BY term)
SELECT c.tweet_id, c.term, c.count AS tf, c.count * i.idf AS tfidf FROM c JOIN i USING (term)
"""

WORD_COUNT_SQL = f"SELECT tweet_id, CAST({_d.word_count()} AS INT) AS words FROM {_d.LATEST}"

HASHTAG_COUNT_SQL = f"SELECT tweet_id, CAST({_d.char_count('text', '#')} AS INT) AS hashtags FROM {_d.LATEST}"

MENTION_COUNT_SQL = f"SELECT tweet_id, CAST({_d.char_count('text', '@')} AS INT) AS mentions FROM {_d.LATEST}"

TOKEN_COUNT_SQL = f"SELECT tweet_id, CAST(len({_d.tokens_ws()}) AS INT) AS tokens FROM {_d.LATEST}"

TOP_TERMS_BY_CLASS_SHARE_SQL = f"""
WITH c AS (SELECT p.lang, {_d.class_of('p.label')} AS class, t.term, count(*) AS n
           FROM {_d.content_terms()} t JOIN {_d.LATEST} p USING (tweet_id)
           WHERE p.lang IS NOT NULL AND {_d.class_of('p.label')} IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, CAST(sum(n) OVER (PARTITION BY lang, class) AS HUGEINT) AS total FROM c),
o AS (SELECT a.lang, a.class, a.term, a.n, a.total, coalesce(b.n, 0) AS other,
             coalesce((SELECT max(total) FROM s x WHERE x.lang = a.lang AND x.class <> a.class), 1) AS other_total
      FROM s a LEFT JOIN s b ON a.lang = b.lang AND a.term = b.term AND a.class <> b.class)
SELECT lang, class, CAST(rank AS INT) AS rank, term, n, n / total AS share, other / other_total AS other_share FROM (
  SELECT *, row_number() OVER (PARTITION BY lang, class ORDER BY n * other_total - other * total DESC, term) AS rank
  FROM o WHERE n * other_total > other * total)
WHERE rank <= 20
"""
