"""Term statistics and sparse document-term tables in long form.

A post's terms are counted inside its row and only then exploded to
``(key, term)`` rows, so a task holds the terms of one post at a time.  The
only shuffle is the one by term that builds corpus statistics, and it is
preceded by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.operators.ordered import running_totals


def term_counts(posts: DataFrame, key: str, tokens: Column, weight: str | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """(key, [keep...], term, count[, weight]) per post and distinct term; ``posts`` has one row per post."""
    columns = [key, *(keep or []), *([weight] if weight else [])]
    # Sorted, equal tokens stand side by side, so the last places of the runs give the counts.  Most posts hold each of
    # their terms once and need no places; nor do readers that leave out the count.
    ordered = posts.select(*columns, F.sort_array(tokens).alias("_tokens"))
    terms = F.array_distinct("_tokens")
    ends = F.filter(F.sequence(F.lit(0), F.size("_tokens") - 1), lambda at: ~F.get("_tokens", at).eqNullSafe(F.get("_tokens", at + 1)))
    rows = ordered.select(*columns, "_tokens", F.when(F.size("_tokens") > F.size(terms), ends).alias("_ends")).select(
        *columns, "_ends", F.posexplode(terms).alias("_at", "term"))
    count = F.get("_ends", F.col("_at")) - F.coalesce(F.get("_ends", F.col("_at") - 1), F.lit(-1))
    return rows.select(*columns, "term", F.coalesce(count, F.lit(1)).cast("bigint").alias("count"))


def corpus_stats(counts: DataFrame, weight: str | None = None) -> DataFrame:
    """Per term: tf (total occurrences) and df (posts holding it).

    With ``weight`` (copies of a post), each post counts that many times.
    """
    w = F.col(weight) if weight else F.lit(1)
    return counts.groupBy("term").agg(
        F.sum(F.col("count") * w).cast("bigint").alias("tf"),
        F.sum(w).cast("bigint").alias("df"),
    )


def token_stats(posts: DataFrame, tokens: Column) -> DataFrame:
    """``corpus_stats`` straight from the tokens of ``posts`` (one row per post), without a count per post and term."""
    # A post's tokens, then its distinct ones: the former add up to tf, the latter to df.
    places = posts.select(tokens.alias("_tokens")).select(
        F.size("_tokens").alias("_n"), F.posexplode(F.concat("_tokens", F.array_distinct("_tokens"))).alias("_at", "term"))
    return places.groupBy("term").agg(F.count_if(F.col("_at") < F.col("_n")).alias("tf"), F.count_if(F.col("_at") >= F.col("_n")).alias("df"))


def top_vocabulary(stats: DataFrame, min_df: int = 5, size: int = 10_000) -> DataFrame:
    """(idx, term, tf, df): terms in at least ``min_df`` posts, the ``size``
    most frequent by tf, ties by term in code-point order; idx from 0.

    Planned as a distributed top-k; the result is bounded by ``size``.
    """
    top = stats.where(F.col("df") >= min_df).orderBy(F.col("tf").desc(), F.col("term").asc()).limit(size)
    # ``size`` rows at most, so numbering them in one window is bounded work.
    w = Window.orderBy(F.col("tf").desc(), F.col("term").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("idx"), "term", "tf", "df")


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """Terms in index order, for Spark ML's ``CountVectorizerModel`` (bounded by the vocabulary size)."""
    return [r["term"] for r in vocab.orderBy("idx").select("term").collect()]


def vectorize_long(counts: DataFrame, vocab: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
    """(key, [keep...], idx, term, count) for vocabulary terms only."""
    keep = list(keep or [])
    v = vocab.select("idx", "term")
    v = F.broadcast(v)  # bounded by the vocabulary size parameter
    return counts.join(v, "term").select(key, *keep, "idx", "term", "count")


def idf_table(stats: DataFrame, n_docs: Column | int) -> DataFrame:
    """(term, df, idf) with idf = ln((N + 1) / (df + 1))."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return stats.select("term", "df", F.log((n + 1) / (F.col("df") + 1)).alias("idf"))


def alphabetical_index(terms: DataFrame, term: str = "term") -> DataFrame:
    """(term, idx): distinct terms numbered from 0 in code-point order.

    Uses range-bucketed running counts rather than a global window.
    """
    distinct_terms = terms.select(term).distinct()
    ranked = running_totals(distinct_terms, term, [], prefix="_c_")
    return ranked.select(term, (F.col("_c_rows") - 1).cast("int").alias("idx"))


def vector_entries(df: DataFrame, vector: str, keep: list[str], index: str = "idx", value: str = "value") -> DataFrame:
    """Non-zero entries of a Spark ML vector column as (keep..., index, value) rows.

    A sparse vector is expanded without ever materializing its zeros.
    """
    parsed = df.select(*keep, F.unwrap_udt(vector).alias("_v"))
    vals = F.col("_v.values")
    positions = F.when(F.size(vals) > 0, F.sequence(F.lit(0), F.size(vals) - 1)).otherwise(F.array().cast("array<int>"))
    idx = F.when(F.col("_v.type") == 0, F.col("_v.indices")).otherwise(positions)
    pairs = parsed.select(*keep, F.inline(F.arrays_zip(idx.alias("i"), vals.alias("x"))))
    return pairs.where(F.col("x") != 0).select(*keep, F.col("i").cast("int").alias(index), F.col("x").alias(value))
