"""Preparing the documents of one folder for training, as stages that each read what the last one wrote.

``STAGES`` lists (name, function); a function takes the session, the documents
that the stage before kept, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import decontaminate, language, mixing, reports, simhash
from botsift.sources.tables import kept, read_table


def beside_text(docs: DataFrame) -> DataFrame:
    """``text`` and, as one column, all others, so that no name clashes with what an operator adds."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("_row"), "text")


def keep_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language that the model knows; texts without letters and unlike all languages go."""
    model = language.fit_languages(docs)
    found = language.identify_languages(beside_text(docs), model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= 0.3)).select("_row.*", "text").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    row = F.col("_row")
    found = simhash.drop_near_copies(beside_text(docs).withColumn("_id", row["doc_id"]), doc_id="_id")
    return found.select("_row.*", "text").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontaminate.find_benchmark(beside_text(docs), read_table(spark, base, "benchmark"))
    return found.where(F.size("hit_words") == 0).select("_row.*", "text").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the weighted mix takes them, to the nearest whole copy."""
    copies = F.max(F.round(F.col("taken") / F.col("size"))).cast("int")
    taken = kept(mixing.mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(copies.alias("_copies")))
    # The table of copies grows with the documents, so it is never broadcast.
    return (docs.join(taken.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id"))).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of the documents, written to a token store; returns what it holds of each."""
    return reports.encode_documents(docs)


STAGES = [
    ("language ID", keep_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix),
    ("token-ID output", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table at ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
