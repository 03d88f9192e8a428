"""The corpus operators applied to the tables of one folder.

Each function reads whole tables at ``base`` and returns one row per document
or page, with counts and digests in place of long texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm import decontaminate, extract, infill, language, licenses, mixing, repetition, reputation, simhash, substrings, tokenstore, toxicity
from botsift.sources.tables import read_table, shared_dir

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
TOKENIZER = "word_bpe_49k.json"


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents with passages of the benchmark, and which items they hold."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, base, "benchmark"))
    hits = decontaminate.hit_count()
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices per document."""
    found = licenses.find_licenses(read_table(spark, base, "documents").select("doc_id", "text"))
    phrases = F.filter("places", lambda p: p["phrase"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))))
    starts = F.transform(phrases, lambda p: p["first"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.col("covered").alias("score"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each web page."""
    pages = extract.extract_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))


def repetition_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Repetition measures of each document, and whether it passes."""
    m = repetition.measure_repetition(read_table(spark, base, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return m.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & repetition.passes()).alias("kept"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url may be crawled, by rules and by its host's labelled articles."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    # An article's address ends in the number of the document that it shows.
    article = F.regexp_extract(reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?$", 1).try_cast("bigint")
    labels = read_table(spark, base, "labels").groupBy("doc_id").agg(((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good"))
    outcomes = pages.select(reputation.url_host(F.col("url")).alias("host"), article.alias("doc_id")).join(labels, "doc_id")
    return reputation.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeated_substrings(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without strings of 200 bytes that occur elsewhere too."""
    left = substrings.remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return left.select("doc_id", (F.octet_length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document, learnt from three quarters of them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to a new token store below the shared folder and read it back."""
    spark = docs.sparkSession
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{shared_dir(spark)}/botsift/llm/tokens-{uuid.uuid4().hex}"
    tokenstore.write_tokens(docs, path, tokenizer)
    return tokenstore.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of each document's token ids in a token store."""
    return encode_documents(read_table(spark, base, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies that it belongs to."""
    groups = simhash.group_near_copies(read_table(spark, base, "documents").select("doc_id", "text"))
    return groups.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learnt from labelled ones of which every fifth is held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    # Labels grow with the documents, so they are never broadcast.
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.join(labels.hint("merge"), "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def infill_texts(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's fill-in-the-middle text, and of the document rebuilt from it."""
    pieces = infill.move_middles(read_table(spark, base, "documents").select("doc_id", "text"))
    return infill.restore_texts(pieces).withColumnRenamed("n_lines", "n")
