"""Whether a text model that learned bots in one language finds them in others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.operators import evaluation as ev
from botsift.operators import sampling
from botsift.operators import textmodel as txm
from botsift.plans.common import classed_posts, stop_list
from botsift.sources.tables import job_dir, kept


def run_language_transfer(spark: SparkSession, base: str, out: str, seed: int = 100, train_share: float = 0.7,
                          min_df: int = 5, size: int = 10_000, max_iter: int = 10, reg: float = 0.001) -> DataFrame:
    """Fit one text model per language on balanced training posts, and rank the test posts of every language by it.

    Vocabulary and model see posts of their own language only.  Returns a row
    per pair of languages with the AUC, null if either side lacks a class.
    Models go to ``out/<language>``.  The driver loops over languages, so
    ``lang`` should hold codes, not free text.
    """
    p = kept(classed_posts(spark, base, "text", "lang").where("text IS NOT NULL AND class IS NOT NULL AND lang IS NOT NULL").select(
        "tweet_id", "lang", "class", tx.tokens_whitespace("text").alias("tokens"), sampling.split_side("tweet_id", train_share, seed, "split").alias("split")))
    counts = {(r["lang"], r["split"], r["class"]): r["count"] for r in p.groupBy("lang", "split", "class").count().collect()}
    langs = sorted({lang for lang, *_ in counts})
    test, models, alike = p.where("split = 'test'").select("lang", "class", "tokens"), {}, []
    for lang in langs:
        if not all(counts.get((lang, "train", c)) for c in (0, 1)):
            continue
        train = kept(sampling.balance_classes(p.where((F.col("lang") == lang) & (F.col("split") == "train")), "tweet_id", "class", seed, "balance"))
        try:
            vocab = txm.fit_vocabulary(train, ["tweet_id", "copy"], F.col("tokens"), stop_list(spark, base), min_df, size)
        except ValueError:  # no term is in enough posts, so all posts look alike
            alike.append(test.withColumns({"train_lang": F.lit(lang), "probability": F.lit(0.5)}))
        else:
            models[lang] = txm.fit_logistic(train, vocab, max_iter=max_iter, reg=reg)
            models[lang].write().overwrite().save(f"{out}/{lang}")
    scored = [*alike, *([txm.score_with_each(models, test, "train_lang")] if models else [])]
    groups, aucs = ["train_lang", "lang"], {}
    if scored:
        counted = kept(ev.score_counts(reduce(DataFrame.unionByName, scored), "probability", "class", groups))
        aucs = {(r["train_lang"], r["lang"]): r["auc"] for r in ev.auc_from_curve(
            ev.curve_from_counts(counted, "probability", groups), groups).collect()}

    def posts(lang: str, split: str) -> int:
        return sum(counts.get((lang, split, c), 0) for c in (0, 1))

    return spark.createDataFrame([(a, b, posts(a, "train"), posts(b, "test"), aucs.get((a, b))) for a in langs for b in langs],
                                 "train_lang string, test_lang string, train_posts bigint, test_posts bigint, auc double")


def language_transfer_job(spark: SparkSession, base: str) -> DataFrame:
    """How well the text model of each language ranks posts of every language."""
    return run_language_transfer(spark, base, job_dir(spark, "language_transfer_job", base))
