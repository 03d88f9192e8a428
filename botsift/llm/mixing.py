"""Mixing sources to target weights.

Each source gets a token target; its documents are dealt into shards, and the
Sainte-Lague method gives each source a whole number of equal-token blocks in
the shards up to each one.  A source's quotients are its target divided by 1/2,
3/2, 5/2, ... blocks; the highest quotients win, and with blocks of a fixed size
those are exactly the quotients of at least one block, so rounding the target to
whole blocks gives the same seats without listing quotients.  What rounding
leaves over in one shard carries over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.sources.tables import kept

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``budget`` times all sizes.  No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limit in the order of limit / weight.  Sharing what is left among the
    # others leaves a level per unit of weight; the first source below its limit fixes that level.
    rising = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    return (
        sources.withColumn("_weight", F.element_at(cycle, (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("_full_at", limit / F.col("_weight"))
        .withColumn("_left", F.lit(float(budget)) * F.sum("source_size").over(everywhere)
                    - F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everywhere))
        .withColumn("target", F.least(limit, F.coalesce(F.col("_level") * F.col("_weight"), limit)))
        .drop("_weight", "_full_at", "_left", "_level")
    )


def shard_words(cells: DataFrame, block_words: int, most: int) -> DataFrame:
    """Add ``_words``, what the mix takes of each source in each shard.

    ``cells`` has a row per source and shard with its words, ``_all``.  The sum
    over the shards so far is the target so far, rounded to whole blocks.  A
    shard gives at most ``most`` times its words; what it can't give comes from
    its neighbours, so each source's words add up to its target.
    """
    so_far = Window.partitionBy("_name", "_none").orderBy("_shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_name", "_none").orderBy("_shard")
    total = F.floor(F.col("target") + 0.5)
    share = F.coalesce(F.try_divide(F.col("target") * F.col("_room"), F.col("source_size") * most), F.lit(0.0))
    rounded = F.least(total, F.floor(share / block_words + 0.5) * block_words)
    return (
        cells.withColumn("_room", F.sum("_all").over(so_far) * most)
        # Never so little that the shards to come couldn't give the rest.
        .withColumn("_due", F.greatest(rounded, total - (F.col("source_size") * most - F.col("_room"))))
        .withColumn("_sum", F.col("_room") + F.least(F.lit(0), F.min(F.col("_due") - F.col("_room")).over(so_far)))
        .withColumn("_words", F.col("_sum") - F.lag("_sum", 1, 0).over(before))
        .drop("_room", "_due", "_sum")
    )


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: int = 2, block_words: int = 64,
                shard_docs: int = 600, seed: int = 7) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes.

    One row per document: the id, ``size`` in words, ``source``,
    ``source_size``, ``target`` of its source, and ``taken``, the words that
    the mix takes, repeats counted; never above ``most`` times ``size``.

    Documents are put in a seeded order inside their source and shard, and the
    blocks taken are the first ones in that order, over again if the target
    exceeds the size.  So most documents are taken whole, and a rerun takes
    the same words.  Null sources form one source; null and blank texts have
    size 0 and are never taken; rows that repeat an id count each.
    """
    sized = kept(docs.select(F.col(doc_id).alias(doc_id), F.col(source).alias("source"), word_count(text).alias("size")))
    shards = max(1, -(-sized.count() // shard_docs))
    key = [F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_none")]
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), F.col("size"))
    dealt = sized.select("*", *key, draw.alias("_draw"),
                         F.pmod(F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.col("size")), F.lit(shards)).cast("int").alias("_shard"))
    cells = shard_words(dealt.groupBy("_name", "_none", "_shard").agg(F.sum("size").alias("_all"))
                        .join(targets.select(*key, "source_size", "target"), ["_name", "_none"]), block_words, most)
    line = Window.partitionBy("_name", "_none", "_shard").orderBy("_draw", doc_id, "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        # One row per source and shard: the join has no hot key and deals rows as the window below needs them.
        dealt.join(cells, ["_name", "_none", "_shard"])
        .withColumn("_start", F.coalesce(F.sum("size").over(line), F.lit(0)))
        .withColumn("_rounds", F.floor(F.try_divide("_words", "_all")))
        .withColumn("_rest", F.col("_words") - F.col("_rounds") * F.col("_all"))
        .withColumn("taken", F.coalesce(
            F.col("_rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - F.col("_start"))),
            F.lit(0)).cast("bigint"))
        .select(doc_id, "size", "source", F.col("source_size").cast("bigint").alias("source_size"), "target", "taken")
    )
