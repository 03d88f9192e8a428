"""Sets of items that many accounts use together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.sources.tables import kept


def closed_sets(uses: DataFrame, least_accounts: int, least_share: float = 0.0) -> DataFrame:
    """Closed sets of two or more items that at least ``least_accounts`` accounts use.

    ``uses`` (``user_id``, ``items``, ``bot``) has one row per use of distinct
    items together.  An account uses a set if one of its rows holds all of it;
    a set is closed if no further item is in every row that holds it.
    ``least_share`` is a share of all accounts that the set needs as well.

    Sets grow item by item.  After each step a set takes in at once all items
    that its rows share, so twenty items that always come together are one set,
    not a million.  Returns ``items``, ``accounts``, ``uses`` and ``bot_accounts``.
    """
    accounts = uses.where(F.size("items") > 0).select("user_id").distinct().count()
    least = max(least_accounts, math.ceil(round(least_share * accounts, 6)))
    # Equal rows of an account become one with a count; items that too few accounts use are in no set.
    rows = kept(uses.groupBy("user_id", "bot", "items").agg(F.count(F.lit(1)).alias("n")))
    common = (rows.select("user_id", F.explode("items").alias("item")).distinct().groupBy("item").agg(F.count(F.lit(1)).alias("users"))
              .where(F.col("users") >= least).select("item"))
    rows = (rows.withColumn("row", F.monotonically_increasing_id()).select("row", "user_id", "bot", "n", F.explode("items").alias("item"))
            .join(common, "item").groupBy("row", "user_id", "bot", "n").agg(F.array_sort(F.collect_list("item")).alias("held"))
            .where(F.size("held") > 1).groupBy("user_id", "bot", "held").agg(F.sum("n").alias("n")))
    holding = kept(rows.select("user_id", "bot", "n", "held", F.explode("held").alias("item")).withColumn("start", F.array("item")).drop("item"))
    found = None
    while True:
        closed = kept(_close(holding, least))
        new = closed if found is None else closed.join(found.select("items"), "items", "left_anti")
        new = kept(new.groupBy("items").agg(F.min("start").alias("start"), *(F.first(c).alias(c) for c in ("accounts", "uses", "bot_accounts"))))
        if new.isEmpty():
            break
        found = kept(new if found is None else found.unionByName(new))
        holding = kept(holding.join(new.select("start", "items"), "start").withColumn("more", F.explode(F.array_except("held", "items")))
                       .select("user_id", "bot", "n", "held", F.array_sort(F.array_append("items", F.col("more"))).alias("start")).distinct())
    return (closed if found is None else found).where(F.size("items") > 1).select("items", "accounts", "uses", "bot_accounts")


def _close(holding: DataFrame, least: int) -> DataFrame:
    """For every ``start`` that enough accounts use: ``items``, all that its rows have in common, and its counts."""
    users = holding.groupBy("start", "user_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"), F.max("bot").alias("bot"))
    counts = users.groupBy("start").agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("uses"), F.sum("rows").alias("rows"),
                                        F.sum("bot").alias("bot_accounts")).where(F.col("accounts") >= least)
    shared = holding.select("start", F.explode("held").alias("item")).groupBy("start", "item").agg(F.count(F.lit(1)).alias("rows"))
    items = shared.join(counts, ["start", "rows"]).groupBy("start").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return items.join(counts.drop("rows"), "start")
