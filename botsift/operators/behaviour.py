"""Accounts that do the same things in the same order."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.sources.tables import kept

#: Actions whose stretches one row holds; rows hold as many again, so that no stretch is cut.
PIECE = 1 << 12
#: Stretches from this length on are compared among those that begin alike.
HEAD = 8
#: How much longer the stretches of each next step are.
GROWTH = 8


def numbered(actions: DataFrame) -> DataFrame:
    """``user_id``, ``place`` and ``letter`` of every action; places count from 0 in order of time.

    Actions are numbered within a day first, so a busy account's are not all sorted in one task.
    """
    day = F.floor(F.unix_micros("at") / 86_400_000_000)
    inside = Window.partitionBy("user_id", "day").orderBy("at", "id", "letter")
    rows = actions.withColumn("day", day).withColumn("inside", F.row_number().over(inside))
    days = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return rows.join(days, ["user_id", "day"]).select("user_id", (F.col("before") + F.col("inside") - 1).alias("place"), "letter")


def pieces(order: DataFrame, size: int) -> DataFrame:
    """Overlapping pieces of each sequence: ``size`` places and the ``size`` that follow, in ``letters``."""
    piece = F.floor(F.col("place") / size)
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "")
    return (order.select("user_id", "place", "letter", F.explode(F.array(piece, piece - 1)).alias("piece")).where("piece >= 0")
            .groupBy("user_id", "piece").agg(spelled.cast("binary").alias("letters"), F.count_if(piece == F.col("piece")).alias("starts")))


def stretches(parts: DataFrame, length: int) -> DataFrame:
    """The ``length`` actions from every place on, fewer at an account's end (``user_id``, ``stretch``), and the one ``before`` them.

    ``before`` is empty for the first place of a piece.
    """
    return (parts.where("starts > 0").select("user_id", "letters", F.explode(F.sequence(F.lit(1), F.col("starts").cast("int"))).alias("start"))
            .select("user_id", F.substring("letters", F.col("start"), F.lit(length)).alias("stretch"),
                    F.when(F.col("start") > 1, F.substring("letters", F.col("start") - 1, F.lit(1))).otherwise(F.lit(b"")).alias("before")))


def common_lengths(texts: list[bytes]) -> np.ndarray:
    """How many letters each text has in common with the one before it, from its start on."""
    sizes = np.array([len(t) for t in texts])
    width, out = int(sizes.max()), np.zeros(len(texts), np.int64)
    step = max(1, (1 << 24) // width)
    for i in range(0, len(texts) - 1, step):
        letters = np.array(texts[i:i + step + 1], f"S{width}").view(np.uint8).reshape(-1, width)
        differ = letters[1:] != letters[:-1]
        out[i + 1:i + 1 + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    out[1:] = np.minimum(out[1:], np.minimum(sizes[1:], sizes[:-1]))
    return out


def compared(rows: pd.DataFrame, shortest: int, longest: int) -> pd.DataFrame:
    """What accounts share among sorted stretches, all those with the same first ``shortest`` letters being there.

    One row per account that shares any (``shared``, ``twin``), and one per
    ``stretch`` of full length that may go on to be shared further.
    """
    texts, users = rows["stretch"].tolist(), rows["user_id"].to_numpy()
    common = common_lengths(texts)
    common[common < shortest] = 0
    accounts, account = np.unique(users, return_inverse=True)
    # In sorted order, an account's longest common stretch stands where its rows meet another account's.
    meets = np.flatnonzero((users[1:] != users[:-1]) & (common[1:] > 0)) + 1
    at, length = np.concatenate([meets, meets - 1]), np.tile(common[meets], 2)
    best = np.zeros(len(accounts), np.int64)
    np.maximum.at(best, account[at], length)
    top = length == best[account[at]]
    at, length = at[top], length[top]
    nobody = np.iinfo(np.int64).max
    twin = np.full(len(accounts), nobody)

    def two_least(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First rows of the groups with ``n`` letters in common, each row's group, and the groups' two least accounts."""
        new = common < n
        first, group = np.flatnonzero(new), np.cumsum(new) - 1
        least = np.minimum.reduceat(users, first)
        return first, group, least, np.minimum.reduceat(np.where(users == least[group], nobody, users), first)

    for n in np.unique(length):
        _, group, least, second = two_least(n)
        here = at[length == n]
        mine = group[here]
        np.minimum.at(twin, account[here], np.where(users[here] == least[mine], second[mine], least[mine]))
    shares = best > 0
    out = pd.DataFrame({"user_id": accounts[shares], "shared": best[shares], "twin": twin[shares], "stretch": None})
    if not (best == longest).any():
        return out
    # Where all accounts did the same before, the longest stretch began earlier.
    first, _, _, second = two_least(longest)
    before = np.array([b[0] if b else 0 for b in rows["before"]])
    low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
    going = first[(second != nobody) & ((low != high) | (low == 0))]
    return pd.concat([out, pd.DataFrame({"user_id": 0, "shared": 0, "twin": 0, "stretch": [texts[i] for i in going]})])


def shared_from(rows: DataFrame, shortest: int, longest: int) -> DataFrame:
    """``compared`` for all stretches of ``rows`` that have at least ``shortest`` letters."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            texts = batch["stretch"].tolist()
            if waiting and waiting[-1]["stretch"].iloc[-1][:shortest] != texts[0][:shortest]:
                yield compared(pd.concat(waiting), shortest, longest)
                waiting = []
            # The last group of a batch may go on in the next one.
            cut = bisect_left(texts, texts[-1][:shortest])
            if cut:
                yield compared(pd.concat([*waiting, batch[:cut]]), shortest, longest)
                waiting = []
            waiting.append(batch[cut:])
        if waiting:
            yield compared(pd.concat(waiting), shortest, longest)

    # An account's repeats of a stretch count once, however often it does the same.
    return (rows.where(F.octet_length("stretch") >= shortest).distinct()
            .repartition(F.substring("stretch", 1, shortest)).sortWithinPartitions("stretch", "user_id")
            .mapInPandas(found, "user_id bigint, shared bigint, twin bigint, stretch binary"))


def shared_below(parts: DataFrame, accounts: DataFrame, limit: int) -> DataFrame:
    """``user_id``, ``shared`` and ``twin`` of those ``accounts`` that share stretches of fewer than ``limit`` actions."""

    def short(rows: DataFrame) -> DataFrame:
        return (stretches(rows, limit - 1).select("user_id", "stretch", F.explode(F.sequence(F.lit(1), F.octet_length("stretch"))).alias("n"))
                .select("user_id", F.substring("stretch", F.lit(1), F.col("n")).alias("stretch")))

    least = kept(short(parts).groupBy("stretch").agg(F.min("user_id").alias("least"), F.max("user_id").alias("most")).where("least <> most").drop("most"))
    second = short(parts).join(least, "stretch").where("user_id <> least").groupBy("stretch", "least").agg(F.min("user_id").alias("second"))
    other = F.when(F.col("user_id") == F.col("least"), F.col("second")).otherwise(F.col("least"))
    return short(parts.join(accounts, "user_id", "left_semi")).join(kept(second), "stretch").select(
        "user_id", F.octet_length("stretch").cast("bigint").alias("shared"), other.alias("twin"))


def shared_stretches(actions: DataFrame) -> DataFrame:
    """The longest stretch of actions that each account shares with another one.

    ``actions`` has ``user_id``, ``at``, ``id`` and ``letter``, the kind of
    action.  Returns ``user_id``, ``actions``, ``shared``, the length of the
    stretch, and ``twin``, the least of the other accounts that have one of
    that length in common with it.

    The stretches from every place on are sorted, so that those with most in
    common are neighbours.  They are cut at a length; only the few that are
    alike up to there are compared again, at a greater length.
    """
    order = kept(numbered(actions))
    size, shortest, longest = PIECE, HEAD, HEAD * GROWTH
    parts = every = kept(pieces(order, size))
    found = step = kept(shared_from(stretches(parts, longest), shortest, longest))
    while not (heads := step.where("stretch IS NOT NULL").select(F.col("stretch").alias("head"))).isEmpty():
        going = step.where(F.col("shared") == longest).select("user_id").distinct()
        shortest, longest = longest, longest * GROWTH
        if longest > size:
            size = longest
            parts = pieces(order.join(going, "user_id", "left_semi"), size)
        rows = stretches(parts.join(going, "user_id", "left_semi"), longest)
        step = kept(shared_from(rows.join(heads, F.substring("stretch", 1, shortest) == F.col("head"), "left_semi"), shortest, longest))
        found = found.unionByName(step)
    found = found.where("shared > 0").drop("stretch")
    accounts = order.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    rest = accounts.join(found, "user_id", "left_anti").select("user_id")
    # Of an account's finds the longest counts, and of equally long ones the least twin.
    best = found.unionByName(shared_below(every, rest, HEAD)).groupBy("user_id").agg(
        F.min(F.struct((-F.col("shared")).alias("less"), "twin")).alias("best"))
    return accounts.join(best, "user_id", "left").select(
        "user_id", "actions", F.coalesce(-F.col("best.less"), F.lit(0)).alias("shared"), F.col("best.twin").alias("twin"))
