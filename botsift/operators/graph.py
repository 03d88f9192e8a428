"""Groups of nodes that are connected over links, and values that flow along links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.sources.tables import kept


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); a component is named by one of its nodes.

    Each round merges every node into its neighbour with the least hash, drawn
    anew per round, so that chains shrink by a constant share and rounds grow
    with the logarithm of the longest one.  Links from a node to itself are
    ignored.
    """
    links = kept(links.select("a", "b").where("a <> b"))
    names = kept(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")))
    rounds = 0
    while not links.isEmpty():
        into = kept(_merges(links, rounds))
        names = kept(_follow(names, "component", into))
        moved = _follow(_follow(links, "a", into), "b", into).where("a <> b")
        links = kept(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        rounds += 1
    return names


def _merges(links: DataFrame, seed: int) -> DataFrame:
    """(``old``, ``new``): the neighbour that each node merges into, or the node itself."""
    def rank(node):
        return F.struct(F.xxhash64(F.lit(seed), node).alias("draw"), node.alias("node"))

    best = links.union(links.select("b", "a")).groupBy("a").agg(F.min(rank(F.col("b"))).alias("best"))
    new = F.when(F.col("best") < rank(F.col("a")), F.col("best")["node"]).otherwise(F.col("a"))
    return best.select(F.col("a").alias("old"), new.alias("new"))


def _follow(df: DataFrame, column: str, into: DataFrame) -> DataFrame:
    return df.join(into, F.col(column) == F.col("old"), "left").withColumn(column, F.coalesce("new", column)).drop("old", "new")


def settled_flow(links: DataFrame, start: DataFrame, damping: float = 0.85, error: float = 1e-6, steps: int = 3) -> DataFrame:
    """Values that a network settles at when every node passes on a share of its own.

    ``links`` (``a``, ``b``, ``share``) says which share of its value ``a``
    gives to ``b``; the shares of a node add up to 1 at most.  ``start``
    (``node`` and one or more value columns, never negative) covers every node.
    Returned are the same columns with x(b) = start(b) + damping * sum of
    share(a, b) * x(a), each within a relative ``error``.

    Only what is still on its way moves from round to round.  What may yet
    arrive anywhere is at most damping / (1 - damping) times the sum of that,
    so the rounds end once this is small beside the least value and no node is
    newly reached.  The state is written every few ``steps``, so that plans
    stay short.
    """
    values = [c for c in start.columns if c != "node"]
    # A link from each node to itself, without a share, carries its value so far along.
    stay = start.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(None).cast("double").alias("share"))
    links = kept(links.select("a", "b", F.col("share").cast("double")).union(stay))
    state = kept(start.select("node", *(F.struct(F.col(v).cast("double").alias("moving"), F.col(v).cast("double").alias("held")).alias(v) for v in values)))
    while True:
        for _ in range(steps):
            state = state.join(links, F.col("node") == F.col("a")).groupBy(F.col("b").alias("node")).agg(*(
                F.struct((F.coalesce(F.sum(F.col(v)["moving"] * F.col("share")), F.lit(0.0)) * damping).alias("moving"),
                         F.sum(F.when(F.col("share").isNull(), F.col(v)["held"])).alias("held")).alias(v) for v in values)).select(
                "node", *(F.struct(F.col(v)["moving"].alias("moving"), (F.col(v)["held"] + F.col(v)["moving"]).alias("held")).alias(v) for v in values))
        state = kept(state)
        if _settled(state, values, damping, error):
            return state.select("node", *(F.col(v)["held"].alias(v) for v in values))


def _settled(state: DataFrame, values: list[str], damping: float, error: float) -> bool:
    """Whether what still moves can no longer change any value by more than ``error`` of itself."""
    checks = []
    for v in values:
        moving, held = F.col(v)["moving"], F.col(v)["held"]
        to_come = F.sum(moving) * damping / (1 - damping)
        reached = F.count_if((moving > 0) & (moving == held))
        checks.append(F.coalesce((reached == 0) & (to_come <= error * F.min(F.when(held > 0, held))), F.lit(True)))
    return all(state.agg(*checks).first())
