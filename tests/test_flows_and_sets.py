"""Values flowing along links, and item sets, on small rows built here."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsift.operators.graph import settled_flow
from botsift.operators.itemsets import closed_sets
from botsift.plans.influence import bot_influence_job, retweet_shares


def solved(links, start, damping):
    """The same values from one dense system of equations."""
    at = {n: i for i, n in enumerate(start)}
    m = np.zeros((len(at), len(at)))
    for a, b, share in links:
        m[at[b], at[a]] += share
    x = np.linalg.solve(np.eye(len(at)) - damping * m, np.array(list(start.values()), float))
    return {n: x[i].tolist() for n, i in at.items()}


def test_flow_settles_at_the_solution(spark):
    links = [(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0), (3, 1, 0.25), (4, 1, 1.0), (5, 6, 1.0), (6, 5, 1.0)]
    start = {n: (1.0, float(n == 4)) for n in range(1, 8)}
    want = solved(links, start, 0.85)
    got = settled_flow(spark.createDataFrame(links, "a INT, b INT, share DOUBLE"),
                       spark.createDataFrame([(n, *v) for n, v in start.items()], "node INT, x DOUBLE, y DOUBLE")).collect()
    assert {r.node for r in got} == set(start)
    for r in got:
        assert [r.x, r.y] == pytest.approx(want[r.node], rel=1e-6)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_influence(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    links = [tuple(r) for r in retweet_shares(spark, base).collect()]
    bots = {r.user_id for r in spark.read.parquet(f"{base}/users.parquet").where("label = 1").collect()}
    want = solved(links, {n: (1.0, float(n in bots)) for a, b, _ in links for n in (a, b)}, 0.85)
    fans = defaultdict(set)
    for a, b, _ in links:
        fans[b].add(a)
    got = bot_influence_job(spark, base).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert [r.influence, r.from_bots] == pytest.approx(want[r.user_id], rel=1e-6) and r.retweeters == len(fans[r.user_id])


def test_closed_sets(spark):
    long = [f"t{i:02d}" for i in range(24)]  # 24 items that always come together are one set
    uses = [(1, ["a", "b"]), (2, ["a", "b", "c"]), (3, ["a", "b", "c"]), (3, ["a", "b", "c"]), (4, ["b", "c"]), (5, ["z"]), (6, ["a"]), (1, ["x", "y"]),
            (1, ["x", "y"]), (7, long), (8, long), (8, [*long, "only here"]), (9, [])]
    want = set()
    known = [s for _, s in uses if len(s) < 10]
    for size in (2, 3):
        for s in {c for items in known for c in combinations(sorted(items), size)}:
            rows = [(u, i) for u, i in uses if set(s) <= set(i)]
            users = {u for u, _ in rows}
            if len(users) >= 2 and set.intersection(*(set(i) for _, i in rows)) == set(s):
                want.add((s, len(users), len(rows), len(users & {2, 4})))
    want.add((tuple(long), 2, 3, 0))
    df = spark.createDataFrame([(u, sorted(i), int(u in (2, 4))) for u, i in uses], "user_id BIGINT, items ARRAY<STRING>, bot BIGINT")
    got = closed_sets(df, 2).collect()
    assert {(tuple(r["items"]), r.accounts, r.uses, r.bot_accounts) for r in got} == want and len(got) == len(want)
    assert closed_sets(df, 2, 0.3).count() == len([w for w in want if w[1] >= 3])
    assert closed_sets(df.where(F.lit(False)), 2).count() == 0
