"""Running totals and exact percentiles against brute force on random data."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from botsift.operators.ordered import exact_percentile, running_totals

VALUES = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-50, 50))),
                  min_size=1, max_size=60)


def brute_percentile(vals, q):
    vals = sorted(v for v in vals if v is not None)
    if not vals:
        return None
    pos = (len(vals) - 1) * q
    lo, hi = int(pos // 1), -int(-pos // 1)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=VALUES, q=st.sampled_from([0.0, 0.25, 0.5, 0.9, 1.0]))
def test_exact_percentile_matches_brute_force(spark, rows, q):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    got = {r.g: r.percentile for r in exact_percentile(df, "v", q, ["g"]).collect()}
    for g in {g for g, _ in rows}:
        want = brute_percentile([v for h, v in rows if h == g], q)
        if want is None:
            assert got.get(g) is None
        else:
            assert abs(got[g] - want) < 1e-9


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 10_000), min_size=1, max_size=80, unique=True),
       buckets=st.integers(1, 9), descending=st.booleans())
def test_running_totals_match_brute_force(spark, values, buckets, descending):
    df = spark.createDataFrame([(v, v % 7) for v in values], "v int, w int")
    got = {r.v: (r.cum_w, r.cum_rows) for r in
           running_totals(df, "v", ["w"], descending=descending, buckets=buckets).collect()}
    total = 0
    for i, v in enumerate(sorted(values, reverse=descending)):
        total += v % 7
        assert got[v] == (total, i + 1)
