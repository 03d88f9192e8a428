"""Running totals over a global order without a single-partition window.

Exact ROC and PR curves, AUC and alphabetical term indices all need a running
total over values in sorted order.  A window with no ``partitionBy`` would
move every row into one task.  Instead:

1. a bounded, deterministic sample of the values is read to the driver and
   cut into ``buckets`` ranges (the boundaries become literals in the plan);
2. each row gets its range number from a binary-search expression;
3. per-range totals -- at most ``buckets`` rows per group -- give each range
   its offset;
4. running totals inside each range are a window partitioned by range, plus
   the broadcast offset.

The input should hold one row per (group, value); callers aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most ranges used by default: each is a branch of the expression that finds a row's range.
MOST_BUCKETS = 1000
_SAMPLE_PER_BUCKET = 16


def _boundaries(df: DataFrame, value: str, buckets: int) -> list:
    """Up to ``buckets - 1`` sorted cut points drawn from the data."""
    if buckets <= 1:
        return []
    distinct_vals = df.select(value).where(F.col(value).isNotNull())
    if dict(df.dtypes)[value] in ("double", "float"):
        distinct_vals = distinct_vals.where(~F.isnan(F.col(value)))
    # A hash order gives the same pseudo-random sample on every run; the
    # top-k is taken per partition first, so no full shuffle is needed.
    sample = (
        distinct_vals
        .orderBy(F.xxhash64(F.col(value)), F.col(value))
        .limit(buckets * _SAMPLE_PER_BUCKET)
        .collect()
    )
    vals = sorted({r[0] for r in sample})
    if len(vals) < 2:
        return []
    step = len(vals) / buckets
    cuts = sorted({vals[int(i * step)] for i in range(1, buckets) if int(i * step) < len(vals)})
    return cuts


def bucket_of(value: Column, cuts: Sequence) -> Column:
    """Number of cut points <= value, as a balanced CASE tree (log depth)."""

    def build(lo: int, hi: int) -> Column:
        # answer lies in [lo, hi]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2  # value >= cuts[mid - 1]  ->  answer >= mid
        return F.when(value >= F.lit(cuts[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    if not cuts:
        return F.lit(0)
    return F.when(value.isNull(), F.lit(0)).otherwise(build(0, len(cuts)))


def running_totals(
    df: DataFrame,
    value: str,
    sums: Sequence[str],
    groups: Sequence[str] = (),
    descending: bool = False,
    buckets: int | None = None,
    prefix: str = "cum_",
    with_grand_totals: bool = False,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``value`` order within ``groups``.

    Also adds ``<prefix>rows`` (the position from 1).  With
    ``with_grand_totals``, each row also carries ``total_<col>`` per group.
    By default there are as many ranges as the session has shuffle partitions.
    """
    if buckets is None:
        buckets = min(MOST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = list(groups)
    cuts = _boundaries(df, value, buckets)
    b = bucket_of(F.col(value), cuts)
    if descending:
        b = F.lit(len(cuts)) - b
    work = df.withColumn("_bucket", b).withColumn("_one", F.lit(1).cast("bigint"))
    cols = list(sums) + ["_one"]

    per_bucket = work.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in cols])
    wb = Window.partitionBy(*groups).orderBy("_bucket") if groups else Window.orderBy("_bucket")
    offsets = per_bucket.select(
        *groups,
        "_bucket",
        *[(F.sum(f"_b_{c}").over(wb.rowsBetween(Window.unboundedPreceding, -1))).alias(f"_o_{c}") for c in cols],
        *([F.sum(f"_b_{c}").over(Window.partitionBy(*groups) if groups else Window.partitionBy()).alias(f"_t_{c}")
           for c in cols] if with_grand_totals else []),
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    wv = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inner = work.select("*", *[F.sum(c).over(wv).alias(f"_i_{c}") for c in cols])
    # offsets hold one row per (group, bucket): bounded by groups x buckets.
    joined = inner.join(F.broadcast(offsets), [*groups, "_bucket"], "left") if not groups else \
        inner.join(offsets, [*groups, "_bucket"], "left")
    out = joined
    for c in cols:
        name = "rows" if c == "_one" else c
        out = out.withColumn(f"{prefix}{name}", F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + F.col(f"_i_{c}"))
        if with_grand_totals:
            out = out.withColumn(f"total_{name}", F.col(f"_t_{c}"))
    drop = ["_bucket", "_one"] + [f"_{p}_{c}" for p in ("i", "o", "t") for c in cols]
    return out.drop(*[d for d in drop if d in out.columns])


def exact_percentile(df: DataFrame, value: str, q: float, groups: Sequence[str] = (),
                     name: str = "percentile") -> DataFrame:
    """Exact ``q`` percentile of non-null ``value`` per group, linear interpolation.

    Values are first counted per distinct value (partial aggregation), then
    located by running counts, so no group's values are ever held in one task.
    """
    groups = list(groups)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_totals(counts, value, ["_n"], groups, with_grand_totals=True, prefix="_c_")
    # positions are 0-based; the value at position k has _c__n - _n <= k < _c__n
    pos = (F.col("total__n") - 1) * F.lit(q)
    lo, hi = F.floor(pos), F.ceil(pos)
    start = F.col("_c__n") - F.col("_n")
    marked = ranked.select(
        *groups, value, pos.alias("_pos"),
        ((start <= lo) & (lo < F.col("_c__n"))).alias("_is_lo"),
        ((start <= hi) & (hi < F.col("_c__n"))).alias("_is_hi"),
    ).where(F.col("_is_lo") | F.col("_is_hi"))
    agg = marked.groupBy(*groups).agg(
        F.max(F.when(F.col("_is_lo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_is_hi"), F.col(value))).alias("_vhi"),
        F.first("_pos").alias("_pos"),
    )
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return agg.select(*groups, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).cast("double").alias(name))
