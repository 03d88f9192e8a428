"""Keyed pseudo-random numbers.

Spark's ``sample`` and ``randomSplit`` depend on how rows are partitioned and
ordered, so the same seed can select different rows after a repartition or a
lost executor.  Here every random draw is a pure function of the row's key:
``u(tag) = first 8 hex digits of md5('<seed>:<tag>:<key>') / 2**32``.  A row
gets the same number on any cluster, in any partition, on any retry.  Each
sampling step uses its own tag so that steps are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def keyed_uniform(key: Column | str, tag: str, seed: int | str = 100) -> Column:
    """A number in [0, 1) determined by (seed, tag, key)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)


def poisson_cdf_table(mean: float) -> list[float]:
    """Cumulative Poisson(mean) probabilities P(X <= 0), P(X <= 1), ...

    The table runs until the cumulative probability exceeds the largest value
    a keyed uniform can take (1 - 2**-32), so every draw finds its count.
    """
    if mean < 0 or not math.isfinite(mean):
        raise ValueError(f"Poisson mean must be finite and non-negative, got {mean}")
    top = 1.0 - 2.0 ** -32
    cdf: list[float] = []
    total = 0.0
    i = 0
    log_mean = math.log(mean) if mean > 0 else float("-inf")
    while True:
        if mean == 0:
            term = 1.0 if i == 0 else 0.0
        else:
            term = math.exp(-mean + i * log_mean - math.lgamma(i + 1))
        total += term
        cdf.append(total)
        i += 1
        if total > top:
            return cdf
        if i > 10 and term == 0.0:
            # The remaining mass is below double precision; the last entry
            # then stands for "at least this many".
            cdf[-1] = 1.0
            return cdf


def poisson_count(u: Column, mean: float) -> Column:
    """Least k with Poisson(mean) CDF(k) >= u, for u in [0, 1).

    k equals the number of table entries below u; the table is a literal array
    of a few dozen doubles, so this stays a cheap JVM-side expression.
    """
    table = F.array(*[F.lit(p) for p in poisson_cdf_table(mean)])
    return F.size(F.filter(table, lambda p: p < u)).cast("int")
