"""Uncertainty of AUC differences when whole authors are drawn anew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scores are compared by their place among this many steps of equal frequency while authors are drawn.
STEPS = 200
#: Draws that are summed up together.
TOGETHER = 100


def author_weights(authors: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each author is in each draw, as a function of author and seed alone (Poisson with mean 1)."""
    return np.stack([np.random.default_rng([seed, int(a) & (1 << 63) - 1]).poisson(1.0, draws) for a in authors]).astype(np.float64)


def weighted_auc(counts: np.ndarray) -> np.ndarray:
    """AUC per draw from ``counts`` (draw, label, step); steps rise with the score, ties count half."""
    zeros, ones = counts[:, 0], counts[:, 1]
    below = np.cumsum(zeros, axis=1) - zeros / 2
    with np.errstate(invalid="ignore", divide="ignore"):
        return (ones * below).sum(axis=1) / (ones.sum(axis=1) * zeros.sum(axis=1))


def drawn_differences(rows: DataFrame, groups: list[str], draws: int = 1_000, seed: int = 100) -> DataFrame:
    """(``groups``, ``difference``): AUC of ``score_a`` less that of ``score_b`` in each draw of authors.

    ``rows`` has ``groups`` (strings), ``user_id``, ``label``, ``score_a`` and
    ``score_b``.  A draw takes as many authors as there are, with replacement,
    each with all rows.  Its weights follow from the author's id, so an
    author's rows need not meet in one task, however many there are.  Each
    task adds up weighted counts per step of the score.  Draws without both
    labels give null.
    """
    shares = F.lit([i / STEPS for i in range(1, STEPS)])
    # Two arrays per group: the steps of both scores.
    steps = {tuple(r[g] for g in groups): (np.unique(r["a"]), np.unique(r["b"])) for r in rows.groupBy(*groups).agg(
        F.percentile_approx("score_a", shares, 10_000).alias("a"), F.percentile_approx("score_b", shares, 10_000).alias("b")).collect()}
    named = ", ".join(f"{g} STRING" for g in groups)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for key, part in frame.groupby(groups):
                authors, at = np.unique(part["user_id"].to_numpy(), return_inverse=True)
                seen = np.zeros((len(authors), 2, 2, STEPS))
                for side, score in enumerate(("score_a", "score_b")):
                    np.add.at(seen, (at, side, part["label"].to_numpy(), np.searchsorted(steps[key][side], part[score].to_numpy(), "right")), 1)
                held = sums.setdefault(key, np.zeros((draws, 4 * STEPS)))
                for k in range(0, len(authors), 1_000):
                    held += author_weights(authors[k:k + 1_000], draws, seed).T @ seen[k:k + 1_000].reshape(-1, 4 * STEPS)
        for key, held in sums.items():
            yield pd.DataFrame([(*key, k, held[k:k + TOGETHER].tobytes()) for k in range(0, draws, TOGETHER)], columns=[*groups, "first", "counts"])

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.float64) for c in frame["counts"]).reshape(-1, 2, 2, STEPS)
        found = weighted_auc(total[:, 0]) - weighted_auc(total[:, 1])
        return pd.DataFrame({**dict(zip(groups, key[:-1], strict=True)), "difference": [None if np.isnan(x) else x for x in found.tolist()]})

    counted = rows.select(*groups, "user_id", "label", "score_a", "score_b").mapInPandas(count, f"{named}, first INT, counts BINARY")
    return counted.groupBy(*groups, "first").applyInPandas(compare, f"{named}, difference DOUBLE")
