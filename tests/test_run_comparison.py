"""Comparison of scoring runs against a plain bootstrap over authors."""

from collections import defaultdict

import numpy as np
import pytest

from botsift.plans import scores
from compare import duck

PAIRS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id, tweet_id) * FROM tweet_scores WHERE split = 'test' AND score IS NOT NULL),
p AS (SELECT tweet_id, max_by(user_id, ingested_at) AS user_id FROM tweets GROUP BY tweet_id)
SELECT a.run_id, b.run_id, user_id, a.label, a.score, b.score
FROM r a JOIN r b ON a.tweet_id = b.tweet_id AND a.label = b.label AND a.run_id < b.run_id JOIN p ON p.tweet_id = a.tweet_id
"""


def auc(score, label, weight):
    """Weighted share of pairs that are in the right order, ties half."""
    at = np.unique(score, return_inverse=True)[1]
    ones, zeros = np.bincount(at, weight * label), np.bincount(at, weight * (1 - label))
    return (ones * (np.cumsum(zeros) - zeros / 2)).sum() / (ones.sum() * zeros.sum())


def test_intervals_match_a_plain_bootstrap(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = defaultdict(list)
    for a, b, *row in duck(base).sql(PAIRS_SQL).fetchall():
        rows[a, b].append(row)
    got = {(r.run_a, r.run_b): r for r in scores.run_comparison(spark, base).collect()}
    assert set(got) == set(rows) and len(rows) > 0
    draw = np.random.default_rng(1)
    for pair, found in rows.items():
        r, (user, label, a, b) = got[pair], map(np.array, zip(*found, strict=True))
        authors, at = np.unique(user, return_inverse=True)
        even = np.ones(len(user))
        exact = auc(a, label, even), auc(b, label, even)
        assert (r.posts, r.authors) == (len(user), len(authors))
        assert [r.auc_a, r.auc_b, r.difference] == pytest.approx([*exact, exact[0] - exact[1]], abs=1e-9)
        if len(authors) >= 100:
            drawn = [auc(a, label, w) - auc(b, label, w) for _ in range(2_000)
                     for w in [np.bincount(draw.integers(0, len(authors), len(authors)), minlength=len(authors))[at]]]
            low, high = np.percentile(drawn, [2.5, 97.5])
            assert abs(r.low - low) <= 0.15 * (high - low) and abs(r.high - high) <= 0.15 * (high - low)
            assert r.low <= r.difference <= r.high


def test_comparison_on_odd_tables(spark, data_root):
    for r in scores.run_comparison(spark, f"{data_root}/odd").collect():
        assert r.run_a < r.run_b and r.posts >= r.authors and (r.low is None) == (r.auc_a is None)
