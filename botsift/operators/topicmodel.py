"""Judging topic models on posts that they were not fitted on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of ``_log_gamma``, by the recurrence and the asymptotic series."""
    y = x + 6
    r = 1 / y**2
    return np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240))) - sum(1 / (x + i) for i in range(6))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / y**2
    series = (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - sum(np.log(x + i) for i in range(6))


def log_perplexity(model, posts: DataFrame, features: str = "features") -> float:
    """``model.logPerplexity(posts)`` of a fitted ``LocalLDAModel``, at a cost per post that follows its own words.

    Spark's method goes through every term of the vocabulary for each post.
    Here the model's topic distributions give the same bound from the terms
    that a post holds.  The two differ by what the search for a post's topics
    leaves open, about a thousandth.  ``features`` holds sparse vectors.
    """
    from pyspark.ml.functions import vector_to_array

    prior = model.estimatedDocConcentration().toArray()
    weights = model.topicsMatrix().toArray()  # a row per term, a column per topic
    log_terms = _digamma(weights) - _digamma(weights.sum(axis=0))

    def bounds(batches: Iterator) -> Iterator:
        import pandas as pd

        for b in batches:
            if b.empty:
                continue
            post = np.repeat(np.arange(len(b)), b["terms"].map(len))
            terms, counts = np.concatenate(b["terms"].to_numpy()), np.concatenate(b["counts"].to_numpy())
            tokens = np.bincount(post, counts, len(b))
            # A post's topic weights add up to its tokens and the prior.
            gamma = np.stack(b["topics"].to_numpy()) * (tokens + prior.sum())[:, None]
            log_topics = _digamma(gamma) - _digamma(gamma.sum(axis=1))[:, None]
            of_terms = counts @ np.logaddexp.reduce(log_topics[post] + log_terms[terms], axis=1)
            of_topics = ((prior - gamma) * log_topics + _log_gamma(gamma) - _log_gamma(prior)).sum()
            of_sums = (_log_gamma(prior.sum()) - _log_gamma(gamma.sum(axis=1))).sum()
            yield pd.DataFrame({"bound": [of_terms + of_topics + of_sums], "tokens": [tokens.sum()]})

    vector = F.unwrap_udt(features)
    rows = model.transform(posts.select(features).where(F.size(vector["values"]) > 0)).select(
        vector["indices"].alias("terms"), vector["values"].alias("counts"), vector_to_array(model.getTopicDistributionCol()).alias("topics"))
    found = rows.mapInPandas(bounds, "bound double, tokens double").agg(F.sum("bound"), F.sum("tokens")).first()
    # Over no posts, the model's own bound is the part of its topics.
    return -(found[0] + model.logLikelihood(posts.limit(0))) / found[1]
