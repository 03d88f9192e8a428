"""Nearest labelled examples: exactness of the index, and odd input."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from botsift.llm import toxicity

TERMS = 12


@settings(max_examples=60, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, TERMS - 1), st.integers(1, 5), max_size=5), max_size=200),
       st.dictionaries(st.integers(0, TERMS - 1), st.integers(1, 5), max_size=6), st.integers(1, 25))
def test_index_finds_the_nearest_examples(rows, query, k):
    def unit(row):
        terms, weights = np.array(list(row), np.int64), np.array(list(row.values()), np.float64)
        return terms, weights / (np.sqrt(weights @ weights) or 1)

    vectors = [unit(r) for r in rows]
    dense = np.zeros((len(rows), TERMS))
    for i, (t, w) in enumerate(vectors):
        dense[i, t] = w
    terms, weights = unit(query)
    similar = dense[:, terms] @ weights if len(rows) else np.zeros(0)
    near, found = toxicity.Examples(vectors, TERMS).nearest(terms, weights, k)
    want = sorted(similar[similar > 0], reverse=True)[:k]
    assert np.allclose(found, want) and np.allclose(similar[near], found) and len(set(near.tolist())) == len(near)


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")


def test_odd_texts_get_scores_and_evidence(spark, odd_docs, no_docs):
    # Made up for the test: labelled texts of which the rude ones hold one of two words.
    rows = [(i, f"plain words number {i} {'badword' if i % 2 else 'rudeword'}" if i % 4 < 2 else f"plain talk number {i}", int(i % 4 < 2)) for i in range(80)]
    rows += [(None, None, 1), (None, "", 0), (5, "no label", None), (6, "odd label", 7)] + rows[:3]
    model = toxicity.fit_toxicity(labelled(spark, rows), k=5)
    asked = spark.createDataFrame([(1, "some BadWord here"), (2, "a talk"), (3, None), (4, "")], "id INT, text STRING")
    scores = {r.id: r for r in toxicity.score_toxicity(asked, model).collect()}
    assert scores[1].toxicity > 0.8 and scores[1].evidence[0].label == 1 and scores[1].evidence[0].similarity > 0.5
    assert scores[2].toxicity < 0.2 and scores[3].toxicity == scores[4].toxicity < 0.1 and scores[3].evidence == []
    found = toxicity.score_toxicity(odd_docs, model)
    assert found.count() == odd_docs.count() and set(odd_docs.columns) < set(found.columns)
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_one_label_or_none_gives_the_overall_share(spark):
    asked = spark.createDataFrame([("a b c",), (None,)], "text STRING")
    for rows, share in (([], 0.0), ([(1, "a b", 0), (2, "c", 0)], 0.0), ([(1, "a b", 1)], 1.0)):
        model = toxicity.fit_toxicity(labelled(spark, rows))
        assert [r.toxicity for r in toxicity.score_toxicity(asked, model).collect()] == [share, share]
