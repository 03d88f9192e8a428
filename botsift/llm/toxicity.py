"""Toxicity of a text, voted by its nearest labelled examples.

Texts become TF-IDF vectors over the words that tell toxic from other labelled
texts.  The nearest examples by cosine come from an inverted index whose
postings are cut into blocks of examples, each with its largest weight.  These
bound the similarity of whole blocks, so that most are never scored, and the
examples found are still exactly the nearest.  They vote by their similarity;
the votes are mapped to the share of toxic texts among examples with such votes.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.columns import plain_words, with_columns
from botsift.operators.isotonic import pool_neighbours
from botsift.sources.tables import kept

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK = 32
#: Blocks that are scored before the others are compared with the best examples so far.
FIRST_BLOCKS = 4
#: Weight of the overall toxic share beside the examples' votes.
PRIOR = 0.25


class Examples:
    """Labelled vectors in an inverted index with a largest weight per term and block."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        """``vectors`` are (terms, weights), of length 1 each or without terms; neighbours in the list share blocks."""
        sizes = [len(t) for t, _ in vectors]
        rows = np.repeat(np.arange(len(vectors)), sizes)
        terms = np.concatenate([t for t, _ in vectors]).astype(np.int64) if vectors else np.zeros(0, np.int64)
        weights = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        order = np.lexsort((rows, terms))
        self.rows, terms, self.weights = rows[order], terms[order], weights[order]
        self.n_blocks = -(-len(vectors) // BLOCK)
        cell = terms * max(self.n_blocks, 1) + self.rows // BLOCK
        self.starts = np.flatnonzero(np.diff(cell, prepend=-1))
        self.ends = np.append(self.starts[1:], len(cell))
        self.blocks = self.rows[self.starts] // BLOCK
        self.largest = np.maximum.reduceat(self.weights, self.starts) if len(cell) else np.zeros(0)
        #: First and last cell of each term.
        self.cells = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, besides: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples most similar to a vector and their similarities, nearest first.

        Examples that share no term are never returned; equal ones come in
        index order.  ``besides`` is left out.
        """
        sizes = self.cells[terms + 1] - self.cells[terms]
        cells = spans(self.cells[terms], sizes)
        if not len(cells):
            return np.zeros(0, np.int64), np.zeros(0)
        factor = np.repeat(weights, sizes)
        bounds = np.bincount(self.blocks[cells], self.largest[cells] * factor, self.n_blocks)
        best = np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]
        first = np.zeros(self.n_blocks, bool)
        first[best] = True
        rows, scores = self.score(cells, factor, first, besides)
        least = np.partition(scores, -k)[-k] if len(scores) >= k else 0.0
        rest = (bounds >= least - 1e-9) & (bounds > 0) & ~first
        if rest.any():
            more = self.score(cells, factor, rest, besides)
            rows, scores = np.concatenate([rows, more[0]]), np.concatenate([scores, more[1]])
        top = np.lexsort((rows, -scores.round(9)))[:k]
        return rows[top], scores[top]

    def score(self, cells: np.ndarray, factor: np.ndarray, chosen: np.ndarray, besides: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples of the ``chosen`` blocks that share a term, and their exact similarities."""
        inside = chosen[self.blocks[cells]]
        cells, factor = cells[inside], factor[inside]
        sizes = self.ends[cells] - self.starts[cells]
        postings = spans(self.starts[cells], sizes)
        rows, at = np.unique(self.rows[postings], return_inverse=True)
        scores = np.bincount(at, self.weights[postings] * np.repeat(factor, sizes), len(rows))
        stay = rows != besides
        return rows[stay], scores[stay]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, ``sizes`` many."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


@dataclass
class ToxicityModel:
    """Labelled examples, the words that they are compared by, and what their votes mean."""

    places: dict[bytes, int]
    idf: np.ndarray
    index: Examples
    ids: np.ndarray
    labels: np.ndarray
    #: Labelled texts that each example stands for.
    stands_for: np.ndarray
    share: float
    k: int
    votes: np.ndarray
    chances: np.ndarray

    def vote(self, near: np.ndarray, similarity: np.ndarray) -> float:
        weight = similarity ** 2 * self.stands_for[near]
        return float((PRIOR * self.share + weight @ self.labels[near]) / (PRIOR + weight.sum()))

    def chance(self, vote: float) -> float:
        """Share of toxic texts among examples with this vote."""
        return float(np.interp(vote, self.votes, self.chances)) if len(self.votes) else self.share


def vector(text: bytes | None, places: dict[bytes, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of ``text`` and their TF-IDF weights, scaled to length 1."""
    counts = Counter(p for p in map(places.get, plain_words(text or b"")) if p is not None)
    terms = np.fromiter(counts, np.int64, len(counts))
    weights = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * idf[terms]
    return terms, weights / (np.sqrt(weights @ weights) or 1.0)


def telling_words(labelled: DataFrame, n: int, toxic: int, size: int, least: float, lift: float) -> list[tuple[str, int]]:
    """Words that toxic texts hold ``lift`` times as often as others, or more, with their number of texts.

    Those whose presence depends most on the label come first (chi-squared, at least ``least``).
    """
    word = F.explode(F.array_distinct(F.split(F.translate("text", LETTERS, LETTERS.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")))
    counts = labelled.select(word.alias("word"), "label").where("word <> ''").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).where(
            (F.col("n") >= 3) & (F.col("toxic") * (n - toxic) >= (F.col("n") - F.col("toxic")) * lift * toxic))
    expected = F.col("n") * toxic / n
    strength = (F.col("toxic") - expected) ** 2 * (1 / expected + 1 / (F.col("n") - expected))
    top = counts.withColumn("strength", strength).where(F.col("strength") >= least).orderBy(F.desc("strength"), "word").limit(size)
    return [(r.word, r.n) for r in top.collect()]


def fit_toxicity(labelled: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", words: int = 5_000,
                 strength: float = 15.0, lift: float = 2.0, examples: int = 8_000, k: int = 20) -> ToxicityModel:
    """Learn from texts with label 1 (toxic) or 0; other rows are left out.

    Word counts cover all of them.  The index holds about ``examples`` texts
    per label, drawn by a hash of id and text, over at most ``words`` words
    that are ``lift`` times as common in toxic texts as in others, with a
    chi-squared statistic of ``strength`` or more; both go to the driver and to
    every task.  ``k`` examples vote.  With one label or none, every
    score is the share of toxic texts, 0 without any.
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    rows = kept(rows.where("label in (0, 1)"))
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / n if n else 0.0
    found = telling_words(rows, n, toxic, words, strength, lift) if 0 < toxic < n else []
    places = {w.encode(): i for i, (w, _) in enumerate(found)}
    idf = np.log((n + 1) / (np.array([c for _, c in found], np.float64) + 1)) + 1e-6

    def kernel(texts: list) -> list:
        made = [vector(t, places, idf) for t in texts]
        return [[t.tolist() for t, _ in made], [w.tolist() for _, w in made]]

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    chosen = draw < F.when(F.col("label") == 1, examples / max(toxic, 1)).otherwise(examples / max(n - toxic, 1))
    drawn = with_columns(rows.where(chosen).limit(4 * examples), "terms ARRAY<INT>, weights ARRAY<DOUBLE>", kernel, "text").select(
        "doc_id", "label", "terms", "weights", F.xxhash64("doc_id", "text").alias("draw")).collect() if found else []
    # Examples with the same heaviest word stand together, so that bounds of blocks are tight.
    drawn.sort(key=lambda r: (r.terms[int(np.argmax(r.weights))] if r.terms else -1, r.draw))
    labels = np.array([r.label for r in drawn], np.float64)
    counts = np.bincount(labels.astype(int), minlength=2)
    vectors = [(np.array(r.terms, np.int64), np.array(r.weights)) for r in drawn]
    model = ToxicityModel(places, idf, Examples(vectors, len(places)), np.array([-1 if r.doc_id is None else r.doc_id for r in drawn]), labels,
                          np.where(labels == 1, toxic / max(counts[1], 1), (n - toxic) / max(counts[0], 1)) / max(n / max(len(drawn), 1), 1e-9),
                          share, k, np.zeros(0), np.zeros(0))
    if drawn:
        votes = np.array([model.vote(*model.index.nearest(t, w, k, besides=i)) for i, (t, w) in enumerate(vectors)])
        model.votes, at = np.unique(votes.round(6), return_inverse=True)
        weight = np.bincount(at, model.stands_for)
        model.chances = pool_neighbours(np.bincount(at, model.stands_for * labels) / weight, weight)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", evidence: int = 3) -> DataFrame:
    """Append ``toxicity``, from 0 to 1, and ``evidence``, the nearest examples.

    Evidence has (``example``, ``similarity``, ``label``) per example, nearest
    first; it is empty if the text holds none of the model's words, as null and
    empty texts do.  The score is then what examples without such words suggest.
    """
    def kernel(texts: list) -> list:
        scores, shown = [], []
        for t in texts:
            near, similarity = model.index.nearest(*vector(t, model.places, model.idf), model.k)
            scores.append(model.chance(round(model.vote(near, similarity), 6)))
            shown.append([{"example": i, "similarity": s, "label": int(y)} for i, s, y in zip(
                model.ids[near[:evidence]].tolist(), similarity[:evidence].tolist(), model.labels[near[:evidence]].tolist(), strict=True)])
        return [scores, shown]

    return with_columns(docs, "toxicity DOUBLE, evidence ARRAY<STRUCT<example: BIGINT, similarity: DOUBLE, label: INT>>", kernel, text)
