"""Telling the language of a text with string kernels.

Two texts are as alike as the number of byte n-grams (1 to 3 bytes) that both
contain, scaled by how many each contains.  A few hundred landmark texts stand
for the training texts (Nystroem approximation), and a kernel ridge regression
per language weighs them.  As the kernel is a product of presence vectors, the
landmarks fold into one matrix, so a batch of texts is scored by one product.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.llm.columns import with_columns

#: Width of a presence vector: one part per n-gram length.
PARTS = (256, 16_384, 49_152)
WIDTH = sum(PARTS)
BATCH = 64


def mark_grams(text: bytes, row: np.ndarray) -> None:
    """Set the presence of each n-gram of ``text``, letter case aside, in ``row``."""
    codes = np.frombuffer(text.decode("utf-8", "replace").lower().encode(), np.uint8).astype(np.uint32)
    row[codes] = 1
    pairs = codes[:-1] * 256 + codes[1:]
    row[PARTS[0] + pairs * 40_503 % 65_521 % PARTS[1]] = 1
    row[PARTS[0] + PARTS[1] + (pairs[:-1] * 256 + codes[2:]) % 1_000_003 % PARTS[2]] = 1


def has_letter(text: bytes | None) -> bool:
    return any(map(str.isalpha, (text or b"").decode("utf-8", "replace")))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and a weight per n-gram and language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: list[bytes | None]) -> tuple[list, list]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without letters or languages."""
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if self.languages and has_letter(t)]
        present = np.zeros((min(BATCH, len(rows)), WIDTH), np.float32)
        for at in range(0, len(rows), BATCH):
            batch = rows[at:at + BATCH]
            present[:] = 0
            for k, i in enumerate(batch):
                mark_grams(texts[i], present[k])
            product = present[:len(batch)] @ self.weights
            norms = np.sqrt(present[:len(batch)].sum(axis=1, keepdims=True))
            found = product / norms + self.offsets
            for i, best, score in zip(batch, found.argmax(axis=1), found.max(axis=1), strict=True):
                names[i], scores[i] = self.languages[best], float(min(1.0, max(0.0, score)))
        return names, scores


def fit_kernel(present: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression on presence vectors, one regression per language."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((WIDTH, 0), np.float32), np.zeros(0))
    present /= np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
    unit = present  # scaled in place: with many texts a second copy would fill the driver
    marks = unit[:: max(1, len(unit) // landmarks)][:landmarks]
    wanted = np.array([[float(x == name) for name in names] for x in languages])
    offsets = wanted.mean(axis=0)
    near, among = (unit @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    solved = np.linalg.lstsq(near.T @ near + ridge * len(unit) * among, near.T @ (wanted - offsets), rcond=1e-10)[0]
    return LanguageModel(names, (marks.T @ solved).astype(np.float32), offsets)


def fit_languages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 100, most: int = 1000, landmarks: int = 256, ridge: float = 1e-4) -> LanguageModel:
    """Fit a model on a bounded sample of labelled documents.

    The sample holds up to ``per_language`` documents of each language and up
    to ``most`` in all, chosen by a hash of their ids.  Only their presence
    vectors, 8 KB each, reach the driver.  Rows without text, label or id are
    never chosen.
    """
    draw = F.xxhash64(F.col(doc_id))
    place = Window.partitionBy(lang).orderBy(draw, doc_id)
    ids = [r[0] for r in docs.where(F.col(lang).isNotNull() & F.col(doc_id).isNotNull()).select(lang, doc_id)
           .withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= per_language)
           .orderBy("_place", lang).limit(most).select(doc_id).collect()]
    chosen = docs.where(F.col(doc_id).isin(ids) & F.col(lang).isNotNull() & F.col(text).isNotNull())

    def pack(texts):
        rows = np.zeros((1, WIDTH), np.uint8)
        out = []
        for value in texts:
            rows[:] = 0
            mark_grams(value, rows[0])
            out.append(np.packbits(rows[0]).tobytes())
        return (out,)

    # Ids should be unique; if one is repeated very often, only so many of its rows are taken.
    rows = with_columns(chosen.select(doc_id, lang, text), "grams BINARY", pack, text).select(doc_id, lang, "grams").limit(2 * most).collect()
    rows = sorted((str(r[0]), r[1], bytes(r[2])) for r in rows)
    rows.sort(key=lambda r: hash_order(r[0]))
    present = np.zeros((len(rows), WIDTH), np.float32)
    for row, (_, _, grams) in zip(present, rows, strict=True):
        row[:] = np.unpackbits(np.frombuffer(grams, np.uint8))
    return fit_kernel(present, [r[1] for r in rows], landmarks, ridge)


def hash_order(key: str) -> int:
    """A fixed shuffle, so that landmarks are spread over languages."""
    return zlib.crc32(key.encode())


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1, predicted from the whole text alone.

    ``und`` with score 0 stands for null texts and texts without a letter, and
    for all texts if the model saw no language.
    """
    return with_columns(docs, "lang_pred STRING, score DOUBLE", model.predict, text)
