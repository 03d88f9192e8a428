"""Dropping stop words from token tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class StopList:
    """The words of a stop-word table, compared without regard to case.

    Lists of any length take the same way: a join, which Spark broadcasts if
    the list is small.
    """

    def __init__(self, words: DataFrame, column: str = "word"):
        self.table = words.select(F.lower(F.col(column)).alias("_stop")).where(F.col("_stop").isNotNull()).distinct()

    def all_words(self) -> list[str]:
        """The whole list, as state of a model."""
        return sorted(r["_stop"] for r in self.table.collect())

    def drop_from(self, df: DataFrame, term: str = "term") -> DataFrame:
        """Rows of an exploded token table whose ``term`` is not a stop word."""
        return df.join(self.table, F.lower(df[term]) == self.table["_stop"], "left_anti")
