"""A Spark ML vocabulary stage with a stable, documented term order.

``CountVectorizer`` ranks terms by total count but leaves ties in an order
that depends on partitioning.  ``StableVocabulary`` keeps terms found in at
least ``minDF`` rows, ranks them by total count with ties broken by term in
code-point order, keeps ``vocabSize`` of them, and returns a stock
``CountVectorizerModel`` -- so a fitted pipeline saves and loads like any
other and scores without Python.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.operators import terms as tm


class StableVocabulary(Estimator, HasInputCol, HasOutputCol):
    minDF = Param(Params._dummy(), "minDF", "least number of rows holding a term", TypeConverters.toInt)
    vocabSize = Param(Params._dummy(), "vocabSize", "most terms kept", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "tokens", outputCol: str = "features", minDF: int = 5,
                 vocabSize: int = 10_000):
        super().__init__()
        self._setDefault(minDF=5, vocabSize=10_000)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        from pyspark.ml.feature import CountVectorizerModel

        # A row id is only needed within the one aggregation that reads the vocabulary.
        rows = dataset.select(F.monotonically_increasing_id().alias("_doc"), F.col(self.getInputCol()).alias("_t"))
        counts = tm.term_counts(rows.where(F.col("_t").isNotNull()), "_doc", F.col("_t"))
        vocab = tm.top_vocabulary(tm.corpus_stats(counts), self.getOrDefault(self.minDF),
                                  self.getOrDefault(self.vocabSize))
        terms = tm.vocabulary_list(vocab)
        return CountVectorizerModel.from_vocabulary(terms, inputCol=self.getInputCol(),
                                                    outputCol=self.getOutputCol())
