"""Text vectorization as an MLlib stage, for use with `Pipeline`, `CrossValidator` and any estimator."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from candor.operators.features import Featurizer
from candor.operators.lexicon import Lexicon
from candor.operators.term_stats import VOCABULARY_SIZE
from candor.storage import Folder


class _TextVectorizerParams(HasInputCol, HasOutputCol):
    vocabSize = Param(
        Params._dummy(),
        "vocabSize",
        "how many of the commonest terms to keep",
        TypeConverters.toInt,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            inputCol="review", outputCol="features", vocabSize=VOCABULARY_SIZE
        )


class TextVectorizer(Estimator, _TextVectorizerParams):
    """Estimator that fits a vocabulary and IDF weights on raw text."""

    def __init__(self, lexicon: Lexicon, **params):
        super().__init__()
        self.lexicon = lexicon
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> TextVectorizerModel:
        tokenized_df = self.lexicon.term_bags(
            dataset.select(col(self.getInputCol()).alias("review"))
        )
        featurizer = Featurizer.fit(
            tokenized_df, self.lexicon, self.getOrDefault(self.vocabSize)
        )
        return self._copyValues(TextVectorizerModel(featurizer))


class TextVectorizerModel(Model, _TextVectorizerParams, MLReadable, MLWritable):
    """Model that adds a unit-length TF-IDF vector of the text. It is saved with its stop words and lemmas."""

    def __init__(self, featurizer: Featurizer | None = None):
        super().__init__()
        self.featurizer = featurizer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with intermediate columns.
        nested_df = dataset.select(
            struct("*").alias("row"), col(self.getInputCol()).alias("review")
        )
        return self.featurizer.transform(nested_df).select(
            "row.*", col("features").alias(self.getOutputCol())
        )

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.featurizer.save(Folder(self.sparkSession, path))


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> TextVectorizerModel:
        model = super().load(path)
        model.featurizer = Featurizer.load(Folder(self.sparkSession, path))
        return model
