"""Export a classifier as a standard MLlib pipeline that any Spark job can load and apply without this library."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IndexToString, SQLTransformer
from pyspark.ml.linalg import Vectors

from candor.functions.labels import FAKE, REAL
from candor.operators.features import Vocabulary
from candor.operators.lexicon import Lexicon
from candor.operators.lookup import collect_entries
from candor.operators.scoring import TermModel

_INTERMEDIATE_COLUMNS = "terms, counts, tfidf, weights, rawPrediction"


def to_pipeline(
    model: TermModel, lexicon: Lexicon, text: str = "review"
) -> PipelineModel:
    """Convert the model and its text preprocessing to a pipeline of built-in Spark stages.

    The pipeline adds `probability` (a vector ordered real, fake), `prediction`, `predicted_label` and `model_id`.
    """
    entries = (
        collect_entries(model.terms, "term", "idf", "coefficient")
        .sort_by("key")
        .to_pydict()
    )
    vocabulary = Vocabulary(model.terms.sparkSession, entries["key"], entries["idf"])
    # PySpark has no public API for creating a regression model from known coefficients.
    regression = LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(
            "org.apache.spark.ml.classification.LogisticRegressionModel",
            f"LogisticRegression_{uuid.uuid4().hex[:12]}",
            Vectors.dense(entries["coefficient"] or [0.0]),
            float(model.intercept),
        )
    )
    model_id_sql = (
        f"bigint({'NULL' if model.model_id is None else model.model_id}) AS model_id"
    )
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {lexicon.terms_sql(text)} AS terms FROM __THIS__"
            ),
            *vocabulary.stages(),
            regression.setFeaturesCol("weights").setThreshold(model.threshold),
            IndexToString(
                inputCol="prediction", outputCol="predicted_label", labels=[REAL, FAKE]
            ),
            SQLTransformer(
                statement=f"SELECT * EXCEPT ({_INTERMEDIATE_COLUMNS}), {model_id_sql} FROM __THIS__"
            ),
        ]
    )
