from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from candor.operators.ml_stages import TextVectorizer
from tests.helpers import collect_sorted_tuples


def test_vectorizer_supports_mllib_tuning_and_persistence(spark, lexicon, tmp_path):
    # Synthetic reviews whose most frequent term is uninformative, so a one-term vocabulary cannot separate the classes.
    texts = ["The room, the noisy room", "Rooms of luxury, such rooms"]
    rows = [(key, texts[key % 2], float(key % 2), key // 4) for key in range(8)]
    reviews_df = spark.createDataFrame(
        rows, "id long, body string, label double, fold int"
    )
    vectorizer = TextVectorizer(lexicon, inputCol="body", outputCol="vector")
    cv_model = CrossValidator(
        estimator=Pipeline(
            stages=[vectorizer, LogisticRegression(featuresCol="vector", maxIter=3)]
        ),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(vectorizer.vocabSize, [1, 10])
        .build(),
        evaluator=MulticlassClassificationEvaluator(),
        numFolds=2,
        foldCol="fold",
    ).fit(reviews_df)
    assert cv_model.avgMetrics[0] < cv_model.avgMetrics[1] == 1

    cv_model.bestModel.save(str(tmp_path / "model"))
    posts_df = spark.createDataFrame(
        [(1, "LUXURY!"), (2, "so noisy")], "id long, body string"
    )
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(posts_df)
    assert collect_sorted_tuples(scored_df.select("id", "prediction")) == [
        (1, 1.0),
        (2, 0.0),
    ]


def test_vectorizer_preserves_rows_and_columns_without_key_column(spark, lexicon):
    rows = [
        ("luxury", 1.0, "own"),
        ("luxury", 1.0, "own"),
        ("rooms", 1.0, "own"),
        (None, 0.0, None),
    ]
    reviews_df = spark.createDataFrame(
        rows, "review string, label double, terms string"
    ).withMetadata("label", {"a": 1})
    vectors_df = TextVectorizer(lexicon).fit(reviews_df).transform(reviews_df)
    assert vectors_df.drop("features").schema == reviews_df.schema
    assert [row[:3] for row in vectors_df.collect()] == rows
    assert [row.features.toArray().tolist() for row in vectors_df.collect()] == [
        [1, 0],
        [1, 0],
        [0, 1],
        [0, 0],
    ]
