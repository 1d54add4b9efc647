"""Train and apply logistic regression classifiers on raw text."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
    when,
)

from candor.cluster import (
    MAX_CONCURRENT_JOBS,
    MEGABYTE,
    cache_bytes,
    run_concurrently,
    create_small_dataframe,
)
from candor.functions.labels import (
    FAKE,
    FLAG_THRESHOLD,
    LABELS,
    label_number,
    predicted_label,
)
from candor.functions.sampling import TRAIN
from candor.functions.vectors import stored_values
from candor.operators.categories import sort_by_frequency
from candor.operators.features import Featurizer
from candor.operators.lexicon import Lexicon, other_columns
from candor.operators.scoring import TERM_WEIGHTS_SCHEMA, TermModel
from candor.operators.term_stats import VOCABULARY_SIZE
from candor.storage import Folder, checkpoint

# Every solver iteration is a Spark job. Below this row count, task overhead outweighs the computation.
MIN_ROWS_PER_SOLVER_TASK = 25_000
MAX_BYTES_PER_SOLVER_TASK = 128 * MEGABYTE
_ANCHOR_VALUE = 1e9
# Each running fit caches its own copy of the training data, so the limit is global, even across nested callers.
_FIT_SEMAPHORE = threading.BoundedSemaphore(MAX_CONCURRENT_JOBS)
_FIT_ACQUIRE_LOCK = threading.Lock()
_FIT_CACHE_FRACTION = 0.8


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for the objective, the stopping criteria and the classification threshold.

    The objective is the mean log loss plus `reg_param` times the elastic net penalty: the L1 norm of the
    coefficients when `l1_share` is 1, and half their squared L2 norm when it is 0. Fake reviews have
    sample weight `fake_weight`, and all other reviews have weight 1.
    """

    max_iter: int = 30
    reg_param: float = 0.0
    l1_share: float = 0.0
    standardize: bool = True
    tolerance: float = 1e-6
    fit_intercept: bool = True
    fake_weight: float = 1.0
    threshold: float = FLAG_THRESHOLD

    def __post_init__(self) -> None:
        if self.fake_weight <= 0 or not 0 <= self.threshold <= 1:
            raise ValueError(
                "fake_weight must be positive, and threshold must lie between 0 and 1"
            )

    @classmethod
    def converged(cls, reg_param: float, l1_share: float = 0.0) -> Settings:
        """Return settings that regularize the unstandardized coefficients and run to convergence."""
        return cls(
            max_iter=1000, reg_param=reg_param, l1_share=l1_share, standardize=False
        )

    def estimator(self) -> LogisticRegression:
        return LogisticRegression(
            labelCol="label_index",
            weightCol="weight",
            maxIter=self.max_iter,
            regParam=self.reg_param,
            elasticNetParam=self.l1_share,
            standardization=self.standardize,
            tol=self.tolerance,
            fitIntercept=self.fit_intercept,
        )


UNREGULARIZED = Settings()


@dataclass(frozen=True)
class Classifier:
    """A fitted text classifier: preprocessing stages, vocabulary, coefficients, labels and threshold.

    `class_sizes` holds the training row count per class. If fewer than two classes have training rows,
    `regression` is None and the class priors are used as the probabilities for every document.
    """

    featurizer: Featurizer
    class_sizes: Mapping[str, int]
    regression: LogisticRegressionModel | None
    threshold: float = FLAG_THRESHOLD

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        regression_folder = folder / "regression"
        featurizer, regression = run_concurrently(
            folder.spark,
            lambda: Featurizer.load(folder),
            lambda: (
                LogisticRegressionModel.load(regression_folder.path)
                if regression_folder.exists()
                else None
            ),
        )
        return cls(featurizer, regression=regression, **folder.read_note())

    def save(self, folder: Folder) -> None:
        folder.write_note(class_sizes=dict(self.class_sizes), threshold=self.threshold)
        run_concurrently(
            folder.spark,
            lambda: self.featurizer.save(folder),
            lambda: (
                self.regression.save((folder / "regression").path)
                if self.regression
                else None
            ),
        )

    @property
    def labels(self) -> list[str]:
        """The classes seen in training, ordered by label index."""
        return sort_by_frequency(self.class_sizes)

    def _with_probabilities(
        self, features_df: DataFrame
    ) -> tuple[DataFrame, dict[str, Column]]:
        if self.regression is None:
            total = sum(self.class_sizes.values())
            priors = {
                label: n / total if total else 1 / len(self.class_sizes)
                for label, n in self.class_sizes.items()
            }
            return features_df, {label: lit(prior) for label, prior in priors.items()}
        predictions_df = self.regression.transform(features_df).withColumn(
            "probability", vector_to_array("probability")
        )
        return predictions_df, {
            label: col("probability")[index] for index, label in enumerate(self.labels)
        }

    def score_vectors(self, features_df: DataFrame) -> DataFrame:
        """Replace `features` with `p_fake` and `predicted_label`."""
        predictions_df, probabilities = self._with_probabilities(features_df)
        scored_df = predictions_df.select(
            *other_columns(features_df, "features"), probabilities[FAKE].alias("p_fake")
        )
        return scored_df.select("*", predicted_label(threshold=self.threshold))

    def score(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Replace the text column with `p_fake` and `predicted_label` in a batch or streaming DataFrame."""
        return self.score_vectors(self.featurizer.transform(documents, text))

    def classify_vectors(self, features_df: DataFrame) -> DataFrame:
        """Replace `features` with the most likely class (`predicted_class`) and its probability (`confidence`)."""
        predictions_df, probabilities = self._with_probabilities(features_df)
        candidates = (
            struct(p.alias("confidence"), lit(label).alias("predicted_class"))
            for label, p in probabilities.items()
        )
        classified_df = predictions_df.withColumn("best", array_max(array(*candidates)))
        return classified_df.select(
            *other_columns(features_df, "features"),
            "best.predicted_class",
            "best.confidence",
        )

    def to_term_model(self) -> TermModel:
        """Convert to an equivalent table of term weights, with fake as the positive class."""
        if sorted(self.labels) != sorted(LABELS) or self.featurizer.categories:
            raise ValueError(
                "only a text-only model trained on fake and real reviews is a table of terms"
            )
        sign = 1.0 if self.labels[1] == FAKE else -1.0
        vocabulary = self.featurizer.vocabulary
        weights = zip(
            vocabulary.terms,
            vocabulary.idf,
            sign * self.regression.coefficients.toArray(),
            strict=False,
        )
        records = (
            {"term": term, "idf": idf, "coefficient": coefficient}
            for term, idf, coefficient in weights
        )
        terms_df = create_small_dataframe(
            vocabulary.spark, records, TERM_WEIGHTS_SCHEMA
        )
        return TermModel(
            sign * self.regression.intercept, terms_df, threshold=self.threshold
        )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized feature vectors with `label` and `split` columns, reusable across model fits.

    Only the train split is used for fitting. `fingerprint` is a hash of the vectors that is independent
    of row order and partitioning. `n_values` is the number of stored entries in the training vectors.
    """

    featurizer: Featurizer
    vectors: DataFrame
    class_sizes: Mapping[str, int]
    fingerprint: str
    n_values: int

    @classmethod
    def learn(
        cls,
        tokenized_df: DataFrame,
        lexicon: Lexicon,
        vocabulary_size: int = VOCABULARY_SIZE,
        category_columns: Sequence[str] = (),
        classes: Sequence[str] = LABELS,
    ) -> TrainingSet:
        """Fit and apply a featurizer. `tokenized_df` is read more than once, so it should be materialized."""
        featurizer = Featurizer.fit(
            _filter_train_split(tokenized_df),
            lexicon,
            vocabulary_size,
            category_columns,
        )
        return cls.build(tokenized_df, featurizer, classes)

    @classmethod
    def build(
        cls,
        tokenized_df: DataFrame,
        featurizer: Featurizer,
        classes: Sequence[str] = LABELS,
    ) -> TrainingSet:
        """Apply a fitted featurizer and checkpoint the vectors, since the solver reads them repeatedly."""
        return cls.of(
            checkpoint(featurizer.transform_bags(tokenized_df)), featurizer, classes
        )

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        featurizer: Featurizer,
        classes: Sequence[str] = LABELS,
    ) -> TrainingSet:
        """Create a training set from already materialized output of `featurizer`."""
        is_train = col("split") == TRAIN
        class_count_exprs = (
            count_if(is_train & (col("label") == label)) for label in classes
        )
        value_count_expr = F.sum(when(is_train, size(stored_values("features"))))
        stats_df = features_df.agg(
            count("*"),
            expr("bit_xor(xxhash64(*))"),
            value_count_expr,
            *class_count_exprs,
        )
        n_rows, digest, n_values, *class_sizes = stats_df.first()
        fingerprint = f"{n_rows}-{(digest or 0) % 2**64:016x}"
        return cls(
            featurizer,
            features_df,
            dict(zip(classes, class_sizes, strict=True)),
            fingerprint,
            n_values or 0,
        )

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def has_every_class(self) -> bool:
        return all(self.class_sizes.values())

    @property
    def solver_bytes(self) -> int:
        """Estimated cache size of a fit: an index and value per entry, plus a label, weight and offset per row."""
        return 12 * self.n_values + 20 * self.n_train

    @property
    def solver_tasks(self) -> int:
        """Maximum useful task count per solver iteration, using as few tasks per core as the data size allows."""
        cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(
            self.solver_bytes / (cores * MAX_BYTES_PER_SOLVER_TASK)
        )
        return min(
            math.ceil(self.n_train / MIN_ROWS_PER_SOLVER_TASK), tasks_per_core * cores
        )

    def fit(self, settings: Settings = UNREGULARIZED) -> Classifier:
        labels = sort_by_frequency(self.class_sizes)
        if len(labels) < 2:
            return Classifier(
                self.featurizer, self.class_sizes, None, settings.threshold
            )
        weight = (
            when(col("label") == FAKE, float(settings.fake_weight))
            .otherwise(1.0)
            .alias("weight")
        )
        train_df = _filter_train_split(self.vectors).select(
            "features", label_number(labels), weight
        )
        train_df = train_df.coalesce(self.solver_tasks)
        l2_strength = settings.reg_param * (1 - settings.l1_share)
        if l2_strength and not settings.standardize:
            total_weight = self.n_train + (
                settings.fake_weight - 1
            ) * self.class_sizes.get(FAKE, 0)
            # Append the synthetic row last: a running variance that starts from it loses precision.
            train_df = train_df.unionByName(
                self._scale_anchor(l2_strength, total_weight)
            )
        with _reserve_cache_memory(train_df.sparkSession, self.solver_bytes):
            regression = settings.estimator().fit(train_df)
        return Classifier(
            self.featurizer, self.class_sizes, regression, settings.threshold
        )

    def _scale_anchor(self, l2_strength: float, total_weight: float) -> DataFrame:
        """Build a synthetic preconditioning row that cuts solver iterations from hundreds to about a dozen.

        MLlib always scales each feature by its standard deviation. An L2 penalty on the unstandardized
        coefficients then becomes up to a million times steeper for rare terms than for common ones.
        Adding 4 * `l2_strength` to every variance equalizes the curvature, which a row with very large
        values and a very small weight achieves. It shifts the gradient by only 4 * `l2_strength` / 1e9.
        """
        n_features = self.vectors.schema["features"].metadata["ml_attr"]["num_attrs"]
        return self.vectors.sparkSession.range(1, numPartitions=1).select(
            array_to_vector(array_repeat(lit(_ANCHOR_VALUE), n_features)).alias(
                "features"
            ),
            lit(0).alias("label_index"),
            lit(4 * l2_strength * total_weight / _ANCHOR_VALUE**2).alias("weight"),
        )


@contextmanager
def _reserve_cache_memory(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Hold semaphore permits in proportion to the executor memory a fit needs; the largest fits run alone.

    Fits that evict each other's cached data would have to reread it from disk on every iteration.
    """
    memory_fraction = min(1.0, n_bytes / (_FIT_CACHE_FRACTION * cache_bytes(spark)))
    with ExitStack() as stack:
        # Acquire under a lock: two fits that each held only some of their permits could deadlock.
        with _FIT_ACQUIRE_LOCK:
            for _ in range(math.ceil(memory_fraction * MAX_CONCURRENT_JOBS)):
                stack.enter_context(_FIT_SEMAPHORE)
        yield


def _filter_train_split(rows: DataFrame) -> DataFrame:
    return rows.filter(col("split") == TRAIN)
