"""Feature extraction: unit-length TF-IDF vectors, optionally followed by one-hot encoded categories."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from candor.cluster import (
    broadcast_dictionary,
    run_concurrently,
    create_small_dataframe,
)
from candor.operators.categories import CategoryIndex
from candor.operators.lexicon import Lexicon, other_columns
from candor.operators.term_stats import (
    VOCABULARY_SIZE,
    term_stats,
    build_idf_vocabulary,
)
from candor.storage import Folder

VOCABULARY_SCHEMA = "term_index int, term string, idf double"
MAX_TERMS = 2_000_000


def with_vector_size(df: DataFrame, vector_column: str, size: int) -> DataFrame:
    """Set a vector column's metadata to just its size; MLlib's per-feature attributes slow down query planning."""
    return df.withMetadata(vector_column, {"ml_attr": {"num_attrs": size}})


@dataclass(frozen=True)
class Vocabulary:
    """Terms in feature index order, with their inverse document frequencies."""

    spark: SparkSession
    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def fit(cls, tokenized_df: DataFrame, size: int = VOCABULARY_SIZE) -> Vocabulary:
        """Build a vocabulary of the `size` most frequent terms in the `terms` array column."""
        return cls.from_table(build_idf_vocabulary(term_stats(tokenized_df), size))

    @classmethod
    def from_table(cls, df: DataFrame, order_by: str = "term_index") -> Vocabulary:
        """Collect terms and IDF weights from a DataFrame, which must have at most `MAX_TERMS` rows."""
        entries = df.limit(MAX_TERMS + 1).toArrow().sort_by(order_by)
        if entries.num_rows > MAX_TERMS:
            raise ValueError(
                f"a vocabulary travels with every task, so it cannot have more than {MAX_TERMS:,} terms"
            )
        return cls(
            df.sparkSession, entries["term"].to_pylist(), entries["idf"].to_pylist()
        )

    def to_table(self) -> DataFrame:
        entries = enumerate(zip(self.terms, self.idf, strict=True))
        records = (
            {"term_index": index, "term": term, "idf": idf}
            for index, (term, idf) in entries
        )
        return create_small_dataframe(self.spark, records, VOCABULARY_SCHEMA)

    def name_terms(self, df: DataFrame) -> DataFrame:
        """Add the `term` column by joining to the vocabulary on `term_index`."""
        return df.join(broadcast_dictionary(self.to_table().drop("idf")), "term_index")

    @property
    def vector_size(self) -> int:
        """The number of terms, or 1 for an empty vocabulary, since MLlib does not support zero-length vectors."""
        return len(self.terms) or 1

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # CountVectorizerModel.from_vocabulary calls the JVM once per term; this sends all terms at once.
        jvm = self.spark._jvm
        separator = f" {uuid.uuid4().hex} "
        placeholder = f" {uuid.uuid4().hex} "
        terms = jvm.java.util.regex.Pattern.compile(separator).split(
            separator.join(self.terms or [placeholder]), -1
        )
        vectorizer = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )
        return vectorizer.setInputCol("terms").setOutputCol("counts")

    def stages(self, norm: float = 2.0) -> list[Transformer]:
        """Return the MLlib stages that compute `counts`, `tfidf` and `weights` from `terms`."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [0.0]),
            inputCol="counts",
            outputCol="tfidf",
        )
        return [
            self._counter,
            idf_scaler,
            Normalizer(p=norm, inputCol="tfidf", outputCol="weights"),
        ]

    def vectorize(self, tokenized_df: DataFrame, norm: float = 2.0) -> DataFrame:
        """Add the sparse vectors `counts`, `tfidf` and `weights` (TF-IDF scaled to unit p-norm).

        All three store exactly the indices of the vocabulary terms that occur in the document.
        """
        vectorizer, idf_scaler, normalizer = self.stages(norm)
        return normalizer.transform(
            idf_scaler.transform(
                with_vector_size(
                    vectorizer.transform(tokenized_df), "counts", self.vector_size
                )
            )
        )


@dataclass(frozen=True)
class Featurizer:
    """A fitted pipeline that converts raw text to a `features` vector."""

    lexicon: Lexicon
    vocabulary: Vocabulary
    categories: CategoryIndex | None = None

    @classmethod
    def fit(
        cls,
        tokenized_df: DataFrame,
        lexicon: Lexicon,
        size: int = VOCABULARY_SIZE,
        category_columns: Sequence[str] = (),
    ) -> Featurizer:
        """Fit on training documents preprocessed with `lexicon.term_bags`."""
        vocabulary, categories = run_concurrently(
            tokenized_df.sparkSession,
            lambda: Vocabulary.fit(tokenized_df, size),
            lambda: (
                CategoryIndex.fit(tokenized_df, category_columns)
                if category_columns
                else None
            ),
        )
        return cls(lexicon, vocabulary, categories)

    @classmethod
    def load(cls, folder: Folder) -> Featurizer:
        vocabulary = Vocabulary.from_table(
            (folder / "vocabulary").read(VOCABULARY_SCHEMA)
        )
        categories = (
            CategoryIndex.load(folder / "categories")
            if (folder / "categories").exists()
            else None
        )
        return cls(Lexicon.load(folder), vocabulary, categories)

    def save(self, folder: Folder) -> None:
        run_concurrently(
            folder.spark,
            lambda: self.lexicon.save(folder),
            lambda: (folder / "vocabulary").write(
                self.vocabulary.to_table().coalesce(1)
            ),
        )
        if self.categories:
            self.categories.save(folder / "categories")

    def transform(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Replace the text column with `features` in a batch or streaming DataFrame."""
        return self.transform_bags(self.lexicon.term_bags(documents, text))

    def transform_bags(self, tokenized_df: DataFrame) -> DataFrame:
        """Replace each row's `terms` array with a `features` vector."""
        vectors_df = self.vocabulary.vectorize(tokenized_df)
        one_hot_sizes = self._indicator_sizes()
        if not one_hot_sizes:
            return vectors_df.select(
                *other_columns(tokenized_df, "terms"),
                vectors_df["weights"].alias("features"),
            )
        input_sizes = (
            {"weights": self.vocabulary.vector_size} if self.vocabulary.terms else {}
        ) | one_hot_sizes
        assembler = VectorAssembler(inputCols=list(input_sizes), outputCol="features")
        assembled_df = with_vector_size(
            assembler.transform(self.categories.one_hot(vectors_df)),
            "features",
            sum(input_sizes.values()),
        )
        return assembled_df.select(*other_columns(tokenized_df, "terms"), "features")

    def _indicator_sizes(self) -> dict[str, int]:
        if not self.categories:
            return {}
        sizes = {
            f"{column}_vector": self.categories.vector_size(column)
            for column in self.categories.n_values
        }
        return {vector_column: size for vector_column, size in sizes.items() if size}
