"""Cross-validation over the predefined folds, grouped by hotel so that no hotel is in both train and test."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from candor.cluster import map_concurrently
from candor.functions.labels import FOLDS, in_folds
from candor.functions.sampling import TEST, TRAIN, split_by
from candor.operators.classifier import UNREGULARIZED, Settings, TrainingSet
from candor.operators.evaluation import ConfusionMatrix, evaluate
from candor.operators.features import Featurizer, Vocabulary
from candor.operators.lexicon import Lexicon
from candor.operators.term_blocks import (
    build_blocks_from_bags,
    compute_block_stats,
    build_blocks_from_text,
    explode_vector_blocks,
    vectorize_blocks,
)
from candor.operators.term_stats import VOCABULARY_SIZE, sum_stats, build_idf_vocabulary
from candor.storage import checkpoint


def split_folds(
    df: DataFrame, train_folds: Sequence[int], test_folds: Sequence[int] = ()
) -> DataFrame:
    """Filter to the given folds and add a `split` column marking each row as train or test."""
    return df.filter(in_folds(*train_folds, *test_folds)).select(
        "*", split_by(in_folds(*train_folds))
    )


@dataclass(frozen=True)
class Folds:
    """Checkpointed terms of labelled reviews, used to build a training set for any combination of folds.

    Terms are encoded and counted once per fold. Each vocabulary is then built by summing its folds'
    `stats`, and applied to the encoded terms in `blocks`.
    """

    blocks: DataFrame
    lexicon: Lexicon
    stats: DataFrame

    @classmethod
    def count(cls, bags: DataFrame, lexicon: Lexicon) -> Folds:
        return cls._store(build_blocks_from_bags(bags, "fold"), lexicon)

    @classmethod
    def count_texts(
        cls, documents: DataFrame, lexicon: Lexicon, text_col: str = "review"
    ) -> Folds:
        """Build folds from raw text. Equivalent to calling `count` on `lexicon.term_bags`, but faster."""
        return cls._store(
            build_blocks_from_text(documents, lexicon, "fold", text_col), lexicon
        )

    @classmethod
    def _store(cls, blocks: DataFrame, lexicon: Lexicon) -> Folds:
        blocks = checkpoint(blocks)
        return cls(
            blocks,
            lexicon,
            checkpoint(compute_block_stats(blocks.filter(in_folds(*FOLDS)), "fold")),
        )

    def occurring(self) -> list[int]:
        return sorted(
            fold
            for (fold,) in self.stats.filter("term IS NULL").select("fold").collect()
        )

    def vocabulary(
        self, folds: Sequence[int], size: int = VOCABULARY_SIZE
    ) -> Vocabulary:
        return Vocabulary.from_table(
            build_idf_vocabulary(sum_stats(self.stats.filter(in_folds(*folds))), size)
        )

    def split(
        self,
        train_folds: Sequence[int],
        test_folds: Sequence[int],
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> TrainingSet:
        """Fit the vocabulary and IDF weights on `train_folds` only, and apply them to both splits.

        The splits are checkpointed separately, so fitting reads no test rows and evaluation reads no training rows.
        """
        vocabulary = self.vocabulary(train_folds, vocabulary_size)
        blocks = split_folds(self.blocks, train_folds, test_folds)

        def vectorize_split(split_name: str) -> DataFrame:
            vectors = checkpoint(
                vectorize_blocks(blocks.filter(col("split") == split_name), vocabulary)
            )
            return vectors.withColumn("split", lit(split_name))

        train_df, test_df = map_concurrently(
            blocks.sparkSession, vectorize_split, (TRAIN, TEST)
        )
        return TrainingSet.of(
            explode_vector_blocks(train_df.union(test_df), vocabulary),
            Featurizer(self.lexicon, vocabulary),
        )

    def hold_out(self, *test_folds: int) -> TrainingSet:
        return self.split(
            [fold for fold in FOLDS if fold not in test_folds], test_folds
        )


def score_held_out(
    training_set: TrainingSet, settings: Settings = UNREGULARIZED
) -> DataFrame:
    """Fit on the train split and score the test split."""
    return training_set.fit(settings).score_vectors(
        training_set.vectors.filter(col("split") == TEST)
    )


def validate(
    training_set: TrainingSet, settings: Settings = UNREGULARIZED
) -> ConfusionMatrix:
    return evaluate(score_held_out(training_set, settings), settings.threshold)
