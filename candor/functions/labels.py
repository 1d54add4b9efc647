"""Class labels, predefined folds and the decision threshold for flagging a review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, nullif, when

FAKE = "fake"
REAL = "real"
LABELS = (FAKE, REAL)
POLARITIES = ("negative", "positive")

FOLDS = (1, 2, 3, 4, 5)
TRAINING_FOLDS = FOLDS[:-1]
TEST_FOLD = FOLDS[-1]

FLAG_THRESHOLD = 0.5


def is_labelled() -> Column:
    """Check whether `label` exactly matches one of the two classes. Other spellings are treated as invalid."""
    return col("label").isin(*LABELS)


def in_folds(*folds: int) -> Column:
    return col("fold").isin(*folds)


def is_flagged(p_fake: str = "p_fake", threshold: float = FLAG_THRESHOLD) -> Column:
    return col(p_fake) > threshold


def predicted_label(
    p_fake: str = "p_fake", threshold: float = FLAG_THRESHOLD
) -> Column:
    return (
        when(is_flagged(p_fake, threshold), FAKE)
        .otherwise(REAL)
        .alias("predicted_label")
    )


def label_number(labels: Sequence[str], label_col: str = "label") -> Column:
    """Return the zero-based index of the row's label in `labels`, or null for an unknown label."""
    position = array_position(lit(list(labels)).cast("array<string>"), col(label_col))
    return (nullif(position, lit(0)) - 1).cast("int").alias("label_index")
