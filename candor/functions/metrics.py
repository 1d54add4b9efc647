"""Column expressions for term weights, probabilities and classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from candor.functions.labels import FAKE, FLAG_THRESHOLD, is_flagged

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
SCORE_DECIMALS = 9


def idf(n_documents: Column, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency, which is 0 for a term that appears in every document."""
    return log((n_documents + 1) / (doc_freq + 1))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, is_fake: Column) -> Column:
    """Compute a numerically stable log loss that stays finite even if the true class's probability rounds to 0."""
    negative_margin = when(is_fake, -log_odds).otherwise(log_odds)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))


def round_score(score: Column | str) -> Column:
    """Round a score so that floating-point error from summation order does not affect rankings."""
    return F.round(score, SCORE_DECIMALS)


def confusion_indicators(is_fake: Column, flagged: Column) -> dict[str, Column]:
    """Return a boolean indicator column for each confusion matrix cell. Fake is the positive class."""
    cells = (
        is_fake & flagged,
        ~is_fake & flagged,
        is_fake & ~flagged,
        ~is_fake & ~flagged,
    )
    return dict(zip(CONFUSION_CELLS, cells, strict=True))


def confusion_counts(threshold: float = FLAG_THRESHOLD) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates, computed from the `label` and `p_fake` columns."""
    cells = confusion_indicators(col("label") == FAKE, is_flagged(threshold=threshold))
    return [count_if(cell).alias(name) for name, cell in cells.items()]


def f1_score(tp_col: str = "tp") -> Column:
    """Compute F1 for the fake class, or the real class with `tp_col="tn"`; 0 if the class is never seen or predicted."""
    return expr(f"coalesce(try_divide(2 * {tp_col}, 2 * {tp_col} + fp + fn), 0D)")


def weighted_f1() -> Column:
    """Compute the support-weighted F1 of both classes from the confusion counts; null for empty input."""
    weighted_sum = f1_score("tp") * expr("tp + fn") + f1_score("tn") * expr("tn + fp")
    return try_divide(weighted_sum, expr("tp + fp + fn + tn")).alias("weighted_f1")


def chi_square(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute chi-square for the table [[a, b], [c, d]] without continuity correction; 0 if a marginal total is 0."""
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
    return coalesce(
        try_divide((a + b + c + d) * F.pow(a * d - b * c, 2), marginal_product),
        lit(0.0),
    )
