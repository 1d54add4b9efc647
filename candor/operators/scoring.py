"""Text scoring with linear models stored as tables of term weights.

A document's feature vector is its term counts times the model's IDF, L2-normalized. Its log-odds of
being fake are the intercept plus the dot product of that vector with the coefficients. Scores are
computed per row, so they need no key or shuffle and work the same in batch and streaming.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    expr,
    from_json,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from candor.cluster import broadcast_dictionary
from candor.functions.labels import FLAG_THRESHOLD, is_flagged
from candor.functions.metrics import sigmoid
from candor.operators.lexicon import Lexicon, other_columns
from candor.operators.lookup import Lookup, collect_entries

TERM_WEIGHTS_SCHEMA = "term string, idf double, coefficient double"


@dataclass(frozen=True)
class TermModel:
    """A linear model: an intercept and a table of `term`, `idf` and `coefficient`. The positive class is fake."""

    intercept: float
    terms: DataFrame
    model_id: int | None = None
    threshold: float = FLAG_THRESHOLD

    @cached_property
    def _term_side(self) -> DataFrame:
        return broadcast_dictionary(self.terms.select("term", "idf", "coefficient"))

    @cached_property
    def log_odds(self) -> Column:
        """Column expression for the log-odds that a row is fake, computed from its `terms` array."""
        factors = self.terms.selectExpr(
            "term", "idf * coefficient AS pull", "idf * idf AS square"
        )
        entries = collect_entries(factors, "term", "pull", "square").sort_by("key")
        index_lookup = Lookup.of(entries, range(entries.num_rows), "int")
        weights, idf_sq = (
            from_json(lit(json.dumps(entries[name].to_pylist())), "array<double>")
            for name in ("pull", "square")
        )

        def accumulate(acc: Column, index: Column) -> Column:
            # The indices are sorted, and the n-th occurrence of a term adds 2n - 1 to its squared count.
            n = when(index == acc["slot"], acc["n"] + 1).otherwise(1.0)
            dot_product = acc["pull"] + weights[index]
            norm_sq = acc["square"] + (2 * n - 1) * idf_sq[index]
            return struct(
                index.alias("slot"),
                n.alias("n"),
                dot_product.alias("pull"),
                norm_sq.alias("square"),
            )

        indices = sort_array(
            array_compact(transform("terms", lambda term: index_lookup(term)))
        )
        initial = expr("named_struct('slot', -1, 'n', 0D, 'pull', 0D, 'square', 0D)")
        score = aggregate(
            indices,
            initial,
            accumulate,
            lambda acc: try_divide(acc["pull"], sqrt(acc["square"])),
        )
        return coalesce(score, lit(0.0)) + self.intercept

    def flags(self, probability_col: str = "p_fake") -> Column:
        return is_flagged(probability_col, self.threshold)

    def attach_weights(self, df: DataFrame) -> DataFrame:
        """Left join `idf` and `coefficient` on `term`; both are null for out-of-vocabulary terms."""
        return df.join(self._term_side, "term", "left")

    def score(
        self, documents: DataFrame, lexicon: Lexicon, text_col: str = "review"
    ) -> DataFrame:
        """Score the documents, replacing the text column with `p_fake`."""
        return score_models(documents, lexicon, {"p_fake": self}, text_col)

    def explain(
        self, documents: DataFrame, lexicon: Lexicon, text_col: str = "review"
    ) -> DataFrame:
        """Return the log-odds `contribution` per document and in-vocabulary `term`, with the document's `p_fake`."""
        key_cols = other_columns(documents, text_col)
        matched = lexicon.term_counts(documents, text_col).join(self._term_side, "term")
        doc_window = Window.partitionBy(*key_cols)
        term_score = expr("coefficient * (n * idf)")
        norm = sqrt(expr("sum((n * idf) * (n * idf))").over(doc_window))
        contribution = zeroifnull(try_divide(term_score, norm))
        p_fake = sigmoid(
            zeroifnull(try_divide(F.sum(term_score).over(doc_window), norm))
            + self.intercept
        )
        return matched.select(
            *key_cols,
            "term",
            contribution.alias("contribution"),
            p_fake.alias("p_fake"),
        )


def score_models(
    documents: DataFrame,
    lexicon: Lexicon,
    models: Mapping[str, TermModel],
    text_col: str = "review",
) -> DataFrame:
    """Replace the text column with one probability-of-fake column per named model. Intended for a few models."""
    scores = struct(
        *(sigmoid(model.log_odds).alias(name) for name, model in models.items())
    )
    # The generator blocks predicate pushdown; a filter on a plain column would be pushed down and clean the text again.
    return lexicon.term_bags(documents, text_col).select(
        *other_columns(documents, text_col), inline(array(scores))
    )


def sum_contributions_by_model(
    documents: DataFrame,
    lexicon: Lexicon,
    model_terms: DataFrame,
    text_col: str = "review",
) -> DataFrame:
    """Apply many models in one pass over the text.

    Returns one row per document and `model_id` that share a term. `evidence` is the sum of the term
    contributions to the log-odds, excluding the intercept. It is implicitly 0 for all other pairs.
    """
    matched = lexicon.term_counts(documents, text_col).join(
        broadcast_dictionary(model_terms), "term"
    )
    score = expr(
        "zeroifnull(try_divide(sum(coefficient * (n * idf)), sqrt(sum((n * idf) * (n * idf)))))"
    )
    return matched.groupBy(*other_columns(documents, text_col), "model_id").agg(
        score.alias("evidence")
    )
