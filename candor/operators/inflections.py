"""Derive lemmas for regular English inflections from the words of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    length,
    regexp_replace,
    struct,
)

MIN_LEMMA_LENGTH = 3
# (suffix pattern, replacement) pairs that map regular inflections to their base forms.
SUFFIX_RULES = (
    ("ie[sd]", "y"),
    ("ed|ing", "e"),
    ("es|ed|ing", ""),
    ("(?<!s)s", ""),
    (r"([a-z])\1(?:ed|ing)", "$1"),
)


def derive_lemmas(word_counts_df: DataFrame) -> DataFrame:
    """Map each `form` (with count `n`) to the most frequent corpus word produced by a single suffix rule.

    Returns `form`, `lemma` and their counts `n_form` and `n_lemma`, omitting forms with no match.
    Ties are broken alphabetically, and rules are not applied recursively.
    """
    stems = array(
        *(
            regexp_replace("form", f"(?:{suffix})$", replacement)
            for suffix, replacement in SUFFIX_RULES
        )
    )
    candidates_df = word_counts_df.select(
        "form", col("n").alias("n_form"), explode(array_distinct(stems)).alias("lemma")
    )
    valid_df = candidates_df.filter(
        (col("lemma") != col("form")) & (length("lemma") >= MIN_LEMMA_LENGTH)
    )
    matched_df = valid_df.join(
        word_counts_df.selectExpr("form AS lemma", "n AS n_lemma"), "lemma"
    )
    best_lemma = F.min(struct(-col("n_lemma"), "lemma", "n_lemma")).alias("best")
    return (
        matched_df.groupBy("form", "n_form")
        .agg(best_lemma)
        .select("form", "best.lemma", "n_form", "best.n_lemma")
    )
