"""Convert raw text to terms: tokenize, remove stop words, normalize and lemmatize, in that order.

The pipeline runs row by row, with the stop words and lemmas embedded as literals in the query plan. It
needs no key or shuffle, returns one result per row, and supports both batch and streaming DataFrames.
Other columns are passed through; functions that return one row per token repeat them on each row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    transform,
    when,
)

from candor.cluster import (
    broadcast_dictionary,
    broadcast_if_small,
    run_concurrently,
    create_small_dataframe,
)
from candor.functions.literals import to_sql_literal
from candor.functions.text import (
    ASCII_CLEANUP_PATTERN,
    WORD_PATTERN,
    normalize,
    normalize_all,
    extract_words,
)
from candor.operators.lookup import Lookup, collect_entries
from candor.storage import Folder

STOP_WORDS_SCHEMA = "word string"
LEMMAS_SCHEMA = "form string, lemma string"

# Default lemma dictionary: English words common in hotel reviews, mapped to their inflected forms.
_ENGLISH_FORMS = {
    "bad": "worse worst",
    "bed": "beds",
    "book": "booked booking books",
    "child": "children",
    "come": "came comes coming",
    "eat": "ate eaten eating eats",
    "feel": "feeling feels felt",
    "find": "finding finds found",
    "get": "gets getting got gotten",
    "go": "goes going gone went",
    "good": "best better",
    "hotel": "hotels",
    "make": "made makes making",
    "night": "nights",
    "pay": "paid paying pays",
    "room": "rooms",
    "run": "ran running runs",
    "say": "said saying says",
    "sleep": "sleeping sleeps slept",
    "stay": "stayed staying stays",
    "take": "taken takes taking took",
    "tell": "telling tells told",
}


def other_columns(df: DataFrame, excluded_column: str) -> list[str]:
    return [name for name in df.columns if name != excluded_column]


def _tokenize_words(documents: DataFrame, text: str) -> DataFrame:
    return documents.select(
        *other_columns(documents, text), extract_words(text).alias("tokens")
    )


def _explode_with_sentinel(
    documents: DataFrame, tokens_column: str, output_column: str
) -> DataFrame:
    """Explode to one row per token, plus a sentinel row per document with `position` 0 and a null token.

    The sentinel preserves empty documents and lets a single aggregation count both documents and tokens.
    """
    explode_expr = expr(
        f"posexplode(concat(array(NULL), {tokens_column})) AS (position, {output_column})"
    )
    return documents.select(*other_columns(documents, tokens_column), explode_expr)


def _count_sorted_terms(tokenized_df: DataFrame) -> DataFrame:
    """Count each document's terms by run-length encoding its sorted array, avoiding a hash table that could spill."""
    run_ends_sql = "array_compact(transform(terms, (term, i) -> if(term = get(terms, i + 1), NULL, i + 1)))"
    runs_df = tokenized_df.withColumn("terms", sort_array("terms")).withColumn(
        "ends", expr(run_ends_sql)
    )
    return runs_df.selectExpr(
        "*", "posexplode_outer(ends) AS (run, run_end)"
    ).selectExpr(
        *other_columns(tokenized_df, "terms"),
        "get(terms, run_end - 1) AS term",
        "coalesce(run_end, 0L) - coalesce(get(ends, run - 1), 0) AS n",
    )


@dataclass(frozen=True)
class Lexicon:
    """A stop word list (`word`) and a lemma dictionary (`form`, `lemma`) that is unique on `form`.

    `cleanup` matches the characters removed by normalization. Use `UNICODE_CLEANUP_PATTERN` for non-ASCII letters.
    """

    stop_words: DataFrame
    lemmas: DataFrame
    cleanup: str = ASCII_CLEANUP_PATTERN

    @classmethod
    def english(cls, spark: SparkSession) -> Lexicon:
        """Create a baseline lexicon from Spark's English stop words and a minimal lemma dictionary."""
        stop_words = (
            {"word": word} for word in StopWordsRemover.loadDefaultStopWords("english")
        )
        lemmas = (
            {"form": form, "lemma": lemma}
            for lemma, forms in _ENGLISH_FORMS.items()
            for form in forms.split()
        )
        return cls(
            create_small_dataframe(spark, stop_words, STOP_WORDS_SCHEMA),
            create_small_dataframe(spark, lemmas, LEMMAS_SCHEMA),
        )

    @classmethod
    def load(cls, folder: Folder) -> Lexicon:
        stop_words_folder = folder / "stop_words"
        lemmas_folder = folder / "lemmas"
        return cls(
            stop_words_folder.read(STOP_WORDS_SCHEMA),
            lemmas_folder.read(LEMMAS_SCHEMA),
            lemmas_folder.read_note()["cleanup"],
        )

    def save(self, folder: Folder) -> None:
        run_concurrently(
            folder.spark,
            lambda: (folder / "stop_words").write(self.stop_words),
            lambda: (folder / "lemmas").write(self.lemmas),
        )
        (folder / "lemmas").write_note(cleanup=self.cleanup)

    @cached_property
    def _stop_list(self) -> Lookup:
        entries = collect_entries(self.stop_words, lower("word"))
        return Lookup.of(entries, [True] * entries.num_rows, "boolean")

    @cached_property
    def _lemma_of(self) -> Lookup:
        entries = collect_entries(self.lemmas, "form", "lemma")
        return Lookup.of(entries, entries["lemma"].to_pylist(), "string")

    @cached_property
    def _lemma_side(self) -> DataFrame:
        return broadcast_dictionary(self.lemmas.select("form", "lemma"))

    def _without_stop_rows(self, tokens_df: DataFrame) -> DataFrame:
        stop_words_df = broadcast_if_small(
            self.stop_words.selectExpr("lower(word) AS stop_word")
        )
        return tokens_df.join(
            stop_words_df, expr("lower(token) = stop_word"), "left_anti"
        )

    def _look_up(self, forms_df: DataFrame) -> DataFrame:
        return forms_df.join(self._lemma_side, "form", "left").withColumn(
            "term", coalesce("lemma", "form")
        )

    def drop_stop_words(
        self, documents: DataFrame, tokens_column: str = "tokens"
    ) -> DataFrame:
        """Remove the stop words from an array column, ignoring case."""
        return documents.withColumn(
            tokens_column,
            F.filter(
                tokens_column, lambda token: self._stop_list(lower(token)).isNull()
            ),
        )

    def _cleaned(self, documents: DataFrame, text: str) -> DataFrame:
        filtered_df = self.drop_stop_words(_tokenize_words(documents, text))
        return filtered_df.withColumn("tokens", normalize_all("tokens", self.cleanup))

    def _lemmatized_tokens(self) -> Column:
        return transform(
            "tokens", lambda form: coalesce(self._lemma_of(form), form)
        ).alias("terms")

    def term_rows(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Return one row per term occurrence, with its zero-based `position`, normalized `form` and `term`.

        A document without terms produces one row in which all three are null.
        """
        explode_expr = expr("posexplode_outer(tokens) AS (position, form)")
        return self._look_up(
            self._cleaned(documents, text).select(
                *other_columns(documents, text), explode_expr
            )
        )

    def add_terms(self, tokens_df: DataFrame) -> DataFrame:
        """Drop rows whose `token` is a stop word, then add the normalized `form` and lemmatized `term`.

        Both are null if the token is null or is empty after normalization.
        """
        form = nullif(normalize("token", self.cleanup), lit(""))
        return self._look_up(
            self._without_stop_rows(tokens_df).withColumn("form", form)
        )

    def token_totals(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Count occurrences (`n`) grouped by `token` and the other columns, then look up each `term`.

        Aggregating first avoids normalizing every occurrence. The null token's row holds the document count.
        """
        tokens_df = _explode_with_sentinel(
            _tokenize_words(documents, text), "tokens", "token"
        )
        return self.add_terms(
            tokens_df.groupBy(*other_columns(documents, text), "token").agg(
                count("*").alias("n")
            )
        )

    def term_bags(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Replace the text column with a `terms` array."""
        return self._cleaned(documents, text).select(
            *other_columns(documents, text), self._lemmatized_tokens()
        )

    def terms_of_pieces(self, fragments_column: str) -> Column:
        """Map an array of text fragments without ASCII whitespace to terms, with null where a fragment has none."""

        def clean_word(word: Column) -> Column:
            return when(
                self._stop_list(lower(word)).isNull(), normalize(word, self.cleanup)
            )

        forms = transform(
            transform(
                fragments_column,
                lambda fragment: regexp_extract(fragment, WORD_PATTERN, 0),
            ),
            clean_word,
        )
        return transform(
            forms, lambda form: when(form != "", coalesce(self._lemma_of(form), form))
        )

    def term_counts(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Return one row per document and `term`, with its count `n`. A document without terms gets a null `term`."""
        return _count_sorted_terms(self.term_bags(documents, text))

    def lemmatize(self, documents: DataFrame, text: str = "review") -> DataFrame:
        """Replace the text column with its ordered `terms` and the number changed by lemmatization (`n_changed`)."""
        n_changed = expr(
            "size(array_remove(zip_with(terms, tokens, (term, form) -> term = form), true))"
        )
        lemmatized_df = self._cleaned(documents, text).select(
            "*", self._lemmatized_tokens()
        )
        return lemmatized_df.select(
            *other_columns(documents, text), "terms", n_changed.alias("n_changed")
        )

    def terms_sql(self, text: str = "review") -> str:
        """Return a Spark SQL expression that extracts terms from column `text`, with stop words and lemmas inlined."""
        tokens_sql = f"regexp_extract_all(coalesce({text}, ''), {to_sql_literal(WORD_PATTERN)}, 0)"
        filtered_sql = f"filter({tokens_sql}, token -> {self._stop_list.sql('lower(token)')} IS NULL)"
        normalized_sql = f"lower(regexp_replace(array_join({filtered_sql}, ' '), {to_sql_literal(self.cleanup)}, ''))"
        forms_sql = f"array_remove(split({normalized_sql}, ' '), '')"
        return f"transform({forms_sql}, form -> coalesce({self._lemma_of.sql('form')}, form))"
