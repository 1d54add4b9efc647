"""Filter low-quality documents with a rule cascade, using only built-in Spark expressions.

Evaluation short-circuits at the first rule that rejects a document. Rules are profiled on a sample
and ordered by rejections per second of run time. The order affects the cost and which rule is
reported, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from candor.llm.documents import (
    WORD_PATTERN,
    bounded_sample,
    drop_null_ids,
    select_texts,
)
from candor.storage import materialize

SAMPLE_SIZE = 1000
REPEAT_WINDOW = 5
REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Timing differences below this threshold are measurement noise.
_CLOCK_SECONDS = 0.002

TextMetrics = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named rule whose `rejects` predicate flags low-quality text from its `text_metrics`."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def _exceeds_percent(
    numerator: str, percent: int, denominator: str
) -> Callable[[TextMetrics], Column]:
    return lambda text: 100 * text[numerator] > percent * text[denominator]


def _has_repeated_lines(text: TextMetrics) -> Column:
    """Flag excessive duplicate lines. Two are always allowed, since a heading may be repeated as a footer."""
    return (text["n_dup_lines"] > 2) & _exceeds_percent("n_dup_lines", 30, "n_lines")(
        text
    )


BASE_RULES = (
    QualityRule("too_few_words", lambda text: text["n_words"] < 10),
    QualityRule("repeated_passages", _exceeds_percent("n_repeat_words", 20, "n_words")),
)
RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", _has_repeated_lines),
    QualityRule("stuttering", _exceeds_percent("n_echo_words", 30, "n_words")),
    QualityRule("symbols", _exceeds_percent("n_symbols", 10, "n_words")),
    QualityRule("shouting", _exceeds_percent("n_capital_runs", 50, "n_words")),
    QualityRule("few_letters", _exceeds_percent("n_letterless_words", 70, "n_words")),
    QualityRule(
        "odd_word_length",
        lambda text: ~text["word_chars"].between(
            2 * text["n_words"], 20 * text["n_words"]
        ),
    ),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _zip_with_next(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the next one. The last element is paired with null."""
    return zip_with(items, F.slice(items, 2, size(items)), combine)


def _count_true(flags: Column) -> Column:
    return size(F.filter(flags, lambda flag: flag))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`."""

    def count_covered_words(starts: Column) -> Column:
        lengths = _zip_with_next(
            starts,
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        pairs = _zip_with_next(
            sorted_ngrams,
            lambda a, b: when(a["window"] == b["window"], array(a["at"], b["at"])),
        )
        return sort_array(flatten(array_compact(pairs)))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, index: struct(ngram.alias("window"), index.alias("at")),
        )
        n_covered = _let(
            _let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    def build_ngrams(bound_words: Column) -> Column:
        starts = sequence(lit(1), size(bound_words) - REPEAT_WINDOW + 1)
        return transform(
            starts,
            lambda start: concat_ws(" ", F.slice(bound_words, start, REPEAT_WINDOW)),
        )

    # Bind `words` here too, because filtering on the result makes Spark inline its full expression.
    return when(
        size(words) > REPEAT_WINDOW, _let(_let(words, build_ngrams), count_from_ngrams)
    ).otherwise(0)


def text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metrics available to rules. They are lazy expressions, so unused metrics cost nothing."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": F.length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": _let(
            lines, lambda all_lines: size(all_lines) - size(array_distinct(all_lines))
        ),
        "n_repeat_words": _count_repeat_words(words),
        "n_echo_words": _count_true(
            _zip_with_next(words, lambda word, next_word: word == next_word)
        ),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
    }
    return {"text": text, "words": words} | {
        name: count.cast("bigint") for name, count in counts.items()
    }


def order_rules(
    costs: Sequence[float], outcome_counts: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Return the rule indices in evaluation order.

    `outcome_counts` maps per-rule rejection flags to sampled document counts. Each step greedily picks the
    rule with the most rejections per unit cost among the remaining documents; ties go to the cheapest rule.
    """
    order: list[int] = []
    while remaining := [rule for rule in range(len(costs)) if rule not in order]:
        rejections = {
            rule: sum(n for flags, n in outcome_counts.items() if flags[rule])
            for rule in remaining
        }
        *_, best = min(
            (-n / costs[rule], costs[rule], rule) for rule, n in rejections.items()
        )
        order.append(best)
        outcome_counts = {
            flags: n for flags, n in outcome_counts.items() if not flags[best]
        }
    return order


@dataclass(frozen=True)
class RuleCascade:
    """Quality rules in evaluation order.

    Each row is evaluated on its own text, so duplicate rows get the same result. Null or empty text has no
    words and is rejected by the default rules. A rule that evaluates to null does not reject the row.
    """

    rules: tuple[QualityRule, ...] = RULES

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        sample_size: int = SAMPLE_SIZE,
    ) -> RuleCascade:
        """Order the rules by their measured cost and selectivity on at most `sample_size` documents."""
        sampled_docs = bounded_sample(select_texts(docs), sample_size, "doc_id")
        sample = materialize(
            sampled_docs.select("text", _words(col("text")).alias("words"))
        )
        metrics = text_metrics(col("text"), col("words"))
        predicates = [rule.rejects(metrics) for rule in rules]

        def time_predicate(predicate: Column) -> float:
            query = sample.agg(count_if(predicate), F.count("text"), F.count("words"))
            start_time = time.perf_counter()
            query.collect()
            return time.perf_counter() - start_time

        # Run this first as a warm-up, so the timings below measure compiled code.
        outcome_counts = (
            sample.groupBy(array(*predicates).alias("flags")).count().collect()
        )
        overhead = min(time_predicate(lit(True)), time_predicate(lit(False)))
        costs = [
            max(time_predicate(predicate) - overhead, _CLOCK_SECONDS)
            for predicate in predicates
        ]
        order = order_rules(costs, {tuple(flags): n for flags, n in outcome_counts})
        return cls(tuple(rules[index] for index in order))

    def first_rejection(self, text: TextMetrics) -> Column:
        """Return the name of the first rule that rejects the text, or null. CASE WHEN short-circuits there."""
        rejected_by = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            rejected_by = rejected_by.when(rule.rejects(text), rule.name)
        return rejected_by

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, with all their columns. Requires no shuffle."""
        text = coalesce(col("text").cast("string"), lit(""))
        rejected_by = _let(
            _words(text), lambda words: self.first_rejection(text_metrics(text, words))
        )
        return drop_null_ids(docs).filter(rejected_by.isNull())

    def judge(
        self, docs: DataFrame, metric_names: Sequence[str] = REPORTED_METRICS
    ) -> DataFrame:
        """Return `doc_id`, the requested metrics and `rejected_by` (null if kept) for each input row."""
        metrics = text_metrics(col("text"), col("words"))
        tokenized = select_texts(docs).withColumn("words", _words(col("text")))
        with_metrics = tokenized.withColumns(
            {name: metrics[name] for name in metric_names}
        )
        rejected_by = self.first_rejection(
            metrics | {name: col(name) for name in metric_names}
        )
        return with_metrics.select(
            "doc_id", *metric_names, rejected_by.alias("rejected_by")
        )
