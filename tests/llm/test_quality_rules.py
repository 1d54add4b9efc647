"""Tests for quality metrics, filtering of low-quality text and short-circuiting in the rule cascade."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import assert_true, repeat, sha2

from candor.llm import jobs, jobs_sql
from candor.llm.quality_rules import RULES, RuleCascade, QualityRule, order_rules
from tests.helpers import assert_same_table, run_sql, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_numbered_documents,
    plan,
    prose,
    with_clashing_columns,
    split_words,
)

WORDS = split_words(prose(0))
# Deliberately corrupted texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(WORDS[:9]),
    "repeated_passages": " ".join(WORDS + WORDS[:10]),
    "repeated_lines": "\nhome\n".join(
        " ".join(WORDS[start : start + 8]) for start in range(0, 60, 8)
    ),
    "stuttering": " ".join(word for word in WORDS for _ in range(3)),
    "symbols": " | ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "few_letters": " ".join(map(str, range(100, 160))),
    "odd_word_length": " ".join(word * 8 for word in WORDS),
}


def counted(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        jobs.quality_report(spark, data_dir),
        run_sql(data_dir, jobs_sql.QUALITY_FILTER_SQL),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a\n", "\n", "\r\n", " ", "# ", "🙂 ", "a b a b "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)),
    ]
    rows_by_id = index_by_doc_id(
        RuleCascade().judge(make_numbered_documents(spark, texts))
    )
    assert [row[1:6] for row in rows_by_id.values()] == list(map(counted, texts))


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]], ids=["forwards", "backwards"])
def test_each_rule_rejects_its_low_quality_text_and_accepts_clean_text(spark, rules):
    clean_texts = [
        *map(prose, range(50)),
        " ".join(WORDS[:10]),
        f"Site menu\n{' '.join(WORDS)}\nSite menu",
    ]
    rows_by_id = index_by_doc_id(
        RuleCascade(rules).judge(
            make_numbered_documents(spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts])
        )
    )
    assert [row.rejected_by for row in rows_by_id.values()] == [
        *LOW_QUALITY_TEXTS,
        *[None] * len(clean_texts),
    ]


def test_filter_results_match_quality_labels(spark, medium_dir):
    report_df = jobs.quality_report(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in report_df.where("not base_failed").collect()
    )
    assert (
        confusion_matrix[1, False]
        == confusion_matrix[0, True]
        == 0
        < confusion_matrix[0, False]
    )


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    outcome_counts = {
        (True, True, False, False): 50,
        (False, False, True, False): 10,
        (False, False, False, False): 40,
    }
    assert order_rules([2.0, 1.0, 1.0, 0.5], outcome_counts) == [1, 2, 3, 0]
    assert order_rules([9.0, 8.0, 1.0, 9.0], outcome_counts) == [2, 1, 0, 3]


def test_plan_orders_cheap_selective_rule_first(spark):
    expensive_rule = QualityRule(
        "costly", lambda metrics: sha2(repeat(metrics["text"], 500), 512) < "01"
    )
    cheap_rule = QualityRule("cheap", lambda metrics: metrics["n_words"] < 30)
    docs_df = make_numbered_documents(
        spark, (prose(seed, 10 + seed % 40) for seed in range(600))
    )
    assert RuleCascade.plan(
        docs_df, [expensive_rule, cheap_rule], sample_size=400
    ).rules == (cheap_rule, expensive_rule)


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = QualityRule(
        "trap", lambda metrics: assert_true(metrics["n_words"] >= 10).isNotNull()
    )
    cascade = RuleCascade((RULES[0], raising_rule))
    docs_df = make_numbered_documents(spark, ["too short", prose(0)])
    assert collect_sorted_tuples(cascade.keep(docs_df).select("doc_id")) == [(1,)]
    assert collect_sorted_tuples(cascade.judge(docs_df).select("rejected_by")) == [
        (None,),
        ("too_few_words",),
    ]


def test_filter_returns_rows_unchanged_without_shuffle_or_python_udfs(spark, folder):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, None),
        (3, ""),
        (None, prose(2)),
        (4, EDGE_CASE_TEXTS[-1]),
    ]
    folder.write(with_clashing_columns(documents(spark, rows)))
    docs_df = folder.read()
    filtered_df = RuleCascade.plan(docs_df).keep(docs_df)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.where("doc_id in (1, 4)")
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan(filtered_df))
