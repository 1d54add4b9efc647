"""Test the query plans and fallbacks that are otherwise only exercised by large datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from candor import cluster
from candor.cluster import broadcast_dictionary, broadcast_if_small, session_settings
from candor.operators import lookup
from candor.operators.changes import get_changed_texts
from candor.operators.features import Vocabulary
from candor.operators.feed import route_posts
from candor.operators.ranking import top_per_group
from candor.plans import (
    bronze,
    bronze_sql,
    corpus,
    corpus_sql,
    features,
    features_sql,
    moderation,
    moderation_sql,
    quality,
    quality_sql,
    text,
    text_sql,
    vocabulary,
    vocabulary_sql,
)
from candor.plans.inputs import Inputs
from candor.sources.review_table import ReviewTable
from candor.streaming import moderation as stream_moderation
from candor.streaming import moderation_sql as stream_moderation_sql
from tests.helpers import assert_same_table, run_sql, collect_sorted_tuples


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the first partition key of each hash shuffle in the physical plan, in reverse execution order."""
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan(df))


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Simulate large review tables by disabling small-input repartitioning and automatic broadcast joins."""
    monkeypatch.setattr(cluster, "SPREAD_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def large_dictionaries(large_tables, monkeypatch):
    """Treat every table, including lookup tables, as too large to broadcast."""
    monkeypatch.setattr(cluster, "BROADCAST_STORED_BYTES", -1)
    monkeypatch.setattr(cluster, "BROADCAST_MEASURED_BYTES", -1)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (corpus.path_metadata, []),
        (text.tokenize_reviews, []),
        (text.remove_stop_words, []),
        (text.normalize_tokens, []),
        (features.label_index, []),
        (features.tfidf_vectors, []),
        (vocabulary.vocabulary_topk, ["term", "token"]),
        (vocabulary.inverse_doc_frequency, ["term"]),
        (moderation.explain_flags, ["post_id"]),
        (moderation.hotel_fake_rates, ["hotel", "post_id"]),
        (quality.confident_errors, ["label", "post_id", "post_id"]),
    ],
)
def test_job_shuffles_only_on_expected_keys_and_stays_in_jvm(
    spark, awkward_dir, large_tables, job, keys
):
    result = job(spark, awkward_dir)
    assert get_shuffle_keys(result) == keys
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|Exchange SinglePartition",
        plan(result),
    )


def test_large_table_is_lemmatized_in_one_pass_with_constant_lookup(
    spark, awkward_dir, large_tables
):
    inputs = Inputs(spark, awkward_dir)
    physical_plan = plan(inputs.lexicon.lemmatize(inputs.reviews()))
    assert not re.search("Exchange|from_json", physical_plan)
    assert physical_plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("job", "sql", "tables"),
    [
        (text.lemmatize_reviews, text_sql.LEMMATIZED_TOKENS, "medium_dir"),
        (text.lemmatize_reviews, text_sql.LEMMATIZED_TOKENS, "awkward_dir"),
        (text.lemmatize_reviews, text_sql.LEMMATIZED_TOKENS, "empty_dir"),
        (features.fit_text_features, features_sql.FITTED_TEXT_WEIGHTS, "awkward_dir"),
        (
            vocabulary.refresh_term_stats,
            vocabulary_sql.REFRESHED_TERM_STATS,
            "awkward_dir",
        ),
        (moderation.filter_review_feed, moderation_sql.POST_SCORES, "awkward_dir"),
        (moderation.explain_flags, moderation_sql.FLAG_EXPLANATIONS, "medium_dir"),
        (quality.compare_saved_models, quality_sql.MODEL_COMPARISON, "awkward_dir"),
        (
            stream_moderation.stream_filter_feed,
            stream_moderation_sql.ROUTED_POSTS,
            "awkward_dir",
        ),
    ],
    ids=[
        "lemmas",
        "odd lemmas",
        "no lemmas",
        "vectors",
        "refresh",
        "filter",
        "explain",
        "compare",
        "stream",
    ],
)
def test_job_matches_reference_sql_with_large_table_plans(
    spark, request, large_tables, job, sql, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(job(spark, data_dir), run_sql(data_dir, sql))


def test_scoring_prunes_columns_and_pushes_down_model_filter(
    spark, awkward_dir, large_tables
):
    inputs = Inputs(spark, awkward_dir)
    assert "ReadSchema: struct<post_id:bigint,review:string>" in plan(
        inputs.score(inputs.posts())
    )
    assert "EqualTo(model_id,30)" in plan(inputs.model.terms)


def test_routing_uses_one_shuffle_and_no_joins(spark, awkward_dir, large_tables):
    inputs = Inputs(spark, awkward_dir)
    flagged_df = route_posts(inputs.posts(), inputs.lexicon, inputs.model).where(
        "route = 'flagged'"
    )
    assert get_shuffle_keys(flagged_df) == ["post_id"]
    assert (
        "Join" not in plan(flagged_df)
        and plan(flagged_df).count("regexp_extract_all") == 1
    )


@pytest.mark.parametrize(
    "job", [moderation.hotel_fake_rates, moderation.approx_score_quantiles]
)
def test_full_feed_reports_do_not_shuffle_review_text(
    spark, awkward_dir, large_tables, job
):
    *after_first_shuffle, _ = plan(job(spark, awkward_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "review#" not in "".join(after_first_shuffle)


@pytest.mark.parametrize("size", [3, 1_000, 10**6])
def test_rare_terms_are_filtered_before_final_task_with_many_partitions(
    spark, medium_dir, monkeypatch, size
):
    expected = vocabulary.inverse_doc_frequency(spark, medium_dir, size).toArrow()
    monkeypatch.setattr("candor.operators.term_stats.MAX_ROWS_FOR_LAST_TASK", 0)
    filtered_df = vocabulary.inverse_doc_frequency(spark, medium_dir, size)
    assert bool(re.search(r"n_occurrences#\d+L >= \d+", plan(filtered_df))) == (
        size == expected.num_rows
    )
    assert_same_table(filtered_df, expected)


def test_top_per_group_salt_buckets_scale_with_shuffle_partitions(spark):
    df = spark.range(9).selectExpr("id", "id % 2 AS side")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50000"}):
        physical_plan = plan(top_per_group(df, ["side"], ["id"], 5_000, "rank"))
    assert re.findall(r"pmod\(xxhash64\(.*?\), (\d+)\)", physical_plan) == [
        "13",
        "782",
        "50000",
    ]


def test_skewed_group_is_limited_before_shuffle(spark, awkward_dir, large_tables):
    before_shuffle = plan(moderation.most_suspect_per_hotel(spark, awkward_dir)).split(
        "Exchange"
    )[1]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_posts_are_deduplicated_map_side_even_for_small_files(spark, awkward_dir):
    _, before_shuffle = plan(Inputs(spark, awkward_dir).posts()).split("Exchange")
    assert "partial_first(review" in before_shuffle


def test_changed_review_ids_are_deduplicated_before_lookup(
    spark, awkward_dir, large_dictionaries
):
    inputs = Inputs(spark, awkward_dir)
    old_texts_df, _ = get_changed_texts(
        inputs.table("reviews"), inputs.table("review_changes")
    )
    assert "HashAggregate(keys=[review_id" in plan(old_texts_df).split("Exchange")[-1]


@pytest.mark.parametrize("n_rows", [1_000, 3_000_000], ids=["kilobytes", "megabytes"])
def test_duplicate_rows_without_key_are_preserved_at_any_input_size(
    spark, lexicon, n_rows
):
    df = (
        spark.range(n_rows)
        .where("id < 1000")
        .selectExpr("'real' AS label", "if(id < 9, NULL, 'Rooms') AS review")
    )
    assert (
        collect_sorted_tuples(lexicon.term_bags(df))
        == [("real", [])] * 9 + [("real", ["room"])] * 991
    )
    assert (
        collect_sorted_tuples(lexicon.lemmatize(df))
        == [("real", [], 0)] * 9 + [("real", ["room"], 1)] * 991
    )
    assert (
        collect_sorted_tuples(lexicon.term_counts(df))
        == [("real", None, 0)] * 9 + [("real", "room", 1)] * 991
    )


def test_dictionary_too_large_to_collect_raises_instead_of_truncating(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_ENTRIES", 2)
    inputs = Inputs(spark, awkward_dir)
    with pytest.raises(ValueError, match="more than 2 entries"):
        inputs.lexicon.term_bags(inputs.reviews())


def test_merge_does_not_shuffle_unchanged_reviews(
    spark, awkward_dir, folder, large_tables
):
    inputs = Inputs(spark, awkward_dir)
    table = ReviewTable(folder)
    table.create(inputs.table("reviews"))
    table.merge(inputs.table("review_changes"))
    assert get_shuffle_keys(table.read()) == ["review_id"]
    assert re.search(r"BroadcastHashJoin .* LeftAnti", plan(table.read()))


def test_vocabulary_too_large_to_collect_raises_instead_of_truncating(
    spark, monkeypatch
):
    monkeypatch.setattr("candor.operators.features.MAX_TERMS", 2)
    with pytest.raises(ValueError, match="more than 2 terms"):
        Vocabulary.from_table(
            spark.range(3).selectExpr(
                "id AS term_index", "string(id) AS term", "1D AS idf"
            )
        )


@pytest.mark.parametrize("mark", [broadcast_if_small, broadcast_dictionary])
def test_join_side_from_large_source_is_broadcast_only_if_measured_size_is_small(
    spark, monkeypatch, mark
):
    monkeypatch.setattr(cluster, "BROADCAST_STORED_BYTES", 1_000)
    monkeypatch.setattr(cluster, "BROADCAST_MEASURED_BYTES", 1_000)
    large_df = spark.range(10_000)
    small_df = spark.range(10_000).where("id < 10")
    assert mark(large_df) is large_df
    assert "broadcast" in mark(small_df)._jdf.queryExecution().analyzed().toString()


def test_highly_compressed_duplicates_are_not_broadcast(spark, folder, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_MEASURED_BYTES", 100_000)
    folder.write(spark.range(100_000).selectExpr("7 AS review_id"))
    duplicates_df = folder.read()
    assert cluster.estimate_input_bytes(duplicates_df) < 100_000
    assert broadcast_if_small(duplicates_df) is duplicates_df


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (corpus.validate_corpus_files, corpus_sql.FILE_STATUS),
        (bronze.bronze_upsert, bronze_sql.MERGED_TABLE),
        (text.remove_stop_words, text_sql.CLEAN_TOKENS),
        (text.lemmatize_reviews, text_sql.LEMMATIZED_TOKENS),
        (features.assemble_features, features_sql.ASSEMBLED_FEATURES),
        (moderation.explain_flags, moderation_sql.FLAG_EXPLANATIONS),
        (quality.compare_saved_models, quality_sql.MODEL_COMPARISON),
        (stream_moderation.stream_hotel_daily_flags, stream_moderation_sql.DAILY_FLAGS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql_without_dictionary_broadcast(
    spark, awkward_dir, large_dictionaries, job, sql
):
    assert_same_table(job(spark, awkward_dir), run_sql(awkward_dir, sql))
