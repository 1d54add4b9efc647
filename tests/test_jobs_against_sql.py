"""Check every job with an exact SQL equivalent against its reference query on typical, edge-case and empty tables."""

import pytest

from candor.plans import (
    audits,
    audits_sql,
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
    training,
    training_sql,
    vocabulary,
    vocabulary_sql,
)
from candor.streaming import moderation as stream_moderation
from candor.streaming import moderation_sql as stream_moderation_sql
from candor.streaming import tables as stream_tables
from candor.streaming import tables_sql as stream_tables_sql
from tests.helpers import assert_same_table, run_sql

SQL_BY_JOB = {
    corpus.setup_raw_table: corpus_sql.RAW_TABLE,
    corpus.recover_new_partitions: corpus_sql.LINES_PER_LANDING,
    corpus.compact_corpus_files: corpus_sql.COMPACTED_FILES,
    corpus.path_metadata: corpus_sql.PATH_FIELDS,
    corpus.validate_corpus_files: corpus_sql.FILE_STATUS,
    bronze.numbered_working_set: bronze_sql.WORKING_SET,
    bronze.bronze_append: bronze_sql.APPENDED_TABLE,
    bronze.bronze_upsert: bronze_sql.MERGED_TABLE,
    bronze.bronze_version_history: bronze_sql.AUDIT_TRAIL,
    audits.corpus_census: audits_sql.REVIEW_COUNT_ROLLUP,
    audits.corpus_balance_check: audits_sql.CLASS_BALANCE,
    audits.fold_integrity_check: audits_sql.FOLD_INTEGRITY,
    audits.category_label_leak: audits_sql.LABEL_LEAKAGE,
    text.tokenize_reviews: text_sql.TOKENS,
    text.remove_stop_words: text_sql.CLEAN_TOKENS,
    text.normalize_tokens: text_sql.NORMALIZED_TOKENS,
    text.lemmatize_reviews: text_sql.LEMMATIZED_TOKENS,
    text.derive_lemma_dictionary: text_sql.DERIVED_LEMMAS,
    text.text_stage_profile: text_sql.STAGE_PROFILE,
    vocabulary.vocabulary_topk: vocabulary_sql.TOP_TERMS,
    vocabulary.inverse_doc_frequency: vocabulary_sql.INVERSE_DOC_FREQUENCIES,
    vocabulary.per_fold_vocabulary: vocabulary_sql.FOLD_VOCABULARIES,
    vocabulary.vocabulary_per_language: vocabulary_sql.LANGUAGE_VOCABULARIES,
    vocabulary.vocabulary_size_coverage: vocabulary_sql.SIZE_COVERAGE,
    vocabulary.class_term_contrast: vocabulary_sql.CLASS_CONTRAST,
    vocabulary.hotel_top_terms: vocabulary_sql.HOTEL_TERMS,
    vocabulary.refresh_term_stats: vocabulary_sql.REFRESHED_TERM_STATS,
    features.prepare_training_sets: features_sql.TRAINING_SETS,
    features.attach_labels: features_sql.POSTS_WITH_LABELS,
    features.label_index: features_sql.LABEL_INDICES,
    features.category_index: features_sql.CATEGORY_INDICES,
    features.one_hot_encode: features_sql.ONE_HOT_ENCODINGS,
    features.term_counts: features_sql.TERM_COUNTS,
    features.tfidf_vectors: features_sql.TFIDF_WEIGHTS,
    features.fit_text_features: features_sql.FITTED_TEXT_WEIGHTS,
    features.assemble_features: features_sql.ASSEMBLED_FEATURES,
    training.export_portable_model: training_sql.REVIEW_SCORES,
    moderation.filter_review_feed: moderation_sql.POST_SCORES,
    moderation.tune_threshold_and_filter: moderation_sql.TUNED_FLAGS,
    moderation.rescore_with_new_model: moderation_sql.FLIPPED_FLAGS,
    moderation.explain_flags: moderation_sql.FLAG_EXPLANATIONS,
    moderation.most_suspect_per_hotel: moderation_sql.MODERATION_QUEUE,
    moderation.hotel_fake_rates: moderation_sql.HOTEL_RATES,
    moderation.hotel_burst_days: moderation_sql.BURST_DAYS,
    moderation.vocabulary_drift: moderation_sql.UNKNOWN_TERMS_BY_MONTH,
    quality.weighted_f1_report: quality_sql.F1_PER_CLASS,
    quality.f1_by_slice: quality_sql.F1_PER_SLICE,
    quality.threshold_sweep: quality_sql.OUTCOMES_PER_THRESHOLD,
    quality.calibration_bins: quality_sql.CALIBRATION,
    quality.confident_errors: quality_sql.WORST_ERRORS,
    quality.compare_saved_models: quality_sql.MODEL_COMPARISON,
    stream_tables.incremental_file_ingest: stream_tables_sql.INGESTED_REVIEWS,
    stream_tables.stream_bronze_upsert: stream_tables_sql.REVIEWS_WITH_LAST_CHANGE,
    stream_tables.stream_term_stats: stream_tables_sql.FEED_VOCABULARY,
    stream_moderation.stream_filter_feed: stream_moderation_sql.ROUTED_POSTS,
    stream_moderation.stream_hotel_daily_flags: stream_moderation_sql.DAILY_FLAGS,
    stream_moderation.stream_live_confusion: stream_moderation_sql.DAILY_CONFUSION,
}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(job(spark, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))
