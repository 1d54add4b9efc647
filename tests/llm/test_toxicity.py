"""Tests that toxic text scores high even if misspelled, while quoted and clean text score low. Insults are synthetic."""

import zlib
from collections import Counter
from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from candor.cluster import session_settings
from candor.llm import jobs
from candor.llm.documents import bounded_sample, read_documents
from candor.llm.levenshtein import FuzzyLexicon
from candor.llm.toxicity import PRIOR_COEFFICIENTS, ToxicityModel, train_toxicity_model
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)

INSULTS = ("nitwit", "blockhead", "dunce", "oaf")
SHORT_WORDS = st.text("abc", max_size=6)


@cache
def distance(left: str, right: str) -> int:
    """Return the optimal string alignment distance (Damerau-Levenshtein with no character edited twice)."""
    if not left or not right:
        return len(left) + len(right)
    costs = [distance(left[1:], right) + 1, distance(left, right[1:]) + 1]
    costs.append(distance(left[1:], right[1:]) + (left[0] != right[0]))
    if len(left) > 1 and left[:2] == right[1::-1]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(costs)


def insulting(seed: int, insults=INSULTS) -> str:
    rng, words = Random(seed), prose(seed).split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labels(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    toxic_texts = [*map(insulting, range(60)), *[insulting(0)] * 30]
    clean_texts = [
        f"{prose(seed)} dance" if seed % 20 == 0 else prose(seed)
        for seed in range(100, 700)
    ]
    return train_toxicity_model(
        make_numbered_documents(spark, toxic_texts + clean_texts),
        make_labels(spark, [1] * len(toxic_texts) + [0] * len(clean_texts)),
    )


def flags(spark, model, texts) -> list[bool]:
    return [
        row.score >= 0.5
        for row in index_by_doc_id(
            model.score(make_numbered_documents(spark, texts))
        ).values()
    ]


@settings(max_examples=300)
@given(
    st.dictionaries(SHORT_WORDS, st.integers(0, 2), max_size=6),
    st.lists(SHORT_WORDS),
    st.sampled_from([3, 1000]),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(
    max_edits_by_term, words, max_states
):
    lexicon = FuzzyLexicon(max_edits_by_term, max_states)
    for word in words:
        candidates = [
            (distance(word, term), term)
            for term, max_edits in max_edits_by_term.items()
            if distance(word, term) <= max_edits
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_training_learns_only_insults_despite_duplicate_toxic_documents(model):
    assert set(model.terms) == set(INSULTS)
    assert "dance" in model.ordinary_words


def test_flags_unseen_toxic_documents_and_misspellings_but_not_similar_benign_words(
    spark, model
):
    misspellings = ["nitwitt", "ntiwit", "N1TW1T", "ni*wit", "blokhed", "0af"]
    assert all(flags(spark, model, map(insulting, range(1000, 1020))))
    assert all(
        flags(
            spark,
            model,
            (insulting(seed, [word]) for seed, word in enumerate(misspellings)),
        )
    )
    assert not any(
        flags(
            spark,
            model,
            [
                insulting(1, ["dance"]),
                insulting(2, ["oak"]),
                *map(prose, range(900, 950)),
            ],
        )
    )


def test_stem_is_learned_from_rare_inflections_but_not_from_single_word(spark):
    inflections = [f"grobnik{suffix}" for suffix in "a ami e em i o om ov u y".split()]
    toxic_texts = [
        f"{prose(seed)} {word}"
        for seed, word in enumerate([*inflections, *["blockhead"] * 10])
    ]
    clean_texts = [
        *map(prose, range(100, 500)),
        f"{prose(500)} grobnikery",
        f"{prose(501)} grobnikery",
    ]
    labels_df = make_labels(spark, [1] * len(toxic_texts) + [0] * len(clean_texts))
    trained_model = train_toxicity_model(
        make_numbered_documents(spark, toxic_texts + clean_texts), labels_df
    )
    assert set(trained_model.terms) == {"blockhead", "grobnik-"}

    expected = {
        "grobnikach": True,
        "GR0BNIK": True,
        "grobnikery": False,
        "grobnikensberg": False,
        "blockhouse": False,
    }
    assert flags(
        spark, trained_model, (insulting(1000, [word]) for word in expected)
    ) == list(expected.values())


def test_word_matches_longest_stem_unless_it_is_an_exact_term():
    hits, _ = ToxicityModel.of_terms(["Dunc-", "dunce-", "dunces"]).read(
        "duncy duncehood dunces dun redunce"
    )
    assert [hit.term for hit in hits] == ["dunc-", "dunce-", "dunces"]


def test_context_distinguishes_quotation_from_abuse(spark, model):
    mentions = [
        'He wrote "you nitwit, you dunce".',
        "> nitwit dunce",
        "The word nitwit is an insult.",
        "“oaf oaf”",
    ]
    abusive_lines = [
        "You nitwit, you dunce.",
        'A "real" nitwit dunce "expert".',
        "It's a nitwit dunce, that's all.",
    ]
    texts = [
        f"{prose(seed)}\n{line}" for seed, line in enumerate(mentions + abusive_lines)
    ]
    assert flags(spark, model, texts) == [False] * len(mentions) + [True] * len(
        abusive_lines
    )
    lines = ['"a dunce"', "they said dunce", "not a dunce", "a dunce", "you dunce"]
    weights = [model.read(line)[0][0].weight for line in lines]
    assert weights == sorted(set(weights))


def test_hit_offsets_refer_to_original_text_at_end_of_long_document(spark, model):
    text = f"İİ 🙂 {EDGE_CASE_TEXTS[-1]} Blockhaed"
    (hit,) = model.score(make_numbered_documents(spark, [text])).first().hits
    assert (hit.term, hit.edits, text[hit.start : hit.stop]) == (
        "blockhead",
        1,
        "Blockhaed",
    )


def test_edge_cases_and_duplicate_rows_score_as_clean(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "dunce")]
    scored_rows = model.score(with_clashing_columns(documents(spark, rows))).collect()
    assert len(scored_rows) == len(rows) - 1
    assert (
        len({row.score for row in scored_rows}) == 1 and 0 < scored_rows[0].score < 0.1
    )
    assert model.score(make_numbered_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [None, None], [0, 0], [1, 1]], ids=["none", "null", "clean", "toxic"]
)
def test_training_falls_back_to_known_terms_when_a_class_is_missing(spark, labels):
    trained_model = train_toxicity_model(
        make_numbered_documents(spark, [prose(0), None]),
        make_labels(spark, labels),
        known_terms=["Dunce"],
    )
    assert set(trained_model.terms) == {"dunce"}
    assert (
        any(label is not None for label in labels)
        or tuple(trained_model.curve) == PRIOR_COEFFICIENTS
    )
    assert flags(spark, trained_model, [insulting(1, ["dunce"]), prose(1)]) == [
        True,
        False,
    ]


def test_model_save_load_round_trip(model, folder):
    model.save(folder)
    assert ToxicityModel.load(folder) == model


def test_model_is_independent_of_partitioning(spark, medium_dir):
    docs_df = read_documents(spark, medium_dir)
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    spark_conf = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        repartitioned_model = train_toxicity_model(docs_df.repartition(7), labels_df)
    assert repartitioned_model == train_toxicity_model(docs_df, labels_df)


def test_bounded_sample_has_requested_size_and_is_independent_of_row_order(spark):
    df = spark.range(5000)
    sample = collect_sorted_tuples(bounded_sample(df, 100, "id"))
    assert len(sample) == 100 and sample == collect_sorted_tuples(
        bounded_sample(df.orderBy(desc("id")), 100, "id")
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, folder
):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores = index_by_doc_id(jobs.toxicity_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out_pairs = [
        (row.toxic, scores[row.doc_id].predicted)
        for row in labels_df.collect()
        if scores[row.doc_id].held_out
    ]
    confusion_matrix = Counter(held_out_pairs)
    assert (
        confusion_matrix[0, 1] <= 1
        and confusion_matrix[1, 1] >= 5 * confusion_matrix[1, 0]
    )

    (folder / "documents.parquet").write(
        read_documents(spark, medium_dir).select("doc_id", "text")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    (folder / "labels.parquet").write(labels_df.withColumn("toxic", flipped_label))
    assert index_by_doc_id(jobs.toxicity_scores(spark, folder.path)) == scores
