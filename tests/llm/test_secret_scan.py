"""Tests for candidate offsets and the random forest that filters false positives. All credentials are synthetic."""

import re
import string
from random import Random

import pytest
from pyspark.sql.functions import col

from candor.llm import jobs
from candor.llm.secret_scan import (
    SecretScanner,
    featurize_findings,
    find_candidates,
    build_dictionary,
    mask_secrets,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_numbered_documents,
    plan,
    prose,
    with_clashing_columns,
)

N_CASES = 7
SECRET_VALUE = "q7Rt2ZpL9xWc4KvB8mNd3HsJ"


def snippet(key: int) -> tuple[int, str, str]:
    """Build a document with one candidate. Cases 0 and 1 are leaks; the others change one property to make a negative."""
    rng = Random(key)
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    path = "app/main.py"
    name = rng.choice(["api_key", "authToken", "password"])
    match key % N_CASES:
        case 2:
            name = rng.choice(["commit", "checksum"])
        case 3:
            path = "tests/login.py"
        case 4:
            value = "".join(rng.sample(["Your", "Secret", "Value", "Here", "Enter"], 4))
        case 5:
            value = rng.choice("x0A") * len(value)
        case 6:
            value = value[: rng.randint(6, 8)]
    return key, f'{prose(key, 10)} {name} = "{value}" {prose(-key, 10)}', path


def labelled_findings(spark, doc_ids):
    return find_candidates(documents(spark, map(snippet, doc_ids))).withColumn(
        "is_secret", col("doc_id") % N_CASES < 2
    )


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    dictionary = build_dictionary(
        make_numbered_documents(spark, ["blue horse, Blue horse", "lonely"])
    )
    return SecretScanner.train(
        labelled_findings(spark, range(900)), dictionary, max_findings=700
    )


def test_finds_all_candidate_formats_with_correct_offsets(spark):
    pem_block = (
        "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----"
    )
    values = [
        SECRET_VALUE,
        "hunter-two",
        "s3cr3t!pw",
        "pass-word@db.example.org/main",
        f"eyJ0.{SECRET_VALUE}.c2ln",
        pem_block,
    ]
    values += ["Zm9v1" * 4 + "==", "ghp_" + "madeUp" * 3]
    text = "{} é🙂 password: {} \"pw\"=>'{}', https://user:{} Bearer {}. key: {} onlylettersbutverylong {} {}"
    text = text.format(*values)
    candidates = sorted(
        find_candidates(make_numbered_documents(spark, [text])).collect(),
        key=lambda row: row.start,
    )
    assert (
        [row.value for row in candidates]
        == [text[row.start : row.stop] for row in candidates]
        == values
    )
    assert all(
        text[: row.start].endswith(row.before)
        and text[row.stop :].startswith(row.after)
        for row in candidates
    )


def test_featurize_findings_returns_expected_features(spark, scanner):
    rows = [
        (
            "BlueHorse77-lonelyab",
            "docs/setup.md",
            'for example, apiKey = "',
            '" as in the commit',
        ),
        (None,) * 4,
    ]
    findings_df = spark.createDataFrame(
        rows, "value string, path string, before string, after string"
    )
    feature_rows = sorted(featurize_findings(findings_df, scanner.dictionary).collect())
    null_row_features, features = (row.features.asDict() for row in feature_rows)
    assert None not in null_row_features.values()
    assert {name: value for name, value in features.items() if value} == {
        "length": 20,
        "digits": 2 / 20,
        "capitals": 2 / 20,
        "signs": 1 / 20,
        "different_characters": 14,
        "class_changes": 7 / 20,
        "repeats": 1 / 20,
        "successors": 2 / 20,
        "dictionary_coverage": 9 / 20,
        "assigned": 1,
        "after_credential": 1,
        "near_credential": 1,
        "near_identifier": 1,
        "near_example": 1,
        "in_examples": 1,
    }


def test_scan_detects_held_out_leaks_and_rejects_each_false_positive_type(
    spark, scanner
):
    findings_df = scanner.scan(documents(spark, map(snippet, range(7000, 7350))))
    findings_by_id = index_by_doc_id(findings_df)
    for case in range(N_CASES):
        predictions = [
            row.is_secret
            for doc_id, row in findings_by_id.items()
            if doc_id % N_CASES == case
        ]
        assert len(predictions) == 50 and predictions.count(case < 2) >= 48, case
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan(findings_df)
    )


def test_scan_handles_edge_cases_and_duplicate_rows(spark, scanner):
    long_text = f"{EDGE_CASE_TEXTS[-1]} token={SECRET_VALUE}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "blob: " + "horse" * 20_000),
        (99, long_text),
        (99, long_text),
        (None, long_text),
    ]
    findings_df = scanner.scan(with_clashing_columns(documents(spark, rows))).select(
        "doc_id", "path", "stop", "is_secret"
    )
    assert collect_sorted_tuples(findings_df) == [
        (8, "", 5_000, False),
        (50, "", 100_006, False),
        (99, "", len(long_text), True),
    ]
    assert scanner.scan(make_numbered_documents(spark, [])).count() == 0


def test_only_secrets_are_masked(spark, scanner):
    docs_df = make_numbered_documents(
        spark,
        [
            f'ma token = "{SECRET_VALUE}" {prose(1)} commit: {SECRET_VALUE[::-1]}',
            None,
            "plain",
        ],
    )
    masked_text = f'ma token = "[SECRET]" {prose(1)} commit: {SECRET_VALUE[::-1]}'
    assert collect_sorted_tuples(mask_secrets(docs_df, scanner.scan(docs_df))) == [
        (0, masked_text),
        (1, ""),
        (2, "plain"),
    ]


def test_scanner_save_load_round_trip(spark, scanner, folder):
    scanner.save(folder)
    docs_df = documents(spark, map(snippet, range(30)))
    assert collect_sorted_tuples(
        SecretScanner.load(folder).scan(docs_df)
    ) == collect_sorted_tuples(scanner.scan(docs_df))


def test_report_is_deterministic_and_omits_secret_values(spark, folder):
    docs_df = make_numbered_documents(spark, [f"password = {SECRET_VALUE}"])
    labelled_df = labelled_findings(spark, range(200))
    (folder / "documents.parquet").write(docs_df)
    (folder / "labelled_findings.parquet").write(labelled_df.repartition(5))
    direct_report = collect_sorted_tuples(
        jobs.build_secret_report(docs_df, labelled_df)
    )
    job_report = collect_sorted_tuples(jobs.secret_scan(spark, folder.path))
    assert (
        direct_report == job_report
        and direct_report[0][-1]
        and SECRET_VALUE not in str(direct_report)
    )


def test_training_requires_both_classes(spark, scanner):
    with pytest.raises(ValueError, match="secrets and findings that are not"):
        SecretScanner.train(labelled_findings(spark, [0, 1]), scanner.dictionary)
