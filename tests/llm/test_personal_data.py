"""Tests for regex-based PII detection and the span tagger that covers its gaps. All names and numbers are synthetic."""

import hashlib
import re
import tracemalloc
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candor.llm import jobs, span_tagger
from candor.llm.personal_data import find_pii, find_pattern_spans, train_tagger
from candor.llm.span_tagger import (
    CORE_SIZE,
    MARGIN_SIZE,
    WINDOW_SIZE,
    Span,
    SpanTagger,
    TrainingConfig,
    TaggerWeights,
    viterbi_decode,
    loss_and_gradients,
    may_hold_span,
    may_overlap_span,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, stop: int>>"
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (_aé0\n",
    "b.c",
    "25",
    "256",
    "1.2.",
    "0001",
    "4111111111111111",
    "+1 555 0100 ",
    "x@y.z",
]


def find_reference_spans(text: str) -> list[Span]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char in "0123456789"]
        luhn_sum = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        Span(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def example(seed: int, n_parts: int = 3) -> tuple[str, list[Span]]:
    """Generate text with labelled local phone numbers, names and long account numbers, plus years as negatives."""
    rng, text, spans = Random(seed), "", []
    for part in range(n_parts):
        text += prose(1000 * seed + part, rng.randint(1, 7)) + " "
        kind, value = rng.choice(
            [
                ("phone", f"({rng.randint(200, 999)}) 555-01{rng.randint(10, 99)}"),
                (
                    "name",
                    "Dr. "
                    + re.sub(r"\W", "", prose(seed + part, 3))[
                        : rng.randint(4, 9)
                    ].capitalize(),
                ),
                (
                    "account",
                    "".join(rng.choices("0123456789XZ", k=rng.randint(14, 70))),
                ),
                (None, str(rng.randint(1900, 2030))),
            ]
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + " "
    return text.rstrip(), spans


class WholeWindowTagger(SpanTagger):
    """Reference tagger that scores every window in full, then decodes the candidate cores and their neighbours."""

    def _scores_around_spans(self, symbols):
        cores = np.flatnonzero(symbols[::CORE_SIZE])
        scores = np.concatenate(
            [scores for _, scores in self._score_windows(symbols, cores)], axis=2
        )
        candidates = cores[may_hold_span(scores, self._transitions)]
        positions = CORE_SIZE * cores[:, None] + np.arange(CORE_SIZE)
        decode_mask = (symbols[positions] > 0) & np.isin(
            cores, [candidates - 1, candidates, candidates + 1]
        )[:, None]
        return (
            positions[decode_mask],
            scores[MARGIN_SIZE:-MARGIN_SIZE].transpose(2, 0, 1)[decode_mask],
        )


def compute_reference_scores(weights: TaggerWeights, symbols: np.ndarray) -> np.ndarray:
    """Compute tag scores for full windows with a naive bidirectional LSTM."""

    def run_direction(direction: int, sequence: np.ndarray) -> np.ndarray:
        hidden = cell = np.zeros((weights.output.shape[2], sequence.shape[1]))
        hidden_states = []
        for step_symbols in sequence:
            inputs = np.vstack(
                [hidden, weights.embedding[:, step_symbols], np.ones(len(step_symbols))]
            )
            *gate_logits, cell_input = np.split(weights.gates[direction] @ inputs, 4)
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-2 * np.array(gate_logits))
            )
            cell = forget_gate * cell + input_gate * np.tanh(cell_input)
            hidden_states.append(hidden := output_gate * np.tanh(cell))
        return weights.output[direction] @ np.array(hidden_states)

    return (
        run_direction(0, symbols) + run_direction(1, symbols[::-1])[::-1] + weights.bias
    )


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def tagger(spark) -> SpanTagger:
    rows = [*map(example, range(1500)), (None, None), ("", []), (prose(0), None)]
    return train_tagger(
        spark.createDataFrame(rows, LABELLED_SCHEMA),
        training=TrainingConfig(n_steps=300),
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    text = f"{'a' * 10**6} {'1' * 10**6} {'0' * 10**4}1.2.3.4 {'@a.b' * 10**5}"
    assert [span.kind for span in find_pattern_spans(text)] == ["email"] * (
        10**5 // 2
    ) + ["ip"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = TaggerWeights(
        *(
            array + rng.normal(0, 0.3, array.shape)
            for array in TaggerWeights.random(3, 3, 2, rng)
        )
    )
    symbols = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    _, gradients = loss_and_gradients(weights, symbols, tags)
    for name, gradient in gradients._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_weights = (
            weights._replace(**{name: getattr(weights, name) + sign * step})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(perturbed, symbols, tags)[0]
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        ), name


@pytest.mark.parametrize("margin", [0, MARGIN_SIZE])
def test_scores_match_reference_lstm_on_edge_case_and_duplicate_texts(tagger, margin):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, example(0, 9)[0]]
    windows = np.zeros((WINDOW_SIZE, len(texts)), np.uint8)
    for column, text in enumerate(texts):
        symbols = span_tagger._encode_text((text or "")[:WINDOW_SIZE])
        windows[: len(symbols), column] = symbols
    for batch in (windows, windows[:, -1:]):
        lstm_outputs = span_tagger._run_lstms(tagger.weights, batch, margin=margin)[
            margin:
        ]
        expected = compute_reference_scores(tagger.weights, batch)[
            margin : WINDOW_SIZE - margin
        ]
        np.testing.assert_allclose(
            span_tagger._tag_scores(tagger.weights, lstm_outputs), expected, atol=1e-3
        )


def test_scoring_discards_hidden_states_and_prefilter_does_not_copy_scores():
    n_hidden = 32
    windows = np.ones((WINDOW_SIZE, 200), np.uint8)
    weights = TaggerWeights.random(3, n_hidden, 2, np.random.default_rng(0))
    state_bytes_per_direction = windows.size * n_hidden * weights.gates.itemsize
    assert (
        measure_peak_bytes(lambda: span_tagger._run_lstms(weights, windows))
        < state_bytes_per_direction
    )

    scores = np.zeros((CORE_SIZE, 21, 200))
    transitions = np.zeros((21, 21))
    assert (
        measure_peak_bytes(lambda: may_overlap_span([scores], transitions))
        < scores.nbytes / 2
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = [0, 1, 7, 10, 14]

    def find_best_path(segment: np.ndarray) -> tuple:
        def score_path(path: tuple) -> float:
            return (
                segment[range(len(path)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
            )

        return max(product(range(3), repeat=len(segment)), key=score_path)

    expected = [
        tag
        for segment in np.split(scores, bounds[1:-1])
        for tag in find_best_path(segment)
    ]
    assert (
        viterbi_decode(scores, np.array(bounds[:-1]), transitions).tolist() == expected
    )


def test_window_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(8, 5, 2000)) + 4 * np.eye(5, 1)
    transitions = rng.normal(size=(5, 5))
    tags = viterbi_decode(
        scores.transpose(2, 0, 1).reshape(-1, 5), np.arange(0, 8 * 2000, 8), transitions
    )
    has_span = tags.reshape(2000, 8).any(axis=1)
    is_candidate = may_hold_span(scores, transitions)
    assert has_span.any() and is_candidate[has_span].all() and not is_candidate.all()


@pytest.mark.parametrize("seed", range(5))
def test_core_prefilter_has_no_false_negatives(seed):
    rng, n_cores = np.random.default_rng(seed), 3000
    scores = 2 * rng.normal(size=(6, 5, n_cores)) + np.eye(5, 1) * rng.choice(
        [0, 3, 5, 20, 20], n_cores
    )
    transitions = rng.normal(size=(5, 5)) + 3 * np.eye(5)
    is_candidate = may_overlap_span(np.array_split(scores, 7, axis=2), transitions)
    flat_scores = scores.transpose(2, 0, 1).reshape(-1, 5)
    masked_transitions = span_tagger._mask_invalid_transitions(transitions)
    for cores_per_segment in (1, 2, 5, 500):
        tags = viterbi_decode(
            flat_scores,
            np.arange(0, len(flat_scores), 6 * cores_per_segment),
            masked_transitions,
        )
        overlaps_span = tags.reshape(n_cores, 6).any(axis=1)
        assert (
            overlaps_span.any()
            and is_candidate[overlaps_span].all()
            and not is_candidate.all()
        )


def test_prefilter_keeps_core_when_extending_span_costs_less_than_restarting():
    scores = np.zeros((4, 3, 5))
    transitions = np.array([[0.0, -9, -9], [-9, -9, 0], [-9, -9, 0]])
    scores[:, 0] = [-9, 1, 1, 1, -9]
    assert viterbi_decode(
        scores.transpose(2, 0, 1).reshape(-1, 3), np.array([0]), transitions
    ).all()
    assert may_overlap_span([scores], transitions).all()


def test_trailing_margins_are_scored_only_near_spans(tagger, monkeypatch):
    run_lstms = span_tagger._run_lstms
    steps_per_window = []

    def run_lstms_spy(*args, **kwargs):
        lstm_outputs = run_lstms(*args, **kwargs)
        steps_per_window.extend([len(lstm_outputs) - 1] * lstm_outputs.shape[-1])
        return lstm_outputs

    monkeypatch.setattr(span_tagger, "_run_lstms", run_lstms_spy)
    filler = ("ver ma " * 1000)[: 20 * CORE_SIZE + 50]
    assert [
        span.kind for span in tagger.tag([f"{filler} (415) 555-0123 {filler}"])[0]
    ] == ["phone"]
    assert steps_per_window == [MARGIN_SIZE + CORE_SIZE] * 41 + [WINDOW_SIZE] * 3


def test_spans_match_whole_window_tagger(tagger):
    filler = prose(3, 200)
    account = "".join(Random(0).choices("0123456789XZ", k=3 * WINDOW_SIZE))
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(example(seed, 1 + seed % 30)[0] for seed in range(5000, 5060)),
        *(
            f"{filler[:offset]} {account[: 4 * offset]}{suffix}"
            for offset in range(CORE_SIZE)
            for suffix in ("", f" {filler}")
        ),
    ]
    actual = tagger.tag(texts)
    assert any(actual) and actual == WholeWindowTagger(
        tagger.kinds, tagger.weights
    ).tag(texts)
    assert [tagger.tag(batch) for batch in ([], ["", ""], ["ver ma"])] == [
        [],
        [[], []],
        [[]],
    ]


def test_tagger_has_high_exact_match_f1_on_held_out_multi_window_texts(tagger):
    texts, labels = zip(*(example(seed, 40) for seed in range(5000, 5020)), strict=True)
    predicted = {
        (i, span) for i, spans in enumerate(tagger.tag(texts)) for span in spans
    }
    expected = {(i, span) for i, spans in enumerate(labels) for span in spans}
    assert 2 * len(predicted & expected) / (len(predicted) + len(expected)) > 0.95


def test_spans_crossing_window_boundaries_are_not_split_or_duplicated(tagger):
    filler = re.sub(r"[\n.,]", "", prose(3, 200))
    offsets = range(CORE_SIZE - 20, CORE_SIZE + 5)
    actual = tagger.tag(
        [f"{filler[:offset]} (415) 555-0123 {filler}" for offset in offsets]
    )
    assert actual == [[Span("phone", offset + 1, offset + 15)] for offset in offsets]
    account = "".join(Random(0).choices("0123456789XZ", k=3 * WINDOW_SIZE))
    assert tagger.tag([f"ver ma {account} ma ver"]) == [
        [Span("account", 7, 7 + len(account))]
    ]


def test_find_pii_combines_and_masks_pattern_and_tagger_spans(spark, tagger):
    text = "ma 🙂 ver +1 (415) 555-0123 ma ver (212) 555-0188 rin ann@example.org ba 10.0.0.1 ver 1999 ma"
    row = find_pii(make_numbered_documents(spark, [text]), tagger, mask=True).first()
    assert [(kind, text[start:stop]) for kind, start, stop in row.spans] == [
        ("email", "ann@example.org"),
        ("ip", "10.0.0.1"),
        ("phone", "+1 (415) 555-0123"),
        ("likely_phone", "(212) 555-0188"),
    ]
    assert (
        row.text == "ma 🙂 ver [PHONE] ma ver [PHONE] rin [EMAIL] ba [IP] ver 1999 ma"
    )


def test_find_pii_handles_edge_cases_and_duplicate_rows(spark, tagger):
    long_text = f"{EDGE_CASE_TEXTS[-1]} (212) 555-0188"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, long_text),
        (99, long_text),
        (None, long_text),
    ]
    pii_df = find_pii(with_clashing_columns(documents(spark, rows)), tagger)
    expected = [
        (0, []),
        (1, []),
        *[(99, [("likely_phone", len(long_text) - 14, len(long_text))])] * 2,
    ]
    assert pii_df.count() == len(rows) - 1
    assert collect_sorted_tuples(pii_df.filter("doc_id in (0, 1, 99)")) == expected
    assert find_pii(make_numbered_documents(spark, []), tagger).count() == 0


def test_tagger_save_load_round_trip(tagger, folder):
    tagger.save(folder)
    texts = [example(seed)[0] for seed in range(20)]
    assert SpanTagger.load(folder).tag(texts) == tagger.tag(texts)


def test_report_without_labels_matches_pattern_spans(spark, sample_texts, folder):
    (folder / "documents.parquet").write(documents(spark, sample_texts.items()))
    (folder / "labelled_spans.parquet").write(
        spark.createDataFrame([], LABELLED_SCHEMA)
    )
    report_by_id = index_by_doc_id(jobs.personal_data_scan(spark, folder.path))
    assert sum(row.n_card for row in report_by_id.values()) > 0
    for doc_id, text in sample_texts.items():
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)
        counts = [sum(span.kind == kind for span in spans) for kind in PATTERNS]
        assert report_by_id[doc_id] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
