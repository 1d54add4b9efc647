"""Detect and mask PII using validated regex matches, plus a trained tagger for cases the patterns cannot cover."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from candor.llm.documents import bounded_sample, select_texts
from candor.llm.span_tagger import WINDOW_SIZE, Span, SpanTagger, TrainingConfig
from candor.llm.tasks import Columns, map_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_WINDOWS = 20_000
# Unlike regex matches, tagger spans are not validated, so their kinds get a prefix. Short ones are dropped as noise.
TAGGED_PREFIX = "likely_"
MIN_TAGGED_LENGTH = 7

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")
_SPANS_TYPE = "array<struct<kind: string, start: int, stop: int>>"


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", found)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15


# The lookbehind does not affect the results; it avoids retrying at every position in a long run of digits.
_NUMBER_PATTERNS: tuple[tuple[str, re.Pattern, Callable[[str], bool]], ...] = (
    ("ip", re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each `@`, since trying every start would be quadratic in word length."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Different kinds may overlap."""
    numeric_runs = [run.span() for run in _NUMERIC_RUN_PATTERN.finditer(text)]
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in _NUMBER_PATTERNS
        for run in numeric_runs
        for match in pattern.finditer(text, *run)
        if is_valid(match[0])
    )
    return [*_find_email_spans(text), *numeric_spans]


def _find_all_spans(texts: Sequence[str], tagger: SpanTagger) -> Iterator[list[Span]]:
    """Yield each text's regex spans, followed by the tagger spans that do not overlap them."""
    for text, tagged_spans in zip(texts, tagger.tag(texts), strict=True):
        pattern_spans, covered = find_pattern_spans(text), bytearray(len(text))
        for _, start, stop in pattern_spans:
            covered[start:stop] = b"\1" * (stop - start)
        yield pattern_spans + [
            Span(TAGGED_PREFIX + kind, start, stop)
            for kind, start, stop in sorted(tagged_spans)
            if stop - start >= MIN_TAGGED_LENGTH and not any(covered[start:stop])
        ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span.start, -span.stop)):
        if start >= cursor:
            parts += [
                text[cursor:start],
                f"[{kind.removeprefix(TAGGED_PREFIX).upper()}]",
            ]
        cursor = max(cursor, stop)
    return "".join(parts) + text[cursor:]


def train_tagger(
    labelled: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    training: TrainingConfig = TrainingConfig(),
) -> SpanTagger:
    """Train a tagger on at most `max_windows` windows from rows with `text` and `spans` (`kind`, `start`, `stop`).

    Null texts and null spans are ignored. A tagger trained without any spans predicts none.
    """
    offset = col("origin")
    offsets = explode(sequence(lit(0), length("text") - 1, lit(WINDOW_SIZE))).alias(
        "origin"
    )
    overlaps = F.filter(
        coalesce("spans", array()),
        lambda span: span["kind"].isNotNull()
        & (span["stop"] > offset)
        & (span["start"] < offset + WINDOW_SIZE),
    )
    shifted = transform(
        overlaps,
        lambda span: struct(
            span["kind"], span["start"] - offset, span["stop"] - offset
        ),
    )
    windows = (
        labelled.filter(length("text") > 0)
        .select("text", "spans", offsets)
        .select(
            substring("text", offset + 1, WINDOW_SIZE).alias("text"),
            shifted.alias("spans"),
        )
    )
    sample = bounded_sample(windows, max_windows, "text").collect()
    return SpanTagger.train(
        sorted((text, [Span(*span) for span in spans]) for text, spans in sample),
        training,
    )


def find_pii(docs: DataFrame, tagger: SpanTagger, mask: bool = False) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each input row, without a shuffle.

    Spans use code point offsets and are ordered by kind, then start. PATTERN_KINDS come first and do not depend
    on the tagger. If `mask` is set, the output also includes `text` with each span replaced by a placeholder
    such as `[EMAIL]`. Null or empty texts have no spans, and duplicate rows get identical spans.
    """

    def detect_spans(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        spans = list(_find_all_spans(texts, tagger))
        return {"doc_id": batch["doc_id"], "spans": spans} | (
            {"text": [*map(_mask_spans, texts, spans)]} if mask else {}
        )

    return map_slices(
        select_texts(docs),
        detect_spans,
        f"doc_id bigint, spans {_SPANS_TYPE}" + (", text string" if mask else ""),
    )
