"""Lexicon-based toxicity scoring with fuzzy matching and context-dependent weights.

The lexicon is learned from labelled documents. It contains whole words, plus stems whose inflections are too
rare to learn individually. Words are matched against it with a Levenshtein automaton. A hit is down-weighted
if it is misspelled, quoted, in reported speech or negated, and up-weighted if it addresses the reader. Logistic
regression converts the total weight and density of the hits into a probability.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    forall,
    greatest,
    left,
    length,
    lit,
    log,
    sequence,
    size,
    substring,
    when,
)

from candor.llm.documents import bounded_sample, select_texts
from candor.llm.levenshtein import FuzzyLexicon, Match
from candor.llm.tasks import Batches, Columns, map_batches, map_slices
from candor.storage import Folder, materialize

MAX_TRAINING_DOCUMENTS = 40_000
MAX_TERMS = 2_000
MAX_ALLOWLIST_WORDS = 100_000
MAX_WORD_LENGTH = 40
# Minimum ratio of a term's frequency in toxic documents to its frequency in clean ones.
MIN_LIFT = 30
# Acceptable fraction of terms that are associated with toxic documents purely by chance.
FALSE_DISCOVERY_RATE = 0.05
# Match weights by edit distance. They may be reduced for terms that also match clean words at that distance.
EDIT_WEIGHTS = (1.0, 0.8, 0.5)
LETTERS_PER_EDIT = 4.5
# A term such as "idiot-" is a stem, and matches with any suffix of up to MAX_ENDING characters.
STEM_MARK, MAX_ENDING = "-", 4
# Minimum length of a learned stem, and minimum number of distinct continuations in toxic documents.
MIN_STEM, MIN_CONTINUATIONS = 4, 3

# Context window size, the weight multiplier for each context, and the cue words that signal it.
WINDOW_WORDS = 4
QUOTED = 0.1
REPORTED = 0.4
DENIED = 0.5
ADDRESSED = 1.5
REPORTING_WORDS = frozenset(
    "according alleged called calling insult insults quote quoted reported said says slur term word words wrote".split()
)
NEGATION_WORDS = frozenset("ain aren isn never no nobody not wasn weren".split())
SECOND_PERSON_WORDS = frozenset("u ur ya you your yours yourself yourselves".split())

# Intercept, total weight and density coefficients. Used without labels, and as the prior mean when fitting.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0)

# Symbols that mask a letter count as part of the word, and leetspeak characters are normalized to letters.
_WORD_PATTERN = re.compile(r"\w+(?:[*@$!]{1,2}\w+)*")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|(?<!\w)'[^'\n]*'(?!\w)|^[ \t]*>.*""",
    re.MULTILINE,
)
_WORD_CACHE_SIZE = 150_000
_SCORE_SCHEMA = (
    "doc_id bigint, score double, "
    "hits array<struct<term: string, edits: int, start: int, stop: int, weight: double>>"
)


class Hit(NamedTuple):
    """An occurrence of a term at code point offsets `[start, stop)`, with its context-adjusted weight."""

    term: str
    edits: int
    start: int
    stop: int
    weight: float


def _fold_case(text: str) -> str:
    """Lowercase the text, preserving offsets. Only the dotted capital I would expand to two code points."""
    return text.replace("İ", "i").lower()


def _edit_weights(term: str) -> Sequence[float]:
    return EDIT_WEIGHTS[
        : 1 if term.endswith(STEM_MARK) else 1 + int(len(term) / LETTERS_PER_EDIT)
    ]


def _context_factor(words: Sequence[str], index: int, is_quoted: bool) -> float:
    before = words[max(index - WINDOW_WORDS, 0) : index]
    after = words[index + 1 : index + 1 + WINDOW_WORDS]
    is_reported = not REPORTING_WORDS.isdisjoint([*before, *after])
    is_negated = not NEGATION_WORDS.isdisjoint(before)
    if is_quoted or is_reported or is_negated:
        return QUOTED**is_quoted * REPORTED**is_reported * DENIED**is_negated
    return 1.0 if SECOND_PERSON_WORDS.isdisjoint([*before, *after]) else ADDRESSED


def _features(hits: Sequence[Hit], n_words: int) -> list[float]:
    """Return the intercept term, log total hit weight, and log weight per 100 words (smoothed for short texts)."""
    total_weight = sum(hit.weight for hit in hits)
    return [
        1.0,
        math.log1p(total_weight),
        math.log1p(100 * total_weight / (n_words + 20)),
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """`terms` maps each term to its weights by edit distance. `ordinary_words` allowlists harmless near matches."""

    terms: Mapping[str, Sequence[float]]
    ordinary_words: Sequence[str] = ()
    curve: Sequence[float] = PRIOR_COEFFICIENTS

    @classmethod
    def of_terms(cls, terms: Sequence[str]) -> ToxicityModel:
        """Build a model from words and stems. Words allow one edit from five letters, and two from nine."""
        return cls({_fold_case(term): _edit_weights(term) for term in terms})

    @classmethod
    def load(cls, folder: Folder) -> ToxicityModel:
        return cls(**folder.read_note())

    def save(self, folder: Folder) -> None:
        folder.write_note(**asdict(self))

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        words = (term for term in self.terms if not term.endswith(STEM_MARK))
        return FuzzyLexicon({word: len(self.terms[word]) - 1 for word in words})

    @cached_property
    def _inflection(self) -> re.Pattern:
        """Regex that matches the inflections of any stem and captures the longest matching stem."""
        stems = [
            term.removesuffix(STEM_MARK)
            for term in self.terms
            if term.endswith(STEM_MARK)
        ]
        stem_pattern = (
            "|".join(map(re.escape, sorted(stems, key=len, reverse=True))) or "(?!)"
        )
        return re.compile(rf"({stem_pattern})\w{{0,{MAX_ENDING}}}")

    @cached_property
    def _harmless(self) -> set[str]:
        """Words to skip: the allowlist plus a bounded cache of lookup misses."""
        return set(self.ordinary_words)

    def match(self, word: str) -> Match | None:
        if word in self.terms:
            return Match(0, word)
        normalized = (
            word
            if word.isalpha() or word.isdigit()
            else word.translate(_LEETSPEAK_TABLE)
        )
        if stem_match := self._inflection.fullmatch(normalized):
            return Match(0, stem_match[1] + STEM_MARK)
        return self._lexicon.match(normalized)

    def read(self, text: str) -> tuple[list[Hit], int]:
        """Return the lexicon hits and word count of a text."""
        lowercased = _fold_case(text)
        words = _WORD_PATTERN.findall(lowercased)
        matches = {}
        for word in set(words) - self._harmless:
            if match := self.match(word):
                matches[word] = match
            elif (
                len(self._harmless) < _WORD_CACHE_SIZE and len(word) <= MAX_WORD_LENGTH
            ):
                self._harmless.add(word)
        if not matches:
            return [], len(words)

        hits = []
        quote_offsets = [
            pos
            for quote in _QUOTATION_PATTERN.finditer(lowercased)
            for pos in quote.span()
        ]
        for index, token in enumerate(_WORD_PATTERN.finditer(lowercased)):
            if match := matches.get(words[index]):
                factor = _context_factor(
                    words, index, bisect_right(quote_offsets, token.start()) % 2 == 1
                )
                hits.append(
                    Hit(
                        match.term,
                        match.edits,
                        *token.span(),
                        factor * self.terms[match.term][match.edits],
                    )
                )
        return hits, len(words)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1 and the contributing `hits` for each row, without a shuffle.

        The score depends only on the text, so duplicate rows get the same score. A null or empty text
        is scored like any other text with no hits.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            results = [
                broadcast_model.value.read(text) for text in batch["text"].to_pylist()
            ]
            log_odds = (
                np.array([_features(*result) for result in results])
                * broadcast_model.value.curve
            ).sum(axis=1)
            return {
                "doc_id": batch["doc_id"],
                "score": _sigmoid(log_odds),
                "hits": [hits for hits, _ in results],
            }

        return map_slices(select_texts(docs), score_batch, _SCORE_SCHEMA)


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    """Count each word's contexts in clean (`clean`) and toxic documents (`all_toxic` total, `toxic` distinct).

    A context is the preceding word, counted once per document. Only distinct contexts count as evidence;
    otherwise a few duplicates of one toxic document would make its rare words look like toxic terms.
    """

    def count_contexts(batch: pa.RecordBatch) -> Columns:
        toxic_counts, clean_counts = Counter(), Counter()
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["is_toxic"].to_pylist(), strict=True
        ):
            words = _WORD_PATTERN.findall(_fold_case(text))
            word_contexts = set(zip(words, ["", *words], strict=False))
            if is_toxic:
                toxic_counts.update(word_contexts)
            else:
                clean_counts.update(word for word, _ in word_contexts)
        return {
            "word": [*(word for word, _ in toxic_counts), *clean_counts],
            "toxic_place": [
                *(previous_word for _, previous_word in toxic_counts),
                *[None] * len(clean_counts),
            ],
            "n": [*toxic_counts.values(), *clean_counts.values()],
        }

    partial_counts = map_slices(
        labelled_docs, count_contexts, "word string, toxic_place string, n bigint"
    )
    by_context = partial_counts.filter(length("word") <= MAX_WORD_LENGTH).groupBy(
        "word", "toxic_place"
    )
    return (
        by_context.agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(
            count("toxic_place").alias("toxic"),
            expr("sum(if(toxic_place is null, 0, n)) as all_toxic"),
            expr("sum(if(toxic_place is null, n, 0)) as clean"),
        )
    )


def _count_stems(counts: DataFrame) -> DataFrame:
    """Aggregate word counts by candidate stem, returning the stem in the `word` column.

    Stem boundaries are detected by successor variety (Harris, "From Phoneme to Morpheme", 1955). Prefixes with
    too few continuations get a `toxic` count of zero, so that "idiot" alone does not cause "idiom" to be flagged.
    """
    word_length = length("word")
    stem_length = col("cut")
    stem_lengths = sequence(
        greatest(word_length - MAX_ENDING, lit(MIN_STEM)), word_length
    )
    splits = counts.filter(word_length >= MIN_STEM).withColumn(
        "cut", explode(stem_lengths)
    )
    splits = splits.withColumn(
        "continuation", when(col("toxic") > 0, substring("word", stem_length + 1, 1))
    )
    is_stem_boundary = size(collect_set("continuation")) >= MIN_CONTINUATIONS
    return splits.groupBy(
        concat(left("word", stem_length), lit(STEM_MARK)).alias("word")
    ).agg(
        when(is_stem_boundary, F.sum("toxic")).otherwise(0).alias("toxic"),
        F.sum("all_toxic").alias("all_toxic"),
        F.sum("clean").alias("clean"),
    )


def _select_terms(counts: DataFrame, max_terms: int) -> tuple[list[str], list[str]]:
    """Return the confident (Bonferroni) and probable (Benjamini-Hochberg) terms associated with toxic documents."""
    n_toxic, n_clean, n_tested = counts.selectExpr(
        "sum(all_toxic)", "sum(clean)", "count_if(toxic > 1)"
    ).first()
    if not (n_toxic and n_clean and n_tested):
        return [], []
    toxic = col("toxic")
    clean = col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    # Log-likelihood ratio of a word's rate of toxic contexts against the base rate over all words.
    llr = toxic * log(toxic / (toxic + clean) / base_rate)
    llr += when(
        clean > 0, clean * log(clean / (toxic + clean) / (1 - base_rate))
    ).otherwise(0)
    candidates = counts.filter(
        (toxic > 1) & (toxic / n_toxic >= MIN_LIFT * clean / n_clean)
    )
    ranked = (
        candidates.withColumn("surprise", llr)
        .orderBy(desc("surprise"), "word")
        .take(max_terms)
    )
    adjusted_p_values = [n_tested * math.exp(-row.surprise) for row in ranked]
    n_confident = sum(p <= FALSE_DISCOVERY_RATE for p in adjusted_p_values)
    n_probable = max(
        (
            rank
            for rank, p in enumerate(adjusted_p_values, 1)
            if p <= FALSE_DISCOVERY_RATE * rank
        ),
        default=0,
    )
    return [row.word for row in ranked[:n_confident]], [
        row.word for row in ranked[n_confident:n_probable]
    ]


def _select_stems(
    counts: DataFrame, terms: list[str], max_stems: int
) -> tuple[list[str], list[str]]:
    """Return the confident and probable stems, excluding those that extend a shorter confident stem.

    Stems exist to cover inflections that are not already in `terms`, so only those count as evidence.
    """
    confident, probable = _select_terms(
        materialize(_count_stems(counts.filter(~col("word").isin(terms)))), max_stems
    )
    confident_prefixes = tuple(stem.removesuffix(STEM_MARK) for stem in confident)

    def is_new(stem: str) -> bool:
        return not stem.removesuffix(STEM_MARK)[:-1].startswith(confident_prefixes)

    return [*filter(is_new, confident)], [*filter(is_new, probable)]


def _prune_probable_terms(
    confident: Sequence[str], probable: Sequence[str], labelled_docs: DataFrame
) -> list[str]:
    """Keep the probable terms that occur in a toxic document containing no confident term."""
    exact_model = ToxicityModel(
        dict.fromkeys([*confident, *probable], EDIT_WEIGHTS[:1])
    )
    doc_terms = exact_model.score(labelled_docs.filter("is_toxic")).select(
        col("hits.term").alias("terms")
    )
    uncovered_docs = doc_terms.filter(
        forall("terms", lambda term: term.isin(*probable))
    )
    return sorted(
        term for (term,) in uncovered_docs.select(explode("terms")).distinct().collect()
    )


def _allowlist_near_matches(model: ToxicityModel, counts: DataFrame) -> ToxicityModel:
    """Allowlist clean words that nearly match a term, and down-weight that term's fuzzy or stem matches.

    The allowlist only covers the training data, so words seen once are used to estimate unseen false positives.
    """

    def match_words(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            matches = list(map(model.match, batch["word"].to_pylist()))
            yield {"word": batch["word"], "clean": batch["clean"], "match": matches}

    schema = "word string, clean bigint, match struct<edits: int, term: string>"
    is_inexact = (col("match.edits") > 0) | col("match.term").endswith(STEM_MARK)
    near_matches = materialize(
        map_batches(counts.filter("clean > 0"), match_words, schema).filter(is_inexact)
    )
    allowlist = (
        near_matches.orderBy(desc("clean"), "word")
        .limit(MAX_ALLOWLIST_WORDS)
        .select("word")
        .collect()
    )
    singleton_counts = Counter(
        {
            tuple(match): n
            for match, n in near_matches.filter("clean = 1")
            .groupBy("match")
            .count()
            .collect()
        }
    )
    terms = {
        term: [
            weight / (1 + singleton_counts[edits, term])
            for edits, weight in enumerate(weights)
        ]
        for term, weights in model.terms.items()
    }
    return ToxicityModel(terms, [row.word for row in allowlist])


def _fit_logistic_regression(
    model: ToxicityModel, labelled_docs: DataFrame
) -> list[float]:
    """Fit the coefficients by damped Newton steps, with a unit-variance normal prior around PRIOR_COEFFICIENTS."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = [_features(*model.read(text)) for text in batch["text"].to_pylist()]
        return {"features": features, "is_toxic": batch["is_toxic"]}

    training_data = map_slices(
        labelled_docs, extract_features, "features array<double>, is_toxic boolean"
    ).toArrow()
    features = np.array(training_data["features"].to_pylist()).reshape(
        -1, len(PRIOR_COEFFICIENTS)
    )
    labels = training_data["is_toxic"].to_numpy()
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) + coefficients - PRIOR_COEFFICIENTS,
        )
        coefficients -= step / max(1.0, np.abs(features @ step).max(initial=0) / 2)
    return coefficients.round(6).tolist()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on up to `max_documents` documents that have a label in `labels` (`doc_id`, `toxic`).

    Learns up to `max_terms` words and `max_terms` stems, in addition to `known_terms`. Null labels are
    ignored, and a document with several labels is toxic if any of them is. No terms are learned unless
    both classes are present. Without labels, the model uses the prior coefficients.
    """
    valid_labels = labels.filter("toxic is not null").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("is_toxic")
    )
    sampled_labels = broadcast(bounded_sample(doc_labels, max_documents, "doc_id"))
    labelled_docs = materialize(
        select_texts(docs).join(sampled_labels, "doc_id").dropDuplicates(["doc_id"])
    )

    counts = materialize(_count_words(labelled_docs))
    confident, probable = _select_terms(counts, max_terms)
    confident_stems, probable_stems = _select_stems(counts, confident, max_terms)
    confident = confident + confident_stems
    probable = probable + probable_stems
    terms = [
        *known_terms,
        *confident,
        *(
            _prune_probable_terms(confident, probable, labelled_docs)
            if probable
            else []
        ),
    ]
    model = _allowlist_near_matches(ToxicityModel.of_terms(terms), counts)
    return replace(model, curve=_fit_logistic_regression(model, labelled_docs))
