"""Detect credentials in text: a high-recall regex finds candidates and a random forest removes false positives.

The forest is trained on labelled findings. Its features cover a candidate's length, character
transitions, dictionary coverage, document path and surrounding words. Everything uses built-in
Spark expressions and MLlib, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    left,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from candor.cluster import broadcast_dictionary
from candor.functions.sampling import SEED
from candor.llm.documents import bounded_sample, select_texts
from candor.llm.groups import aggregate_for_skew_join
from candor.storage import Folder, materialize

MAX_TRAINING_FINDINGS = 20_000
MIN_WORD_FREQUENCY = 2e-5
SHORTEST_WORD, LONGEST_WORD = 4, 12
CONTEXT_CHARACTERS = 48

_ASSIGNMENT_PATTERN = r"""[:=]>?[ \t]{0,4}["']?"""
# Prefixes of well-known API keys and JSON Web Tokens.
_KNOWN_PREFIX_PATTERN = (
    "AIza|AKIA|ASIA|eyJ|gh[opsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abps]-"
)
_CANDIDATE_PATTERN = "|".join(
    (
        # Match a private key, an assigned value, or a long token with a digit or a known prefix.
        r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,24}PRIVATE KEY-----",
        _ASSIGNMENT_PATTERN + r"""(?!//|-----)[^\s"'`,;<>()\[\]{}]{6,}+""",
        rf"(?<![\w+/.-])(?=[\w+/.-]{{16}})(?=[A-Za-z_+/.-]*+\d|{_KNOWN_PREFIX_PATTERN})[\w+/.-]*[\w+/]={{0,2}}",
    )
)

# Keywords that appear near credentials, other random-looking values, and examples.
_CONTEXT_PATTERNS = {
    "credential": "auth|bearer|credential|key|passphrase|passwd|password|pwd|secret|token",
    "identifier": "build|checksum|commit|digest|etag|hash|id|integrity|md5|public|revision|sha[0-9]*|uuid|version",
    "example": "demo|dummy|example|fake|mock|placeholder|replace|sample|test",
}
_PATH_PATTERNS = {
    "examples": r"(^|[/_.-])(docs?|examples?|fixtures?|mocks?|readme|samples?|specs?|tests?)([/_.-]|$)",
    "lock_file": r"(lock|lock\.json|\.sum)$",
    "settings": r"(^|[/_.-])(cfg|conf|config|env|ini|properties|secrets?|settings|toml|ya?ml)([/_.-]|$)",
}
# Words common in placeholders and source code that a prose corpus may lack.
_PLACEHOLDER_WORDS = (
    "access change config default dummy enter environ example goes here insert none null password placeholder "
    "redacted replace sample secret settings string test this token user value your"
).split()
_ALPHANUMERICS = string.ascii_lowercase + string.ascii_uppercase + string.digits


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate credentials for scoring or labelling.

    Returns `doc_id`, `path`, `value`, its code point offsets `start` (inclusive) and `stop` (exclusive), and
    the context `before` and `after` it. `path_col` names the column holding a document's path or source.
    """
    with_path = docs.select(
        "doc_id", "text", coalesce(col(path_col).cast("string"), lit("")).alias("path")
    )
    matched = select_texts(with_path, "path").withColumn(
        "matches", regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    )
    matched = matched.withColumn(
        "gaps", when(size("matches") > 0, split("text", _CANDIDATE_PATTERN))
    )

    def build_candidate(match: Column, index: Column) -> Column:
        assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
        return struct(
            index.alias("place"),
            (F.length(col("gaps")[index]) + F.length(match)).alias("advance"),
            substr(match, F.length(assignment_prefix) + 1).alias("value"),
            right(
                concat(col("gaps")[index], assignment_prefix), lit(CONTEXT_CHARACTERS)
            ).alias("before"),
            left(col("gaps")[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    keys = ["doc_id", "path", "version"]
    exploded = matched.withColumn("version", xxhash64("text")).select(
        *keys, inline(transform("matches", build_candidate))
    )
    stop = F.sum("advance").over(Window.partitionBy(*keys).orderBy("place"))
    with_offsets = (
        exploded.distinct()
        .withColumn("stop", stop)
        .withColumn("start", col("stop") - F.length("value"))
    )
    return with_offsets.select(
        "doc_id", "path", "start", "stop", "value", "before", "after"
    )


def build_dictionary(
    docs: DataFrame, min_frequency: float = MIN_WORD_FREQUENCY
) -> DataFrame:
    """Return each `word` with a relative corpus frequency of at least `min_frequency`, plus placeholder words."""
    runs = regexp_extract_all("text", lit(f"[A-Za-z]{{{SHORTEST_WORD},}}"), 0)
    words = (
        select_texts(docs)
        .select(explode(runs).alias("run"))
        .filter(octet_length("run") <= LONGEST_WORD)
    )
    counts = materialize(words.groupBy(lower("run").alias("word")).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent_words = counts.filter(
        col("count") >= max(2, min_frequency * total)
    ).select("word")
    return materialize(
        frequent_words.union(
            docs.sparkSession.range(1).select(explode(lit(_PLACEHOLDER_WORDS)))
        )
    )


def _with_dictionary_coverage(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `n_covered`, the number of characters in each value that are covered by dictionary words."""
    keyed = findings.withColumn("value_key", xxhash64("value"))
    runs = regexp_extract_all(lower("value"), lit(f"[a-z]{{{SHORTEST_WORD},}}"), 0)
    # Use binary values, where the cost of a substring does not depend on its offset.
    starts = f"sequence(1, length(run) - {SHORTEST_WORD - 1})"
    substrings = (
        keyed.select(
            "value_key", posexplode(runs.cast("array<binary>")).alias("run_no", "run")
        )
        .distinct()
        .selectExpr(
            "*",
            f"posexplode(transform({starts}, at -> substring(run, at, {LONGEST_WORD}))) as (at, ahead)",
        )
        .selectExpr("*", f"explode(sequence({SHORTEST_WORD}, length(ahead))) as size")
        .selectExpr(
            "value_key",
            "run_no",
            "at",
            "size",
            "string(substring(ahead, 1, size)) as word",
        )
    )
    matched_words = substrings.join(
        broadcast_dictionary(dictionary), "word", "left_semi"
    )
    covered_positions = matched_words.selectExpr(
        "value_key", "run_no", "explode(sequence(at, at + size - 1))"
    ).distinct()
    coverage = aggregate_for_skew_join(
        covered_positions, "value_key", count("*").alias("n_covered")
    )
    return (
        keyed.join(coverage, "value_key", "left")
        .fillna({"n_covered": 0})
        .drop("value_key")
    )


def _feature_columns() -> dict[str, Column]:
    value = col("value")
    length = greatest(F.length("value"), lit(1))
    char_classes = translate(value, _ALPHANUMERICS, "a" * 26 + "A" * 26 + "0" * 10)
    char_codes = transform(split(value, ""), lambda char: F.ascii(char))
    deltas = zip_with(
        char_codes,
        F.slice(char_codes, 2, length),
        lambda code, next_code: next_code - code,
    )

    def match_ratio(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern)) / length

    def normalize(context_col: str) -> Column:
        """Convert text to lowercase words separated by single spaces, splitting camelCase names."""
        return trim(
            lower(
                regexp_replace(context_col, r"[^\p{L}\p{N}]+|(?<=[a-z])(?=[A-Z])", " ")
            )
        )

    context = concat_ws(" ", normalize("before"), normalize("after"))
    return {
        "length": length,
        "digits": match_ratio(char_classes, "0"),
        "capitals": match_ratio(char_classes, "A"),
        "signs": match_ratio(char_classes, "[^aA0]"),
        "different_characters": size(array_distinct(char_codes)),
        "class_changes": match_ratio(char_classes, "a+|A+|0+|[^aA0]+"),
        "repeats": size(F.filter(deltas, lambda delta: delta == 0)) / length,
        "successors": size(F.filter(deltas, lambda delta: delta == 1)) / length,
        "dictionary_coverage": col("n_covered") / length,
        "known_prefix": value.rlike(f"^({_KNOWN_PREFIX_PATTERN}|-----BEGIN)"),
        "assigned": col("before").rlike(f"{_ASSIGNMENT_PATTERN}$"),
        **{
            f"after_{kind}": normalize("before").rlike(f"(^| )({pattern})$")
            for kind, pattern in _CONTEXT_PATTERNS.items()
        },
        **{
            f"near_{kind}": regexp_count(context, lit(rf"\b({pattern})\b"))
            for kind, pattern in _CONTEXT_PATTERNS.items()
        },
        **{
            f"in_{kind}": lower("path").rlike(pattern)
            for kind, pattern in _PATH_PATTERNS.items()
        },
    }


def featurize_findings(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a `features` struct computed from `value`, `path`, `before` and `after`, treating nulls as empty strings."""
    filled = findings.fillna("", ["value", "path", "before", "after"])
    features = struct(
        *(
            feature.cast("double").alias(name)
            for name, feature in _feature_columns().items()
        )
    )
    return _with_dictionary_coverage(filled, dictionary).select(
        *findings.columns, features.alias("features")
    )


def _with_feature_vectors(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    return featurize_findings(findings, dictionary).withColumn(
        "features", array_to_vector(array("features.*"))
    )


@dataclass(frozen=True)
class SecretScanner:
    forest: RandomForestClassificationModel
    dictionary: DataFrame

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        dictionary: DataFrame,
        max_findings: int = MAX_TRAINING_FINDINGS,
        n_trees: int = 40,
    ) -> SecretScanner:
        """Fit the random forest on at most `max_findings` candidates with a boolean `is_secret` label.

        Findings are deduplicated and unlabelled rows are dropped. Raises ValueError unless the
        training sample contains both classes.
        """
        columns = ["value", "path", "before", "after"]
        valid_df = labelled.select(
            *columns, col("is_secret").cast("double").alias("label")
        ).dropna(subset="label")
        sample = materialize(
            bounded_sample(valid_df.distinct(), max_findings, *columns)
        )
        if sample.select("label").distinct().count() < 2:
            raise ValueError(
                "training needs findings that are secrets and findings that are not"
            )
        # Bootstrap sampling depends on row order, so sort the sample to make training deterministic.
        train_df = materialize(
            _with_feature_vectors(sample, dictionary)
            .repartition(1)
            .sortWithinPartitions(*columns, "label")
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=SEED
        )
        return cls(classifier.fit(train_df), dictionary)

    @classmethod
    def load(cls, folder: Folder) -> SecretScanner:
        return cls(
            RandomForestClassificationModel.load((folder / "forest").path),
            (folder / "dictionary").read(),
        )

    def save(self, folder: Folder) -> None:
        self.forest.save((folder / "forest").path)
        (folder / "dictionary").write(self.dictionary)

    def score(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the predicted probability that a candidate is a credential, and `is_secret`."""
        predictions = self.forest.transform(
            _with_feature_vectors(candidates, self.dictionary)
        )
        score = vector_to_array("probability")[1]
        return predictions.select(
            *candidates.columns,
            score.alias("score"),
            (score >= threshold).alias("is_secret"),
        )

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return all candidates from `find_candidates`, with `score` and `is_secret` added.

        Null or empty text yields no candidates, a null path is treated as empty, and candidates from
        duplicate rows are reported once. The threshold is inclusive.
        """
        return self.score(materialize(find_candidates(docs, path_col)), threshold)


def mask_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Return `doc_id` and `text` for each input row, replacing findings flagged `is_secret` with `mask`."""
    secrets = (
        findings.filter("is_secret")
        .groupBy("doc_id")
        .agg(collect_set("value").alias("secrets"))
    )

    def mask_match(match: Column, preceding_text: Column) -> Column:
        assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
        is_secret = array_contains(
            "secrets", substr(match, F.length(assignment_prefix) + 1)
        )
        return concat_ws(
            "",
            preceding_text,
            when(is_secret, concat(assignment_prefix, lit(mask))).otherwise(match),
        )

    parts = zip_with(
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0),
        split("text", _CANDIDATE_PATTERN),
        mask_match,
    )
    masked = when(col("secrets").isNull(), col("text")).otherwise(concat_ws("", parts))
    return (
        select_texts(docs)
        .join(secrets, "doc_id", "left")
        .select("doc_id", masked.alias("text"))
    )
