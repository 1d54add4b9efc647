"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candor.cluster import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
_SYLLABLES = (
    "ba che di fo gu hal ist jo ken lur ma nöt os pé qua rin sta tu ver wo".split()
)
# Names that collide with the operators' internal columns and lambda variables.
CLASHING_COLUMNS = "kept kept_id copies row size words content score spans start token_ids block hash x_1 a.b".split()


def prose(seed: int, n_words: int = 60) -> str:
    """Generate lines of synthetic words. The text is deterministic per seed and dissimilar across seeds."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with newly generated ones."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=5))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces , edge spaces\n\n and ▁ a marker ",
    "no break spaces   and\x1cother\x85controls \x00 nul",
    "İstanbul ÉTÉ ß 日本語のテキスト 🙂🙂 é <|endoftext|> it's 12345",
    "a" * 30_000,
    "7" * 5_000,
    "ab " * 5_000,
    prose(1, 25_000),
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    records = (
        dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows
    )
    return create_small_dataframe(spark, records, SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("unrelated").alias(name) for name in CLASHING_COLUMNS)
    )


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in sorted(rows, key=lambda row: row.doc_id)}


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
