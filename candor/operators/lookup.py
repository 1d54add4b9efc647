"""Dictionary lookups as column expressions, for mapping array elements without exploding the array."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from candor.functions.literals import to_sql_literal

MAX_ENTRIES = 2_000_000
_ENTRIES_PER_MAP = 4


def collect_entries(lookup_df: DataFrame, key: Column | str, *values: str) -> pa.Table:
    """Collect each non-null `key`, its `hash` and the `values` columns, raising if there are over `MAX_ENTRIES`."""
    keyed_df = lookup_df.withColumn(
        "key", col(key) if isinstance(key, str) else key
    ).filter("key IS NOT NULL")
    entries = (
        keyed_df.select("key", F.hash("key").alias("hash"), *values)
        .limit(MAX_ENTRIES + 1)
        .toArrow()
    )
    if entries.num_rows > MAX_ENTRIES:
        raise ValueError(
            f"a dictionary travels with every task, so it cannot have more than {MAX_ENTRIES:,} entries"
        )
    return entries


@dataclass(frozen=True)
class Lookup:
    """A string-keyed hash table embedded as a literal in the query plan. Missing keys return null.

    Spark map lookups are linear scans, so the literal is an array of small maps, bucketed by key hash.
    No join is needed, so it works the same on batch and streaming DataFrames of any size.
    """

    maps: str
    maps_type: str
    mask: int

    @classmethod
    def of(cls, entries: pa.Table, values: Sequence, value_type: str) -> Lookup:
        """Build a lookup by pairing the keys from `collect_entries` with `values` by position."""
        mask = (1 << (entries.num_rows // _ENTRIES_PER_MAP).bit_length()) - 1
        buckets: list[dict] = [{} for _ in range(mask + 1)]
        for key_hash, key, value in zip(
            entries["hash"].to_pylist(), entries["key"].to_pylist(), values, strict=True
        ):
            buckets[key_hash & mask][key] = value
        return cls(
            json.dumps(buckets, separators=(",", ":")),
            f"array<map<string, {value_type}>>",
            mask,
        )

    def __call__(self, key: Column) -> Column:
        return from_json(lit(self.maps), self.maps_type)[
            F.hash(key).bitwiseAND(self.mask)
        ][key]

    def sql(self, key: str) -> str:
        """Return the lookup expression as a SQL string that can be saved."""
        return f"from_json({to_sql_literal(self.maps)}, '{self.maps_type}')[hash({key}) & {self.mask}][{key}]"
