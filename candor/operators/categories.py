"""Indexing and one-hot encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, when
from pyspark.sql.types import StringType

from candor.cluster import broadcast_if_small
from candor.operators.ranking import number_rows
from candor.storage import Folder

DICTIONARY_SCHEMA = "column_name string, value string, n_rows bigint, value_index int"


def categorical_columns(
    df: DataFrame, exclude: Sequence[str] = ("review",)
) -> list[str]:
    """Return the names of the string columns not in `exclude`, which defaults to the free-text column."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]


def sort_by_frequency(counts: Mapping[str, int]) -> list[str]:
    """Return the values with a nonzero count, sorted by descending count, then ascending value."""
    return sorted(
        (value for value, count in counts.items() if count),
        key=lambda value: (-counts[value], value),
    )


def count_labels(df: DataFrame, labels: Sequence[str]) -> dict[str, int]:
    """Count the rows for each of the given `label` values."""
    counts = df.agg(*(count_if(col("label") == label) for label in labels)).first()
    return dict(zip(labels, counts, strict=True))


@dataclass(frozen=True)
class CategoryIndex:
    """Maps each column's non-null values to zero-based indices, by descending count, then ascending value.

    The dictionary is kept as a DataFrame, so column cardinality is not limited.
    """

    dictionary: DataFrame
    n_values: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryIndex:
        values = df.unpivot([], list(columns), "column_name", "value").filter(
            "value IS NOT NULL"
        )
        counts = values.groupBy("column_name", "value").agg(
            F.count("*").alias("n_rows")
        )
        ranked = number_rows(
            counts, ["column_name", desc("n_rows"), "value"], "number"
        ).rows

        n_values = dict.fromkeys(columns, 0)
        column_offset = lit(None)
        for column, offset, count in (
            ranked.groupBy("column_name").agg(F.min("number"), F.count("*")).collect()
        ):
            n_values[column] = count
            column_offset = when(col("column_name") == column, offset).otherwise(
                column_offset
            )
        value_index = (col("number") - column_offset).cast("int").alias("value_index")
        return cls(
            ranked.select("column_name", "value", "n_rows", value_index), n_values
        )

    @classmethod
    def load(cls, folder: Folder) -> CategoryIndex:
        return cls(folder.read(DICTIONARY_SCHEMA), folder.read_note()["n_values"])

    def save(self, folder: Folder) -> None:
        folder.write(self.dictionary)
        folder.write_note(n_values=dict(self.n_values))

    def _entries(self, column: str, value_col: str, index_col: str) -> DataFrame:
        lookup = self.dictionary.filter(col("column_name") == column)
        return broadcast_if_small(
            lookup.select(
                col("value").alias(value_col), col("value_index").alias(index_col)
            )
        )

    def index(self, df: DataFrame) -> DataFrame:
        """Add `<column>_index` for each column; it is null for a null or unseen value."""
        for column in self.n_values:
            df = df.join(
                self._entries(column, column, f"{column}_index"), column, "left"
            )
        return df

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Add `decoded_<column>` by mapping `<column>_index` back to its original value."""
        return df.join(
            self._entries(column, f"decoded_{column}", f"{column}_index"),
            f"{column}_index",
            "left",
        )

    def vector_size(self, column: str, drop_last: bool = True) -> int:
        """Return the one-hot vector size. The last category can be dropped because the others imply it."""
        return max(self.n_values[column] - drop_last, 0)

    def one_hot(self, df: DataFrame, drop_last: bool = True) -> DataFrame:
        """Add the one-hot vector `<column>_vector` for each column with a nonzero vector size.

        Nulls, unseen values and the last category (if dropped) are encoded as the zero vector.
        """
        df = self.index(df)
        for column in self.n_values:
            size = self.vector_size(column, drop_last)
            if size:
                # Set the cardinality in the metadata so the encoder does not scan the data to infer it.
                metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                slot = (
                    coalesce(f"{column}_index", lit(size))
                    .cast("double")
                    .alias("_slot", metadata=metadata)
                )
                encoder_input = df.select("*", slot)
                encoder = OneHotEncoder(inputCol="_slot", outputCol=f"{column}_vector")
                df = encoder.fit(encoder_input).transform(encoder_input).drop("_slot")
        return df
