"""Helpers for comparing Spark results against DuckDB, a reference solver and other Spark results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candor.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(path: str) -> dict[str, int]:
    """Return the modification time of every file under `path`, for checking that nothing was rewritten."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def weighted_f1(pairs: Iterable[tuple[str, str]]) -> float:
    """Compute the support-weighted F1 score of (actual, predicted) label pairs directly from its definition."""
    pairs = list(pairs)
    total = 0.0
    for label in {actual for actual, _ in pairs}:
        tp = sum(actual == predicted == label for actual, predicted in pairs)
        support = sum(actual == label for actual, _ in pairs)
        total += (
            support
            * 2
            * tp
            / (support + sum(predicted == label for _, predicted in pairs))
        )
    return total / len(pairs)


def f1_from_counts(tp: int, fp: int, fn: int, tn: int) -> float:
    counts = {
        ("fake", "fake"): tp,
        ("real", "fake"): fp,
        ("fake", "real"): fn,
        ("real", "real"): tn,
    }
    return weighted_f1(Counter(counts).elements())


class ReferenceLogisticRegression:
    """NumPy reference implementation of logistic regression, using feature weights computed by DuckDB."""

    def __init__(self, data_dir: str, rows_sql: str, weights_sql: str):
        rows = run_sql(data_dir, rows_sql).to_pydict()
        features = run_sql(data_dir, weights_sql).to_pydict()
        self.ids = rows["id"]
        self.y = np.array(rows["y"], float)
        self.fitted = np.array(rows["fitted"], float)
        self.terms, self.column = np.unique(features["term"], return_inverse=True)
        index_by_id = {row_id: index for index, row_id in enumerate(self.ids)}
        self.row = np.array([index_by_id[row_id] for row_id in features["id"]])
        self.x = np.array(features["weight"])

    def probabilities(self, w, b):
        return 1 / (
            1
            + np.exp(-b - np.bincount(self.row, self.x * w[self.column], len(self.ids)))
        )

    def loss(self, w, b):
        p = self.probabilities(w, b)
        return np.average(-np.log(np.where(self.y == 1, p, 1 - p)), weights=self.fitted)

    def solve(self, l2=0.0, l1=0.0, steps=3000, fit_intercept=True):
        """Fit with accelerated proximal gradient descent. Unit-norm rows allow a step size just under 2."""
        params = lookahead = np.zeros(len(self.terms) + 1)
        for step in range(steps):
            residual = (
                (self.probabilities(lookahead[:-1], lookahead[-1]) - self.y)
                * self.fitted
                / self.fitted.sum()
            )
            gradient = (
                np.bincount(self.column, self.x * residual[self.row])
                + l2 * lookahead[:-1]
            )
            w = lookahead[:-1] - 1.9 * gradient
            b = lookahead[-1] - 1.9 * residual.sum() if fit_intercept else 0.0
            next_params = np.append(np.sign(w) * np.maximum(np.abs(w) - 1.9 * l1, 0), b)
            params, lookahead = next_params, next_params + step / (step + 3) * (
                next_params - params
            )
        return params[:-1], params[-1]
