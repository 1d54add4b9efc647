"""Escaping for Spark SQL string literals."""

from __future__ import annotations

# The dollar sign is escaped because Spark substitutes ${...} even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def to_sql_literal(value: str) -> str:
    """Quote and escape `value` as a Spark SQL string literal."""
    return f"'{value.translate(_ESCAPES)}'"
