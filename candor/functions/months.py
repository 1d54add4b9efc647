"""Integer keys for calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def year_month(timestamp_col: str) -> Column:
    """Return the month as a `yyyymm` integer, which sorts chronologically and is not limited to Python's date range."""
    return expr(f"year({timestamp_col}) * 100 + month({timestamp_col})")
