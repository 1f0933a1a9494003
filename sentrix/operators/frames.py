"""Helpers for small DataFrames that are safe to broadcast or bring to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TooLarge(ValueError):
    """A frame expected to be small was not."""


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect at most ``max_rows`` rows, or fail: the size check behind every
    driver-side copy (catalogs, category levels, centroids, trees, group ids)."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLarge(f"{what}: more than {max_rows} rows")
    return rows


def small_frame(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Evaluate a small aggregate once and return it as a broadcastable frame.

    The result is computed a single time (not once per consumer), checked
    against ``max_rows``, and rebuilt from the collected rows with a broadcast
    hint, so joins against it never shuffle the large side.
    """
    rows = collect_small(df, max_rows, what)
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def unpivot(df: DataFrame, ids: list, columns: list, name: str = "feature",
            value: str = "value", value_type: str = "double") -> DataFrame:
    """Wide to long: one row per (ids, column) with the column's value."""
    return df.unpivot(ids, [F.col(c).cast(value_type).alias(c) for c in columns], name, value)
