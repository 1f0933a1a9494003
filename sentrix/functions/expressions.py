"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_key(c) -> Column:
    """Normalised segment text: outer white space removed, lower case."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def entity_text(c) -> Column:
    """An integer entity id as decimal text, the form alert ledgers store."""
    return col(c).cast("bigint").cast("string")


def ledger_key(c) -> Column:
    """Entity id as stored in alert ledgers, without padding blanks."""
    return F.trim(col(c))


#: Alert priority bands: upper score bounds (exclusive) and their names.
PRIORITY_BANDS = [(0.6, "Low"), (0.75, "Medium"), (0.85, "Medium-High")]
PRIORITY_TOP = "High"


def priority_band(score) -> Column:
    """Low below 0.6, Medium below 0.75, Medium-High below 0.85, else High."""
    s = col(score)
    expr = None
    for bound, name in PRIORITY_BANDS:
        expr = F.when(s < bound, F.lit(name)) if expr is None else expr.when(s < bound, F.lit(name))
    return expr.otherwise(F.lit(PRIORITY_TOP))


def json_number(c, key: str) -> Column:
    """Number stored under ``key`` of a JSON object held as text.

    Null when the text is null or not JSON, the key is missing, or the value
    does not read as a finite number.
    """
    parsed = F.from_json(col(c), "map<string,string>")
    number = F.try_element_at(parsed, F.lit(key)).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def deterministic_id(*parts) -> Column:
    """32 hex characters derived from the given values; equal inputs, equal id."""
    return F.substring(F.sha2(F.concat_ws("|", *[col(p).cast("string") for p in parts]), 256), 1, 32)


def safe_ratio(num, den) -> Column:
    """num / den, or 0 when undefined."""
    return F.coalesce(F.try_divide(col(num), col(den)), F.lit(0.0))


def euclidean_similarity(left: list, right: list) -> Column:
    """1 / (1 + Euclidean distance) between two equally long lists of columns."""
    squares = [F.pow(col(a) - col(b), 2) for a, b in zip(left, right)]
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(reduce(lambda x, y: x + y, squares)))


def sum_columns(columns: list) -> Column:
    return reduce(lambda x, y: x + y, [col(c) for c in columns])
