"""How far the distribution of each feature has moved since a baseline date.

Values are first counted per date, so a value that fills a third of the rows
costs one row.  The counts of the baseline then stand beside those of every
later date, and running sums over the merged values give both cumulative
shares at each value; they are computed in ranges (see ``ordered``), never with
a whole feature in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.functions.expressions import segment_key
from sentrix.operators.frames import collect_small, unpivot
from sentrix.operators.ordered import cumulative_before

#: More dates than this in one comparison is an error.
MAX_DATES = 10_000


def _beside_baseline(counts: DataFrame, baseline, later: list, date_col: str) -> DataFrame:
    """(as_of_date, feature, value, now, base): counts of each value at a later date and at the baseline."""
    zero, dates = F.lit(0).cast("long"), F.array(*[F.lit(d) for d in later])
    then = F.col(date_col) == F.lit(baseline)
    both = (counts.where(~then).select(F.col(date_col).alias("as_of_date"), "feature", "value", F.col("n").alias("now"),
                                       zero.alias("base"))
            .union(counts.where(then).select(F.explode(dates), "feature", "value", zero, "n")))
    return both.groupBy("as_of_date", "feature", "value").agg(F.sum("now").alias("now"), F.sum("base").alias("base"))


def feature_drift(rows: DataFrame, numeric: list, categorical: list, baseline: str, date_col: str) -> DataFrame:
    """(as_of_date, feature, drift, null_share) for every date after ``baseline``.

    ``drift`` lies between 0 (same distribution) and 1 (nothing in common).
    For a numeric feature it is the greatest difference between the shares of
    values up to any value; for a categorical one, half the summed differences
    between the shares of its values, ignoring case and outer blanks.  Nulls
    don't take part; a feature that is null throughout at either date has no
    drift.  ``null_share`` is its share of nulls at the later date.
    """
    seen = [r[0] for r in collect_small(rows.select(date_col).where(f"{date_col} is not null").distinct(), MAX_DATES, "dates")]
    at = dt.date.fromisoformat(baseline)
    later = sorted(d for d in seen if d > at)
    if not later:
        return rows.sparkSession.createDataFrame([], "as_of_date date, feature string, drift double, null_share double")
    part = rows.where(F.col(date_col) >= F.lit(at))
    texts = part.select(date_col, *[segment_key(c).alias(c) for c in categorical])
    found = []
    for wide, features, kind in ((part, numeric, "double"), (texts, categorical, "string")):
        if not features:
            continue
        counts = (unpivot(wide.select(date_col, *features), [date_col], features, value_type=kind)
                  .groupBy(date_col, "feature", "value").agg(F.count(F.lit(1)).alias("n")))
        keys = ["as_of_date", "feature"]
        merged = _beside_baseline(counts, at, later, date_col)
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0))
        sizes = merged.groupBy(*keys).agg(
            (nulls / F.sum("now")).alias("null_share"),
            *[F.sum(F.when(F.col("value").isNotNull(), F.col(c))).alias(f"all_{c}") for c in ("now", "base")])
        present = merged.where("value is not null")
        if kind == "double":
            present = cumulative_before(present, keys, "value", ["now", "base"])
            present = present.select(*keys, *[(F.col(c) + F.col(f"before_{c}")).alias(c) for c in ("now", "base")])
        # Every value adds its difference to a sum, or offers it as the greatest.
        gap = F.abs(F.try_divide("now", "all_now") - F.try_divide("base", "all_base"))
        drift = F.max(gap) if kind == "double" else F.sum(gap) / 2
        moved = present.join(sizes, keys).groupBy(*keys).agg(drift.alias("drift"))
        found.append(sizes.select(*keys, "null_share").join(moved, keys, "left").select(*keys, "drift", "null_share"))
    return found[0] if len(found) == 1 else found[0].union(found[1])
