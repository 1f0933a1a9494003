"""Order-dependent aggregates that stay parallel.

A window with an ORDER BY but no (or a coarse) PARTITION BY runs in one
task.  ``cumulative_before`` instead range-partitions the rows on
(group columns, order columns), so a single large group is spread over many
tasks, computes running sums inside each range, and adds a per-range offset
taken from a small table of range totals (at most groups x ranges rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentrix.session import checkpoint_dir
from sentrix.sources.sinks import materialize


def cumulative_before(df: DataFrame, group_cols: list, order_cols, value_cols: list,
                      prefix: str = "before_", ranges: int | None = None,
                      descending: bool = False) -> DataFrame:
    """Add ``<prefix><value>``: the sum of each value column over the rows of the
    same group that come strictly earlier in ``order_cols`` order.

    The order columns must be unique within a group (aggregate to distinct
    values first, or add a tie-breaking key).  With ``descending`` the order
    is reversed.
    """
    spark = df.sparkSession
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    # Range borders are sampled anew each time the plan runs, so the rows are
    # stored once with their range; sums and offsets then agree on it.
    ranged = materialize(df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
                         .withColumn("_range", F.spark_partition_id()), f"{checkpoint_dir(spark)}/running-sums")
    keys = [*group_cols, "_range"]
    w_local = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    w_total = Window.partitionBy(*keys)
    local = ranged.select(
        "*",
        *[F.coalesce(F.sum(v).over(w_local), F.lit(0)).alias(f"_local_{v}") for v in value_cols],
        *[F.sum(v).over(w_total).alias(f"_total_{v}") for v in value_cols])
    totals = local.select(*keys, *[f"_total_{v}" for v in value_cols]).dropDuplicates(keys)
    w_off = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_total_{v}").over(w_off), F.lit(0)).alias(f"_off_{v}")
                                     for v in value_cols])
    # One row per (group, range): tiny for few groups, so adaptive execution
    # broadcasts it; with very many groups it is joined by shuffle instead.
    out = local.join(offsets, keys)
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_local_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in value_cols])
