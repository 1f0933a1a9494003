"""Reading the raw input tables.

Each input table is one Parquet data set named ``<table>.parquet`` inside a
data folder.  Readers return lazy DataFrames; Catalyst pushes later filters
and projections into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Natural key of each input table.  Rows equal on the key are exact copies
#: (replays, redeliveries), so deduplicating on the key equals deduplicating
#: on the whole row, with a narrower shuffle.
TABLE_KEYS = {
    "party": ["party_id"],
    "train_split": ["instance_id"],
    "party_txn": ["txn_id"],
    "feature_snapshot": ["acct_no", "fc_agg_summary_date"],
    "model_scores": ["acct_no", "fc_agg_summary_date", "model_version"],
    "alert_history": ["alert_id"],
    "alert_suppression": ["alert_id"],
    "login_events": ["event_id"],
    "feature_catalog": ["model_id", "model_version", "column_name"],
    "feature_metadata": ["feature_id"],
    "feature_membership": ["model_id", "feature_id"],
    "forest_trees": ["model_version", "tree_id"],
}

SNAPSHOT_KEY = TABLE_KEYS["feature_snapshot"]

#: The ten numeric behavioural features of the snapshot panel, in table order.
SNAPSHOT_NUMERIC = [
    "cnt_txn_30", "amt_sum_30", "amt_max_30", "cash_adv_sum_30", "pay_sum_30",
    "util_ratio", "pay_ratio", "days_past_due", "new_payee_cnt_30", "credit_limit",
]
SNAPSHOT_STRINGS = ["product_code", "segment", "bust_out"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def with_instants(df: DataFrame) -> DataFrame:
    """Timestamps stored without a time zone read as UTC instants.

    Parquet writers often store event times as plain wall-clock values, which
    Spark reads as ``timestamp_ntz``; jobs compare them with instants, so
    they are converted once on read (the session time zone is UTC, so no
    value changes)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampNTZType

    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Whole table, lazily."""
    return with_instants(spark.read.parquet(table_path(data_dir, name)))


def distinct_by_key(df: DataFrame, name: str) -> DataFrame:
    """One row per natural key of an input table whose key-equal rows are copies."""
    return df.dropDuplicates(TABLE_KEYS[name])


def snapshots(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Distinct snapshot rows, optionally of one as-of date (filter pushed to the scan)."""
    df = read_table(spark, data_dir, "feature_snapshot")
    if as_of is not None:
        df = df.where(df.fc_agg_summary_date == as_of_literal(as_of))
    return df.dropDuplicates(SNAPSHOT_KEY)


def as_of_literal(as_of: str):
    from pyspark.sql import functions as F
    return F.to_date(F.lit(as_of))
