"""Batch loaders: validate raw tables, quarantine bad rows, write clean tables.

Every loader is idempotent: running it again over the same input leaves the
written table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrix.functions.expressions import json_number, segment_key
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.tables import SNAPSHOT_KEY

TXN_COLUMNS = ["txn_id", "party_id", "txn_ts", "posted_ts", "txn_type", "channel", "amount", "currency", "mcc",
               "counterparty_id", "description"]
TXN_REQUIRED = ["txn_id", "party_id", "txn_ts", "amount", "currency"]


def txn_reject_reason():
    """Why a transaction row is invalid, or null when it is valid."""
    reason = None
    for c in TXN_REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing {c}")) if reason is None else reason.when(cond, F.lit(f"missing {c}"))
    return reason.when(F.col("posted_ts") < F.col("txn_ts"), F.lit("posted before transaction"))


def check_schema(df: DataFrame, columns: list) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")


def clean_transactions(raw: DataFrame) -> tuple:
    """(valid rows, one per txn_id; rejected rows with a reason)."""
    check_schema(raw, TXN_COLUMNS)
    valid, rejects = sinks.split_valid(raw.select(*TXN_COLUMNS), txn_reject_reason())
    return valid.dropDuplicates(["txn_id"]), rejects


def append_transactions(valid: DataFrame, path: str) -> None:
    """Append transactions not yet in the table, partitioned by transaction month.

    Replays share their transaction's month, so only the months present in
    the batch are read back for the key check (partition pruning).
    """
    batch = valid.withColumn("txn_month", F.date_format("txn_ts", "yyyy-MM"))
    spark = valid.sparkSession
    current = sinks.read_if_exists(spark, path)
    if current is not None:
        months = [r[0] for r in batch.select("txn_month").distinct().collect()]
        existing = current.where(F.col("txn_month").isin(months)).select("txn_id", "txn_month")
        batch = batch.join(existing, ["txn_id", "txn_month"], "left_anti")
    (sinks.for_partitioned_write(batch, ["txn_month"], ["party_id", "txn_id"])
     .write.mode("append").partitionBy("txn_month").parquet(path))


def load_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    valid, rejects = clean_transactions(job.table("party_txn"))
    sinks.write_quarantine(rejects, job.out("quarantine", "party_txn"))
    append_transactions(valid, job.out("transactions"))
    return spark.read.parquet(job.out("transactions")).select(*TXN_COLUMNS)


def load_feature_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot panel as a set, one row per key, partitioned by as-of date.

    Fails when two different rows share an (account, date) key.
    """
    job = Job(spark, data_dir)
    rows = job.table("feature_snapshot").distinct()
    conflicts = rows.groupBy(*SNAPSHOT_KEY).count().where(F.col("count") > 1).limit(1).collect()
    if conflicts:
        raise ValueError(f"conflicting snapshot rows for key {tuple(conflicts[0])[:2]}")
    path = job.out("feature_snapshot")
    sinks.replace_partitions(sinks.for_partitioned_write(rows, ["fc_agg_summary_date"], ["acct_no"]), path,
                             ["fc_agg_summary_date"])
    return spark.read.parquet(path).select(*job.table("feature_snapshot").columns)


def parse_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric class probabilities per scored row; unusable scores are also quarantined."""
    job = Job(spark, data_dir)
    rows = job.table("model_scores").dropDuplicates(["acct_no", "fc_agg_summary_date", "model_version"])
    parsed = rows.select("acct_no", "fc_agg_summary_date", "model_version", "score_result",
                         json_number("score_result", "probability(1)").alias("probability_1"))
    parsed = sinks.materialize(parsed, job.out("staging", "parsed_scores"))
    bad = parsed.where(F.col("probability_1").isNull()).withColumn(
        "reject_reason", F.when(F.col("score_result").isNull(), "no score").otherwise("unreadable score"))
    sinks.write_quarantine(bad, job.out("quarantine", "model_scores"))
    return parsed.select("acct_no", "fc_agg_summary_date", "model_version", "probability_1",
                         (F.lit(1.0) - F.col("probability_1")).alias("probability_0"))


def load_parties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid parties with a normalised segment key; the dimension is overwritten."""
    job = Job(spark, data_dir)
    party = job.table("party")
    dup = F.count(F.lit(1)).over(Window.partitionBy("party_id")) > 1
    reason = (F.when(F.col("party_id").isNull(), "missing party_id").when(F.col("open_date").isNull(), "missing open_date")
              .when(dup, "repeated party_id"))
    valid, rejects = sinks.split_valid(party, reason)
    sinks.write_quarantine(rejects, job.out("quarantine", "party"))
    dim = valid.withColumn("segment_key", segment_key("segment"))
    path = job.out("party_dim")
    sinks.write_version(dim, path)
    return sinks.read_current(spark, path).select("party_id", "segment", "segment_key", "country", "open_date",
                                                  "credit_limit", "bust_out")


def upsert_feature_snapshots(spark: SparkSession, data_dir: str, batch: DataFrame,
                             initial: DataFrame | None = None) -> DataFrame:
    """Merge corrected snapshot rows into the snapshot table by (account, date):
    keys in the batch take the batch row, other rows stay, new keys are added.

    The table is partitioned by as-of date, and only the dates in the batch are
    written again.  A rerun with the same batch gives the same table.
    ``initial`` seeds the table when it does not exist yet.
    """
    job = Job(spark, data_dir)
    path = job.out("snapshot_table")
    if sinks.read_if_exists(spark, path, batch.schema) is None:
        if initial is None:
            raise LookupError(f"no snapshot table at {path} and no initial rows given")
        sinks.replace_partitions(sinks.for_partitioned_write(initial, ["fc_agg_summary_date"], ["acct_no"]), path,
                                 ["fc_agg_summary_date"])
    # Stored once, as the merge reads the batch several times.
    batch = sinks.materialize(batch.dropDuplicates(SNAPSHOT_KEY), job.out("staging", "snapshot_batch"))
    sinks.upsert_partitions(batch, path, SNAPSHOT_KEY, ["fc_agg_summary_date"])
    return spark.read.schema(batch.schema).parquet(path)
