"""Jobs that prepare features and training sets.

Feature preparation: zero-filling, cleaning, numeric matrices, categorical
encodings, type inference and trailing transaction features.  Training sets:
the normalised party + aggregates view, and the bust-out panel steps (labels,
class balance, history, forward label, holdout, split).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import datasets as D
from sentrix.operators import drift as DR
from sentrix.operators import features as FE
from sentrix.operators import logins
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.tables import SNAPSHOT_NUMERIC, table_path, with_instants

AS_OF = "2020-12-31"
SEED = 42


def fill_missing_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return FE.fill_missing(job.snapshots(), SNAPSHOT_NUMERIC)


def clean_snapshot_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return FE.clean_rows(job.snapshots(), dedupe=True)


def labelled_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return FE.labelled_matrix(FE.clean_rows(job.snapshots()), SNAPSHOT_NUMERIC)


def label_encode_categoricals_job(spark: SparkSession, data_dir: str,
                                  columns=("product_code", "segment")) -> DataFrame:
    """Reusable integer codes for categorical columns; stored for scoring."""
    job = Job(spark, data_dir)
    levels = FE.category_levels(job.table("feature_snapshot"), list(columns))
    return sinks.materialize(levels, job.out("encoders", "snapshot_label_codes"))


def one_hot_encode_job(spark: SparkSession, data_dir: str, columns=("product_code", "segment")) -> DataFrame:
    """0/1 column per stored level of each categorical column (levels learned
    from the whole panel and stored, so scoring data gets the same columns)."""
    job = Job(spark, data_dir)
    snaps = job.snapshots()
    levels = FE.category_levels(snaps, list(columns), trim=False)
    stored = sinks.materialize(levels, job.out("encoders", "snapshot_one_hot"))
    return FE.one_hot(snaps, FE.collect_levels(stored))


def infer_feature_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return FE.infer_feature_types(job.table("feature_snapshot"), ["acct_no", "fc_agg_summary_date"])


def categorical_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return FE.categorical_domain(job.table("party"), job.table("train_split"))


def standardize_features_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Standardised numeric clustering features; the fitted scaler is stored."""
    job = Job(spark, data_dir)
    spec = FE.resolve_feature_spec(job.table("feature_catalog"), 101, 1)
    order = job.table("feature_snapshot").columns
    feats = sorted(spec.cluster_numeric, key=order.index)
    rows = FE.fill_missing(job.snapshots(as_of).select("acct_no", *feats), feats)
    scaler = FE.fit_scaler(rows, feats)
    sinks.write_version(spark.createDataFrame(scaler.to_rows(), "feature string, mean double, std double"),
                        job.out("scalers", "fs101_v1"))
    return scaler.transform(rows)


def takeover_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs of the takeover model from raw login activity, as known when each event arrived."""
    return logins.takeover_features(Job(spark, data_dir).table("login_events"))


def trailing_txn_features_job(spark: SparkSession, data_dir: str, year: int = 2020, days: int = 30) -> DataFrame:
    job = Job(spark, data_dir)
    dates = FE.month_ends(year)
    stored = spark.read.parquet(table_path(data_dir, "party_txn"))
    # The windows' span is compared with the column as it is stored, so that the scan skips other files and row groups.
    kind = stored.schema["txn_ts"].dataType
    first, end = (F.lit(f"{d} 00:00:00").cast(kind) for d in (dates[0] - timedelta(days - 1), dates[-1] + timedelta(1)))
    txns = with_instants(stored.where((F.col("txn_ts") >= first) & (F.col("txn_ts") < end)))
    return FE.trailing_features(job.table("party"), txns, dates, days)


def restate_late_features_job(spark: SparkSession, data_dir: str, year: int = 2020, grace_days: int = 3) -> DataFrame:
    """Party features that late postings changed, restated in the stored feature table.

    The table holds a row per party and month end.  It starts with the features
    as first computed, from what was posted ``grace_days`` after each month
    end; only restated rows change after that."""
    job = Job(spark, data_dir)
    dates, parties, txns = FE.month_ends(year), job.table("party"), job.table("party_txn")
    path, key = job.out("party_features"), ["party_id", "as_of_date"]
    restated = sinks.materialize(FE.restated_features(parties, txns, dates, grace_days=grace_days),
                                 job.out("staging", "restated_features"))
    if sinks.read_if_exists(spark, path, restated.schema) is None:
        first = FE.trailing_features(parties, txns, dates, posted_within=grace_days)
        sinks.replace_partitions(sinks.for_partitioned_write(first, ["as_of_date"], ["party_id"]), path, ["as_of_date"])
    sinks.upsert_partitions(restated.drop("late_count", "first_amount_sum"), path, key, ["as_of_date"])
    return restated.select(*key, "late_count", "first_amount_sum", "txn_count", "amount_sum", "amount_max", "cash_advance_sum")


def feature_drift_job(spark: SparkSession, data_dir: str, baseline: str = "2020-06-30", set_id: int = 201,
                      set_version: int = 1) -> DataFrame:
    """How far every model feature has moved since the date its model was trained on."""
    job = Job(spark, data_dir)
    spec = FE.resolve_feature_spec(job.table("feature_catalog"), set_id, set_version)
    rows = job.snapshots().where(F.col("fc_agg_summary_date") >= F.to_date(F.lit(baseline)))
    return DR.feature_drift(rows, spec.numeric, spec.categorical, baseline, "fc_agg_summary_date")


def feature_set_members_job(spark: SparkSession, data_dir: str, set_id: str = "aml_superv_01") -> DataFrame:
    job = Job(spark, data_dir)
    return FE.feature_set_members(job.table("feature_membership"), job.table("feature_metadata"), set_id)


def assembled(job: Job, set_id: str, as_of: str, mode: str) -> DataFrame:
    members = FE.resolve_members(job.table("feature_membership"), job.table("feature_metadata"), set_id)
    return D.assemble_dataset(job.table("party"), job.snapshots(as_of), job.table("train_split"), members, mode)


def assemble_dataset_job(spark: SparkSession, data_dir: str, set_id: str = "aml_superv_01",
                         as_of: str = AS_OF, mode: str = "train") -> DataFrame:
    return assembled(Job(spark, data_dir), set_id, as_of, mode)


# --------------------------------------------------------------------------
# Bust-out panel steps


def entity_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.entity_labels(Job(spark, data_dir).snapshots())


def balance_classes_job(spark: SparkSession, data_dir: str, rate: float = 0.5, seed: int = SEED) -> DataFrame:
    return D.balance_classes(D.entity_labels(Job(spark, data_dir).snapshots()), rate, seed)


def sampled_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    snaps = job.snapshots()
    positives = snaps.where(F.col("bust_out") == "Y").select("acct_no")
    return D.sampled_history(snaps, positives).select(
        "acct_no", "fc_agg_summary_date", "cnt_txn_30", "cash_adv_sum_30", "util_ratio", "bust_out")


def forward_label_job(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    job = Job(spark, data_dir)
    return D.forward_label(job.snapshots(), horizon).select("acct_no", "fc_agg_summary_date", "bust_out", "target")


def holdout_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return D.holdout_latest(FE.clean_rows(job.snapshots())).select("acct_no", "fc_agg_summary_date", "is_holdout")


def train_test_split_job(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Grouped split of the snapshot rows; stored with the row keys."""
    job = Job(spark, data_dir)
    split = D.grouped_split(job.snapshots().select("acct_no", "fc_agg_summary_date"), test_size, seed)
    return sinks.materialize(split, job.out("splits", f"snapshot_split_seed{seed}"))

