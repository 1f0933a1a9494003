"""Peer-group anomaly jobs.

The anomaly model compares each account with its peer group on a feature
set's anomaly features.  Peer groups are either the normalised customer
segment or k-means clusters trained on the standardised clustering features
(see ``peer_group_training``).  Scores feed the alerting jobs.

All jobs take ``(spark, data_dir)``; parameters default to the production
feature set (101 v1) and month end 2020-12-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import anomaly as A
from sentrix.operators import peer_groups as P
from sentrix.operators.features import (fill_missing, resolve_feature_spec, snapshot_at,
                                        weights_frame, feature_roles)
from sentrix.operators.frames import small_frame
from sentrix.plans.clustering import SEGMENT_VERSION, set_profile
from sentrix.plans.context import Job
from sentrix.sources import sinks

SET_ID, SET_VERSION = 101, 1
AS_OF = "2020-12-31"
MODEL_VERSION = SEGMENT_VERSION
SCORE_DATE = "2021-01-02"


def _spec(job: Job, set_id=SET_ID, set_version=SET_VERSION):
    return resolve_feature_spec(job.table("feature_catalog"), set_id, set_version)


def segment_rows(job: Job, as_of: str = AS_OF) -> DataFrame:
    """Distinct snapshot rows of one date with their segment peer group."""
    rows = job.snapshots(as_of)
    return P.with_segment_groups(rows, P.segment_group_ids(rows))


def scored_rows(job: Job, set_id=SET_ID, set_version=SET_VERSION, as_of: str = AS_OF,
                grouped: DataFrame | None = None):
    """(spec, per-feature scored rows, group statistics).

    ``grouped`` holds snapshot rows of ``as_of`` with a ``cluster_id``;
    by default the peer groups are the normalised segments.
    """
    spec = _spec(job, set_id, set_version)
    grouped = grouped if grouped is not None else segment_rows(job, as_of)
    rows = grouped.select("acct_no", "cluster_id", *spec.anomaly)
    stats = small_frame(A.group_stats_wide(rows, spec.anomaly), A.MAX_GROUPS, "peer-group statistics")
    scored = A.score_features(rows, stats, spec.weights)
    return spec, scored, stats


def anomaly_scores(job: Job, grouped: DataFrame, as_of: str = AS_OF, set_id=SET_ID,
                   set_version=SET_VERSION) -> DataFrame:
    """(acct_no, cluster_id, as_of_date, anomaly_score) for rows with a peer group."""
    spec, scored, stats = scored_rows(job, set_id, set_version, as_of, grouped)
    bounds = A.score_bounds(stats, spec.weights)
    return A.anomaly_scores(scored, bounds, spec.anomaly, ["acct_no"]).select(
        "acct_no", "cluster_id", F.to_date(F.lit(as_of)).alias("as_of_date"), "anomaly_score")


# --------------------------------------------------------------------------
# Jobs


def resolve_feature_roles_job(spark: SparkSession, data_dir: str, set_id=SET_ID, set_version=SET_VERSION) -> DataFrame:
    return feature_roles(Job(spark, data_dir).table("feature_catalog"), set_id, set_version)


def snapshot_at_date_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Id, date, clustering features, then the other anomaly features, each
    group in the snapshot table's column order but for days past due, which come last."""
    job = Job(spark, data_dir)
    spec = _spec(job)
    order = [*(c for c in job.table("feature_snapshot").columns if c != "days_past_due"), "days_past_due"]
    cluster = sorted(spec.cluster_numeric, key=order.index)
    extra = sorted([c for c in spec.anomaly if c not in cluster], key=order.index)
    return snapshot_at(job.snapshots(as_of), spec, as_of).select("acct_no", "fc_agg_summary_date", *cluster, *extra)


def cluster_feature_stats_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                              model_version: str = MODEL_VERSION, ddof: int = 0) -> DataFrame:
    """Per-group profile of the anomaly features; written to the cluster profile."""
    job = Job(spark, data_dir)
    spec = _spec(job)
    rows = segment_rows(job, as_of)
    stats = small_frame(A.group_stats_wide(rows, spec.anomaly, ddof=ddof), A.MAX_GROUPS, "group statistics")
    out = A.group_stats_long(stats, spec.anomaly)
    set_profile(job, model_version, out)
    return out


def cluster_score_bounds_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    job = Job(spark, data_dir)
    spec, _, stats = scored_rows(job, as_of=as_of)
    return A.score_bounds(stats, spec.weights)


def feature_anomaly_scores_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    job = Job(spark, data_dir)
    spec, scored, _ = scored_rows(job, as_of=as_of)
    return A.feature_score_details(scored, spec.anomaly, ["acct_no"])


def peer_anomaly_scores_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                            model_version: str = MODEL_VERSION, score_date: str = SCORE_DATE,
                            write: bool = True) -> DataFrame:
    """Anomaly score per account; replaces this version's and date's partition
    of the results and the per-feature details."""
    job = Job(spark, data_dir)
    spec, scored, stats = scored_rows(job, as_of=as_of)
    bounds = A.score_bounds(stats, spec.weights)
    scores = A.anomaly_scores(scored, bounds, spec.anomaly, ["acct_no"]).select(
        "acct_no", "cluster_id", F.to_date(F.lit(as_of)).alias("as_of_date"), "anomaly_score")
    if write:
        stamp = [F.lit("account").alias("object_type"), F.to_date(F.lit(score_date)).alias("score_date")]
        part = {"model_version": model_version, "as_of_date": as_of}
        stored = sinks.replace_partition(scores.select("acct_no", "cluster_id", "anomaly_score", *stamp),
                                         job.out("anomaly_results"), **part)
        details = A.feature_score_details(scored, spec.anomaly, ["acct_no"])
        sinks.replace_partition(details.select("*", *stamp), job.out("anomaly_result_details"), **part)
        return stored.select("acct_no", "cluster_id", F.to_date(F.lit(as_of)).alias("as_of_date"), "anomaly_score")
    return scores


def cluster_histograms_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                           model_version: str = MODEL_VERSION) -> DataFrame:
    job = Job(spark, data_dir)
    spec = _spec(job)
    rows = segment_rows(job, as_of)
    return sinks.replace_partition(P.feature_histograms(rows, spec.anomaly, 10, group_col="cluster_id"),
                                   job.out("cluster_distribution"), model_version=model_version)


def feature_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from sentrix.sources.tables import SNAPSHOT_NUMERIC
    job = Job(spark, data_dir)
    return P.feature_histograms(job.snapshots(), SNAPSHOT_NUMERIC, 10)


def cluster_report_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Groups, members and feature means; also exported as flat metrics JSON."""
    job = Job(spark, data_dir)
    spec = _spec(job)
    report = P.cluster_report(segment_rows(job, as_of), spec.anomaly)
    metrics = report.select(
        F.concat_ws("_", F.lit("cluster"), F.col("cluster_id").cast("string"), "feature", F.lit("avg")).alias("metric_name"),
        F.col("avg_value").alias("value"))
    sinks.write_json_object(metrics, job.out("metrics", "cluster_report"))
    return report


# --------------------------------------------------------------------------
# Percentile-rank scorer


def _rank_rows(job: Job, spec, as_of: str):
    rows = segment_rows(job, as_of)
    return fill_missing(rows.select("acct_no", "peer_group", *spec.anomaly), spec.anomaly)


def normalize_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return A.normalize_weights(weights_frame(spark, _spec(job)))


def peer_percentiles_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    job = Job(spark, data_dir)
    spec = _spec(job)
    return A.peer_percentiles(_rank_rows(job, spec, as_of), spec.anomaly, "acct_no", "peer_group").select(
        "acct_no", "feature", "pct")


def approx_peer_percentiles_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    job = Job(spark, data_dir)
    spec = _spec(job)
    return A.approx_peer_percentiles(_rank_rows(job, spec, as_of), spec.anomaly, "acct_no", "peer_group").select(
        "acct_no", "feature", "pct")


def rank_anomaly_scores_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    job = Job(spark, data_dir)
    spec = _spec(job)
    weights = A.normalize_weights(weights_frame(spark, spec))
    pct = A.peer_percentiles(_rank_rows(job, spec, as_of), spec.anomaly, "acct_no", "peer_group")
    return A.rank_anomaly_scores(A.rank_distances(pct, weights), "acct_no", "peer_group")
