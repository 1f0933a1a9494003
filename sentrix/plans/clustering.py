"""Peer-group training: k-means clusters of accounts and their profiles.

Training standardises the numeric clustering features of one as-of date
(population deviation, nulls as 0), gives categorical ones a 0/1 column per
level, fits k-means (the best of several seeded runs),
assigns every account to its nearest centroid, registers the model with its
scaler and levels, starts the version's part of the assignment log anew and
writes each cluster's profile (statistics, importances, centroid) and
histograms.  Reclustering assigns new or all accounts with a stored model,
without refitting, and adds to the log; refreshing recomputes the statistics
of the stored profile.

Centroids, scalers and per-cluster profiles are small (clusters x features)
and reach the driver; accounts never do.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import anomaly as A
from sentrix.operators import peer_groups as P
from sentrix.operators.features import (FeatureSpec, Scaler, category_levels, collect_levels, fill_missing, fit_scaler,
                                        one_hot, one_hot_columns, resolve_feature_spec)
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.lineage import registered, save_model

SET_ID, SET_VERSION = 101, 1
AS_OF = "2020-12-31"
SCORE_DATE = "2021-01-02"
MODEL_ID = "peer_group_kmeans"
MODEL_VERSION = "pg_kmeans_v3"
#: Version whose peer groups are the customer segments.
SEGMENT_VERSION = "pg_kmeans_v2"
#: Month before the newest one, and the versions trained on it.
LAST_MONTH = "2020-11-30"
MONTHLY_VERSION, RETRAINED_VERSION = "pg_kmeans_monthly", "pg_kmeans_retrained"
#: Feature set whose clustering features include a category, and its model.
MIXED_SET_VERSION, MIXED_MODEL_VERSION = 2, "pg_kmeans_mixed_v1"
K, MAX_ITER, N_INIT, SEED = 8, 300, 10, 7
ASSIGNMENT_KEY = ["model_version", "object_type", "object_id", "as_of_date", "score_date"]
ASSIGNMENT_PARTITIONS = ["model_version", "as_of_date"]
ASSIGNMENT_SCHEMA = ("object_type string, object_id long, score_date date, cluster_id int, model_version string, "
                     "as_of_date date")
PROFILE_KEY = ["cluster_id", "feature"]
PROFILE_SCHEMA = ("cluster_id int, feature string, avg_value double, min_value double, max_value double, "
                  "std_value double, feature_importance double, centroid double")


def spec_of(job: Job, set_id=SET_ID, set_version=SET_VERSION) -> FeatureSpec:
    return resolve_feature_spec(job.table("feature_catalog"), set_id, set_version)


def standardized_points(rows: DataFrame, features: list, id_col: str = "acct_no", scaler: Scaler | None = None,
                        encoders: dict | None = None):
    """(scaler, points): nulls as 0, then (x - mean) / population std; a
    constant feature becomes 0.  A given scaler is applied, not refitted.
    Columns in ``encoders`` become one 0/1 column per stored level."""
    encoders = encoders or {}
    filled = fill_missing(rows.select(id_col, *features, *encoders), features)
    scaler = scaler or fit_scaler(filled, features)
    return scaler, one_hot(scaler.transform(filled), encoders)


def training_points(job: Job, spec: FeatureSpec, as_of: str = AS_OF):
    return standardized_points(job.snapshots(as_of), spec.cluster_numeric)


# --------------------------------------------------------------------------
# Profiles


def stored_profile(job: Job, model_version: str) -> DataFrame | None:
    """(cluster_id, feature, avg/min/max/std of raw values, importance, centroid) of a model version."""
    table = sinks.read_if_exists(job.spark, job.out("cluster_profile"), f"{PROFILE_SCHEMA}, model_version string")
    return None if table is None else table.where(F.col("model_version") == model_version).drop("model_version")


def set_profile(job: Job, model_version: str, rows: DataFrame) -> DataFrame:
    """Set the given columns in the profile of a model version, one row per
    cluster and feature; its other rows and columns are kept."""
    spark = job.spark
    profile = stored_profile(job, model_version)
    if profile is None:
        profile = spark.createDataFrame([], PROFILE_SCHEMA)
    given = [c for c in rows.columns if c not in PROFILE_KEY]
    new = rows.select(*PROFILE_KEY, F.lit(True).alias("_given"), *[F.col(c).alias(f"_new_{c}") for c in given])
    merged = profile.join(new, PROFILE_KEY, "full").select(*PROFILE_KEY, *[
        F.when(F.col("_given"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in given else F.col(c)
        for c in profile.columns if c not in PROFILE_KEY])
    merged = sinks.materialize(merged, job.out("staging", f"cluster_profile_{model_version}"))
    return sinks.replace_partition(merged.coalesce(1), job.out("cluster_profile"), model_version=model_version)


def profile_clusters(job: Job, members: DataFrame, features: list, encoders: dict, centroids: list,
                     profile_columns: list, model_version: str) -> DataFrame:
    """Write the profile of a model version from its member rows (raw values
    with ``cluster_id``): statistics of ``profile_columns``, and importance
    and centroid of every clustering feature."""
    inputs = features + one_hot_columns(encoders)
    stats = A.group_stats_long(A.group_stats_wide(members, profile_columns), profile_columns)
    importance = P.cluster_importance(one_hot(fill_missing(members, features), encoders), inputs,
                                      list(range(len(centroids))))
    points = job.spark.createDataFrame(
        [(i, f, float(x)) for i, c in enumerate(centroids) for f, x in zip(inputs, c)],
        "cluster_id int, feature string, centroid double")
    return set_profile(job, model_version, stats.join(importance, PROFILE_KEY, "full").join(points, PROFILE_KEY, "full"))


def refresh_cluster_stats(spark: SparkSession, data_dir: str, model_version: str, as_of: str,
                          features: list | None = None, ddof: int = 0) -> DataFrame:
    """Recompute avg/min/max/std in the stored profile from the snapshots of
    ``as_of`` and every account's current assignment; importances, centroids
    and other features are kept.  ``features`` default to the anomaly features."""
    job = Job(spark, data_dir)
    features = features or spec_of(job).anomaly
    rows = features_with_cluster(job, model_version, as_of)
    return set_profile(job, model_version, A.group_stats_long(A.group_stats_wide(rows, features, ddof=ddof), features))


# --------------------------------------------------------------------------
# Assignment log


def assignment_log(job: Job, model_version: str) -> DataFrame:
    """All assignments under a model version; none if it has never assigned."""
    log = sinks.read_if_exists(job.spark, job.out("cluster_assignments"), ASSIGNMENT_SCHEMA)
    if log is None:
        return job.spark.createDataFrame([], ASSIGNMENT_SCHEMA)
    return log.where(F.col("model_version") == model_version)


def restart_log(job: Job, model_version: str, stamped: DataFrame) -> None:
    """Make ``stamped`` the version's only assignments: groups of an earlier
    model of the version mean nothing under the new one."""
    sinks.replace_partition(stamped.drop("model_version"), job.out("cluster_assignments"), ["as_of_date"],
                            model_version=model_version)


# --------------------------------------------------------------------------
# Training


def train_peer_groups(spark: SparkSession, data_dir: str, set_id=SET_ID, set_version=SET_VERSION,
                      as_of: str = AS_OF, score_date: str = SCORE_DATE, model_version: str = MODEL_VERSION,
                      k: int = K, max_iter: int = MAX_ITER, n_init: int = N_INIT, seed: int = SEED) -> DataFrame:
    """Fit, register, assign and profile; returns (acct_no, cluster_id, distance)."""
    job = Job(spark, data_dir)
    spec = spec_of(job, set_id, set_version)
    feats = spec.cluster_numeric
    columns = dict.fromkeys([*spec.profile_columns, *spec.cluster_categorical])
    raw = sinks.materialize(job.snapshots(as_of).select("acct_no", *columns),
                            job.out("staging", f"cluster_rows_{model_version}"))
    encoders = collect_levels(category_levels(raw, spec.cluster_categorical, trim=False)) if spec.cluster_categorical else {}
    scaler, points = standardized_points(raw, feats, encoders=encoders)
    points = sinks.materialize(points, job.out("staging", f"cluster_points_{model_version}"))
    inputs = feats + one_hot_columns(encoders)
    fit = P.kmeans_fit(points, inputs, k, max_iter, n_init, seed)
    save_model(job, P.centroids_frame(spark, fit, inputs), MODEL_ID, model_version, set_id, set_version,
               extras={"features": feats, "encoders": encoders, "scaler": scaler.to_rows(), "centroids": fit.centroids,
                       "cost": fit.cost})
    assigned = sinks.materialize(P.assign_clusters(points, inputs, fit.centroids, "acct_no"),
                                 job.out("staging", f"cluster_assigned_{model_version}"))
    restart_log(job, model_version, P.stamp_assignments(assigned, "acct_no", model_version, as_of, score_date))
    members = sinks.materialize(raw.join(assigned.select("acct_no", "cluster_id"), "acct_no"),
                                job.out("staging", f"cluster_members_{model_version}"))
    profile_clusters(job, members, feats, encoders, fit.centroids, spec.profile_columns, model_version)
    sinks.replace_partition(P.feature_histograms(members, spec.anomaly, 10, group_col="cluster_id"),
                            job.out("cluster_distribution"), model_version=model_version)
    return assigned.select("acct_no", "cluster_id", "distance")


def log_assignments(spark: SparkSession, data_dir: str, points: DataFrame, features: list, centroids: list,
                    model_version: str, as_of: str, score_date: str, id_col: str = "acct_no") -> DataFrame:
    """Assign points to the nearest of the given centroids (ties to the lower
    id), stamp them and add them to the assignment log, in place of rows with
    the same dates; returns the stamped rows."""
    job = Job(spark, data_dir)
    stamped = P.stamp_assignments(P.assign_clusters(points, features, centroids, id_col), id_col,
                                  model_version, as_of, score_date)
    stamped = sinks.materialize(stamped, job.out("staging", f"assign_{model_version}"))
    sinks.upsert_partitions(stamped, job.out("cluster_assignments"), ASSIGNMENT_KEY, ASSIGNMENT_PARTITIONS)
    return stamped


def register_centroids(spark: SparkSession, data_dir: str, model_version: str, features: list, scaler: Scaler,
                       centroids: list, set_id=None, set_version=None) -> None:
    """Register a peer-group model given by its scaler and centroids; it has no assignments yet."""
    job = Job(spark, data_dir)
    restart_log(job, model_version, spark.createDataFrame([], ASSIGNMENT_SCHEMA))
    save_model(job, None, MODEL_ID, model_version, set_id, set_version,
               extras={"features": features, "scaler": scaler.to_rows(), "centroids": centroids})


@dataclass(frozen=True)
class PeerModel:
    """A registered peer-group model: raw features, stored levels of categorical ones, scaler and centroids."""

    features: list
    encoders: dict
    scaler: Scaler
    centroids: list

    @property
    def inputs(self) -> list:
        return self.features + one_hot_columns(self.encoders)

    def assign(self, rows: DataFrame, id_col: str = "acct_no") -> DataFrame:
        """(id, cluster_id, distance) of snapshot rows."""
        _, points = standardized_points(rows, self.features, id_col, self.scaler, self.encoders)
        return P.assign_clusters(points, self.inputs, self.centroids, id_col)


def stored_clusters(job: Job, model_version: str) -> PeerModel:
    extras = json.loads(registered(job, model_version)["extras"] or "{}")
    return PeerModel(extras["features"], extras.get("encoders", {}), Scaler(*map(list, zip(*extras["scaler"]))),
                     extras["centroids"])


def centroids_of(job: Job, model_version: str) -> DataFrame:
    """(cluster_id, feature, scaled_centroid, raw_centroid, member_count) of a
    registered model: each centroid in the units it clusters in and in the
    feature's own, and the accounts now in the cluster.  A level's centroid is
    the share of members that have it."""
    model = stored_clusters(job, model_version)
    units = {c: (m or 0.0, s or 0.0) for c, m, s in model.scaler.to_rows()}
    points = job.spark.createDataFrame(
        [(i, f, float(x), float(units[f][0] + x * units[f][1] if f in units else x))
         for i, c in enumerate(model.centroids) for f, x in zip(model.inputs, c)],
        "cluster_id int, feature string, scaled_centroid double, raw_centroid double")
    return with_member_counts(points, current_assignments(job.spark, job.data_dir, model_version))


def with_member_counts(rows: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``member_count``, the number of assignments to each row's cluster."""
    members = assignments.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("member_count"))
    return rows.join(members, "cluster_id", "left").fillna(0, ["member_count"])


def recluster(spark: SparkSession, data_dir: str, snapshot: DataFrame, model_version: str, as_of: str,
              score_date: str, mode: str = "new") -> DataFrame:
    """Assign accounts of ``snapshot`` with a stored model, without refitting:
    ``new`` only accounts the model has never assigned, ``all`` everyone,
    ``none`` nobody.  The assignments are returned and added to the log, in
    place of rows with the same dates."""
    if mode not in ("none", "new", "all"):
        raise ValueError("mode must be none, new or all")
    job = Job(spark, data_dir)
    model = stored_clusters(job, model_version)
    rows = snapshot.select("acct_no", *model.features, *model.encoders)
    if mode == "none":
        rows = rows.limit(0)
    elif mode == "new":
        rows = P.unassigned(rows, assignment_log(job, model_version), "acct_no", "object_id")
    stamped = P.stamp_assignments(model.assign(rows), "acct_no", model_version, as_of, score_date)
    stamped = sinks.materialize(stamped, job.out("staging", f"recluster_{model_version}"))
    sinks.upsert_partitions(stamped, job.out("cluster_assignments"), ASSIGNMENT_KEY, ASSIGNMENT_PARTITIONS)
    return stamped


def current_assignments(spark: SparkSession, data_dir: str, model_version: str) -> DataFrame:
    """Each account's latest assignment under a model version."""
    return P.latest_assignment(assignment_log(Job(spark, data_dir), model_version),
                               ["model_version", "object_type", "object_id"])


def features_with_cluster(job: Job, model_version: str, as_of: str) -> DataFrame:
    """Snapshot rows of ``as_of`` with each account's current peer group."""
    current = current_assignments(job.spark, job.data_dir, model_version)
    return job.snapshots(as_of).join(current.select(F.col("object_id").alias("acct_no"), "cluster_id"), "acct_no")


# --------------------------------------------------------------------------
# Jobs


def peer_group_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_peer_groups(spark, data_dir)


def mixed_peer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer groups by behaviour and product: the feature set with a categorical clustering feature."""
    return train_peer_groups(spark, data_dir, set_version=MIXED_SET_VERSION, model_version=MIXED_MODEL_VERSION)


def monthly_refresh(spark: SparkSession, data_dir: str, model_version: str, as_of: str, score_date: str) -> DataFrame:
    """Carry a registered model's peer groups into the month of ``as_of``.

    Every account is assigned to the stored centroids and the anomaly features
    of the stored profile are described anew from these members.  A cluster
    that has none keeps its earlier description.  Returns the profile with each
    cluster's ``member_count`` in that month."""
    job = Job(spark, data_dir)
    assigned = recluster(spark, data_dir, job.snapshots(as_of), model_version, as_of, score_date, "all")
    refresh_cluster_stats(spark, data_dir, model_version, as_of)
    profile = stored_profile(job, model_version).withColumnRenamed("centroid", "scaled_centroid")
    return with_member_counts(profile, assigned).select(
        "cluster_id", "feature", "feature_importance", "scaled_centroid", "member_count", "avg_value", "min_value",
        "max_value", "std_value")


def monthly_peer_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer groups trained a month earlier, carried into the newest month."""
    train_peer_groups(spark, data_dir, as_of=LAST_MONTH, score_date="2020-12-02", model_version=MONTHLY_VERSION)
    return monthly_refresh(spark, data_dir, MONTHLY_VERSION, AS_OF, SCORE_DATE)


def cluster_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids of the registered peer-group model, which is trained first if there is none."""
    job = Job(spark, data_dir)
    try:
        return centroids_of(job, MODEL_VERSION)
    except LookupError:
        train_peer_groups(spark, data_dir)
        return centroids_of(job, MODEL_VERSION)


def kmeans_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    spec = spec_of(job)
    _, points = training_points(job, spec)
    points = sinks.materialize(points, job.out("staging", "kmeans_points"))
    fit = P.kmeans_fit(points, spec.cluster_numeric, K, MAX_ITER, N_INIT, SEED)
    return P.centroids_frame(spark, fit, spec.cluster_numeric)


def select_k(points: DataFrame, features: list, max_clusters: int, n_init: int = N_INIT,
             seed: int = SEED) -> DataFrame:
    """(k, silhouette, chosen) for k = 2 .. max_clusters - 1; the first k
    with the highest positive silhouette is chosen (none: k = 1)."""
    spark = points.sparkSession

    ks = list(range(2, max_clusters))
    fits = P.kmeans_fits(points, features, ks, MAX_ITER, n_init, seed) if ks else {}

    grouped = points.select(*features, *[P.nearest_centroid(features, fits[k].centroids)["cluster_id"].alias(f"k{k}")
                                         for k in ks])
    found = P.silhouettes(grouped, features, [f"k{k}" for k in ks]).first() if ks else {}
    results = [(k, found[f"k{k}"]["silhouette"]) for k in ks]
    best = None
    for k, s in results:
        if s is not None and s > 0 and (best is None or s > best[1]):
            best = (k, s)
    return spark.createDataFrame([(k, s, best is not None and k == best[0]) for k, s in results],
                                 "k int, silhouette double, chosen boolean")


def select_k_job(spark: SparkSession, data_dir: str, max_clusters: int = 5) -> DataFrame:
    job = Job(spark, data_dir)
    spec = spec_of(job)
    _, points = training_points(job, spec)
    points = sinks.materialize(points, job.out("staging", "select_k_points"))
    return select_k(points, spec.cluster_numeric, max_clusters)


def silhouette_score_job(spark: SparkSession, data_dir: str, features=("cnt_txn_30", "util_ratio")) -> DataFrame:
    """Silhouette of the segment peer groups on two standardised features."""
    job = Job(spark, data_dir)
    snaps = job.snapshots(AS_OF)
    grouped = P.with_segment_groups(snaps, P.segment_group_ids(snaps))
    _, points = standardized_points(grouped.select("acct_no", "cluster_id", *features), list(features))
    points = points.join(grouped.select("acct_no", "cluster_id"), "acct_no")
    return P.silhouette(points, list(features), "cluster_id")


def cluster_importance_job(spark: SparkSession, data_dir: str, model_version: str = SEGMENT_VERSION) -> DataFrame:
    """One-vs-rest forest importances of the raw clustering features for each
    segment peer group; written into the cluster profile."""
    job = Job(spark, data_dir)
    spec = spec_of(job)
    snaps = job.snapshots(AS_OF)
    ids = P.segment_group_ids(snaps)
    rows = fill_missing(P.with_segment_groups(snaps, ids).select("cluster_id", *spec.cluster_numeric),
                        spec.cluster_numeric)
    out = P.cluster_importance(rows, spec.cluster_numeric, sorted(ids.values()))
    set_profile(job, model_version, out)
    return out

