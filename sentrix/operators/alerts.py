"""Alerts and their suppression.

A run turns scored entities into alert decisions.  Each candidate (score at
or above the alert threshold) gets exactly one decision, taken in order:

1. muted: an analyst mute window for the entity and crime type covers ``now``
   (both ends set, both inclusive) -> suppressed, reason ``end_user_custom``;
2. already open: the entity has an ``open`` alert of the crime type ->
   suppressed, reason ``already open``;
3. similar and recent: a ``closed`` alert of the crime type passes the age
   test and the entity's features then and now are similar enough ->
   suppressed, reason ``similar and recent``;
4. otherwise a new ``open`` alert with a priority band.

History is matched on entity *and* crime type.  Every rule first reduces the
history to one row per entity with a single aggregate (combined map-side, so
an entity with a huge history costs one row), then joins 1:1 to candidates.
Alert ids are derived from (model version, crime type, entity, as-of date),
so a rerun produces the same ids and appending skips what exists.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.functions.expressions import (deterministic_id, entity_text, euclidean_similarity,
                                           json_number, ledger_key, priority_band)

REASON_MUTED = "end_user_custom"
REASON_OPEN = "already open"
REASON_SIMILAR = "similar and recent"


@dataclass(frozen=True)
class AlertRun:
    """Parameters of one alerting run."""

    model_version: str
    crime_type: str
    as_of: str
    now: str
    threshold: float = 0.5
    model_id: str | None = None
    object_type: str = "account"
    recency_days: int = 10
    recency_rule: str = "at_least"  # or "within"
    similarity_threshold: float = 0.3
    similarity_features: tuple = field(default=("cnt_txn_30", "new_payee_cnt_30"))
    fixed_priority: str | None = None

    @property
    def now_ts(self):
        return F.lit(self.now).cast("timestamp")

    @property
    def as_of_date(self):
        return F.to_date(F.lit(self.as_of))


# --------------------------------------------------------------------------
# Candidates


def parsed_scores(model_scores: DataFrame) -> DataFrame:
    """Distinct scorer rows with P(1) read from the JSON result (null when unusable)."""
    return (model_scores.dropDuplicates(["acct_no", "fc_agg_summary_date", "model_version"])
            .withColumn("probability_1", json_number("score_result", "probability(1)")))


def alert_candidates(scores: DataFrame, model_version: str, as_of: str, threshold: float,
                     score_col: str = "probability") -> DataFrame:
    """(acct_no, as_of_date, model_version, probability) at or above the threshold."""
    rows = parsed_scores(scores.where((F.col("model_version") == model_version)
                                      & (F.col("fc_agg_summary_date") == F.to_date(F.lit(as_of)))))
    return (rows.where(F.col("probability_1") >= threshold)
            .select("acct_no", F.col("fc_agg_summary_date").alias("as_of_date"), "model_version",
                    F.col("probability_1").alias(score_col)))


def alert_id(run: AlertRun, entity_col: str = "acct_no"):
    """Id of the run's alert for an entity; alerts of a fixed priority are events of their own."""
    variant = [] if run.fixed_priority is None else [F.lit(run.fixed_priority)]
    return deterministic_id(F.lit(run.model_version), F.lit(run.crime_type), entity_text(entity_col),
                            F.lit(run.as_of), *variant)


def open_decisions(cands: DataFrame, run: AlertRun, score_col: str, entity_col: str = "acct_no") -> DataFrame:
    """The decision to open an alert for every candidate, without suppression."""
    prio = F.lit(run.fixed_priority) if run.fixed_priority is not None else priority_band(score_col)
    return cands.select(entity_col, score_col, F.lit("open").alias("status"), prio.alias("priority"),
                        alert_id(run, entity_col).alias("alert_id"))


def open_alerts(cands: DataFrame, run: AlertRun, score_col: str, entity_col: str = "acct_no") -> DataFrame:
    """One ``open`` alert per candidate."""
    return decision_alerts(open_decisions(cands, run, score_col, entity_col), run, score_col, entity_col).select(
        "alert_id", "object_id", "status", "crime_type", "model_version", "object_type", "as_of_date", "opened_at",
        "score", "decision_threshold", "priority")


def _history(df: DataFrame, run: AlertRun) -> DataFrame:
    """History rows of the run's crime type, keyed by trimmed entity text,
    without the alerts this run itself creates."""
    return (df.where(F.col("crime_type") == run.crime_type)
            .withColumn("_key", ledger_key("object_id")))


def _candidate_keys(cands: DataFrame, entity_col: str) -> DataFrame:
    return cands.select(entity_text(entity_col).alias("_key")).distinct()


def _own_ids(cands: DataFrame, run: AlertRun, entity_col: str) -> DataFrame:
    return cands.select(alert_id(run, entity_col).alias("alert_id"))


# --------------------------------------------------------------------------
# Suppression rules


def mute_matches(cands: DataFrame, suppressions: DataFrame, run: AlertRun,
                 entity_col: str = "acct_no") -> DataFrame:
    """(entity, parent_alert_id, mute_start, mute_end) for candidates inside a mute window.

    The parent is the matching window with the earliest start, ties by id.
    """
    now = run.now_ts
    windows = (_history(suppressions, run)
               .where(F.col("mute_start").isNotNull() & F.col("mute_end").isNotNull()
                      & (F.col("mute_start") <= now) & (now <= F.col("mute_end")))
               .join(_candidate_keys(cands, entity_col), "_key", "left_semi")
               .groupBy("_key").agg(F.min(F.struct("mute_start", "alert_id", "mute_end")).alias("m")))
    return (cands.select(entity_col, entity_text(entity_col).alias("_key"))
            .join(windows, "_key")
            .select(entity_col, F.lit(REASON_MUTED).alias("suppression_reason"),
                    F.col("m.alert_id").alias("parent_alert_id"), F.col("m.mute_start").alias("mute_start"),
                    F.col("m.mute_end").alias("mute_end")))


def open_matches(cands: DataFrame, alerts: DataFrame, run: AlertRun, entity_col: str = "acct_no") -> DataFrame:
    """(entity, parent_alert_id) for candidates with an open alert; earliest opened, ties by id."""
    hist = (_history(alerts, run).where(F.col("status") == "open")
            .join(_own_ids(cands, run, entity_col), "alert_id", "left_anti")
            .join(_candidate_keys(cands, entity_col), "_key", "left_semi")
            .groupBy("_key").agg(F.min(F.struct("opened_at", "alert_id")).alias("m")))
    return (cands.select(entity_col, entity_text(entity_col).alias("_key"))
            .join(hist, "_key")
            .select(entity_col, F.lit(REASON_OPEN).alias("suppression_reason"),
                    F.col("m.alert_id").alias("parent_alert_id")))


def snapshot_similarity(closed: DataFrame, snapshots: DataFrame, features: list, as_of: str) -> DataFrame:
    """(alert_id, acct_no, similarity) between the entity's snapshot at the
    alert's as-of date and at ``as_of``: 1 / (1 + Euclidean distance) over
    the unscaled features; null when either snapshot is missing or has a null.

    Rows of ``snapshots`` with equal account and date are copies.  Only the
    snapshots that alerts ask for are kept before copies are removed.
    """
    pairs = closed.select("alert_id", ledger_key("object_id").try_cast("bigint").alias("acct_no"),
                          F.col("as_of_date").alias("_old_date"))
    old = (snapshots.select("acct_no", F.col("fc_agg_summary_date").alias("_old_date"),
                            *[F.col(f).alias(f"old_{f}") for f in features])
           .join(pairs.select("acct_no", "_old_date").distinct(), ["acct_no", "_old_date"], "left_semi")
           .dropDuplicates(["acct_no", "_old_date"]))
    new = (snapshots.where(F.col("fc_agg_summary_date") == F.to_date(F.lit(as_of)))
           .select("acct_no", *[F.col(f).alias(f"new_{f}") for f in features])
           .join(pairs.select("acct_no").distinct(), "acct_no", "left_semi").dropDuplicates(["acct_no"]))
    joined = pairs.join(old, ["acct_no", "_old_date"], "left").join(new, "acct_no", "left")
    return joined.select("alert_id", "acct_no",
                         euclidean_similarity([f"old_{f}" for f in features], [f"new_{f}" for f in features])
                         .alias("similarity"))


def closed_matches(cands: DataFrame, alerts: DataFrame, snapshots: DataFrame, run: AlertRun,
                   entity_col: str = "acct_no") -> DataFrame:
    """(entity, parent_alert_id, recency_value, similarity_value) for candidates
    with a qualifying closed alert: the latest opened qualifying one, ties by id.

    Age is whole days from the alert's opening date to ``now``'s date; it
    qualifies when at least ``recency_days`` (or, with ``recency_rule =
    'within'``, at most).  Similarity must reach the threshold.
    """
    age = F.datediff(F.to_date(run.now_ts), F.to_date("opened_at"))
    age_ok = age >= run.recency_days if run.recency_rule == "at_least" else age <= run.recency_days
    closed = (_history(alerts, run).where((F.col("status") == "closed") & age_ok)
              .join(_own_ids(cands, run, entity_col), "alert_id", "left_anti")
              .join(_candidate_keys(cands, entity_col), "_key", "left_semi"))
    sims = snapshot_similarity(closed, snapshots, list(run.similarity_features), run.as_of)
    qualifying = (closed.select("alert_id", "_key", "opened_at", age.cast("int").alias("age"))
                  .join(sims.select("alert_id", "similarity"), "alert_id")
                  .where(F.col("similarity") >= run.similarity_threshold))
    latest = F.min(F.struct((-F.unix_micros(F.col("opened_at").cast("timestamp"))).alias("k"), "alert_id", "age", "similarity"))
    best = qualifying.groupBy("_key").agg(latest.alias("m"))
    return (cands.select(entity_col, entity_text(entity_col).alias("_key"))
            .join(best, "_key")
            .select(entity_col, F.lit(REASON_SIMILAR).alias("suppression_reason"),
                    F.col("m.alert_id").alias("parent_alert_id"),
                    F.col("m.age").alias("recency_value"), F.col("m.similarity").alias("similarity_value")))


def first_time_candidates(cands: DataFrame, alerts: DataFrame, entity_col: str = "acct_no") -> DataFrame:
    """Candidates whose entity appears nowhere in the alert history, whatever the type."""
    seen = alerts.select(ledger_key("object_id").alias("_key")).distinct()
    return (cands.withColumn("_key", entity_text(entity_col))
            .join(seen, "_key", "left_anti").drop("_key"))


# --------------------------------------------------------------------------
# Cascade


def alert_cascade(cands: DataFrame, alerts: DataFrame, suppressions: DataFrame, snapshots: DataFrame,
                  run: AlertRun, score_col: str, entity_col: str = "acct_no") -> DataFrame:
    """One decision per candidate: mute, then open, then closed; the rest open.

    Columns: entity, score, status, priority, suppression_reason,
    parent_alert_id, mute_start, mute_end, recency_value, similarity_value,
    alert_id.
    """
    m = mute_matches(cands, suppressions, run, entity_col).select(
        entity_col, F.col("parent_alert_id").alias("_m_parent"), F.col("mute_start").alias("_m_start"),
        F.col("mute_end").alias("_m_end"))
    o = open_matches(cands, alerts, run, entity_col).select(
        entity_col, F.col("parent_alert_id").alias("_o_parent"))
    c = closed_matches(cands, alerts, snapshots, run, entity_col).select(
        entity_col, F.col("parent_alert_id").alias("_c_parent"), "recency_value", "similarity_value")
    j = (cands.select(entity_col, score_col)
         .join(m, entity_col, "left").join(o, entity_col, "left").join(c, entity_col, "left"))
    muted, is_open, similar = (F.col("_m_parent").isNotNull(), F.col("_o_parent").isNotNull(),
                               F.col("_c_parent").isNotNull())
    reason = (F.when(muted, REASON_MUTED).when(is_open, REASON_OPEN).when(similar, REASON_SIMILAR))
    parent = F.when(muted, F.col("_m_parent")).when(is_open, F.col("_o_parent")).when(similar, F.col("_c_parent"))
    status = F.when(reason.isNull(), "open").otherwise("suppressed")
    prio = F.lit(run.fixed_priority) if run.fixed_priority is not None else priority_band(score_col)
    now = run.now_ts
    return j.select(
        entity_col, score_col, status.alias("status"),
        F.when(reason.isNull(), prio).alias("priority"),
        reason.alias("suppression_reason"), parent.alias("parent_alert_id"),
        F.when(muted, F.col("_m_start")).when(reason.isNotNull(), now).alias("mute_start"),
        F.when(muted, F.col("_m_end")).alias("mute_end"),
        F.when(~muted & ~is_open & similar, F.col("recency_value")).cast("int").alias("recency_value"),
        F.when(~muted & ~is_open & similar, F.col("similarity_value")).alias("similarity_value"),
        alert_id(run, entity_col).alias("alert_id"))


def decision_alerts(decisions: DataFrame, run: AlertRun, score_col: str, entity_col: str = "acct_no") -> DataFrame:
    """Ledger rows (open or suppressed) for every decision of a cascade."""
    return decisions.select(
        "alert_id", "status", F.lit(run.crime_type).alias("crime_type"),
        F.lit(run.model_id).cast("string").alias("model_id"), F.lit(run.model_version).alias("model_version"),
        F.lit(run.object_type).alias("object_type"), entity_text(entity_col).alias("object_id"),
        run.as_of_date.alias("as_of_date"), run.now_ts.alias("opened_at"),
        F.lit(None).cast("timestamp").alias("closed_at"), F.col(score_col).cast("double").alias("score"),
        F.lit(float(run.threshold)).alias("decision_threshold"), "priority",
        F.lit(None).cast("string").alias("resolution"),
        F.concat_ws(" ", F.lit(run.crime_type), F.lit("alert from"), F.lit(run.model_version)).alias("description"),
        F.lit(None).cast("string").alias("updated_by"))


def suppression_audit(decisions: DataFrame, run: AlertRun, entity_col: str = "acct_no") -> DataFrame:
    """One audit row per suppressed decision."""
    return decisions.where(F.col("status") == "suppressed").select(
        "alert_id", "parent_alert_id", F.lit(run.object_type).alias("object_type"),
        entity_text(entity_col).alias("object_id"), F.lit(run.crime_type).alias("crime_type"),
        "suppression_reason", "mute_start", "mute_end", "recency_value", "similarity_value")


# --------------------------------------------------------------------------
# Events that raise alerts as they arrive


def event_suppressions(events: DataFrame, alerts: DataFrame, suppressions: DataFrame, crime_type: str,
                       at_col: str = "received_ts", id_col: str = "event_id", entity_col: str = "acct_no") -> DataFrame:
    """``events`` with ``muted_by``, the mute window of the entity that covers
    the event's own time, and ``open_alert``, its open alert of the crime type.
    Windows and alerts are chosen as in ``mute_matches`` and ``open_matches``."""
    keyed = events.withColumn("_key", entity_text(entity_col))
    at = F.col(at_col)
    windows = (suppressions.where((F.col("crime_type") == crime_type) & F.col("mute_end").isNotNull())
               .select(ledger_key("object_id").alias("_key"), "mute_start", "mute_end", "alert_id"))
    muted = (keyed.select(id_col, "_key", at_col).join(windows, "_key").where(at.between(F.col("mute_start"), F.col("mute_end")))
             .groupBy(id_col).agg(F.min(F.struct("mute_start", "alert_id"))["alert_id"].alias("muted_by")))
    opened = (alerts.where((F.col("crime_type") == crime_type) & (F.col("status") == "open"))
              .groupBy(ledger_key("object_id").alias("_key"))
              .agg(F.min(F.struct("opened_at", "alert_id"))["alert_id"].alias("open_alert")))
    return keyed.join(muted, id_col, "left").join(opened, "_key", "left").drop("_key")


# --------------------------------------------------------------------------
# Reviews


def case_file(flagged: DataFrame, details: DataFrame, alerts: DataFrame, reasons: int = 3) -> DataFrame:
    """One row per flagged account and reason, the strongest first.

    ``flagged`` holds (acct_no, anomaly_score), ``details`` the features of
    these accounts with value, score and peer mean.  Only positive scores are
    reasons, ties by feature name; an account without any has one row with
    nulls.  ``prior_alerts`` and ``open_alerts`` count its alerts of any type."""
    why = F.struct((-F.col("feature_score")).alias("order"), "feature", "feature_value", "peer_avg", "feature_score")
    best = (details.where("feature_score > 0").groupBy("acct_no")
            .agg(F.slice(F.array_sort(F.collect_list(why)), 1, reasons).alias("reasons")))  # a value per anomaly feature
    history = (alerts.select(ledger_key("object_id").alias("_key"), "status")
               .join(_candidate_keys(flagged, "acct_no"), "_key", "left_semi").groupBy("_key")
               .agg(F.count(F.lit(1)).alias("prior_alerts"), F.count_if(F.col("status") == "open").alias("open_alerts")))
    return (flagged.select("acct_no", "anomaly_score", entity_text("acct_no").alias("_key"))
            .join(best, "acct_no", "left").join(history, "_key", "left").fillna(0, ["prior_alerts", "open_alerts"])
            .select("acct_no", "anomaly_score", "prior_alerts", "open_alerts", F.posexplode_outer("reasons").alias("at", "why"))
            .select("acct_no", (F.coalesce("at", F.lit(0)) + 1).alias("reason_rank"), "anomaly_score", "why.feature",
                    "why.feature_value", "why.peer_avg", "why.feature_score", "prior_alerts", "open_alerts"))


def threshold_review(alerts: DataFrame, thresholds: list) -> DataFrame:
    """Per crime type, model version and threshold: resolved alerts at or above
    it, how many were true positives, and the precision and recall they give.

    Alerts are counted once per (model, highest threshold reached); thresholds
    below it are added up from these few rows."""
    keys = ["crime_type", "model_version"]
    hit = (F.col("resolution") == "true_positive").cast("long")
    reached = reduce(lambda n, t: n + (F.col("score") >= F.lit(t)).cast("int"), sorted(thresholds), F.lit(0))
    counts = (alerts.where("status = 'closed' and resolution is not null")
              .groupBy(*keys, F.coalesce(reached, F.lit(0)).alias("reached"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits")))
    steps = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(t).alias("threshold")) for i, t in enumerate(sorted(thresholds))])
    above = F.col("reached") >= F.col("t.i")
    sums = (counts.select("*", F.explode(steps).alias("t")).groupBy(*keys, F.col("t.threshold").alias("threshold"))
            .agg(F.sum(F.when(above, F.col("n")).otherwise(0)).alias("alerts"),
                 F.sum(F.when(above, F.col("hits")).otherwise(0)).alias("true_positives"), F.sum("hits").alias("all_hits")))
    return sums.select(*keys, "threshold", "alerts", "true_positives", F.try_divide("true_positives", "alerts").alias("precision"),
                       F.try_divide("true_positives", "all_hits").alias("recall"))
