"""Alerting jobs for bust-out scores and peer anomaly scores.

Bust-out candidates come from the upstream scorer's JSON output; anomaly
candidates from the peer anomaly scores.  Both go through the same
suppression cascade.  The job writes new alerts to the alert ledger and audit
rows to the suppression table, skipping ids already there, so reruns add
nothing.  The decisions are stored once so both appends see the same rows.

The ledger continues the input's alert history: later runs suppress against
alerts that earlier runs raised and against what analysts decided on them.
Past runs can be replayed in order on a ledger of their own; each then sees the
ledger as it stood at its own time, so running one again changes nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import alerts as L
from sentrix.operators import anomaly as A
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.lineage import record_run

AS_OF = "2020-12-31"
NOW = "2021-01-02 00:00:00"

BUSTOUT = L.AlertRun(model_version="bo_rf_v3", crime_type="bust_out", as_of=AS_OF, now=NOW,
                     threshold=0.5, model_id="bust_out_forest")
ANOMALY = L.AlertRun(model_version="pg_kmeans_v2", crime_type="aml", as_of=AS_OF, now=NOW,
                     threshold=0.5, model_id="peer_group_anomaly")


#: Table of all alerts that jobs raised and all that analysts decided on.
LEDGER = "alerts"


def alert_ledger(job: Job, before: str | None = None, ledger: str = LEDGER) -> DataFrame:
    """The input's alert history continued by the ledger, whose rows stand in
    for history rows with the same id.  With ``before``, alerts raised at or
    after that time are left out, so runs of one time don't suppress each other."""
    history = job.table("alert_history")
    own = sinks.read_current(job.spark, job.out(ledger), history.schema)
    if own is None:
        return history
    known = own.select(F.col("alert_id").alias("known_id")).distinct()
    earlier = history.join(known, history.alert_id.eqNullSafe(known.known_id), "left_anti")
    if before is not None:
        own = own.where(F.col("opened_at") < F.lit(before).cast("timestamp"))
    return earlier.unionByName(own.select(*history.columns))


def raised_alerts(job: Job, now: str, ledger: str = LEDGER) -> DataFrame:
    """The ledger's own alerts from before ``now``; those closed later are open."""
    schema = job.table("alert_history").schema
    own = sinks.read_current(job.spark, job.out(ledger), schema)
    if own is None:
        return job.spark.createDataFrame([], schema)
    at = F.lit(now).cast("timestamp")
    undone = F.coalesce(F.col("closed_at") > at, F.lit(False))
    return own.where(F.col("opened_at") < at).select(*[
        F.when(undone, F.lit("open" if c == "status" else None)).otherwise(F.col(c)).alias(c)
        if c in ("status", "closed_at", "resolution") else F.col(c) for c in schema.names])


def ledger_at(job: Job, now: str, ledger: str = LEDGER) -> DataFrame:
    """The input's alert history and the ledger as they stood at ``now``.  The
    history keeps the statuses it has; only its later alerts are left out."""
    own = raised_alerts(job, now, ledger)
    history = job.table("alert_history").where(F.col("opened_at") <= F.lit(now).cast("timestamp"))
    return history.join(own.select("alert_id"), "alert_id", "left_anti").select(*own.columns).unionByName(own)


def bustout_candidates(job: Job, run: L.AlertRun = BUSTOUT) -> DataFrame:
    return L.alert_candidates(job.table("model_scores"), run.model_version, run.as_of, run.threshold)


def alert_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bustout_candidates(Job(spark, data_dir))


def open_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.open_alerts(bustout_candidates(job), BUSTOUT, "probability")


def suppress_muted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.mute_matches(bustout_candidates(job), job.table("alert_suppression"), BUSTOUT)


def suppress_open_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.open_matches(bustout_candidates(job), alert_ledger(job, BUSTOUT.now), BUSTOUT)


def suppress_closed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return L.closed_matches(bustout_candidates(job), alert_ledger(job, BUSTOUT.now), job.table("feature_snapshot"),
                            BUSTOUT)


def snapshot_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    closed = alert_ledger(job, BUSTOUT.now).where(F.col("status") == "closed")
    return L.snapshot_similarity(closed, job.table("feature_snapshot"), list(BUSTOUT.similarity_features),
                                 BUSTOUT.as_of)


def first_time_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    fresh = L.first_time_candidates(bustout_candidates(job), alert_ledger(job, BUSTOUT.now))
    return L.open_alerts(fresh, BUSTOUT, "probability").select("object_id", "score", "status", "priority")


def audit_table(ledger: str) -> str:
    """Table of the suppressions behind a ledger's alerts."""
    return "alert_suppression" if ledger == LEDGER else f"{ledger}_suppression"


def run_cascade(job: Job, cands: DataFrame, run: L.AlertRun, score_col: str, write: bool = True,
                ledger: str = LEDGER, alerts: DataFrame | None = None) -> DataFrame:
    """Decide against ``alerts`` (by default the ledger before the run), then
    append alerts and audit rows and record the run.

    The candidates feed every rule, so they are computed once and read back
    rather than re-derived from the score table by each rule.
    """
    if write:
        cands = sinks.materialize(cands, job.out("staging", f"candidates_{run.crime_type}_{run.model_version}_{run.as_of}"))
    alerts = alert_ledger(job, run.now, ledger) if alerts is None else alerts
    decisions = L.alert_cascade(cands, alerts, job.table("alert_suppression"), job.table("feature_snapshot"), run,
                                score_col)
    if not write:
        return decisions
    decisions = sinks.materialize(decisions, job.out("staging", f"decisions_{run.crime_type}_{run.model_version}_{run.as_of}"))
    sinks.append_to_current(L.decision_alerts(decisions, run, score_col), job.out(ledger), ["alert_id"],
                            ["crime_type"])
    sinks.append_new(L.suppression_audit(decisions, run), job.out(audit_table(ledger)), ["alert_id"], ["crime_type"])
    record_run(job, run_type="alert", model_id=run.model_id, model_version=run.model_version,
               as_of=run.as_of, outputs=[ledger, audit_table(ledger)], run_at=run.now)
    return decisions


def monthly_runs(run: L.AlertRun, months: int, delay_days: int = 2) -> list:
    """``run`` at its own as-of date and at the month ends before it, oldest
    first, each running ``delay_days`` after its as-of date."""
    last = dt.date.fromisoformat(run.as_of)
    out = []
    for back in reversed(range(months)):
        year, month = divmod(last.year * 12 + last.month - 1 - back, 12)
        as_of = dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        out.append(replace(run, as_of=str(as_of), now=f"{as_of + dt.timedelta(delay_days)} 00:00:00"))
    return out


def replay_runs(spark: SparkSession, data_dir: str, runs: list, ledger: str,
                review: Callable[[DataFrame, L.AlertRun], DataFrame] | None = None) -> DataFrame:
    """Run bust-out alerting for ``runs`` in order on one ledger and return it.

    Each run suppresses against the alert history and what earlier runs raised,
    as they stood at its time.  Before every run but the first,
    ``review(alerts, run)`` may return decisions (alert_id, status, closed_at,
    resolution) on the alerts raised so far.  Runs that are already in the
    ledger add nothing.

    Rows: the history and all raised alerts, each with the reason and the
    parent of its suppression, if it was suppressed.
    """
    job = Job(spark, data_dir)
    for i, run in enumerate(runs):
        if review is not None and i:
            decisions = sinks.materialize(review(raised_alerts(job, run.now, ledger), run),
                                          job.out("staging", f"reviews_{run.as_of}"))
            apply_alert_decisions(spark, data_dir, decisions, ("status", "closed_at", "resolution"), ledger)
        run_cascade(job, bustout_candidates(job, run), run, "probability", ledger=ledger, alerts=ledger_at(job, run.now, ledger))
    why = ["alert_id", "suppression_reason", "parent_alert_id"]
    audit = job.table("alert_suppression").select(*why)
    own = sinks.read_if_exists(spark, job.out(audit_table(ledger)))
    if own is not None:
        audit = audit.unionByName(own.select(*why))
    return (alert_ledger(job, ledger=ledger).join(audit.dropDuplicates(["alert_id"]), "alert_id", "left")
            .select("alert_id", "object_id", "crime_type", "model_version", "as_of_date", "status", "opened_at", "closed_at",
                    "resolution", "score", "priority", "suppression_reason", "parent_alert_id"))


def bustout_alert_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    d = run_cascade(job, bustout_candidates(job), BUSTOUT, "probability")
    return d.select("acct_no", "probability", "status", "priority", "suppression_reason", "parent_alert_id")


def suppression_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    d = run_cascade(job, bustout_candidates(job), BUSTOUT, "probability")
    return L.suppression_audit(d, BUSTOUT)


def anomaly_candidates(job: Job, run: L.AlertRun = ANOMALY) -> DataFrame:
    from sentrix.plans.peer_anomaly import peer_anomaly_scores_job
    scores = peer_anomaly_scores_job(job.spark, job.data_dir, as_of=run.as_of, write=False)
    return scores.where(F.col("anomaly_score") >= run.threshold).select("acct_no", "anomaly_score")


def anomaly_alert_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    d = run_cascade(job, anomaly_candidates(job), ANOMALY, "anomaly_score")
    return d.select("acct_no", "anomaly_score", "status", "priority", "suppression_reason", "parent_alert_id")


def peer_anomaly_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alerts for every account at or above the threshold, no suppression
    (priority fixed at '1'); appended to the ledger, reruns add nothing."""
    job = Job(spark, data_dir)
    run = replace(ANOMALY, fixed_priority="1")
    cands = sinks.materialize(anomaly_candidates(job, run), job.out("staging", f"anomaly_candidates_{run.as_of}"))
    sinks.append_to_current(L.decision_alerts(L.open_decisions(cands, run, "anomaly_score"), run, "anomaly_score"),
                            job.out(LEDGER), ["alert_id"], ["crime_type"])
    return L.open_alerts(cands, run, "anomaly_score")


def anomaly_case_file_job(spark: SparkSession, data_dir: str, reasons: int = 3) -> DataFrame:
    """Why each account's anomaly score is high: the features that raised it
    most, beside the peer group's mean, and the account's alerts so far."""
    from sentrix.plans import peer_anomaly
    job = Job(spark, data_dir)
    rows = sinks.materialize(peer_anomaly.segment_rows(job, ANOMALY.as_of), job.out("staging", "case_file_rows"))
    spec, scored, stats = peer_anomaly.scored_rows(job, grouped=rows)
    flagged = peer_anomaly.anomaly_scores(job, rows).where(F.col("anomaly_score") >= ANOMALY.threshold)
    means = A.group_stats_long(stats, spec.anomaly).select("cluster_id", "feature", F.col("avg_value").alias("peer_avg"))
    details = A.feature_score_details(scored.join(flagged.select("acct_no"), "acct_no", "left_semi"), spec.anomaly,
                                      ["acct_no", "cluster_id"])
    return L.case_file(flagged, details.join(F.broadcast(means), ["cluster_id", "feature"]), job.table("alert_history"), reasons)


def alert_threshold_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What alert thresholds from 0.5 to 0.95 would have cost and caught, by the analysts' resolutions."""
    return L.threshold_review(Job(spark, data_dir).table("alert_history"), [i / 20 for i in range(10, 20)])


def apply_alert_decisions(spark: SparkSession, data_dir: str, decisions: DataFrame,
                          columns=("status", "closed_at", "resolution", "updated_by"),
                          ledger: str = LEDGER) -> DataFrame:
    """Apply a batch of analyst decisions (one row per alert_id) to the alert
    ledger: matching alerts take the given columns, nothing is inserted or
    removed.  Of the input's history, only alerts with a decision move into the
    ledger.  It is committed as one new version, so readers see either the old
    or the new ledger, never a mix.  Returns all alerts."""
    job = Job(spark, data_dir)
    history = job.table("alert_history")
    own = sinks.read_current(spark, job.out(ledger), history.schema)
    reviewed = alert_ledger(job, ledger=ledger).join(decisions.select("alert_id"), "alert_id", "left_semi")
    if own is not None:
        own = own.select(*history.columns)
        reviewed = own.unionByName(reviewed.join(own.select("alert_id"), "alert_id", "left_anti").select(*own.columns))
    updated = sinks.update_from(reviewed, decisions, ["alert_id"], list(columns))
    sinks.write_version(updated, job.out(ledger), ["crime_type"])
    return alert_ledger(job, ledger=ledger)
