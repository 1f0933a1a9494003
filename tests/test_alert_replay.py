"""Monthly alert runs on one ledger, against a plain walk through the same rules."""

import pandas as pd
from pyspark.sql import functions as F

from sentrix.operators.alerts import parsed_scores
from sentrix.plans import alerting
from sentrix.plans.context import Job


def _close_low(alerts, run):
    """Made-up decisions: low priority means false positive."""
    return alerts.where((F.col("status") == "open") & (F.col("priority") == "Low")).select(
        "alert_id", F.lit("closed").alias("status"), F.lit(run.now).cast("timestamp").alias("closed_at"),
        F.lit("false_positive").alias("resolution"))


def _priority(p):
    return "Low" if p < 0.6 else "Medium" if p < 0.75 else "Medium-High" if p < 0.85 else "High"


def _walk(job, runs):
    """{(account, as-of date): [status, priority, reason, parent]}; parents of this walk are such keys."""
    scores = parsed_scores(job.table("model_scores")).select(
        "acct_no", "fc_agg_summary_date", "model_version", "probability_1").toPandas()
    snaps = job.snapshots().select("acct_no", "fc_agg_summary_date", "cnt_txn_30", "new_payee_cnt_30").toPandas()
    feats = {(r.acct_no, str(r.fc_agg_summary_date)): (r.cnt_txn_30, r.new_payee_cnt_30) for r in snaps.itertuples()}
    mutes = job.table("alert_suppression").where("crime_type = 'bust_out'").toPandas()
    history = job.table("alert_history").where("crime_type = 'bust_out'").toPandas()
    ledger = [{"id": r.alert_id, "acct": r.object_id.strip(), "status": r.status, "opened": r.opened_at,
               "as_of": str(r.as_of_date), "own": False} for r in history.itertuples()]
    out = {}
    for i, run in enumerate(runs):
        now = pd.Timestamp(run.now)
        for a in ledger if i else []:
            if a["own"] and a["status"] == "open" and a["priority"] == "Low":
                a["status"] = "closed"
        raised = []
        rows = scores[(scores.model_version == run.model_version) & (scores.fc_agg_summary_date.astype(str) == run.as_of)
                      & (scores.probability_1 >= 0.5)]
        for r in rows.itertuples():
            acct = str(r.acct_no)
            muted = mutes[(mutes.object_id.str.strip() == acct) & (mutes.mute_start <= now) & (mutes.mute_end >= now)]
            past = [a for a in ledger if a["acct"] == acct and a["opened"] <= now]
            still_open = [a for a in past if a["status"] == "open"]

            def similar(a):
                old, new = feats.get((r.acct_no, a["as_of"])), feats.get((r.acct_no, run.as_of))
                if old is None or new is None or pd.isna([*old, *new]).any():
                    return False
                return 1 / (1 + sum((x - y) ** 2 for x, y in zip(old, new)) ** 0.5) >= 0.3
            closed = [a for a in past if a["status"] == "closed" and (now.normalize() - a["opened"].normalize()).days >= 10
                      and similar(a)]
            reason = parent = None
            if len(muted):
                reason, parent = "end_user_custom", min(zip(muted.mute_start, muted.alert_id))[1]
            elif still_open:
                reason, parent = "already open", min((a["opened"], a["id"]) for a in still_open)[1]
            elif closed:
                latest = max(a["opened"] for a in closed)
                reason, parent = "similar and recent", min(a["id"] for a in closed if a["opened"] == latest)
            priority = None if reason else _priority(r.probability_1)
            key = f"{r.acct_no} {run.as_of}"
            out[key] = ["suppressed" if reason else "open", priority, reason, parent]
            raised.append({"id": key, "acct": acct, "status": out[key][0], "opened": now, "as_of": run.as_of, "own": True,
                           "priority": priority})
        ledger += raised
    for a in ledger:
        if a["own"]:
            out[a["id"]][0] = a["status"]
    return out


def test_replayed_runs_build_on_each_other(spark, sf_mid):
    job, runs = Job(spark, sf_mid), alerting.monthly_runs(alerting.BUSTOUT, 3)
    assert [(r.as_of, r.now) for r in runs] == [("2020-10-31", "2020-11-02 00:00:00"), ("2020-11-30", "2020-12-02 00:00:00"),
                                                ("2020-12-31", "2021-01-02 00:00:00")]
    ledger = alerting.replay_runs(spark, sf_mid, runs, "test_replay", _close_low).toPandas()
    history = job.table("alert_history").toPandas().set_index("alert_id")
    raised = ledger[~ledger.alert_id.isin(history.index)]
    kept = ledger[ledger.alert_id.isin(history.index)].set_index("alert_id")
    assert len(kept) == len(history) and (kept.status == history.status[kept.index]).all()
    names = {r.alert_id: f"{r.object_id} {r.as_of_date}" for r in raised.itertuples()}
    got = {names[r.alert_id]: [r.status, r.priority, r.suppression_reason, names.get(r.parent_alert_id, r.parent_alert_id)]
           for r in raised.itertuples()}
    want = _walk(job, runs)
    assert {k: [None if pd.isna(x) else x for x in v] for k, v in got.items()} == want
    assert any(v[2] == "already open" and v[3] in want for v in want.values())
    assert "closed" in {v[0] for v in want.values()}
    again = alerting.replay_runs(spark, sf_mid, runs, "test_replay", _close_low).toPandas()
    order = ["alert_id"]
    pd.testing.assert_frame_equal(again.sort_values(order, ignore_index=True), ledger.sort_values(order, ignore_index=True))


def test_running_an_old_run_again_changes_nothing(spark, sf_small):
    """The first run sees the ledger of its own time, not what later runs and reviews left."""
    job, runs = Job(spark, sf_small), alerting.monthly_runs(alerting.BUSTOUT, 3)
    before = alerting.replay_runs(spark, sf_small, runs, "test_rerun", _close_low).toPandas()
    fresh = alerting.run_cascade(job, alerting.bustout_candidates(job, runs[1]), runs[1], "probability", ledger="test_rerun",
                                 alerts=alerting.ledger_at(job, runs[1].now, "test_rerun")).toPandas()
    stored = before.set_index("alert_id").loc[fresh.alert_id]
    assert (stored.suppression_reason.fillna("") == fresh.suppression_reason.fillna("").to_numpy()).all()
    assert len(alerting.alert_ledger(job, ledger="test_rerun").toPandas()) == len(before)
