"""Laws of jobs whose exact output is left open: error bounds, sizes,
grouping, reuse and idempotent reruns."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sentrix.operators import features as FE
from sentrix.plans import alerting, peer_anomaly, training_sets
from sentrix.plans.context import Job
from sentrix.sources import sinks


def test_approx_percentiles_within_bound_and_monotone(spark, sf_mid):
    exact = peer_anomaly.peer_percentiles_job(spark, sf_mid).toPandas()
    approx = peer_anomaly.approx_peer_percentiles_job(spark, sf_mid).toPandas()
    both = exact.merge(approx, on=["acct_no", "feature"], suffixes=("", "_approx"))
    assert len(both) == len(exact) == len(approx)
    assert (both.pct - both.pct_approx).abs().max() <= 0.01
    job = Job(spark, sf_mid)
    spec = peer_anomaly._spec(job)
    rows = peer_anomaly._rank_rows(job, spec, peer_anomaly.AS_OF).toPandas()
    long = rows.melt(id_vars=["acct_no", "peer_group"], value_vars=spec.anomaly, var_name="feature")
    m = long.merge(approx, on=["acct_no", "feature"]).sort_values(["peer_group", "feature", "value"])
    for _, g in m.groupby(["peer_group", "feature"]):
        assert (g.pct.diff().dropna() >= -1e-12).all()


def test_balance_classes_exact_size(spark, sf_mid):
    out = training_sets.balance_classes_job(spark, sf_mid).toPandas()
    labels = training_sets.entity_labels_job(spark, sf_mid).toPandas()
    p = labels[labels.bust_out == "Y"].acct_no.nunique()
    pool = labels[labels.bust_out == "N"].acct_no.nunique()
    assert (out.bust_out == "Y").sum() == p
    assert (out.bust_out == "N").sum() == min(int(p / 0.5 - p), pool)
    assert not out.duplicated().any()
    again = training_sets.balance_classes_job(spark, sf_mid).toPandas()
    assert set(map(tuple, again.values)) == set(map(tuple, out.values))


def test_grouped_split_laws(spark, sf_mid):
    out = training_sets.train_test_split_job(spark, sf_mid).toPandas()
    assert (out.groupby("acct_no").is_test.nunique() == 1).all()
    n = len(out)
    target = math.ceil(0.2 * n)
    tested = out[out.is_test]
    assert len(tested) >= target
    sizes = tested.groupby("acct_no").size()
    assert len(tested) - sizes.max() < target or len(sizes) == 0


def test_one_hot_reuses_stored_levels(spark, sf_small):
    snaps = Job(spark, sf_small).snapshots()
    enc = FE.collect_levels(FE.category_levels(snaps, ["product_code", "segment"], trim=False))
    scoring = spark.createDataFrame(
        pd.DataFrame({"product_code": [enc["product_code"][0], "never-seen", None], "segment": [None, None, None]}))
    out = FE.one_hot(scoring, enc).toPandas()
    assert list(out.columns) == FE.one_hot_columns(enc)
    assert out.iloc[0].sum() == 1 and out.iloc[1].sum() == 0 and out.iloc[2].sum() == 0
    cols = FE.one_hot_columns(enc)
    assert len({c.lower() for c in cols}) == len(cols)


def test_cascade_rerun_adds_nothing(spark, sf_mid):
    first = alerting.bustout_alert_cascade_job(spark, sf_mid).toPandas()
    job = Job(spark, sf_mid)
    alerts = sinks.read_current(spark, job.out(alerting.LEDGER)).count()
    audit = spark.read.parquet(job.out("alert_suppression")).count()
    second = alerting.bustout_alert_cascade_job(spark, sf_mid).toPandas()
    assert sinks.read_current(spark, job.out(alerting.LEDGER)).count() == alerts
    assert spark.read.parquet(job.out("alert_suppression")).count() == audit
    assert first.sort_values("acct_no").reset_index(drop=True).equals(second.sort_values("acct_no").reset_index(drop=True))
    assert first.acct_no.is_unique
    assert audit == (first.status == "suppressed").sum()


def test_peer_alerts_rerun_adds_nothing(spark, sf_mid):
    out = alerting.peer_anomaly_alerts_job(spark, sf_mid)
    n = out.count()

    def in_ledger():
        ledger = sinks.read_current(spark, Job(spark, sf_mid).out(alerting.LEDGER))
        return ledger.join(out.select("alert_id"), "alert_id", "left_semi").count(), ledger.count()

    before = in_ledger()
    alerting.peer_anomaly_alerts_job(spark, sf_mid).count()
    assert in_ledger() == before
    assert before[0] == n
    assert out.where(F.col("priority") != "1").count() == 0


def test_later_runs_see_earlier_alerts_and_decisions(spark, sf_small):
    """An alert raised by one run suppresses the account in the next, until an analyst closes it."""
    job = Job(spark, sf_small)
    # Made-up candidates; the accounts have no history.
    cands = spark.createDataFrame([(900001, 0.9), (900002, 0.7)], "acct_no long, probability double")
    run = replace(alerting.BUSTOUT, model_version="ledger_test", as_of="2021-02-28", now="2021-03-02 00:00:00")
    first = alerting.run_cascade(job, cands, run, "probability").collect()
    assert {r["status"] for r in first} == {"open"}
    later = replace(run, as_of="2021-03-31", now="2021-04-02 00:00:00")
    second = {r["acct_no"]: r for r in alerting.run_cascade(job, cands, later, "probability").collect()}
    ids = {r["acct_no"]: r["alert_id"] for r in first}
    assert {a: r["parent_alert_id"] for a, r in second.items()} == ids
    decisions = spark.createDataFrame([(ids[900001], "closed", "false_positive")],
                                      "alert_id string, status string, resolution string")
    size = alerting.alert_ledger(job).count()
    updated = alerting.apply_alert_decisions(spark, sf_small, decisions, ("status", "resolution"))
    assert updated.count() == size == alerting.alert_ledger(job).count()
    last = replace(run, as_of="2021-04-30", now="2021-05-02 00:00:00")
    third = {r["acct_no"]: r["status"] for r in alerting.run_cascade(job, cands, last, "probability").collect()}
    assert third == {900001: "open", 900002: "suppressed"}


def test_percentiles_where_one_value_fills_most_of_a_group(spark):
    from sentrix.operators.anomaly import peer_percentiles
    rows = pd.DataFrame({"id": range(6000), "g": "a", "x": [0.0] * 4000 + [float(i % 1500) + 1 for i in range(2000)]})
    got = peer_percentiles(spark.createDataFrame(rows), ["x"], "id", "g").toPandas().set_index("id")["pct"].sort_index()
    assert np.allclose(got, rows["x"].rank(pct=True))
