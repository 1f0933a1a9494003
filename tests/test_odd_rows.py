"""Operators on small hand-built rows with the awkward cases: ties, padded
ids, open-ended windows, boundary dates, zero deviations, nulls and
repeated rows.  All ids, amounts and alerts here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentrix.operators import alerts as L
from sentrix.operators import anomaly as A
from sentrix.operators import datasets as D
from sentrix.operators import features as FE

NOW = "2021-01-02 00:00:00"
RUN = L.AlertRun(model_version="m1", crime_type="bust_out", as_of="2020-12-31", now=NOW, threshold=0.5,
                 recency_days=10, similarity_threshold=0.3, similarity_features=("f1", "f2"))
ALERT_COLS = ("alert_id string, status string, crime_type string, object_id string, as_of_date date, "
              "opened_at timestamp")
SUPP_COLS = "alert_id string, object_id string, crime_type string, mute_start timestamp, mute_end timestamp"


def ts(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


def test_cascade_rules_ties_and_padding(spark):
    cands = spark.createDataFrame([(1, 0.9), (2, 0.7), (3, 0.55), (4, 0.8), (5, 0.6), (6, 0.95)],
                                  "acct_no long, probability double")
    alerts = spark.createDataFrame([
        # two open alerts opened together: the smaller id is the parent; id text padded
        ("b2", "open", "bust_out", "2  ", d("2020-11-30"), ts("2020-12-01 00:00:00")),
        ("a2", "open", "bust_out", "2", d("2020-11-30"), ts("2020-12-01 00:00:00")),
        # closed 30 days before now with a similar snapshot: suppressed
        ("c3", "closed", "bust_out", "3", d("2020-11-30"), ts("2020-12-03 00:00:00")),
        # closed only 5 days before now: too recent under "at least" 10 days
        ("c4", "closed", "bust_out", "4", d("2020-11-30"), ts("2020-12-28 00:00:00")),
        # an open alert of another crime type does not count
        ("x6", "open", "aml", "6", d("2020-11-30"), ts("2020-12-01 00:00:00")),
    ], ALERT_COLS)
    supp = spark.createDataFrame([
        ("m1", "1", "bust_out", ts("2020-12-30 00:00:00"), ts("2021-01-02 00:00:00")),  # end inclusive
        ("m5", "5", "bust_out", ts("2020-12-01 00:00:00"), None),  # open-ended: does not mute
    ], SUPP_COLS)
    snaps = spark.createDataFrame([
        (3, d("2020-11-30"), 10.0, 1.0), (3, d("2020-12-31"), 10.5, 1.0),
        (4, d("2020-11-30"), 10.0, 1.0), (4, d("2020-12-31"), 10.0, 1.0),
    ], "acct_no long, fc_agg_summary_date date, f1 double, f2 double")
    out = {r["acct_no"]: r for r in L.alert_cascade(cands, alerts, supp, snaps, RUN, "probability").collect()}
    assert len(out) == 6
    assert out[1]["suppression_reason"] == L.REASON_MUTED and out[1]["parent_alert_id"] == "m1"
    assert out[2]["suppression_reason"] == L.REASON_OPEN and out[2]["parent_alert_id"] == "a2"
    assert out[3]["suppression_reason"] == L.REASON_SIMILAR and out[3]["recency_value"] == 30
    assert out[3]["similarity_value"] == pytest.approx(1 / 1.5)
    for acct in (4, 5, 6):
        assert out[acct]["status"] == "open" and out[acct]["suppression_reason"] is None
    assert out[6]["priority"] == "High" and out[5]["priority"] == "Medium" and out[4]["priority"] == "Medium-High"
    assert out[1]["priority"] is None
    again = {r["acct_no"]: r["alert_id"] for r in L.alert_cascade(cands, alerts, supp, snaps, RUN, "probability").collect()}
    assert again == {k: v["alert_id"] for k, v in out.items()}


def test_feature_scores_zero_std_and_nulls(spark):
    rows = spark.createDataFrame([
        (1, 0, 5.0, 1.0), (2, 0, 5.0, 3.0), (3, 0, 5.0, None),  # x constant in group 0
        (4, 1, 1.0, 2.0), (5, 1, 3.0, 2.0),
    ], "acct_no long, cluster_id int, x double, y double")
    weights = {"x": (1.0, 0.5), "y": (2.0, 1.0)}
    stats = A.group_stats_wide(rows, ["x", "y"])
    scored = {r["acct_no"]: r for r in A.score_features(rows, stats, weights).collect()}
    assert scored[1]["fs__x"] == 0.0 and scored[3]["fs__y"] == 0.0
    assert scored[2]["fs__y"] == pytest.approx(2.0)   # z = 1 above the mean, w+ = 2
    assert scored[1]["fs__y"] == pytest.approx(1.0)   # z = -1 below, |z| * w- = 1
    assert scored[4]["fs__y"] == 0.0                  # zero deviation in group 1
    bounds = {r["cluster_id"]: r for r in A.score_bounds(stats, weights).collect()}
    assert bounds[0]["hi"] == pytest.approx(2.0) and bounds[0]["lo"] == pytest.approx(0.0)
    scores = A.anomaly_scores(A.score_features(rows, stats, weights), A.score_bounds(stats, weights),
                              ["x", "y"], ["acct_no"]).collect()
    by = {r["acct_no"]: r["anomaly_score"] for r in scores}
    assert by[2] == pytest.approx(1.0) and by[1] == pytest.approx(0.5) and by[3] == pytest.approx(0.0)


def test_trailing_window_edges_and_replays(spark):
    parties = spark.createDataFrame([(1,), (2,)], "party_id long")
    txns = spark.createDataFrame([
        (10, 1, ts("2020-01-31 23:59:59"), 5.0, "purchase"),
        (10, 1, ts("2020-01-31 23:59:59"), 5.0, "purchase"),      # a replayed copy counts once
        (11, 1, ts("2020-01-01 12:00:00"), 7.0, "cash_advance"),  # 30 days before: outside
        (12, 1, ts("2020-01-02 00:00:00"), 3.0, "cash_advance"),  # 29 days before: inside
    ], "txn_id long, party_id long, txn_ts timestamp, amount double, txn_type string")
    out = {(r["party_id"], r["as_of_date"]): r
           for r in FE.trailing_features(parties, txns, [d("2020-01-31")], 30).collect()}
    one = out[(1, d("2020-01-31"))]
    assert one["txn_count"] == 2 and one["amount_sum"] == 8.0 and one["cash_advance_sum"] == 3.0
    two = out[(2, d("2020-01-31"))]
    assert two["txn_count"] == 0 and two["amount_sum"] == 0.0


def test_forward_label_and_holdout_ties(spark):
    rows = spark.createDataFrame([
        (1, d("2020-10-31"), "N"), (1, d("2020-11-30"), "N"), (1, d("2020-12-31"), "Y"),
        (2, d("2020-12-31"), "N"),
    ], "acct_no long, fc_agg_summary_date date, bust_out string")
    fwd = {(r["acct_no"], r["fc_agg_summary_date"]): r["target"] for r in D.forward_label(rows, 1).collect()}
    assert fwd[(1, d("2020-10-31"))] == "N" and fwd[(1, d("2020-11-30"))] == "Y"
    assert fwd[(1, d("2020-12-31"))] is None and fwd[(2, d("2020-12-31"))] is None
    held = D.holdout_latest(rows).where(F.col("is_holdout")).count()
    assert held == 2


def test_label_codes_trim_and_unseen(spark):
    df = spark.createDataFrame([(" b ",), ("a",), (None,), ("zz",)], "c string")
    enc = {"c": ["a", "b"]}
    out = [r["c"] for r in FE.apply_label_codes(df, enc).collect()]
    assert out == [1, 0, None, None]


def test_recency_within_rule(spark):
    from dataclasses import replace

    cands = spark.createDataFrame([(3, 0.55), (4, 0.8)], "acct_no long, probability double")
    alerts = spark.createDataFrame([
        ("c3", "closed", "bust_out", "3", d("2020-11-30"), ts("2020-12-03 00:00:00")),  # 30 days old
        ("c4", "closed", "bust_out", "4", d("2020-11-30"), ts("2020-12-28 00:00:00")),  # 5 days old
    ], ALERT_COLS)
    supp = spark.createDataFrame([], SUPP_COLS)
    snaps = spark.createDataFrame([
        (3, d("2020-11-30"), 10.0, 1.0), (3, d("2020-12-31"), 10.0, 1.0),
        (4, d("2020-11-30"), 10.0, 1.0), (4, d("2020-12-31"), 10.0, 1.0),
    ], "acct_no long, fc_agg_summary_date date, f1 double, f2 double")
    run = replace(RUN, recency_rule="within")
    out = {r["acct_no"]: r for r in L.alert_cascade(cands, alerts, supp, snaps, run, "probability").collect()}
    assert out[3]["status"] == "open"
    assert out[4]["suppression_reason"] == L.REASON_SIMILAR and out[4]["recency_value"] == 5
    assert out[4]["similarity_value"] == pytest.approx(1.0)


def test_too_many_levels_refused_early(spark, monkeypatch):
    monkeypatch.setattr(FE, "MAX_LEVELS", 3)
    df = spark.createDataFrame([(str(i),) for i in range(5)], "c string")
    with pytest.raises(ValueError):
        FE.category_levels(df, ["c"])
