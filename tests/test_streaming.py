"""Streams survive restarts, drop replays that arrive later, and end equal
to the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from sentrix.plans import ingest
from sentrix.streaming import jobs as J


def _feed(spark, data_dir, table, parts):
    """A folder of ``parts`` files holding the rows of one table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    pieces = rows.randomSplit([1.0] * parts, seed=5)
    return folder, pieces


def _drop(piece, folder, name):
    piece.coalesce(1).write.parquet(os.path.join(folder, name))


def test_transactions_restart_and_late_replays(spark, sf_small):
    folder, pieces = _feed(spark, sf_small, "party_txn", 3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, quarantine, cp = f"{out}/txns", f"{out}/quarantine", f"{out}/cp"
    _drop(pieces[0], folder, "a")
    J.ingest_transactions(spark, f"{folder}/a", target, quarantine, cp)
    # A restart picks up files that landed meanwhile; a later file holding
    # replays of earlier rows must add nothing.
    for i, name in ((1, "b"), (2, "c")):
        _drop(pieces[i], folder, name)
    src = f"{out}/src"
    os.makedirs(src)
    for name in ("a", "b", "c"):
        for f in os.listdir(f"{folder}/{name}"):
            if f.endswith(".parquet"):
                os.link(f"{folder}/{name}/{f}", f"{src}/{name}-{f}")
    cp2 = f"{out}/cp2"
    target2 = f"{out}/txns2"
    J.ingest_transactions(spark, src, target2, quarantine, cp2, max_files=1)
    spark.read.parquet(os.path.join(sf_small, "party_txn.parquet")).limit(50).coalesce(1).write.parquet(f"{out}/replay")
    for f in os.listdir(f"{out}/replay"):
        if f.endswith(".parquet"):
            os.link(f"{out}/replay/{f}", f"{src}/z-replay-{f}")
    J.ingest_transactions(spark, src, target2, quarantine, cp2, max_files=1)
    J.ingest_transactions(spark, src, target2, quarantine, cp2, max_files=1)
    got = spark.read.parquet(target2)
    valid, _ = ingest.clean_transactions(spark.read.parquet(os.path.join(sf_small, "party_txn.parquet")))
    assert got.count() == got.select("txn_id").distinct().count() == valid.count()
    assert got.select("txn_id").subtract(valid.select("txn_id")).count() == 0


def test_logins_stream_normalises(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    J.ingest_logins(spark, os.path.join(sf_small, "login_events.parquet"), f"{out}/t", f"{out}/cp")
    got = spark.read.parquet(f"{out}/t")
    raw = spark.read.parquet(os.path.join(sf_small, "login_events.parquet"))
    assert got.count() == raw.select("event_id").distinct().count()
    assert got.where(F.col("channel") != F.lower(F.trim("channel"))).count() == 0


def test_candidate_stream_quarantines_unreadable_scores(spark):
    import datetime as dt

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.date(2020, 12, 31)
    at = dt.datetime(2021, 1, 1, 3, 0, 0)
    # Scorer output made up for the test: good, low, malformed, key missing, null, repeated.
    rows = [
        (1, day, "v1", at, '{"predicted_bust_out": "1", "probability(0)": "0.2", "probability(1)": "0.8"}'),
        (2, day, "v1", at, '{"probability(1)": "0.1"}'),
        (3, day, "v1", at, '{"probability(1)": '),
        (4, day, "v1", at, '{"probability(0)": "0.4"}'),
        (5, day, "v1", at, None),
        (1, day, "v1", at, '{"predicted_bust_out": "1", "probability(0)": "0.2", "probability(1)": "0.8"}'),
    ]
    src = f"{out}/scores"
    spark.createDataFrame(rows, "acct_no long, fc_agg_summary_date date, model_version string, scored_at timestamp, "
                                "score_result string").coalesce(1).write.parquet(src)
    for _ in range(2):
        J.alert_candidates(spark, src, f"{out}/cands", f"{out}/quarantine", f"{out}/cp", "v1", "2020-12-31", 0.5)
    cands = spark.read.parquet(f"{out}/cands").collect()
    assert [(r["acct_no"], r["probability"]) for r in cands] == [(1, 0.8)]
    bad = {r["acct_no"]: r["reject_reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {3: "unreadable score", 4: "unreadable score", 5: "no score"}
