"""Money trails, the order of open alerts, login features known at arrival, and backtests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sentrix.operators import money_trail
from sentrix.plans import bustout, investigations
from sentrix.sources import sinks
from sentrix.sources.tables import read_table

T0 = dt.datetime(2020, 5, 1)


def followed(sources: dict, moves: list) -> dict:
    """The same trails by one walk over the transfers in order of time."""
    reached = {p: (t, None, None, 0) for p, t in sources.items()}
    for txn, payer, payee, at in sorted(moves, key=lambda m: (m[3], m[0])):
        if payer in reached and reached[payer][0] < at and (payee not in reached or at < reached[payee][0]):
            reached[payee] = (at, payer, txn, reached[payer][3] + 1)
    return reached


def traced(df) -> dict:
    return {r["party_id"]: (r["reached_at"], r["from_party_id"], r["txn_id"], r["hops"]) for r in df.collect()}


def test_trails_of_all_confirmed_offenders(spark, sf_mid):
    got = traced(investigations.trace_illicit_transfers_job(spark, sf_mid))
    moves = [tuple(r) for r in money_trail.transfers(read_table(spark, sf_mid, "party_txn")).collect()]
    parties = {str(r[0]): r[0] for r in read_table(spark, sf_mid, "party").select("party_id").collect()}
    sources = {}
    for ref, day in (read_table(spark, sf_mid, "alert_history").where("resolution = 'true_positive'")
                     .select(F.trim("object_id"), "as_of_date").collect()):
        if ref in parties:
            at = dt.datetime.combine(day, dt.time())
            sources[parties[ref]] = min(at, sources.get(parties[ref], at))
    # A source that earlier transfers reach is no source any more, so the walk starts each at its own time.
    assert len(got) > len(sources) > 0
    assert got == followed(sources, moves)


def test_trails_in_time(spark, tmp_path):
    at = [T0 + dt.timedelta(hours=h) for h in range(9)]
    moves = [(1, 1, 2, at[1]), (2, 2, 3, at[1]), (3, 2, 3, at[4]), (9, 1, 4, at[2]), (8, 2, 4, at[2]),
             (5, 4, 1, at[3]), (6, 4, 5, at[3]), (7, 7, 8, at[1]), (10, 1, 5, at[6]), (11, 5, 6, at[4])]
    sources = {1: at[0], 5: at[5], 2: at[1]}

    def run(sources):
        return traced(money_trail.trace(
            spark.createDataFrame(list(sources.items()), "party_id long, reached_at timestamp"),
            spark.createDataFrame(moves, "txn_id long, payer long, payee long, at timestamp"),
            lambda df, name: sinks.materialize(df, f"{tmp_path}/{name}")))
    # 3 isn't reached by a transfer at the very time 2 was; of equal times the smaller id counts; 5 was reached before its alert.
    assert run(sources) == {1: (at[0], None, None, 0), 2: (at[1], None, None, 0), 4: (at[2], 2, 8, 1), 3: (at[4], 2, 3, 1),
                            5: (at[3], 4, 6, 2), 6: (at[4], 5, 11, 3)}
    assert run({}) == {}


def with_table(spark, data_dir, folder, table, rows) -> str:
    """The tables of ``data_dir`` with other rows in one of them."""
    for name in os.listdir(data_dir):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(data_dir, name), folder / name)
    rows.write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def test_triage_learns_what_analysts_confirm(spark, sf_large, tmp_path):
    alerts = read_table(spark, sf_large, "alert_history")
    util = (read_table(spark, sf_large, "feature_snapshot").dropDuplicates(["acct_no", "fc_agg_summary_date"])
            .select(F.col("acct_no").cast("string").alias("ref"), F.col("fc_agg_summary_date").alias("as_of_date"),
                    F.coalesce("util_ratio", F.lit(0.0)).alias("util")))
    known = alerts.withColumn("ref", F.trim("object_id")).join(util, ["ref", "as_of_date"], "left")
    # Resolutions made up for the test: confirmed exactly where the credit line is used beyond 30 %.
    made_up = known.withColumn("resolution", F.when(F.col("status") == "closed", F.when(
        F.col("util") > 0.3, "true_positive").otherwise("false_positive"))).select(*alerts.columns)
    rows = investigations.alert_triage_job(spark, with_table(spark, sf_large, tmp_path, "alert_history", made_up)).toPandas()
    assert len(rows) == alerts.where("status = 'open'").count()
    for _, queue in rows.groupby("crime_type"):
        want = queue.sort_values(["probability", "score", "alert_id"], ascending=[False, False, True], na_position="last")
        assert want["queue_rank"].tolist() == list(range(1, len(queue) + 1))
    rows = rows.merge(known.where("status = 'open'").select("alert_id", "util").toPandas(), on="alert_id")
    assert rows.loc[rows["util"].isna(), "probability"].isna().all()
    high, low = (rows.loc[x, "probability"].to_numpy() for x in (rows["util"] > 0.3, rows["util"] <= 0.3))
    assert (high[:, None] > low[None, :]).mean() > 0.8


def test_triage_without_resolved_alerts_orders_by_score(spark, sf_small, tmp_path):
    alerts = read_table(spark, sf_small, "alert_history").where("status = 'open'")
    rows = investigations.alert_triage_job(spark, with_table(spark, sf_small, tmp_path, "alert_history", alerts)).toPandas()
    assert len(rows) and rows["probability"].isna().all()
    for _, queue in rows.groupby("crime_type"):
        assert queue.sort_values("queue_rank")["score"].is_monotonic_decreasing


def test_backtest_knows_nothing_of_later_snapshots(spark, sf_mid, tmp_path):
    cutoff = "2020-11-30"
    rows = bustout.backtest(spark, sf_mid, [cutoff]).toPandas().sort_values("acct_no", ignore_index=True)
    assert rows["acct_no"].is_unique and set(rows["target"]) == {0, 1}
    high, low = (rows.loc[rows["target"] == k, "probability"].to_numpy()[:, None] for k in (1, 0))
    wins = (high > low.T).mean() + (high == low.T).mean() / 2
    assert rows["auc"].to_numpy() == pytest.approx(wins)

    # Later snapshots made up for the test: every feature tripled, every label turned round.
    snaps = read_table(spark, sf_mid, "feature_snapshot")
    later = F.col("fc_agg_summary_date") > cutoff
    changed = snaps.withColumns({
        "util_ratio": F.when(later, F.col("util_ratio") * 3).otherwise(F.col("util_ratio")),
        "bust_out": F.when(later, F.when(F.col("bust_out") == "Y", "N").when(F.col("bust_out") == "N", "Y"))
        .otherwise(F.col("bust_out"))})
    other = bustout.backtest(spark, with_table(spark, sf_mid, tmp_path, "feature_snapshot", changed), [cutoff]).toPandas()
    other = other.sort_values("acct_no", ignore_index=True)
    assert other["probability"].equals(rows["probability"])
    assert (other["target"] == 1 - rows["target"]).all()


def test_backtest_without_enough_history_has_no_probability(spark, sf_small, tmp_path):
    snaps = read_table(spark, sf_small, "feature_snapshot").where("fc_agg_summary_date >= '2020-09-30'")
    rows = bustout.backtest(spark, with_table(spark, sf_small, tmp_path, "feature_snapshot", snaps), ["2020-09-30"]).toPandas()
    assert len(rows) and rows["probability"].isna().all() and rows["auc"].isna().all()
