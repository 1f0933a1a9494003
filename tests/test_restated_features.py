"""Late postings in the stored feature table, and the laws of drift."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentrix.operators.drift import feature_drift
from sentrix.plans import reference_sql, training_sets
from sentrix.plans.context import Job
from tests.oracle import assert_same, run_sql


def test_only_restated_rows_change_in_the_table(spark, sf_small):
    restated = training_sets.restate_late_features_job(spark, sf_small)
    stored = spark.read.parquet(Job(spark, sf_small).out("party_features"))
    # After restating, the table says what the features are with everything posted.
    assert_same(stored, training_sets.trailing_txn_features_job(spark, sf_small).toPandas(), abs_tol=1e-6)
    assert restated.where("late_count < 1").count() == 0
    rows = stored.count()
    training_sets.restate_late_features_job(spark, sf_small)
    assert spark.read.parquet(Job(spark, sf_small).out("party_features")).count() == rows


@pytest.mark.parametrize("job", ["restate_late_features", "feature_drift"])
def test_larger_tables_match_sql(spark, sf_large, job):
    assert_same(getattr(training_sets, f"{job}_job")(spark, sf_large), run_sql(reference_sql(job), sf_large), abs_tol=1e-6)


def _rows(spark, then, now):
    days = dt.date(2020, 6, 30), dt.date(2020, 7, 31)
    return spark.createDataFrame([(d, *r) for d, rows in zip(days, (then, now)) for r in rows], "d date, x double, c string")


def test_drift_laws(spark):
    def drift(then, now):
        rows = _rows(spark, then, now)
        out = {r["feature"]: (r["drift"], r["null_share"]) for r in
               feature_drift(rows, ["x"], ["c"], "2020-06-30", "d").collect()}
        scaled = feature_drift(rows.withColumn("x", F.col("x") * 8), ["x"], [], "2020-06-30", "d").first()["drift"]
        assert scaled == out["x"][0]
        return out
    same = [(1.0, "a"), (2.0, "b"), (2.0, None)]
    assert drift(same, [(2.0, " B"), (1.0, "A "), (2.0, None)]) == {"x": (0.0, 0.0), "c": (0.0, pytest.approx(1 / 3))}
    assert drift(same, [(3.0, "z")]) == {"x": (1.0, 0.0), "c": (1.0, 0.0)}
    assert drift(same, [(None, None)]) == {"x": (None, 1.0), "c": (None, 1.0)}
    assert feature_drift(_rows(spark, same, []), ["x"], ["c"], "2020-06-30", "d").count() == 0
