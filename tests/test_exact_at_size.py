"""Results that must not depend on how many partitions the rows fill."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sentrix.functions.expressions import json_number
from sentrix.operators import features as FE
from sentrix.operators.ordered import cumulative_before
from sentrix.plans import peer_anomaly, reference_sql, scoring_quality
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("name,job", [
    ("auc_gini", scoring_quality.auc_gini_job), ("roc_curve", scoring_quality.roc_curve_job),
    ("peer_percentiles", peer_anomaly.peer_percentiles_job),
    ("rank_anomaly_scores", peer_anomaly.rank_anomaly_scores_job)])
def test_large_tables_match_sql(spark, sf_large, name, job):
    assert_same(job(spark, sf_large), run_sql(reference_sql(name), sf_large))


def test_running_sums_over_many_ranges(spark):
    rows = spark.range(300_000).select((F.xxhash64("id") % 1_000_000_007).alias("k"), "id", (F.col("id") % 7).alias("v"),
                                       F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"))
    got = cumulative_before(rows, ["g"], ["k", "id"], ["v"]).toPandas().sort_values(["g", "k", "id"])
    expected = got.groupby("g").v.cumsum() - got.v
    assert np.array_equal(got.before_v, expected)


def test_scores_are_finite_numbers(spark):
    rows = spark.createDataFrame([(x,) for x in ('{"p": "NaN"}', '{"p": "Infinity"}', '{"p": 0.5}', '{"p": "x"}')], "s string")
    assert [r[0] for r in rows.select(json_number("s", "p")).collect()] == [None, None, 0.5, None]


def test_literal_suffixes_are_not_numbers(spark):
    rows = spark.createDataFrame([("7F", "1e3"), ("2", "-.5")], "a string, b string")
    assert {tuple(r) for r in FE.infer_feature_types(rows, []).collect()} == {("a", "categorical"), ("b", "numeric")}


def test_strict_codes_refuse_unseen_values(spark):
    rows = spark.createDataFrame([("x",), (None,), ("new",)], "c string")
    assert [r[0] for r in FE.apply_label_codes(rows, {"c": ["x"]}).collect()] == [0, None, None]
    with pytest.raises(PySparkException, match="not seen before"):
        FE.apply_label_codes(rows, {"c": ["x"]}, strict=True).collect()
