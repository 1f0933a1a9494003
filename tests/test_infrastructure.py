"""Sessions, output folders, size checks, versioned writes and the runner."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sentrix.__main__ import resolve
from sentrix.operators.frames import TooLarge, collect_small
from sentrix.session import LAKE_CONF, Lake
from sentrix.sources import sinks
from sentrix.sources.tables import with_instants


def test_lake_per_input_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old = spark.conf.get(LAKE_CONF)
    spark.conf.set(LAKE_CONF, root)
    try:
        a = Lake.for_inputs(spark, "/data/one")
        b = Lake.for_inputs(spark, "/data/two/")
        assert a.root.startswith(root) and b.root.startswith(root) and a.root != b.root
        assert Lake.for_inputs(spark, "/data/one").root == a.root
    finally:
        spark.conf.set(LAKE_CONF, old)


def test_collect_small_refuses_rather_than_truncates(spark):
    df = spark.range(10)
    assert len(collect_small(df, 10, "ten rows")) == 10
    with pytest.raises(TooLarge):
        collect_small(df, 9, "ten rows")


def test_wall_clock_timestamps_read_as_instants(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 59, 59),)], "t timestamp_ntz")
    out = with_instants(df)
    assert out.schema["t"].dataType.simpleString() == "timestamp"
    assert out.select(F.date_format("t", "yyyy-MM-dd HH:mm:ss")).first()[0] == "2020-12-31 23:59:59"


def test_versions_keep_earlier_copies(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = sinks.write_version(spark.range(3), path)
    second = sinks.write_version(spark.range(5), path)
    assert first != second
    assert sinks.read_current(spark, path).count() == 5
    assert spark.read.parquet(first).count() == 3
    metrics = spark.createDataFrame([("AUC", 0.7), ("GINI", 0.4)], "metric_name string, value double")
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/metrics"
    sinks.write_json_object(metrics, where)
    assert sinks.read_json_object(spark, where) == {"AUC": 0.7, "GINI": 0.4}


def test_keyed_append_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    rows = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "alert_id string, crime_type string")
    sinks.append_new(rows, path, ["alert_id"], ["crime_type"])
    sinks.append_new(rows, path, ["alert_id"], ["crime_type"])
    assert spark.read.parquet(path).count() == 3
    empty = rows.limit(0)
    sinks.append_new(empty, path + "_empty", ["alert_id"], ["crime_type"])
    sinks.append_new(rows, path + "_empty", ["alert_id"], ["crime_type"])
    assert spark.read.parquet(path + "_empty").count() == 3


def test_runner_resolves_jobs():
    assert resolve("peer_anomaly.peer_anomaly_scores_job").__name__ == "peer_anomaly_scores_job"
    assert resolve("jobs.stream_ingest_logins_job").__name__ == "stream_ingest_logins_job"
    with pytest.raises(SystemExit):
        resolve("peer_anomaly.no_such_job")


def test_replacing_a_partition_with_nothing_empties_it(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    rows = spark.range(3)
    sinks.replace_partition(rows, path, version="a:1", day="2020-12-31")
    sinks.replace_partition(rows, path, version="b", day="2020-12-31")
    assert sinks.replace_partition(rows.limit(0), path, version="b", day="2020-12-31").count() == 0
    assert [tuple(r) for r in spark.read.parquet(path).select("version", "id").orderBy("id").collect()] == \
        [("a:1", 0), ("a:1", 1), ("a:1", 2)]


def test_upsert_rewrites_only_touched_partitions(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    schema = "id long, day string, value double"
    rows = spark.createDataFrame([(1, "mon", 1.0), (2, "mon", 2.0), (1, "tue", 3.0)], schema)
    sinks.upsert_partitions(rows, path, ["id", "day"], ["day"])
    files = {f for f in spark.read.parquet(path).inputFiles() if "day=mon" in f}
    batch = spark.createDataFrame([(1, "tue", 4.0), (5, "tue", 5.0), (6, "wed", 6.0)], schema)
    for _ in range(2):
        sinks.upsert_partitions(batch, path, ["id", "day"], ["day"])
        now = spark.read.parquet(path)
        assert sorted(map(tuple, now.select("id", "day", "value").collect())) == [
            (1, "mon", 1.0), (1, "tue", 4.0), (2, "mon", 2.0), (5, "tue", 5.0), (6, "wed", 6.0)]
        assert {f for f in now.inputFiles() if "day=mon" in f} == files
    for key, bad in ((["id"], batch), (["id", "day"], batch.withColumn("id", F.lit(None).cast("long")))):
        with pytest.raises(ValueError):
            sinks.upsert_partitions(bad, path, key, ["day"])


def test_keyed_append_with_null_partition_value(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ledger"
    rows = spark.createDataFrame([("a", None), ("b", "x")], "alert_id string, crime_type string")
    sinks.append_new(rows, path, ["alert_id"], ["crime_type"])
    sinks.append_new(rows, path, ["alert_id"], ["crime_type"])
    assert spark.read.parquet(path).count() == 2
