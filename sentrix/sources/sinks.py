"""Writing results.

Parquet files cannot be updated in place, and a job must never overwrite the
files it is reading.  So:

* ``append_new`` appends only rows whose key is not in the table yet, which
  makes reruns add nothing;
* ``replace_partitions`` overwrites just the partitions present in the new
  rows (dynamic partition overwrite), ``replace_partition`` a named one, which
  is empty afterwards when there are no new rows;
* ``upsert_partitions`` merges rows by key into a partitioned table and
  rewrites only the partitions that they fall in;
* ``write_version`` writes a whole new copy of a table under a fresh version
  folder; readers take the newest complete version.  Column updates build the
  merged table as a DataFrame and commit it this way, so a failed job leaves
  the previous version intact.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet.

    With ``schema`` (the schema the table is written with) a table whose
    writes so far held no rows reads as empty instead of failing schema
    inference.
    """
    if not exists(spark, f"{path}/_SUCCESS") and not list_dirs(spark, path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_new(df: DataFrame, path: str, key: list, partition_by: list | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    ``df`` should be deterministic (or materialised).  Only the key columns
    of the existing table are read, and with ``partition_by`` only from the
    partitions that ``df`` has rows for.
    """
    spark = df.sparkSession
    current = read_if_exists(spark, path, df.schema)
    new = df
    if current is not None:
        existing = current
        if partition_by:
            # The join lets Spark skip partitions at run time; null values never join and are read apart.
            no_value = reduce(or_, [F.col(c).isNull() for c in partition_by])
            existing = (current.join(df.select(*partition_by).distinct(), partition_by, "left_semi")
                        .select(*key).union(current.where(no_value).select(*key)))
        new = df.join(existing.select(*key).distinct(), key, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under ``path`` and read it back, cutting its lineage
    so every later consumer sees the same rows without recomputing them.

    Each call writes a fresh ``run=<id>`` folder, so nothing written earlier
    (perhaps still being read by another job) is ever removed."""
    target = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def for_partitioned_write(df: DataFrame, partition_by: list, sort_by: list) -> DataFrame:
    """Rows laid out for a write partitioned by ``partition_by``: rebalanced
    by the partition columns (adaptive execution splits a large partition
    value over several tasks and merges small ones to the advisory size, so
    each value gets a few right-sized files instead of one file per task),
    then sorted by ``sort_by`` within files so Parquet statistics on the key
    let readers skip row groups."""
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by)


def replace_partitions(df: DataFrame, path: str, partition_by: list) -> None:
    """Overwrite only the partitions that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


#: Characters that Spark writes as %XX in the folder names of partitions, besides controls.
_ESCAPED = "\"#%'*/:=?\\{[]^\x7f"


def _partition_folder(column: str, value) -> str:
    text = "".join(f"%{ord(x):02X}" if x in _ESCAPED or x < " " else x for x in str(value))
    return f"{column}={text}"


def replace_partition(df: DataFrame, path: str, partition_by: list | None = None, **partition) -> DataFrame:
    """Make ``df`` the whole content of one partition of the table at ``path``,
    named by its column values in order, and return the stored rows.
    ``partition_by`` names columns that divide the partition further.

    Rows of an earlier write go even when ``df`` is empty."""
    target = "/".join([path, *[_partition_folder(c, v) for c, v in partition.items()]])
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def upsert_partitions(rows: DataFrame, path: str, key: list, partition_by: list) -> None:
    """Merge ``rows`` into the table at ``path``: a stored row with the same
    ``key`` is replaced, new keys are added, everything else stays.

    Only the partitions that ``rows`` fall in are read and written again; the
    files of all others stay as they are.  So ``partition_by`` must be part of
    the key, whose columns must not be null.  ``rows`` must hold one row per
    key and be deterministic (or materialised).  The merged partitions are
    complete in a folder of their own before any stored one is replaced.
    """
    if not set(partition_by) <= set(key):
        raise ValueError("the partition columns must belong to the key")
    if rows.where(reduce(or_, [F.col(c).isNull() for c in key])).limit(1).count():
        raise ValueError(f"rows with a null in their key {key}")
    current = read_if_exists(rows.sparkSession, path, rows.schema)
    if current is None:
        replace_partitions(rows, path, partition_by)
        return
    touched = current.join(rows.select(*partition_by).distinct(), partition_by, "left_semi")
    staged = f"{path}_merging/run={uuid.uuid4().hex}"
    upsert_by_key(touched.select(*rows.columns), rows, key).write.mode("errorifexists").parquet(staged)
    replace_partitions(rows.sparkSession.read.schema(rows.schema).parquet(staged), path, partition_by)
    fs, folder = _fs(rows.sparkSession, staged)
    fs.delete(folder, True)


# --------------------------------------------------------------------------
# Versioned tables


def _versions(spark: SparkSession, path: str) -> list:
    return [d for d in list_dirs(spark, path)
            if d.startswith("v=") and exists(spark, f"{path}/{d}/_SUCCESS")]


def current_version_path(spark: SparkSession, path: str) -> str | None:
    vs = _versions(spark, path)
    return f"{path}/{vs[-1]}" if vs else None


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest version of the table at ``path``, or None; see ``read_if_exists`` for ``schema``."""
    p = current_version_path(spark, path)
    return read_if_exists(spark, p, schema) if p else None


def _next_version(spark: SparkSession, path: str) -> str:
    vs = _versions(spark, path)
    nxt = int(vs[-1][2:]) + 1 if vs else 1
    return f"{path}/v={nxt:08d}"


def write_version(df: DataFrame, path: str, partition_by: list | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path`` and return
    its folder.  Earlier versions are left in place."""
    target = _next_version(df.sparkSession, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def append_to_current(df: DataFrame, path: str, key: list, partition_by: list | None = None) -> None:
    """``append_new`` to the newest version of the table at ``path``, starting its first if there is none."""
    append_new(df, current_version_path(df.sparkSession, path) or _next_version(df.sparkSession, path), key,
               partition_by)


def upsert_by_key(target: DataFrame, rows: DataFrame, keys: list) -> DataFrame:
    """Target rows whose key is not in ``rows``, plus all of ``rows``."""
    return (target.join(rows.select(*keys).distinct(), keys, "left_anti")
            .unionByName(rows.select(*target.columns)))


def update_from(target: DataFrame, updates: DataFrame, keys: list, columns: list) -> DataFrame:
    """Overwrite ``columns`` of target rows that match ``updates`` on ``keys``; insert nothing.

    ``updates`` must hold at most one row per key.
    """
    u = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    j = target.join(u, keys, "left")
    return j.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      if c in columns else F.col(c) for c in target.columns])


# --------------------------------------------------------------------------
# Quarantine and metrics


def split_valid(df: DataFrame, reason) -> tuple:
    """(valid rows, invalid rows with a ``reject_reason`` column)."""
    tagged = df.withColumn("reject_reason", reason)
    return (tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            tagged.where(F.col("reject_reason").isNotNull()))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected rows to the quarantine table at ``path``, each once:
    a row already quarantined by an earlier run (same content and reason)
    is not added again."""
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in rejects.columns])), 256)
    append_new(rejects.withColumn("row_key", key), path, ["row_key"])


def write_json_object(metrics: DataFrame, path: str, name_col: str = "metric_name",
                      value_col: str = "value") -> str:
    """Write name/value rows (a bounded set of metrics) as one JSON object in
    one text file, as the next version under ``path``; returns its folder."""
    obj = metrics.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(name_col, value_col)))).alias("value"))
    target = _next_version(metrics.sparkSession, path)
    obj.coalesce(1).write.mode("errorifexists").text(target)
    return target


def read_json_object(spark: SparkSession, path: str) -> dict:
    """The newest JSON object written by ``write_json_object`` under ``path``."""
    current = current_version_path(spark, path)
    if current is None:
        raise LookupError(f"no metrics written under {path}")
    return json.loads(spark.read.text(current).first()["value"])
