"""Spark session settings and the shared storage area that jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution (runtime re-planning,
#: skew-join splitting, partition coalescing), UTC time, ANSI SQL.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Configuration key naming the folder that job outputs go to.  When it is
#: unset, outputs go under the cluster's checkpoint folder.
LAKE_CONF = "spark.sentrix.lake.dir"

#: Layout of the output tables; a new layout writes to a new folder, so
#: tables of an older layout are never appended to with another schema.
LAKE_LAYOUT = "layout-9"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "sentrix", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the SQL settings that can change at run time on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or an error when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        spark.sparkContext.setCheckpointDir(fallback)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


class Lake:
    """Folder of output tables for one input data set.

    Outputs of different input folders never mix: each input folder gets its
    own sub-folder, named by a digest of its path.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Lake":
        base = spark.conf.get(LAKE_CONF, None)
        if not base:
            base = f"{checkpoint_dir(spark)}/sentrix-lake"
        # A path with a scheme (hdfs://, s3a://) is complete as it is.
        full = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
        tag = hashlib.sha1(full.encode()).hexdigest()[:12]
        return cls(f"{base.rstrip('/')}/{LAKE_LAYOUT}/{tag}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
