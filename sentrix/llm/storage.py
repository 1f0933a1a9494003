"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentrix.session import apply_defaults, checkpoint_dir
from sentrix.sources.sinks import materialize

#: Rows that reach Python at once; texts are long, so fewer than Spark's default.
BATCH_ROWS = 1500


def prepare(spark: SparkSession) -> None:
    """Session settings for jobs over texts."""
    apply_defaults(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def scratch_path(spark: SparkSession, name: str) -> str:
    """Folder ``name`` inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/corpus/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back: its lineage is cut
    and a lost executor costs no recomputation of what came before."""
    return materialize(df, scratch_path(df.sparkSession, name))
