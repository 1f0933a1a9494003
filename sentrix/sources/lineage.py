"""Model registry and run lineage.

Registry: one row per model version with its id, feature set, time and the
folder of the saved Spark ML model (plus small JSON extras such as the
scaler or the category encoding).  Saving a version again replaces its row.

Lineage: one row per run: what ran, with which model and data, as of which
date, and which tables it wrote.  Evaluation results are filled in later by
updating the run's row.

Both are small tables committed as new versions (see ``sinks.write_version``).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrix.functions.expressions import deterministic_id
from sentrix.sources import sinks

REGISTRY_SCHEMA = ("model_version string, model_id string, deployed_at timestamp, model_path string, "
                   "featureset_id string, featureset_version string, extras string")
LINEAGE_SCHEMA = ("run_id string, run_type string, model_id string, model_version string, dataset string, "
                  "as_of_date date, run_at timestamp, outputs array<string>, evaluation_table string")


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def save_model(job, model, model_id: str, model_version: str, featureset_id=None, featureset_version=None,
               extras: dict | None = None, deployed_at=None) -> str:
    """Save a fitted Spark ML model, or a model that is a table such as
    centroids, and register it under ``model_version``.

    A model held entirely in ``extras`` (such as centroids and a scaler)
    can be registered with ``model=None``; its path is then null.
    """
    spark = job.spark
    path = None
    if model is not None:
        path = job.out("models", model_version, f"saved-{_now():%Y%m%d%H%M%S%f}")
        if isinstance(model, DataFrame):
            model.coalesce(1).write.parquet(path)
        else:
            model.write().save(path)
    row = spark.createDataFrame(
        [(model_version, model_id, deployed_at or _now(), path,
          None if featureset_id is None else str(featureset_id),
          None if featureset_version is None else str(featureset_version), json.dumps(extras or {}))],
        REGISTRY_SCHEMA)
    table = job.out("model_registry")
    current = sinks.read_current(spark, table)
    merged = row if current is None else sinks.upsert_by_key(current, row, ["model_version"])
    sinks.write_version(merged.coalesce(1), table)
    return path


def registry(job) -> DataFrame:
    current = sinks.read_current(job.spark, job.out("model_registry"))
    if current is None:
        raise LookupError("the model registry is empty")
    return current


def registered(job, model_version: str):
    rows = registry(job).where(F.col("model_version") == model_version).limit(2).collect()
    if not rows:
        raise LookupError(f"no registered model for version {model_version}")
    return rows[0]


def load_model(job, model_version: str, loader):
    """(model, extras) of a registered version; ``loader`` is the model class."""
    row = registered(job, model_version)
    return loader.load(row["model_path"]), json.loads(row["extras"] or "{}")


def model_id_for(job, model_version: str) -> str:
    return registered(job, model_version)["model_id"]


def record_run(job, run_type: str, model_id, model_version: str, as_of: str | None, outputs: list,
               run_at: str | None = None, dataset: str | None = None) -> str:
    """Add (or replace) the lineage row of a run; returns its id.

    The id is derived from type, version, as-of date and run time, so
    recording the same run twice keeps one row.
    """
    spark = job.spark
    run_at = run_at or _now().isoformat(sep=" ")
    row = spark.createDataFrame([(run_type, model_id, model_version, dataset or job.data_dir, as_of, run_at,
                                  list(outputs))],
                                "run_type string, model_id string, model_version string, dataset string, "
                                "as_of string, run_at string, outputs array<string>")
    row = row.select(
        deterministic_id("run_type", "model_version", "as_of", "run_at").alias("run_id"), "run_type",
        F.col("model_id").cast("string"), "model_version", "dataset", F.to_date("as_of").alias("as_of_date"),
        F.to_timestamp("run_at").alias("run_at"), "outputs", F.lit(None).cast("string").alias("evaluation_table"))
    table = job.out("run_lineage")
    current = sinks.read_current(spark, table)
    merged = row if current is None else sinks.upsert_by_key(current, row, ["run_id"])
    sinks.write_version(merged.coalesce(1), table)
    return row.first()["run_id"]


def fill_evaluation(job, model_version: str, evaluation_table: str) -> None:
    """Set the evaluation table of the runs that trained and evaluated a model version."""
    spark = job.spark
    table = job.out("run_lineage")
    current = sinks.read_current(spark, table)
    if current is None:
        raise LookupError("no lineage recorded yet")
    upd = (current.where((F.col("model_version") == model_version) & F.col("run_type").isin("train", "evaluate"))
           .select("run_id", F.lit(evaluation_table).alias("evaluation_table")))
    sinks.write_version(sinks.update_from(current, upd, ["run_id"], ["evaluation_table"]).coalesce(1), table)


def lineage(job) -> DataFrame:
    current = sinks.read_current(job.spark, job.out("run_lineage"))
    if current is None:
        return job.spark.createDataFrame([], LINEAGE_SCHEMA)
    return current
