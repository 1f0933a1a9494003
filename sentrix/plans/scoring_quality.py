"""Jobs that evaluate the upstream scorer's bust-out probabilities.

Scores are P(1) parsed from the scorer's JSON; labels are the snapshot's
Y/N flag of the same account and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import evaluation as E
from sentrix.operators.alerts import parsed_scores
from sentrix.operators.features import yes_no_label
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.lineage import record_run

VERSION = "bo_rf_v3"
RUN_AT = "2021-01-02 00:00:00"


def labelled_scores(job: Job, version: str | None = VERSION, keep_unlabelled: bool = False) -> DataFrame:
    """(acct_no, fc_agg_summary_date, model_version, p, label)."""
    scores = job.table("model_scores")
    if version is not None:
        scores = scores.where(F.col("model_version") == version)
    parsed = parsed_scores(scores).where(F.col("probability_1").isNotNull())
    labels = job.snapshots().select("acct_no", "fc_agg_summary_date", yes_no_label("bust_out").alias("label"))
    how = "left" if keep_unlabelled else "inner"
    out = parsed.join(labels, ["acct_no", "fc_agg_summary_date"], how).select(
        "acct_no", "fc_agg_summary_date", "model_version", F.col("probability_1").alias("p"), "label")
    return out if keep_unlabelled else out.where(F.col("label").isNotNull())


def every_version(job: Job, measures: DataFrame) -> DataFrame:
    """One row per scored model version; without labelled rows its measures are null."""
    return job.table("model_scores").select("model_version").distinct().join(measures, "model_version", "left")


def bustout_evaluation_job(spark: SparkSession, data_dir: str, version: str = VERSION) -> DataFrame:
    """Threshold sweep with class metrics, AUC and Gini; appended to the
    evaluation table, exported as metrics JSON and recorded in lineage."""
    job = Job(spark, data_dir)
    report = E.classification_report(labelled_scores(job, version), ["model_version"])
    out = report.select("model_version", "probability_threshold", "tp", "fp", "tn", "fn", "precision_1",
                        "recall_1", "f1_1", "precision_0", "recall_0", "f1_0", "auc", "gini")
    out = sinks.materialize(out, job.out("staging", f"evaluation_{version}"))
    stamped = out.withColumn("evaluated_at", F.lit(RUN_AT).cast("timestamp"))
    sinks.append_new(stamped, job.out("evaluation"), ["model_version", "evaluated_at", "probability_threshold"])
    sinks.write_json_object(E.flatten_metrics(out), job.out("metrics", f"evaluation_{version}"))
    record_run(job, run_type="evaluate", model_id=None, model_version=version, as_of=None,
               outputs=["evaluation", f"metrics/evaluation_{version}"], run_at=RUN_AT)
    return out


def roc_curve_job(spark: SparkSession, data_dir: str, version: str = VERSION) -> DataFrame:
    return E.roc_curve(labelled_scores(Job(spark, data_dir), version), []).select("threshold", "fpr", "tpr")


def auc_gini_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return every_version(job, E.auc_gini(labelled_scores(job, None), ["model_version"])).fillna(0, ["n_pos", "n_neg"])


def binned_roc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini over 100 grid thresholds per version; ROC points are written."""
    job = Job(spark, data_dir)
    points, summary = E.binned_roc(labelled_scores(job, None), ["model_version"], 100)
    sinks.replace_partitions(points, job.out("roc_points"), ["model_version"])
    return every_version(job, summary)


def confusion_matrix_job(spark: SparkSession, data_dir: str, version: str = VERSION) -> DataFrame:
    return E.confusion_matrix(labelled_scores(Job(spark, data_dir), version), 0.5)


def threshold_predictions_job(spark: SparkSession, data_dir: str, version: str = VERSION,
                              threshold: float = 0.5) -> DataFrame:
    job = Job(spark, data_dir)
    rows = labelled_scores(job, version, keep_unlabelled=True)
    return rows.select("acct_no", "fc_agg_summary_date", F.col("label").alias("target"),
                       (F.col("p") >= threshold).cast("int").alias("prediction"), F.col("p").alias("probability"))


def export_evaluation_metrics_job(spark: SparkSession, data_dir: str, version: str = VERSION) -> DataFrame:
    job = Job(spark, data_dir)
    report = E.classification_report(labelled_scores(job, version), ["model_version"])
    flat = sinks.materialize(E.flatten_metrics(report), job.out("staging", f"metrics_{version}"))
    sinks.write_json_object(flat, job.out("metrics", f"flat_{version}"))
    return flat
