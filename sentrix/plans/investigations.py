"""Jobs for investigators: where the money of confirmed offenders went, and
which open alerts to look at first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import features as FE
from sentrix.operators import models as M
from sentrix.operators import money_trail
from sentrix.operators.ordered import cumulative_before
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.lineage import save_model

TRIAGE_MODEL_ID = "alert_triage_forest"
TRIAGE_VERSION = "triage_rf_v1"
TRIAGE_FOREST = M.ForestParams(num_trees=100, max_depth=4, feature_subset="3", seed=42)


def trace_illicit_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every party that money of confirmed offenders could have reached, with the transfer that brought it.

    Offenders are the parties of alerts that analysts confirmed, from the
    alert's as-of date on."""
    job = Job(spark, data_dir)
    confirmed = (job.table("alert_history").where(F.col("resolution") == "true_positive")
                 .groupBy(F.trim("object_id").alias("ref")).agg(F.min("as_of_date").cast("timestamp").alias("reached_at")))
    offenders = (job.table("party").select("party_id", F.col("party_id").cast("string").alias("ref"))
                 .join(confirmed, "ref").select("party_id", "reached_at"))
    return money_trail.trace(offenders, money_trail.transfers(job.table("party_txn")),
                             lambda df, name: sinks.materialize(df, job.out("staging", f"money_trail_{name}")))


def alert_triage_job(spark: SparkSession, data_dir: str, model_version: str = TRIAGE_VERSION) -> DataFrame:
    """Open alerts of each crime type in the order in which analysts would most likely confirm them.

    A forest learns from resolved alerts, by their score and the account's
    features at the time; it is registered under ``model_version``.  Without
    the account's snapshot, or any resolved alert, the probability is null and
    the score decides."""
    job = Job(spark, data_dir)
    spec = FE.resolve_feature_spec(job.table("feature_catalog"), 201, 1)
    inputs = ["score", *[c for c in spec.numeric if c != "score"]]
    snaps = (FE.fill_missing(job.snapshots(), spec.numeric)
             .select(F.col("acct_no").cast("string").alias("ref"), F.col("fc_agg_summary_date").alias("as_of_date"),
                     F.lit(True).alias("known"), *spec.numeric))
    alerts = (job.table("alert_history").where("status = 'open' or (status = 'closed' and resolution is not null)")
              .select("alert_id", "crime_type", "status", "score", F.trim("object_id").alias("ref"), "as_of_date",
                      (F.col("resolution") == "true_positive").cast("int").alias("target")))
    rows = sinks.materialize(alerts.join(snaps, ["ref", "as_of_date"], "left"), job.out("staging", "triage_rows"))
    resolved = rows.where("status = 'closed' and known").select("alert_id", "target", *inputs)
    queue = rows.where("status = 'open'")
    if resolved.isEmpty():
        scored = queue.select("alert_id", F.lit(None).cast("double").alias("probability"))
    else:
        model = M.train_random_forest(M.in_fixed_order(resolved, ["alert_id"]), inputs, "target", TRIAGE_FOREST)
        save_model(job, model, TRIAGE_MODEL_ID, model_version, 201, 1, extras={"inputs": inputs})
        scored = M.positive_probability(model, queue.where("known"), ["alert_id"])
    order = {"_unlikely": F.coalesce(-F.col("probability"), F.lit(1.0)), "_low": -F.col("score"), "_one": F.lit(1)}
    ranked = (queue.select("alert_id", "crime_type", "score").join(scored, "alert_id", "left").withColumns(order))
    return (cumulative_before(ranked, ["crime_type"], ["_unlikely", "_low", "alert_id"], ["_one"])
            .select("alert_id", "crime_type", "score", "probability", (F.col("before__one") + 1).cast("long").alias("queue_rank")))
