"""Structured Streaming jobs: ingesting feeds and scoring them as they arrive.

Every stream reads files as they land in a source folder, keeps its
progress in a checkpoint under the output lake, and writes through
``foreachBatch`` with an *idempotent keyed append*: each micro-batch is
deduplicated on its key and anti-joined with the keys already in the target
(reading only the target partitions the batch touches).  So

* a replay that arrives in a later batch than its first copy adds nothing,
  without keeping an ever-growing deduplication state in the stream;
* a batch re-run after a failure or restart adds nothing twice;
* late rows are kept whatever their delay (no watermark drops them).

Each job runs its stream until the available input is processed
(``availableNow``) and then returns the target table.  Run it again, or on a
schedule, to pick up new files: the checkpoint makes it continue where it
stopped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.functions.expressions import deterministic_id, entity_text, json_number, priority_band
from sentrix.operators import alerts as L
from sentrix.operators import forests as T
from sentrix.plans import forest_models as FM
from sentrix.plans import ingest, supervised
from sentrix.plans.alerting import audit_table
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.tables import table_path, with_instants


#: Crime type of alerts on login events, and the stream's table of decisions.
TAKEOVER = "account_takeover"
TAKEOVER_ALERT_SCHEMA = ("event_id long, acct_no long, alert_id string, status string, score double, priority string, "
                         "suppression_reason string, parent_alert_id string, received_ts timestamp, event_date date")


def stream_source(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the folder ``path``, with the schema of the files
    already there.  When ``path`` names one file, its folder is watched for
    files of that name."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not sinks.is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return with_instants(reader.option("pathGlobFilter", name).parquet(folder))
    return with_instants(reader.parquet(path))


def keyed_append(batch: DataFrame, target: str, key: list, partition_col: str | None = None) -> None:
    """Append the rows of ``batch`` whose key is not in ``target`` yet.

    With ``partition_col`` (a function of the key, such as the month of a
    transaction) the existing keys are read only from the partitions the
    batch has rows for.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(key)
    current = sinks.read_if_exists(spark, target, rows.schema)
    if current is not None:
        existing = current.select(*key, *([partition_col] if partition_col and partition_col not in key else []))
        if partition_col:
            parts = [r[0] for r in rows.select(partition_col).distinct().collect()]
            existing = existing.where(F.col(partition_col).isin(parts))
        rows = rows.join(existing.select(*key).distinct(), key, "left_anti")
    writer = rows.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(target)


def run_until_done(stream: DataFrame, checkpoint: str, process) -> None:
    """Process everything available now, one micro-batch at a time."""
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: process(batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# --------------------------------------------------------------------------
# Ingestion


def ingest_transactions(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Validated, deduplicated transactions appended to ``target``
    (partitioned by transaction month); invalid rows go to quarantine."""
    def process(batch):
        batch = batch.select(*ingest.TXN_COLUMNS)
        valid, rejects = sinks.split_valid(batch, ingest.txn_reject_reason())
        sinks.write_quarantine(rejects, quarantine)
        keyed_append(valid.withColumn("txn_month", F.date_format("txn_ts", "yyyy-MM")), target, ["txn_id"],
                     "txn_month")

    run_until_done(stream_source(spark, source, max_files), checkpoint, process)


def clean_logins(events: DataFrame) -> DataFrame:
    """Channel lower-cased and trimmed; user agent, language and MFA flag read
    from the attribute JSON (null when it is not JSON or lacks the key)."""
    attrs = F.from_json("attrs", "map<string,string>")
    return events.select(
        "event_id", "acct_no", "event_ts", "received_ts", "event_type",
        F.lower(F.trim("channel")).alias("channel"),
        F.try_element_at(attrs, F.lit("ua")).alias("user_agent"),
        F.try_element_at(attrs, F.lit("lang")).alias("lang"),
        F.try_element_at(attrs, F.lit("mfa")).try_cast("boolean").alias("mfa"),
        F.to_date("event_ts").alias("event_date"))


def ingest_logins(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    def process(batch):
        keyed_append(clean_logins(batch), target, ["event_id"], "event_date")

    run_until_done(stream_source(spark, source, max_files), checkpoint, process)


def alert_candidates(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                     model_version: str, as_of: str, threshold: float, max_files: int | None = None) -> None:
    """Candidates of one model version and date as scores arrive; rows whose
    score cannot be read are quarantined."""
    def process(batch):
        rows = batch.where((F.col("model_version") == model_version)
                           & (F.col("fc_agg_summary_date") == F.to_date(F.lit(as_of))))
        parsed = rows.withColumn("probability", json_number("score_result", "probability(1)"))
        bad = parsed.where(F.col("probability").isNull()).withColumn(
            "reject_reason", F.when(F.col("score_result").isNull(), "no score").otherwise("unreadable score"))
        sinks.write_quarantine(bad, quarantine)
        cands = parsed.where(F.col("probability") >= threshold).select(
            "acct_no", F.col("fc_agg_summary_date").alias("as_of_date"), "model_version", "probability")
        keyed_append(cands, target, ["acct_no", "as_of_date", "model_version"], "as_of_date")

    run_until_done(stream_source(spark, source, max_files), checkpoint, process)


# --------------------------------------------------------------------------
# Scoring


def score_snapshots(spark: SparkSession, source: str, party: DataFrame, forest: T.Forest, target: str,
                    checkpoint: str, max_files: int | None = None) -> None:
    """Snapshot rows joined to their party and scored with a stored forest,
    probability rounded half-even to two places."""
    own = set(party.columns)
    p = party.select([F.col(c).alias(f"p__{c}") for c in party.columns])

    def process(batch):
        s = batch.dropDuplicates(["acct_no", "fc_agg_summary_date"])
        s = s.select([F.col(c).alias(f"s__{c}") for c in s.columns])
        j = s.join(p, F.col("s__acct_no") == F.col("p__party_id"))
        rows = j.select(F.col("s__acct_no").alias("acct_no"), F.col("s__fc_agg_summary_date").alias("fc_agg_summary_date"),
                        *[F.col(f"p__{a}" if a in own else f"s__{a}").alias(a) for a in forest.attributes])
        scored = rows.select("acct_no", "fc_agg_summary_date",
                             F.bround(T.forest_probability(forest), 2).alias("probability"))
        keyed_append(scored, target, ["acct_no", "fc_agg_summary_date"], "fc_agg_summary_date")

    run_until_done(stream_source(spark, source, max_files), checkpoint, process)


def score_logins(spark: SparkSession, source: str, model: PipelineModel, target: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Login events scored for takeover with a model loaded once."""
    def process(batch):
        scored = supervised.score_logins(model, batch.dropDuplicates(["event_id"]))
        # A redelivery repeats its event time, so the event date keeps the
        # key check to the days a batch touches.
        keyed_append(scored.withColumn("event_date", F.to_date("event_ts")), target, ["event_id"], "event_date")

    run_until_done(stream_source(spark, source, max_files), checkpoint, process)


def takeover_alerts(spark: SparkSession, source: str, model: PipelineModel, alerts: DataFrame, suppressions: DataFrame,
                    target: str, checkpoint: str, threshold: float = 0.5, max_files: int | None = None) -> None:
    """Alert decisions on login events as they arrive, at most one open alert per account.

    An event that scores at least ``threshold`` is suppressed inside a mute
    window or while the account has an open alert, be it in ``alerts`` or
    raised by an earlier event of the stream.  The open alerts in ``target``
    are what the stream remembers of accounts, so its memory survives restarts
    and doesn't grow with quiet accounts.  Of several events of an account in
    one batch, the one with the smallest id opens the alert, so a batch that
    is run again after a failure decides as before.  Events without an account
    raise no alert.
    """
    schema = TAKEOVER_ALERT_SCHEMA

    def process(batch):
        events = batch.dropDuplicates(["event_id"])
        scored = (supervised.score_logins(model, events.where("acct_no is not null")).where(F.col("probability") >= threshold)
                  .join(events.select("event_id", "received_ts"), "event_id"))
        hits = sinks.materialize(L.event_suppressions(scored, alerts, suppressions, TAKEOVER), f"{target}_staging")
        known = sinks.read_if_exists(spark, target, schema)
        known = spark.createDataFrame([], schema) if known is None else known
        raised = (known.where("status = 'open'").join(hits.select("acct_no").distinct(), "acct_no", "left_semi")
                  .select("acct_no", F.col("event_id").alias("raised_by")))
        free = hits.where("muted_by is null and open_alert is null")
        first = (free.join(raised, "acct_no", "left_anti").groupBy("acct_no").agg(F.min("event_id").alias("raised_by")))
        # Decided before anything is written to the table that they depend on.
        openers = sinks.materialize(raised.unionByName(first), f"{target}_staging")
        ids = {c: deterministic_id(F.lit(supervised.TAKEOVER_VERSION), F.lit(TAKEOVER), F.col(c)) for c in ("event_id", "raised_by")}
        muted, elsewhere = F.col("muted_by").isNotNull(), F.col("open_alert").isNotNull()
        opens = ~muted & ~elsewhere & (F.col("event_id") == F.col("raised_by"))
        rows = hits.join(openers, "acct_no", "left").select(
            "event_id", "acct_no", ids["event_id"].alias("alert_id"), F.when(opens, "open").otherwise("suppressed").alias("status"),
            F.col("probability").alias("score"), F.when(opens, priority_band("probability")).alias("priority"),
            F.when(muted, L.REASON_MUTED).when(~opens, L.REASON_OPEN).alias("suppression_reason"),
            F.when(muted, F.col("muted_by")).when(elsewhere, F.col("open_alert")).when(~opens, ids["raised_by"]).alias("parent_alert_id"),
            "received_ts", F.to_date("event_ts").alias("event_date"))
        keyed_append(rows, target, ["event_id"], "event_date")

    run_until_done(stream_source(spark, source, max_files), checkpoint, process)


def takeover_ledger(rows: DataFrame, columns: list, threshold: float = 0.5) -> DataFrame:
    """Alert-ledger rows of the stream's decisions."""
    values = {
        "alert_id": F.col("alert_id"), "status": F.col("status"), "crime_type": F.lit(TAKEOVER),
        "model_id": F.lit(supervised.TAKEOVER_MODEL_ID), "model_version": F.lit(supervised.TAKEOVER_VERSION),
        "object_type": F.lit("account"), "object_id": entity_text("acct_no"), "as_of_date": F.col("event_date"),
        "opened_at": F.col("received_ts"), "score": F.col("score"), "decision_threshold": F.lit(threshold),
        "priority": F.col("priority"), "description": F.lit("account takeover suspected at login")}
    kinds = {"closed_at": "timestamp"}
    return rows.select(*[values.get(c, F.lit(None).cast(kinds.get(c, "string"))).alias(c) for c in columns])


# --------------------------------------------------------------------------
# Jobs over the input folder


def stream_ingest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    target = job.out("streams", "transactions")
    ingest_transactions(spark, table_path(data_dir, "party_txn"), target, job.out("quarantine", "party_txn_stream"),
                        job.out("streams", "_checkpoints", "transactions"))
    return spark.read.parquet(target).select("txn_id", "party_id", "txn_ts", "posted_ts", "txn_type", "amount",
                                             "currency")


def stream_ingest_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    target = job.out("streams", "logins")
    ingest_logins(spark, table_path(data_dir, "login_events"), target, job.out("streams", "_checkpoints", "logins"))
    return spark.read.parquet(target).select("event_id", "acct_no", "event_ts", "received_ts", "event_type",
                                             "channel", "user_agent", "lang", "mfa")


def stream_alert_candidates_job(spark: SparkSession, data_dir: str, model_version: str = "bo_rf_v3",
                                as_of: str = "2020-12-31", threshold: float = 0.5) -> DataFrame:
    job = Job(spark, data_dir)
    target = job.out("streams", "alert_candidates")
    alert_candidates(spark, table_path(data_dir, "model_scores"), target, job.out("quarantine", "model_scores_stream"),
                     job.out("streams", "_checkpoints", "alert_candidates"), model_version, as_of, threshold)
    return (spark.read.parquet(target)
            .where((F.col("model_version") == model_version) & (F.col("as_of_date") == F.to_date(F.lit(as_of))))
            .select("acct_no", "as_of_date", "model_version", "probability"))


def stream_score_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    target = job.out("streams", "forest_scores")
    score_snapshots(spark, table_path(data_dir, "feature_snapshot"), job.table("party"), FM.load_forest(job),
                    target, job.out("streams", "_checkpoints", "forest_scores"))
    return spark.read.parquet(target).select("acct_no", "fc_agg_summary_date", "probability")


def takeover_stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    target = job.out("streams", "takeover_scores")
    score_logins(spark, table_path(data_dir, "login_events"), supervised.takeover_model(spark, data_dir), target,
                 job.out("streams", "_checkpoints", "takeover_scores"))
    return spark.read.parquet(target).select("event_id", "acct_no", "event_ts", "probability")


def stream_takeover_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takeover alerts on the login events that arrived; also kept as a ledger
    with an audit row per suppressed alert."""
    job = Job(spark, data_dir)
    target, history = job.out("streams", "takeover_alerts"), job.table("alert_history")
    takeover_alerts(spark, table_path(data_dir, "login_events"), supervised.takeover_model(spark, data_dir), history,
                    job.table("alert_suppression"), target, job.out("streams", "_checkpoints", "takeover_alerts"))
    rows = spark.read.schema(TAKEOVER_ALERT_SCHEMA).parquet(target)
    sinks.append_new(takeover_ledger(rows, history.columns), job.out("takeover_alerts"), ["alert_id"])
    audit = rows.where("status = 'suppressed'").select("alert_id", "parent_alert_id", "acct_no", "suppression_reason", "received_ts")
    sinks.append_new(audit, job.out(audit_table("takeover_alerts")), ["alert_id"])
    return rows.drop("received_ts", "event_date")
