"""The bust-out fraud model: training set, forest, registry, scoring,
evaluation and explanation.

Training set: entity labels of the coded feature set -> every positive
account plus an exact seeded sample of negatives for the target rate ->
those accounts' whole snapshot history -> the label one snapshot later as
the target -> each account's latest snapshot held out as the scoring set ->
incomplete rows dropped -> categoricals one-hot encoded
with levels learned from the training rows -> numeric matrix -> exact
seeded train/test split.

The forest is a Spark random forest (10 trees, depth 4, square-root feature
sampling), registered with its feature set and encoding; scoring loads it
by version.  Explanations are exact Shapley values of the forest's
probability against a seeded background sample of training rows.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import datasets as D
from sentrix.operators import evaluation as E
from sentrix.operators import features as FE
from sentrix.operators import models as M
from sentrix.operators.explain import tree_shapley
from sentrix.operators.forests import collect_forest
from sentrix.plans.context import Job
from sentrix.sources import sinks
from sentrix.sources.lineage import fill_evaluation, load_model, record_run, registered, save_model

SET_ID, SET_VERSION = 201, 1
MODEL_ID = "bust_out_forest"
MODEL_VERSION = "bo_rf_spark_v1"
AS_OF = "2020-12-31"
RUN_AT = "2021-01-02 00:00:00"
RATE, HORIZON, TEST_SIZE, SEED = 0.5, 1, 0.2, 42
THRESHOLD = 0.5
BACKGROUND_ROWS = 100
BACKTEST_CUTOFFS = ["2020-06-30", "2020-07-31", "2020-08-31", "2020-09-30", "2020-10-31", "2020-11-30"]
CONCURRENT_BACKTESTS = 3
FOREST = M.ForestParams(num_trees=10, max_depth=4, feature_subset="sqrt", seed=SEED)
KEYS = ["acct_no", "fc_agg_summary_date"]


def spec_of(job: Job) -> FE.FeatureSpec:
    return FE.resolve_feature_spec(job.table("feature_catalog"), SET_ID, SET_VERSION)


def training_set(spark: SparkSession, data_dir: str, rate: float = RATE, horizon: int = HORIZON,
                 test_size: float = TEST_SIZE, seed: int = SEED, until: str | None = None):
    """(rows, encoders, feature columns): every prepared row with ``split``
    'train', 'test' or 'score', the id and date, ``target`` (0/1, null for
    'score' rows) and the numeric model inputs.  With ``until``, snapshots
    after that date don't exist yet."""
    job = Job(spark, data_dir)
    spec = spec_of(job)
    snaps = job.snapshots()
    if until is not None:
        snaps = snaps.where(F.col("fc_agg_summary_date") <= F.to_date(F.lit(until)))
    labels = D.entity_labels(snaps, spec.id_column, spec.label)
    chosen = D.balance_classes(labels, rate, seed, spec.id_column, spec.label)
    history = D.sampled_history(snaps.select(*KEYS, *spec.features, spec.label), chosen, spec.id_column)
    shifted = D.forward_label(history, horizon, spec.id_column, "fc_agg_summary_date", spec.label, "target_yn")
    # Rows that lack a feature or their current label are dropped; a future
    # label may be unknown.  Each account's latest remaining snapshot is the
    # one to score, and the rest need their future label to train on.
    complete = shifted.na.drop(how="any", subset=[*spec.features, spec.label])
    held = D.holdout_latest(complete, spec.id_column, "fc_agg_summary_date")
    scoring = held.where(F.col("is_holdout"))
    training = FE.clean_rows(held.where(~F.col("is_holdout")), dedupe=True)
    flagged = sinks.materialize(training.unionByName(scoring.dropDuplicates()),
                                job.out("staging", "bustout_prepared"))
    levels = FE.category_levels(flagged.where(~F.col("is_holdout")), spec.categorical, trim=False)
    encoders = FE.collect_levels(levels)
    encoded = FE.one_hot(flagged, encoders)
    inputs = spec.numeric + FE.one_hot_columns(encoders)
    matrix = encoded.select(*KEYS, "is_holdout", FE.yes_no_label("target_yn").alias("target"),
                            *[F.col(c).cast("double").alias(c) for c in inputs])
    train_pool = matrix.where(~F.col("is_holdout"))
    split = D.row_split(train_pool, test_size, seed, KEYS)
    rows = (split.select(*KEYS, F.when(F.col("is_test"), "test").otherwise("train").alias("split"), "target", *inputs)
            .unionByName(matrix.where(F.col("is_holdout")).select(
                *KEYS, F.lit("score").alias("split"), F.lit(None).cast("int").alias("target"), *inputs)))
    return rows, encoders, inputs


def encode_for_scoring(rows: DataFrame, spec: FE.FeatureSpec, encoders: dict, inputs: list) -> DataFrame:
    """Snapshot rows as model inputs with the stored encoding; rows with a
    missing feature are left out."""
    complete = rows.na.drop(how="any", subset=spec.features)
    encoded = FE.one_hot(complete, encoders)
    return encoded.select(*KEYS, *[F.col(c).cast("double").alias(c) for c in inputs])


def background(rows: DataFrame, n: int = BACKGROUND_ROWS, seed: int = SEED) -> DataFrame:
    """Exactly min(n, rows) training rows in seeded hash order."""
    chosen = D.first_n_in_hash_order(rows.select(F.concat_ws("|", *KEYS).alias("_k")), "_k", n, seed)
    return rows.join(chosen, F.concat_ws("|", *KEYS) == F.col("_k"), "left_semi")


def train(spark: SparkSession, data_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Build the training set, fit and register the forest, store the test
    split, write global Shapley values and record the run.  Returns the
    holdout rows with their probability of a future bust-out."""
    job = Job(spark, data_dir)
    rows, encoders, inputs = training_set(spark, data_dir)
    # Each training is a version of its own; readers take the newest.
    rows = spark.read.parquet(sinks.write_version(rows, job.out("training_sets", model_version)))
    train_rows = rows.where(F.col("split") == "train")
    model = M.train_random_forest(train_rows, inputs, "target", FOREST)
    save_model(job, model, MODEL_ID, model_version, SET_ID, SET_VERSION,
               extras={"encoders": encoders, "inputs": inputs, "horizon": HORIZON, "rate": RATE})
    sinks.replace_partition(rows.where(F.col("split") == "test").select(*KEYS, "target"), job.out("test_splits"),
                            model_version=model_version)
    forest = collect_forest(M.spark_forest_table(spark, registered(job, model_version)["model_path"], inputs))
    explainer = tree_shapley(background(train_rows), forest, inputs)
    values = explainer.explain(train_rows, KEYS)
    glob = values.groupBy("feature").agg(F.avg("shap_value").alias("mean_value"),
                                         F.avg(F.abs("shap_value")).alias("mean_abs_value"))
    sinks.replace_partition(glob, job.out("global_shapley"), model_version=model_version)
    record_run(job, run_type="train", model_id=MODEL_ID, model_version=model_version, as_of=None,
               outputs=["model_registry", "training_sets", "test_splits", "global_shapley"], run_at=RUN_AT)
    holdout = rows.where(F.col("split") == "score")
    return M.positive_probability(model, holdout, KEYS)


def registered_model(spark: SparkSession, data_dir: str, model_version: str = MODEL_VERSION):
    """(model, extras) of the registered version, training it first if the
    registry lacks it."""
    job = Job(spark, data_dir)
    try:
        return load_model(job, model_version, PipelineModel)
    except LookupError:
        train(spark, data_dir, model_version)
        return load_model(job, model_version, PipelineModel)


def score(spark: SparkSession, data_dir: str, as_of: str = AS_OF, model_version: str = MODEL_VERSION,
          threshold: float = THRESHOLD) -> DataFrame:
    """Probability and thresholded prediction per account of one date."""
    job = Job(spark, data_dir)
    model, extras = registered_model(spark, data_dir, model_version)
    rows = encode_for_scoring(job.snapshots(as_of), spec_of(job), extras["encoders"], extras["inputs"])
    scored = M.positive_probability(model, rows, KEYS)
    record_run(job, run_type="score", model_id=MODEL_ID, model_version=model_version, as_of=as_of,
               outputs=["bustout_scores"], run_at=RUN_AT)
    return scored.select("acct_no", "probability", (F.col("probability") >= threshold).cast("int").alias("prediction"))


def tested_rows(spark: SparkSession, data_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """The test rows stored at the version's latest training, with ``target`` and ``probability``."""
    model, _ = registered_model(spark, data_dir, model_version)
    rows = sinks.read_current(spark, Job(spark, data_dir).out("training_sets", model_version)).where(F.col("split") == "test")
    return M.positive_probability(model, rows, [*KEYS, "target"])


def evaluate(spark: SparkSession, data_dir: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Threshold sweep with class metrics, AUC and Gini on the stored test
    split; takes the version's place in the evaluation table and is filled into
    the lineage of the training run and of this one."""
    job = Job(spark, data_dir)
    scored = tested_rows(spark, data_dir, model_version).select(
        F.lit(model_version).alias("model_version"), F.col("probability").alias("p"), F.col("target").alias("label"))
    report = sinks.materialize(E.classification_report(scored, ["model_version"]),
                               job.out("staging", f"evaluation_{model_version}"))
    sinks.replace_partition(report.drop("model_version").withColumn("evaluated_at", F.lit(RUN_AT).cast("timestamp")),
                            job.out("model_evaluation"), model_version=model_version)
    sinks.write_json_object(E.flatten_metrics(report), job.out("metrics", f"evaluation_{model_version}"))
    record_run(job, run_type="evaluate", model_id=MODEL_ID, model_version=model_version, as_of=None,
               outputs=["model_evaluation"], run_at=RUN_AT)
    fill_evaluation(job, model_version, "model_evaluation")
    return report


def backtest(spark: SparkSession, data_dir: str, cutoffs: list) -> DataFrame:
    """What the model would have said at each past date, trained on nothing later.

    Rows: accounts with a complete snapshot at the cut-off and a later label,
    which is the ``target``, with the ``probability`` of that cut-off's model
    and the ``auc`` over them all.  Both are null where the snapshots up to the
    cut-off hold too little to train on.  No model is registered.
    """
    job = Job(spark, data_dir)
    spec = spec_of(job)
    later = D.forward_label(job.snapshots().select(*KEYS, *spec.features, spec.label), 1, spec.id_column,
                            "fc_agg_summary_date", spec.label, "next_label")
    rows = (later.where(F.col("fc_agg_summary_date").cast("string").isin(cutoffs))
            .na.drop(how="any", subset=[*spec.features, spec.label])
            .withColumn("target", FE.yes_no_label("next_label")).where(F.col("target").isNotNull()))
    rows = sinks.materialize(rows, job.out("staging", "backtest_rows"))

    def scored(cutoff: str) -> DataFrame:
        prepared, encoders, inputs = training_set(spark, data_dir, until=cutoff)
        known = sinks.materialize(prepared.where(F.col("split") == "train"), job.out("staging", "backtest_training"))
        now = rows.where(F.col("fc_agg_summary_date") == F.to_date(F.lit(cutoff)))
        if known.select("target").where(F.col("target").isNotNull()).distinct().count() < 2:
            return now.select(*KEYS, "target", F.lit(None).cast("double").alias("probability"))
        model = M.train_random_forest(M.in_fixed_order(known, KEYS), inputs, "target", FOREST)
        encoded = encode_for_scoring(now, spec, encoders, inputs).join(now.select(*KEYS, "target"), KEYS)
        return M.positive_probability(model, encoded, [*KEYS, "target"])

    with ThreadPoolExecutor(max_workers=CONCURRENT_BACKTESTS) as pool:
        parts = list(pool.map(scored, cutoffs))
    result = sinks.materialize(reduce(DataFrame.unionByName, parts), job.out("staging", "backtest_scores"))
    auc = E.auc_gini(result.where(F.col("probability").isNotNull()).select(
        "fc_agg_summary_date", F.col("probability").alias("p"), F.col("target").alias("label")), ["fc_agg_summary_date"])
    return (result.join(F.broadcast(auc.select("fc_agg_summary_date", "auc")), "fc_agg_summary_date", "left")
            .select(F.col("fc_agg_summary_date").alias("cutoff_date"), "acct_no", "target", "probability", "auc"))


def explain_high_risk(spark: SparkSession, data_dir: str, as_of: str = AS_OF, model_version: str = MODEL_VERSION,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Shapley values of the probability for accounts scoring at or above the
    threshold (filtered before the costly step), one row per (account, model
    input); also written as ``<feature>_exp`` columns joined to the scores."""
    job = Job(spark, data_dir)
    model, extras = registered_model(spark, data_dir, model_version)
    inputs = extras["inputs"]
    rows = encode_for_scoring(job.snapshots(as_of), spec_of(job), extras["encoders"], inputs)
    scored = model.transform(rows).select(*KEYS, *inputs, vector_to_array("probability")[1].alias("probability"))
    risky = scored.where(F.col("probability") >= threshold)
    train_rows = sinks.read_current(spark, job.out("training_sets", model_version)).where(F.col("split") == "train")
    forest = collect_forest(M.spark_forest_table(spark, registered(job, model_version)["model_path"], inputs))
    explainer = tree_shapley(background(train_rows), forest, inputs)
    values = sinks.materialize(explainer.explain(risky, ["acct_no", "probability"]),
                               job.out("staging", f"high_risk_{model_version}"))
    wide = (values.groupBy("acct_no", "probability")
            .pivot("feature", inputs).agg(F.first("shap_value"))
            .select("acct_no", "probability", *[F.col(f).alias(f"{f}_exp") for f in inputs]))
    sinks.replace_partition(wide, job.out("bustout_explanations"), model_version=model_version)
    return values.select("acct_no", "feature", "shap_value")


def metadata(spark: SparkSession, data_dir: str, model_version: str = MODEL_VERSION) -> dict:
    job = Job(spark, data_dir)
    row = registered(job, model_version)
    return {"model_id": row["model_id"], "featureset": (row["featureset_id"], row["featureset_version"]),
            **json.loads(row["extras"] or "{}")}


# --------------------------------------------------------------------------
# Jobs


def bustout_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = training_set(spark, data_dir)
    return rows


def bustout_forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train(spark, data_dir)


def bustout_model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered model's scores of its stored test rows, each with the AUC over all of them."""
    auc = evaluate(spark, data_dir).select("auc").limit(1)
    rows = tested_rows(spark, data_dir).withColumn("prediction", (F.col("probability") >= THRESHOLD).cast("int"))
    return E.join_per_group(rows, auc, []).select(*KEYS, "target", "probability", "prediction", "auc")


def bustout_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model replayed at six month ends, each time trained on what was known then."""
    return backtest(spark, data_dir, BACKTEST_CUTOFFS)


def bustout_batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(spark, data_dir)


def bustout_explain_high_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_high_risk(spark, data_dir)
