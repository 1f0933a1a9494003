"""Jobs over a stored forest of JSON trees (the in-database forest model).

The forest table holds one nested JSON tree per row.  Jobs flatten it to a
node table, score parties with it (party attributes joined to their
snapshot of the as-of date), evaluate it on the test split, pick
explanation cohorts and explain its probability with exact Shapley values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrix.operators import cohorts as C
from sentrix.operators import evaluation as E
from sentrix.operators import forests as T
from sentrix.operators.explain import class_shapley, tree_shapley
from sentrix.operators.features import category_levels, collect_levels
from sentrix.plans.context import Job
from sentrix.sources import sinks

MODEL_VERSION = "aml_df_1"
AS_OF = "2020-12-31"
RUN_AT = "2021-01-02 00:00:00"
EXPLAIN_DATE = "2021-01-02"
THRESHOLD = 0.5


def trees(job: Job) -> DataFrame:
    return job.table("forest_trees").dropDuplicates(["model_version", "tree_id"])


def node_rows(job: Job, model_version: str | None = None) -> DataFrame:
    t = trees(job)
    if model_version is not None:
        t = t.where(F.col("model_version") == model_version)
    return T.json_tree_nodes(t)


def load_forest(job: Job, model_version: str = MODEL_VERSION) -> T.Forest:
    return T.collect_forest(T.json_forest_table(node_rows(job, model_version)))


def feature_rows(job: Job, attrs: list, as_of: str = AS_OF) -> DataFrame:
    """Parties joined to their snapshot of ``as_of`` (parties without one are
    dropped): party_id, bust_out and every attribute, read from party when
    party has that column, else from the snapshot."""
    party = job.table("party")
    snap = job.snapshots(as_of)
    p = party.select([F.col(c).alias(f"p__{c}") for c in party.columns])
    s = snap.select([F.col(c).alias(f"s__{c}") for c in snap.columns])
    j = p.join(s, F.col("p__party_id") == F.col("s__acct_no"))
    own = set(party.columns)
    return j.select(F.col("p__party_id").alias("party_id"), F.col("p__bust_out").alias("bust_out"),
                    *[F.col(f"p__{a}" if a in own else f"s__{a}").alias(a) for a in attrs if a != "bust_out"])


def scored_rows(job: Job, forest: T.Forest, as_of: str = AS_OF) -> DataFrame:
    rows = feature_rows(job, forest.attributes, as_of)
    return rows.withColumn("probability", T.forest_probability(forest))


def predictions(job: Job, forest: T.Forest, as_of: str = AS_OF, threshold: float = THRESHOLD) -> DataFrame:
    """Test-split predictions: target, prediction, confidence, P(1), plus attributes."""
    test = job.table("train_split").where(F.col("is_in_train") == 0).select(F.col("instance_id").alias("party_id"))
    rows = scored_rows(job, forest, as_of).join(test, "party_id", "left_semi")
    pred = (F.col("probability") >= threshold).cast("int")
    conf = F.when(pred == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return rows.select(
        F.col("party_id").alias("instance_id"), F.col("bust_out").cast("int").alias("target"),
        pred.alias("prediction"), conf.alias("confidence"),
        # Confidence turned back into P(1): 1 - confidence for a predicted 0.
        F.when(pred == 0, F.col("probability")).otherwise(conf).alias("positive_probability"),
        *forest.attributes)


# --------------------------------------------------------------------------
# Jobs


def forest_nodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_rows(Job(spark, data_dir))


def score_forest_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return scored_rows(job, load_forest(job)).select("party_id", "probability")


def split_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.split_importance(node_rows(Job(spark, data_dir), MODEL_VERSION))


def forest_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return predictions(job, load_forest(job)).select(
        "instance_id", "target", "prediction", "confidence", "positive_probability")


def forest_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned-ROC AUC and Gini plus confusion counts at 0.5, in one row;
    also written as a metrics JSON object."""
    job = Job(spark, data_dir)
    preds = predictions(job, load_forest(job))
    preds = sinks.materialize(preds.select("instance_id", "target", "prediction", "positive_probability"),
                              job.out("staging", f"forest_predictions_{MODEL_VERSION}"))
    scored = preds.select(F.col("positive_probability").alias("p"), F.col("target").alias("label"))
    _, summary = E.binned_roc(scored.withColumn("g", F.lit(1)), ["g"], 100)
    counts = scored.withColumn("g", F.lit(1)).groupBy("g").agg(
        *[F.count_if(((F.col("p") >= THRESHOLD) == F.lit(pred)) & (F.col("label") == lab)).alias(name)
          for name, pred, lab in (("tp", True, 1), ("fp", True, 0), ("tn", False, 0), ("fn", False, 1))])
    base = scored.select(F.lit(1).alias("g")).limit(1)
    out = (base.join(summary, "g", "left").join(counts, "g", "left")
           .select("auc", "gini", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("tp", "fp", "tn", "fn")]))
    out = sinks.materialize(out, job.out("forest_evaluation", MODEL_VERSION))
    metrics = out.select(F.explode(F.array(*[
        F.struct(F.lit(c.upper() if c in ("auc", "gini") else c).alias("metric_name"),
                 F.col(c).cast("double").alias("value")) for c in out.columns])).alias("m")).select("m.*")
    sinks.write_json_object(metrics, job.out("metrics", f"forest_{MODEL_VERSION}"))
    return out


def true_negative_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    return C.true_negative_extremes(predictions(job, load_forest(job)), "count", 10, ("top",)).select(
        "instance_id", "confidence", "cohort")


def outcome_cohorts_job(spark: SparkSession, data_dir: str, groups=("TP", "FN", "FP")) -> DataFrame:
    job = Job(spark, data_dir)
    forest = load_forest(job)
    preds = predictions(job, forest)
    extra = [c for c in ("credit_limit", "risk_rating", "util_ratio") if c not in forest.attributes]
    if extra:
        more = feature_rows(job, extra).select(F.col("party_id").alias("instance_id"), *extra)
        preds = preds.join(more, "instance_id")
    return C.outcome_cohorts(preds, list(groups)).select(
        "instance_id", "cohort", "target", "prediction", F.col("credit_limit").cast("double"),
        F.col("risk_rating").cast("int"), F.col("util_ratio").cast("double"))


# --------------------------------------------------------------------------
# Explanations


def stored_predictions(job: Job, forest: T.Forest) -> DataFrame:
    """Test-split predictions computed once and read back, for jobs that use
    them both as a background set and to pick a cohort."""
    return sinks.materialize(predictions(job, forest), job.out("staging", f"predictions_{MODEL_VERSION}"))


def tn_cohort(preds: DataFrame) -> DataFrame:
    """The ten most confident true negatives with their attribute values."""
    return C.true_negative_extremes(preds, "count", 10, ("top",))


def explain_forest_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley values of the TN cohort against the whole test split; the
    attribution table of the model version is replaced."""
    job = Job(spark, data_dir)
    forest = load_forest(job)
    preds = stored_predictions(job, forest)
    explainer = tree_shapley(preds, forest)
    values = explainer.explain(tn_cohort(preds), ["instance_id"])
    return sinks.replace_partition(values.select("instance_id", "feature", "shap_value"), job.out("shap_values"),
                                   model_version=MODEL_VERSION)


def global_shapley_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed and absolute mean Shapley value per feature over the training
    split, against the TN cohort as background."""
    job = Job(spark, data_dir)
    forest = load_forest(job)
    explainer = tree_shapley(tn_cohort(predictions(job, forest)), forest)
    train = job.table("train_split").where(F.col("is_in_train") == 1).select(F.col("instance_id").alias("party_id"))
    rows = feature_rows(job, forest.attributes).join(train, "party_id", "left_semi")
    values = explainer.explain(rows, ["party_id"])
    return values.groupBy("feature").agg(F.avg("shap_value").alias("mean_value"),
                                         F.avg(F.abs("shap_value")).alias("mean_abs_value"))


def explain_high_risk_job(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Shapley values only for parties scoring at or above the threshold
    (filtered before the costly step), stored with version and run time."""
    job = Job(spark, data_dir)
    forest = load_forest(job)
    explainer = tree_shapley(tn_cohort(predictions(job, forest)), forest)
    risky = scored_rows(job, forest).where(F.col("probability") >= threshold)
    values = explainer.explain(risky, ["party_id", "probability"])
    stamped = values.select("party_id", "probability", "feature", "shap_value",
                            F.lit(RUN_AT).cast("timestamp").alias("explained_at"))
    return sinks.replace_partition(stamped, job.out("high_risk_explanations"),
                                   model_version=MODEL_VERSION).drop("explained_at")


def explain_decisions_job(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """What puts parties in the high-risk class: Shapley values of the decision
    itself rather than the probability, against the TN cohort; stored with
    version and run time."""
    job = Job(spark, data_dir)
    forest = load_forest(job)
    risky = sinks.materialize(scored_rows(job, forest).where(F.col("probability") >= threshold),
                              job.out("staging", f"high_risk_rows_{MODEL_VERSION}"))
    values = class_shapley(risky, forest, tn_cohort(predictions(job, forest)), ["party_id"], threshold)
    return sinks.replace_partition(values.withColumn("explained_at", F.lit(RUN_AT).cast("timestamp")),
                                   job.out("decision_explanations"), model_version=MODEL_VERSION).drop("explained_at")


def pack_explanations(values: DataFrame, rows: DataFrame, features: list, categorical: dict,
                      id_col: str = "instance_id") -> DataFrame:
    """One row per instance: ``attributions`` maps '<feature>_attrb' to its
    Shapley value, ``feature_values`` maps each feature to its value as a
    number (categorical values as their stored code)."""
    attrs = values.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat(F.col("feature"), F.lit("_attrb")), F.col("shap_value")))).alias("attributions"))

    def number(f):
        if f in categorical:
            mapping = F.create_map(*[x for i, v in enumerate(categorical[f]) for x in (F.lit(v), F.lit(float(i)))])
            return F.try_element_at(mapping, F.trim(F.col(f).cast("string")))
        return F.col(f).cast("double")

    vals = rows.select(id_col, F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                                                 F.array(*[number(f) for f in features])).alias("feature_values"))
    return attrs.join(vals, id_col)


def unpack_explanations(packed: DataFrame, id_col: str = "instance_id") -> DataFrame:
    """Inverse of ``pack_explanations``: (id, feature, shap_value, feature_value)."""
    a = packed.select(id_col, F.explode("attributions").alias("k", "shap_value")).select(
        id_col, F.regexp_replace("k", "_attrb$", "").alias("feature"), "shap_value")
    v = packed.select(id_col, F.explode("feature_values").alias("feature", "feature_value"))
    return a.join(v, [id_col, "feature"], "left")


def pack_explanations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    job = Job(spark, data_dir)
    forest = load_forest(job)
    preds = stored_predictions(job, forest)
    explainer = tree_shapley(preds, forest)
    cohort = tn_cohort(preds)
    values = explainer.explain(cohort, ["instance_id"])
    party_cols = set(job.table("party").columns)
    cats = [a for a in forest.attributes if a in forest.categorical_attributes()]
    levels = collect_levels(category_levels(job.table("party").select(*[c for c in cats if c in party_cols]),
                                            [c for c in cats if c in party_cols]))
    snap_cats = [c for c in cats if c not in party_cols]
    if snap_cats:
        levels.update(collect_levels(category_levels(job.snapshots(), snap_cats)))
    packed = pack_explanations(values, cohort, forest.attributes, levels)
    return packed.select("instance_id", F.lit(MODEL_VERSION).alias("model_version"),
                         F.to_date(F.lit(EXPLAIN_DATE)).alias("explain_date"), "attributions", "feature_values")


def explain_cached(requests: DataFrame, cache_path: str, explain, explained_at: str,
                   keys=("instance_id", "model_version", "explain_date")) -> DataFrame:
    """Serve explanations for a table of requests from a cache.

    ``requests`` holds one row per key (plus the attributes ``explain``
    needs); ``explain(rows, keys)`` returns long rows (keys, feature,
    shap_value) for the requests the cache lacks.  For a key explained more
    than once, the newest explanation is served.  New explanations are
    appended to the cache, so a repeated request is computed once.
    """
    keys = list(keys)
    spark = requests.sparkSession
    cache = sinks.read_if_exists(spark, cache_path)
    if cache is None:
        missing = requests
        served = None
    else:
        wanted = cache.join(requests.select(*keys).distinct(), keys, "left_semi")
        newest = wanted.groupBy(*keys).agg(F.max("explained_at").alias("explained_at"))
        served = wanted.join(newest, [*keys, "explained_at"], "left_semi")
        missing = requests.join(newest.select(*keys), keys, "left_anti")
    fresh = explain(missing.dropDuplicates(keys), keys).select(
        *keys, "feature", "shap_value", F.lit(explained_at).cast("timestamp").alias("explained_at"))
    fresh = sinks.materialize(fresh, f"{cache_path}_staging")
    fresh.write.mode("append").partitionBy("model_version").parquet(cache_path)
    out = fresh if served is None else served.select(*fresh.columns).unionByName(fresh)
    return out


def explain_cached_job(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Explanation requests for every party scoring at or above the threshold
    on 2020-12-31, served from the explanation cache; missing ones are
    computed against all scored parties as background and cached."""
    job = Job(spark, data_dir)
    forest = load_forest(job)
    scored = scored_rows(job, forest)
    explainer = tree_shapley(scored, forest)
    requests = scored.where(F.col("probability") >= threshold).select(
        F.col("party_id").alias("instance_id"), F.lit(MODEL_VERSION).alias("model_version"),
        F.to_date(F.lit(EXPLAIN_DATE)).alias("explain_date"), *forest.attributes)
    out = explain_cached(requests, job.out("explanation_cache"), explainer.explain, RUN_AT)
    return out.select("instance_id", "model_version", "explain_date", "feature", "shap_value")
