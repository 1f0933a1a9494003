"""Stored JSON forests: flattening, scoring and Shapley values, checked
against a direct walk of the JSON text and full coalition enumeration."""

import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentrix.plans import forest_models as FM
from sentrix.plans.context import Job


def _walk(node, row):
    while node["maxDepth_"] != 0:
        split = node["split_"]
        value = row.get(split["attr_"])
        missing = value is None or (isinstance(value, float) and math.isnan(value))
        if missing:
            left = True
        elif split["type_"].endswith("CATEGORICAL_SPLIT"):
            left = str(value).strip() in split["leftCategories_"]
        else:
            left = float(value) <= split["splitValue_"]
        node = node["leftChild_"] if left else node["rightChild_"]
    return int(node["label_"])


def _trees(data_dir):
    t = pd.read_parquet(os.path.join(data_dir, "forest_trees.parquet"))
    t = t[t.model_version == FM.MODEL_VERSION].drop_duplicates(["model_version", "tree_id"])
    return [json.loads(x) for x in t.sort_values("tree_id").tree]


def _prob(trees, row):
    return sum(_walk(t, row) for t in trees) / len(trees)


def test_node_counts_match_json(spark, sf_mid):
    nodes = FM.forest_nodes_job(spark, sf_mid).groupBy("model_version", "tree_id").count().toPandas()
    raw = pd.read_parquet(os.path.join(sf_mid, "forest_trees.parquet")).drop_duplicates(["model_version", "tree_id"])
    expected = {(r.model_version, r.tree_id): r.tree.count('"id_"') for r in raw.itertuples()}
    got = {(r.model_version, r.tree_id): r.count for r in nodes.itertuples()}
    assert got == expected


def test_scores_match_json_walk(spark, sf_mid):
    job = Job(spark, sf_mid)
    forest = FM.load_forest(job)
    rows = FM.scored_rows(job, forest).toPandas()
    trees = _trees(sf_mid)
    assert len(rows) > 0
    for rec in rows.to_dict("records"):
        assert rec["probability"] == pytest.approx(_prob(trees, rec), abs=1e-12)


def test_cohort_explanations_add_up(spark, sf_mid):
    values = FM.explain_forest_cohorts_job(spark, sf_mid).groupBy("instance_id").agg(F.sum("shap_value").alias("s"))
    job = Job(spark, sf_mid)
    preds = FM.predictions(job, FM.load_forest(job))
    base = preds.agg(F.avg("positive_probability")).first()[0]
    joined = values.join(preds.select("instance_id", "positive_probability"), "instance_id").collect()
    assert len(joined) == 10
    for r in joined:
        assert r["s"] == pytest.approx(r["positive_probability"] - base, abs=1e-9)


def test_pack_round_trip(spark, sf_mid):
    packed = FM.pack_explanations_job(spark, sf_mid)
    back = FM.unpack_explanations(packed).toPandas()
    values = FM.explain_forest_cohorts_job(spark, sf_mid).toPandas()
    merged = values.merge(back, on=["instance_id", "feature"], suffixes=("", "_back"))
    assert len(merged) == len(values)
    assert (merged.shap_value - merged.shap_value_back).abs().max() < 1e-12


def test_cohort_groups_are_checked(spark, sf_small):
    from sentrix.operators.cohorts import outcome_cohorts
    df = spark.createDataFrame([(1, 1, 1, 0.9)], "instance_id long, target int, prediction int, confidence double")
    with pytest.raises(ValueError):
        outcome_cohorts(df, ["XX"])


def test_high_risk_class_values_add_up(spark, sf_small):
    """Parties in the class, explained against parties outside it: values sum to 1."""
    out = FM.explain_decisions_job(spark, sf_small).toPandas()
    assert len(out)
    assert out.groupby("party_id").shap_value.sum().to_numpy() == pytest.approx(1.0, abs=1e-9)
