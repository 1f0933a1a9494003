"""Supervised models: training-set rules, model laws, registry round trips
and exact explanations."""

import math

import pytest

from sentrix.sources.sinks import read_current
from sentrix.operators.forests import collect_forest
from sentrix.plans import bustout as B
from sentrix.plans.context import Job


def test_training_set_rules(spark, sf_mid):
    rows, encoders, inputs = B.training_set(spark, sf_mid)
    pdf = rows.toPandas()
    pool = pdf[pdf.split != "score"]
    assert (pdf.split == "test").sum() == math.ceil(0.2 * len(pool))
    score = pdf[pdf.split == "score"]
    assert score.acct_no.is_unique and score.target.isna().all()
    latest = pool.groupby("acct_no").fc_agg_summary_date.max()
    joined = score.set_index("acct_no").join(latest, rsuffix="_pool", how="inner")
    assert (joined.fc_agg_summary_date > joined.fc_agg_summary_date_pool).all()
    spec = B.spec_of(Job(spark, sf_mid))
    snaps = Job(spark, sf_mid).snapshots().toPandas().dropna(subset=[*spec.features, spec.label])
    newest = snaps.groupby("acct_no").fc_agg_summary_date.max()
    assert (score.set_index("acct_no").fc_agg_summary_date == newest.reindex(score.acct_no)).all()
    assert pool.target.isin([0, 1]).all()
    assert not pdf[inputs].isna().any().any()
    again, _, _ = B.training_set(spark, sf_mid)
    assert sorted(map(tuple, again.select("acct_no", "fc_agg_summary_date", "split").collect())) == \
        sorted(map(tuple, rows.select("acct_no", "fc_agg_summary_date", "split").collect()))


def test_evaluated_rows_are_those_of_the_latest_training(spark, sf_mid):
    first = B.bustout_model_evaluation_job(spark, sf_mid).orderBy(*B.KEYS).toPandas()
    assert first.equals(B.bustout_model_evaluation_job(spark, sf_mid).orderBy(*B.KEYS).toPandas())
    assert first.probability.between(0, 1).all() and ((first.probability >= 0.5) == first.prediction).all()
    pos, neg = (first.probability[first.target == t].to_numpy() for t in (1, 0))
    wins = (pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2
    assert first.auc.to_numpy() == pytest.approx(wins)
    snaps = Job(spark, sf_mid).snapshots().select(*B.KEYS, "bust_out").toPandas().sort_values(B.KEYS)
    snaps["target"] = snaps.groupby("acct_no").bust_out.shift(-1).map({"Y": 1, "N": 0})
    assert len(first.merge(snaps, on=[*B.KEYS, "target"])) == len(first)
