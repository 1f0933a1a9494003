"""Peer-group training laws and the exact silhouette."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentrix.operators import peer_groups as P
from sentrix.plans import clustering as CL
from sentrix.plans import reference_sql
from sentrix.plans.context import Job
from tests.oracle import assert_same, run_sql


def _silhouette(x, g):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    groups = np.unique(g)
    out = []
    for i in range(len(x)):
        own = g == g[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, g == h].mean() for h in groups if h != g[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_pairwise(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(120, 2)), 1)  # repeated coordinates on purpose
    g = rng.integers(0, 3, size=120)
    g[0] = 7  # a singleton group scores 0
    df = spark.createDataFrame([(int(i), float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, g))],
                               "acct_no long, f1 double, f2 double, cluster_id int")
    got = P.silhouette(df, ["f1", "f2"], "cluster_id").first()
    assert got["silhouette"] == pytest.approx(_silhouette(x, g), abs=1e-9)
    assert got["n_groups"] == 4


def test_silhouette_job_matches_sql(spark, sf_mid):
    assert_same(CL.silhouette_score_job(spark, sf_mid), run_sql(reference_sql("silhouette_score"), sf_mid))


def test_training_laws(spark, sf_mid):
    out = CL.peer_group_training_job(spark, sf_mid).toPandas()
    job = Job(spark, sf_mid)
    spec = CL.spec_of(job)
    model = CL.stored_clusters(job, CL.MODEL_VERSION)
    feats, centroids = model.inputs, model.centroids
    _, points = CL.training_points(job, spec)
    pts = points.toPandas().merge(out, on="acct_no")
    x = pts[feats].to_numpy()
    c = np.array(centroids)
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2))
    assert (d.argmin(axis=1) == pts.cluster_id.to_numpy()).all()
    assert np.allclose(d.min(axis=1), pts.distance.to_numpy())
    for k in range(len(c)):
        members = x[pts.cluster_id.to_numpy() == k]
        if len(members):
            assert np.allclose(members.mean(axis=0), c[k], atol=1e-3)
    assert len(out) == pts.acct_no.nunique() == len(pts)
    log = spark.read.parquet(job.out("cluster_assignments"))
    assert log.where(F.col("model_version") == CL.MODEL_VERSION).count() == len(out)
    CL.peer_group_training_job(spark, sf_mid)
    log = spark.read.parquet(job.out("cluster_assignments"))
    assert log.where(F.col("model_version") == CL.MODEL_VERSION).count() == len(out)


def test_select_k_law(spark, sf_small):
    rows = CL.select_k_job(spark, sf_small).collect()
    assert [r["k"] for r in rows] == [2, 3, 4]
    chosen = [r for r in rows if r["chosen"]]
    positive = [r for r in rows if r["silhouette"] is not None and r["silhouette"] > 0]
    if positive:
        assert len(chosen) == 1
        assert chosen[0]["silhouette"] == max(r["silhouette"] for r in rows)
    else:
        assert not chosen


def test_importances_sum_to_one(spark, sf_small):
    df = CL.cluster_importance_job(spark, sf_small).toPandas()
    assert (df.feature_importance >= 0).all()
    for _, g in df.groupby("cluster_id"):
        s = g.feature_importance.sum()
        assert s == pytest.approx(1.0) or s == 0


def test_recluster_modes(spark, sf_small):
    feats = ["cnt_txn_30", "util_ratio"]
    job = Job(spark, sf_small)
    nov = job.snapshots("2020-11-30")
    scaler, points = CL.standardized_points(nov, feats)
    centroids = [[-1.0, -1.0], [0.0, 0.0], [1.0, 1.0]]
    version = "test_recluster"
    CL.register_centroids(spark, sf_small, version, feats, scaler, centroids)
    CL.log_assignments(spark, sf_small, points, feats, centroids, version, "2020-11-30", "2020-12-01")
    dec = job.snapshots("2020-12-31")
    fresh = dec.join(nov.select("acct_no"), "acct_no", "left_anti").count()
    assert CL.recluster(spark, sf_small, dec, version, "2020-12-31", "2021-01-02", "none").count() == 0
    new = CL.recluster(spark, sf_small, dec, version, "2020-12-31", "2021-01-02", "new")
    assert new.count() == fresh
    # Registered again, the model starts without the assignments that it made before.
    CL.register_centroids(spark, sf_small, version, feats, scaler, centroids)
    assert CL.current_assignments(spark, sf_small, version).count() == 0
    CL.log_assignments(spark, sf_small, points, feats, centroids, version, "2020-11-30", "2020-12-01")
    assert CL.recluster(spark, sf_small, dec, version, "2020-12-31", "2021-01-02", "new").count() == fresh
    every = CL.recluster(spark, sf_small, dec, version, "2020-12-31", "2021-01-03", "all")
    assert every.count() == dec.count()
    current = CL.current_assignments(spark, sf_small, version)
    assert current.count() == nov.select("acct_no").union(dec.select("acct_no")).distinct().count()


def test_silhouette_block_path_matches_pairwise(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(150, 2)), 1)
    g = rng.integers(0, 4, size=150)
    df = spark.createDataFrame([(int(i), float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, g))],
                               "acct_no long, f1 double, f2 double, cluster_id int")
    P.SILHOUETTE_BLOCK_ROWS, saved = 40, P.SILHOUETTE_BLOCK_ROWS
    try:
        got = P.silhouette(df, ["f1", "f2"], "cluster_id").first()
    finally:
        P.SILHOUETTE_BLOCK_ROWS = saved
    assert got["silhouette"] == pytest.approx(_silhouette(x, g), abs=1e-9)
    assert got["n_groups"] == 4


def test_silhouettes_of_several_groupings_share_the_pairs(spark, monkeypatch):
    """More points don't mean more blocks, and every grouping gets its own exact silhouette."""
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(150, 2)), 1)
    groups = [rng.integers(0, n, size=150) for n in (1, 2, 5)]
    df = spark.createDataFrame([(*map(float, p), *map(int, g)) for p, g in zip(x, zip(*groups))],
                               "f1 double, f2 double, a int, b int, c int")
    monkeypatch.setattr(P, "SILHOUETTE_BLOCKS", 3)
    monkeypatch.setattr(P, "SILHOUETTE_BLOCK_ROWS", 1)
    got = P.silhouettes(df, ["f1", "f2"], ["a", "b", "c"]).first()
    assert got["a"] == (0.0, 1)
    for name, g in zip("bc", groups[1:]):
        assert got[name]["silhouette"] == pytest.approx(_silhouette(x, g), abs=1e-9)


def test_kmeans_cost_close_to_best_of_ten_runs(spark, sf_mid):
    """The kept run costs at most 5 % more than the best of ten plain Lloyd runs from random rows."""
    fit = CL.kmeans_fit_job(spark, sf_mid).toPandas()
    job = Job(spark, sf_mid)
    spec = CL.spec_of(job)
    x = CL.training_points(job, spec)[1].toPandas()[spec.cluster_numeric].to_numpy()
    rng = np.random.default_rng(5)
    best = np.inf
    for _ in range(10):
        c = x[rng.choice(len(x), CL.K, replace=False)]
        for _ in range(100):
            near = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
            c = np.array([x[near == k].mean(axis=0) if (near == k).any() else c[k] for k in range(CL.K)])
        best = min(best, ((x[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum())
    assert fit.cost.nunique() == 1
    assert fit.cost[0] <= 1.05 * best
    c = fit.pivot(index="cluster_id", columns="feature", values="centroid")[spec.cluster_numeric].to_numpy()
    assert ((x[:, None, :] - c[None]) ** 2).sum(axis=2).min(axis=1).sum() == pytest.approx(fit.cost[0], rel=1e-3)


def test_category_takes_part_in_clustering(spark, sf_small):
    out = CL.mixed_peer_groups_job(spark, sf_small)
    job = Job(spark, sf_small)
    model = CL.stored_clusters(job, CL.MIXED_MODEL_VERSION)
    levels = {r[0] for r in job.snapshots(CL.AS_OF).select("product_code").distinct().collect()} - {None}
    assert set(model.encoders["product_code"]) == levels
    again = model.assign(job.snapshots(CL.AS_OF))
    assert out.select("acct_no", "cluster_id").exceptAll(again.select("acct_no", "cluster_id")).count() == 0
    shares = CL.centroids_of(job, CL.MIXED_MODEL_VERSION).where(F.col("feature").startswith("product_code_")).toPandas()
    assert (shares.groupby("cluster_id").raw_centroid.sum() <= 1 + 1e-6).all()
    profile = CL.stored_profile(job, CL.MIXED_MODEL_VERSION).toPandas()
    assert set(model.inputs) <= set(profile.feature)


def test_refreshing_keeps_importances_and_centroids(spark, sf_small):
    CL.train_peer_groups(spark, sf_small, as_of="2020-11-30", model_version="test_refresh", n_init=2)
    job = Job(spark, sf_small)
    key = ["cluster_id", "feature"]
    before = CL.stored_profile(job, "test_refresh").toPandas().set_index(key).sort_index()
    refreshed = CL.refresh_cluster_stats(spark, sf_small, "test_refresh", "2020-12-31").toPandas()
    after = CL.stored_profile(job, "test_refresh").toPandas().set_index(key).sort_index()
    assert len(refreshed) == len(after) == len(before)
    assert after[["feature_importance", "centroid"]].equals(before[["feature_importance", "centroid"]])
    rows = CL.features_with_cluster(job, "test_refresh", "2020-12-31").toPandas()
    for f in CL.spec_of(job).anomaly:
        for cluster, values in rows.groupby("cluster_id")[f]:
            assert after.loc[(cluster, f), "avg_value"] == pytest.approx(values.mean())
            assert after.loc[(cluster, f), "std_value"] == pytest.approx(values.std(ddof=0))


def test_stats_and_importances_share_a_profile(spark, sf_small):
    from sentrix.plans import peer_anomaly

    stats = peer_anomaly.cluster_feature_stats_job(spark, sf_small)
    importances = CL.cluster_importance_job(spark, sf_small)
    profile = CL.stored_profile(Job(spark, sf_small), CL.SEGMENT_VERSION)
    assert profile.where("avg_value is not null").count() == stats.where("avg_value is not null").count()
    assert profile.where("feature_importance is not null").count() == importances.count()


def test_retraining_a_version_replaces_its_groups(spark, sf_small):
    job = Job(spark, sf_small)
    CL.train_peer_groups(spark, sf_small, model_version="test_retrained", k=3, n_init=1)
    second = CL.train_peer_groups(spark, sf_small, model_version="test_retrained", k=8, n_init=1)
    current = CL.features_with_cluster(job, "test_retrained", CL.AS_OF).select("acct_no", "cluster_id")
    assert current.select("cluster_id").distinct().count() > 3
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, second.select("acct_no", "cluster_id").collect()))


def test_reclustering_everyone_stores_what_it_returns(spark, sf_small):
    """Also when the same dates were assigned before, with other results."""
    feats = ["cnt_txn_30", "util_ratio"]
    dec = Job(spark, sf_small).snapshots("2020-12-31")
    scaler, points = CL.standardized_points(dec, feats)
    version, dates = "test_restated", ("2020-12-31", "2021-01-02")
    CL.log_assignments(spark, sf_small, points, feats, [[0.0, 0.0]], version, *dates)
    CL.register_centroids(spark, sf_small, version, feats, scaler, [[1.0, 1.0], [-1.0, -1.0]])
    returned = CL.recluster(spark, sf_small, dec, version, *dates, "all").select("object_id", "cluster_id")
    stored = CL.current_assignments(spark, sf_small, version).select("object_id", "cluster_id")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, returned.collect()))
    assert returned.select("cluster_id").distinct().count() == 2
