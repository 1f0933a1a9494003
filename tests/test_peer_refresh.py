"""Peer groups over the months: refreshing a profile and retraining a version."""

import numpy as np
import pytest

from sentrix.plans import clustering as CL
from sentrix.plans.context import Job


def test_monthly_refresh_follows_from_its_centroids(spark, sf_small):
    out = CL.monthly_peer_refresh_job(spark, sf_small).toPandas()
    job = Job(spark, sf_small)
    spec = CL.spec_of(job)
    assert len(out) == 8 * len(spec.profile_columns)
    feats = spec.cluster_numeric
    centroids = out[out.feature.isin(feats)].pivot(index="cluster_id", columns="feature", values="scaled_centroid")[feats]
    assert out[~out.feature.isin(feats)][["scaled_centroid", "feature_importance"]].isna().all().all()
    months = {d: job.snapshots(d).toPandas().set_index("acct_no") for d in (CL.LAST_MONTH, CL.AS_OF)}
    base = months[CL.LAST_MONTH][feats].fillna(0)
    groups = {}
    for d, rows in months.items():
        x = ((rows[feats].fillna(0) - base.mean()) / base.std(ddof=0)).fillna(0).to_numpy()
        groups[d] = ((x[:, None] - centroids.to_numpy()[None]) ** 2).sum(axis=2).argmin(axis=1)
    for r in out.itertuples():
        now = months[CL.AS_OF][groups[CL.AS_OF] == r.cluster_id]
        assert r.member_count == len(now)
        refreshed = r.feature in spec.anomaly and len(now)
        rows = now if refreshed else months[CL.LAST_MONTH][groups[CL.LAST_MONTH] == r.cluster_id]
        values = rows[r.feature].dropna()
        assert [r.avg_value, r.min_value, r.max_value, r.std_value] == pytest.approx(
            [values.mean(), values.min(), values.max(), values.std(ddof=0)], nan_ok=True)


def test_centroids_come_with_their_members(spark, sf_small):
    out = CL.cluster_centroids_job(spark, sf_small).toPandas()
    assert out.groupby("cluster_id").member_count.first().sum() == Job(spark, sf_small).snapshots(CL.AS_OF).count()
