"""Climate clusters: every station with features gets one cluster, runs are
repeatable, and each station sits nearest to the centre of its own cluster
(a fixed point of k-means), checked by brute force."""

from __future__ import annotations

import numpy as np

from stationflow.operators.clustering import station_climate_clusters, station_climate_features
from stationflow.plans.bundle import Dataset
from tests.conftest import sf_dir


def test_clusters(spark):
    monthly = Dataset(spark, sf_dir("sf0.01")).tables().monthly
    feats = station_climate_features(monthly).toPandas().set_index("station_id").sort_index()
    k = 3
    out = station_climate_clusters(monthly, k=k).toPandas().set_index("station_id").sort_index()
    assert list(out.index) == list(feats.index)
    assert out["cluster"].between(0, k - 1).all()
    again = station_climate_clusters(monthly, k=k).toPandas().set_index("station_id").sort_index()
    assert (again["cluster"] == out["cluster"]).all()

    x = feats.astype(float)
    x = x.fillna(x.mean()).fillna(0.0).to_numpy()
    std = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(std > 0, std, 1.0)
    labels = out["cluster"].to_numpy()
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for i, c in enumerate(labels):
        dist = {d: float(((z[i] - centre) ** 2).sum()) for d, centre in centres.items()}
        assert dist[c] <= min(dist.values()) + 1e-6
