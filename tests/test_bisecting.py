"""Bisecting k-means on points made up for the tests."""

import numpy as np
import pytest

from topicmill.functions.vectors import arrays_to_vector
from topicmill.operators import clustering as cl


def _rows(spark, points):
    rows = [(i, [int(j) for j in np.flatnonzero(p)], [float(v) for v in p[np.flatnonzero(p)]]) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "post_id int, bucket_ids array<int>, weights array<double>").repartition(3)
    return table.withColumn("features", arrays_to_vector("bucket_ids", "weights", points.shape[1]))


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(8)
    return np.vstack([rng.integers(0, 4, (200, 6)) * (rng.random((200, 6)) < 0.5), np.full((40, 6), 2)]).astype(float)


def test_scores_match_the_assignments(spark, points):
    table = _rows(spark, points)
    sweep, best = cl.sweep_k(table, (2, 5), "b-kmeans", keep_best=True)
    for row in sweep.collect():
        model = cl.fit_bisecting_kmeans(table, k=row.k)
        assigned = cl.assign_with_model(model, table)
        assert row.wss == pytest.approx(cl.within_cluster_ss(assigned)) and row.silhouette == pytest.approx(cl.silhouette(assigned), abs=1e-5)
        if row.k == best[0]:
            pairs = best[2](table).select("post_id", "cluster").join(assigned.select("post_id", "cluster"), ["post_id", "cluster"])
            assert pairs.count() == len(points)


def test_only_different_rows_are_split(spark):
    model = cl.fit_bisecting_kmeans(_rows(spark, np.repeat(np.array([[0.0, 0.0], [3.0, 0.0], [3.0, 7.0]]), 9, axis=0)), k=10)
    assert sorted(map(tuple, model.clusterCenters())) == [(0.0, 0.0), (3.0, 0.0), (3.0, 7.0)]
