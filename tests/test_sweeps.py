"""Fits for several k at once against plain NumPy."""

import numpy as np
import pytest

from topicmill.functions import batch
from topicmill.functions.vectors import arrays_to_vector
from topicmill.operators import clustering as cl


def _rows(spark, points):
    rows = [([int(j) for j in np.flatnonzero(p)], [float(v) for v in p[np.flatnonzero(p)]]) for p in points]
    return spark.createDataFrame(rows, "bucket_ids array<int>, weights array<double>").repartition(3)


def test_equal_rows_have_no_silhouette(spark):
    table = _rows(spark, np.ones((30, 2))).withColumn("features", arrays_to_vector("bucket_ids", "weights", 2))
    sweep, best = cl.sweep_k(table, (10, 20), keep_best=True)
    assert [(r.k, r.silhouette, r.wss) for r in sweep.collect()] == [(10, None, 0.0), (20, None, 0.0)] and best[0] == 10


def test_tasks_hand_over_few_large_pieces(spark):
    total = np.zeros((550, 8194))
    total[3] = total[400, 5] = 1.5
    parts = [own.to_pydict() for own in batch.pieces(total)]
    assert len(parts) == 2
    rows = [(at, piece) for part in parts for at, piece in zip(part["at"], part["piece"])]
    sums = batch.sum_pieces(spark.createDataFrame(rows * 3, batch.PIECES).repartition(3), total.shape)
    assert (sums == total * 3).all()
