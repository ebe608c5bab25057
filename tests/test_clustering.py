"""Clustering scores on hand-built points, and the assignment helpers against NumPy."""

import numpy as np
import pytest

from topicmill.functions.vectors import arrays_to_vector
from topicmill.operators import clustering as cl

SQUARE = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [10.0, 0.0]), (3, [10.0, 2.0])]


def _table(spark, points, clusters=None):
    rows = []
    for i, vec in points:
        ids = [j for j, v in enumerate(vec) if v != 0.0]
        rows.append((i, 1, ids, [vec[j] for j in ids], clusters[i] if clusters else 0))
    df = spark.createDataFrame(rows, "post_id long, user_id long, bucket_ids array<int>, weights array<double>, cluster int")
    width = len(points[0][1])
    return df.withColumn("features", arrays_to_vector("bucket_ids", "weights", width))


def test_silhouette_and_wss_example(spark):
    df = _table(spark, SQUARE, {0: 0, 1: 0, 2: 1, 3: 1})
    assert cl.silhouette(df) == pytest.approx(49 / 51)
    assert cl.within_cluster_ss(df) == pytest.approx(4.0)


def test_silhouette_single_cluster_is_null(spark):
    df = _table(spark, [(0, [1.0, 1.0]), (1, [1.0, 1.0])])
    assert cl.silhouette(df) is None


def test_kmeans_recovers_square(spark):
    df = _table(spark, SQUARE)
    model = cl.fit_kmeans(df, k=2)
    centres = sorted(tuple(c) for c in model.clusterCenters())
    assert centres == [(0.0, 1.0), (10.0, 1.0)]
    centres_df = cl.centres_frame(spark, model)
    assigned = cl.assign_with_model(model, df)
    assert cl.within_cluster_ss(assigned, centres_df) == pytest.approx(4.0)
    assert cl.model_wss(model, assigned) == pytest.approx(4.0)


def test_kmeans_fewer_distinct_points(spark):
    df = _table(spark, [(i, [float(v)]) for i, v in enumerate([0, 0, 1, 1, 5])])
    model = cl.fit_kmeans(df, k=10)
    assert len(model.clusterCenters()) == 3


def test_unknown_algorithm(spark):
    with pytest.raises(ValueError):
        cl.clusterer("lda")


def test_best_k_example(spark):
    sweep = spark.createDataFrame([(10, 0.2, 1.0), (20, 0.5, 1.0), (30, 0.5, 1.0), (40, 0.1, 1.0), (50, None, 1.0)],
                                  "k int, silhouette double, wss double")
    assert cl.best_k(sweep).first().k == 30


def test_assign_to_centres_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pts = [(i, [float(x) if rng.random() < 0.4 else 0.0 for x in rng.integers(0, 5, 12)]) for i in range(200)]
    df = _table(spark, pts)
    centres = rng.random((5, 12)) * 3
    centres[4] = centres[1]  # a duplicate centre: ties go to the lower index
    cdf = spark.createDataFrame([(j, centres[j].tolist()) for j in range(5)], "cluster int, centre array<double>")
    got = {r.post_id: r.cluster for r in cl.assign_clusters(df.drop("cluster"), cdf).collect()}
    X = np.array([v for _, v in pts])
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    for i, _ in pts:
        assert got[i] == int(np.argmin(d[i]))


def test_fixed_start_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(7)
    pts = [(i, [float(x) for x in rng.integers(0, 4, 6)]) for i in range(120)]
    df = _table(spark, pts).drop("features", "cluster")
    got = {r.post_id: (r.cluster, r.distance) for r in cl.lloyd_from_first_rows(df, k=4, width=6).collect()}
    X = np.array([v for _, v in pts])
    C = X[:4].copy()
    assign = None
    for _ in range(20):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        new = d.argmin(1)
        changed = assign is None or (new != assign).any()
        assign = new
        for j in range(4):
            if (assign == j).any():
                C[j] = X[assign == j].mean(0)
        if not changed:
            break
    for i in range(len(pts)):
        assert got[i][0] == assign[i]
        assert got[i][1] == pytest.approx(((X[i] - C[assign[i]]) ** 2).sum(), abs=1e-9)


def _dense_features(spark, folder):
    from topicmill.plans import catalog
    fs = catalog._features(spark, folder)
    rows = fs.table().collect()
    X = np.zeros((len(rows), fs.width))
    for i, r in enumerate(rows):
        X[i, r.bucket_ids] = r.weights
    return fs, rows, X


def test_silhouette_brute_force_on_table(spark, small):
    import pyspark.sql.functions as F
    from topicmill.operators import features as ft
    fs, rows, X = _dense_features(spark, small)
    labels = np.array([r.post_id % 12 for r in rows])
    sq = (X * X).sum(1)
    D = np.maximum(sq[:, None] + sq[None, :] - 2 * X @ X.T, 0.0)
    s = np.zeros(len(rows))
    for i in range(len(rows)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = 0.0 if a == b else (1 - a / b if a < b else b / a - 1)
    table = fs.table().withColumn("cluster", F.pmod("post_id", F.lit(12)).cast("int"))
    got = cl.silhouette(ft.feature_vectors(table, fs.width))
    assert got == pytest.approx(s.mean(), abs=1e-6)


def test_fixed_start_on_table(spark, small):
    fs, rows, X = _dense_features(spark, small)
    ids = np.array([r.post_id for r in rows])
    firsts = sorted(set(ids.tolist()))[:10]
    C = np.array([X[np.where(ids == p)[0][0]] for p in firsts])
    assign = None
    for _ in range(20):
        d = (X * X).sum(1)[:, None] - 2 * X @ C.T + (C * C).sum(1)[None, :]
        new = d.argmin(1)
        changed = assign is None or (new != assign).any()
        assign = new
        for j in range(len(C)):
            if (assign == j).any():
                C[j] = X[assign == j].mean(0)
        if not changed:
            break
    got = cl.lloyd_from_first_rows(fs.table(), k=10, width=fs.width).collect()
    want = {}
    for i, p in enumerate(ids):
        want.setdefault(p, set()).add((int(assign[i]), round(float(((X[i] - C[assign[i]]) ** 2).sum()), 6)))
    for r in got:
        assert (r.cluster, round(r.distance, 6)) in want[r.post_id]


def test_fitted_kmeans_assigns_nearest(spark, small):
    from topicmill.operators import features as ft
    fs, rows, X = _dense_features(spark, small)
    vectors = ft.feature_vectors(fs.table(), fs.width)
    model = cl.fit_kmeans(vectors)
    C = np.array(model.clusterCenters())
    assert 1 <= len(C) <= 10 and (C >= 0).all()
    got = {r.post_id: r.cluster for r in cl.assign_with_model(model, vectors).collect()}
    d = (X * X).sum(1)[:, None] - 2 * X @ C.T + (C * C).sum(1)[None, :]
    for i, r in enumerate(rows):
        best = d[i].min()
        assert d[i, got[r.post_id]] <= best + 1e-9 * max(1.0, abs(best))


def test_find_k_with_bisecting_kmeans_writes_its_term_report(spark, scratch):
    from topicmill.operators import features as ft
    from topicmill.plans import jobs
    from topicmill.sources import store

    rows = [(i, i, ["alpha", "beta"] if i % 2 else ["gamma", "delta"]) for i in range(40)]
    posts = spark.createDataFrame(rows, "post_id long, user_id long, tokens array<string>")
    store.write_features(ft.featurize(posts, 64).table(), f"{scratch}/features")
    sweep = jobs.find_k(spark, f"{scratch}/features", f"{scratch}/out", ks=(2, 3), algorithm="b-kmeans").collect()
    assert [r.k for r in sweep] == [2, 3] and sum(r.chosen for r in sweep) == 1
    terms = {(r.token, r.n) for r in store.read_cluster_terms(spark, f"{scratch}/out/terms").collect()}
    assert terms == {(token, 20) for token in ("alpha", "beta", "gamma", "delta")}
