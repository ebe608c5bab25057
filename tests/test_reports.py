"""Term and author reports on hand-built assignments."""

import random

import numpy as np

from topicmill.operators import reports as rp


def test_cluster_terms_example(spark):
    df = spark.createDataFrame([(0, ["alpha", "alpha", "gamma"]), (0, ["alpha"]), (1, ["gamma"])],
                               "cluster int, tokens array<string>")
    got = sorted((r.cluster, r.token, r.n, r.rank) for r in rp.cluster_terms(df).collect())
    assert got == [(0, "alpha", 3, 1), (0, "gamma", 1, 2), (1, "gamma", 1, 1)]
    assert rp.cluster_terms(df, top_n=1).count() == 2


def test_user_top_clusters_example(spark):
    rows = [(7, 11), (7, 11)] + [(7, c) for c in range(11)] + [(None, 3), (8, 2)]
    df = spark.createDataFrame(rows, "user_id long, cluster int")
    top = rp.user_top_clusters(df, 10).where("user_id = 7").orderBy("rank").collect()
    assert [r.cluster for r in top] == [11, 0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert rp.user_cluster_counts(df).where("user_id is null").count() == 0
    prof = rp.profile_user(df, 7).orderBy("rank").collect()
    assert [r.cluster for r in prof][:2] == [11, 0] and prof[0].n_posts == 2
    assert rp.profile_user(df, 999).count() == 0


def test_cluster_examples_against_numpy(spark):
    draw = random.Random(3)
    rows = []
    for i in range(120):
        buckets = sorted(draw.sample(range(12), draw.randint(0, 4)))
        rows.append((1000 - i, draw.choice([0, 1, 4]), buckets, [draw.choice([0.0, 0.5, 1.0, 2.5]) for _ in buckets]))
    rows += rows[:10] + [(2000 + row[0], *row[1:]) for row in rows[:40]]  # repeated rows and reposts
    vectors = np.zeros((len(rows), 12))
    for vector, (_, _, buckets, weights) in zip(vectors, rows):
        vector[buckets] = weights
    lengths = np.linalg.norm(vectors, axis=1)
    expected = []
    for cluster in (0, 1, 4):
        own = [i for i, row in enumerate(rows) if row[1] == cluster and lengths[i]]
        mean = np.mean([vectors[i] / lengths[i] for i in own], axis=0)
        first = {}
        for i in own:
            key = tuple(vectors[i])
            first[key] = min(first.get(key, rows[i][0]), rows[i][0])
        scored = sorted((-round(float(np.dot(key, mean) / np.linalg.norm(key) / np.linalg.norm(mean)), 6), post) for key, post in first.items())
        expected += [(cluster, rank, post, f" Text {post}", -score) for rank, (score, post) in enumerate(scored[:5], 1)]
    assigned = spark.createDataFrame(rows, "post_id long, cluster int, bucket_ids array<int>, weights array<double>")
    posts = assigned.selectExpr("post_id", "concat(' Text ', post_id) as text")
    assert sorted(map(tuple, rp.cluster_examples(assigned, posts).collect())) == expected
    assert rp.cluster_examples(assigned.where("false"), posts).count() == 0
