"""Whole jobs on files: featurise with slices, cluster, report, profile, sweep."""

import os

import pyspark.sql.functions as F
import pytest

from topicmill.functions.vectors import arrays_to_vector
from topicmill.operators import clustering as cl
from topicmill.plans import jobs
from topicmill.sources import store
from topicmill.sources.posts import write_posts_csv


def test_end_to_end(spark, small, scratch):
    csv = os.path.join(scratch, "posts")
    write_posts_csv(spark.read.parquet(f"{small}/post_texts.parquet"), csv)
    out = os.path.join(scratch, "features")
    info = jobs.featurize_job(spark, csv, f"{small}/lexicon.parquet", f"{small}/lemma_exceptions.parquet",
                              out, slice_sizes=[10, 100, 5000])
    assert info["written"] == ["slice_10", "slice_100", "complete"]
    assert not os.path.exists(os.path.join(out, "slice_5000"))
    s10 = {r.post_id for r in spark.read.parquet(f"{out}/slice_10").collect()}
    s100 = {r.post_id for r in spark.read.parquet(f"{out}/slice_100").collect()}
    assert len(s10) <= 10 and s10 <= s100
    assert spark.read.parquet(f"{out}/slice_100").count() == 100
    assert spark.read.parquet(f"{out}/complete").count() == info["rows"]

    clusters = os.path.join(scratch, "clusters")
    assigned = jobs.cluster_features(spark, f"{out}/complete", clusters, algorithm="b-kmeans")
    assert assigned.count() == info["rows"]
    assert assigned.where((F.col("cluster") < 0) | (F.col("cluster") >= 10)).count() == 0
    assert os.path.isdir(os.path.join(clusters, "terms"))
    terms = store.read_cluster_terms(spark, os.path.join(clusters, "terms"))
    assert terms.agg(F.sum("n")).first()[0] == assigned.select(F.size("tokens").alias("n")).agg(F.sum("n")).first()[0]

    user = assigned.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    prof = jobs.profile_user(spark, os.path.join(clusters, "predictions"), user).orderBy("rank").collect()
    assert [r.rank for r in prof] == list(range(1, len(prof) + 1))
    assert all(a.n_posts >= b.n_posts for a, b in zip(prof, prof[1:]))
    assert jobs.profile_user(spark, os.path.join(clusters, "predictions"), -5).count() == 0

    with pytest.raises(ValueError):
        jobs.cluster_features(spark, f"{out}/complete", os.path.join(scratch, "x"), algorithm="lda")
    with pytest.raises(Exception):
        store.write_features(spark.read.parquet(f"{out}/complete"), f"{out}/complete")
    assert spark.read.parquet(f"{out}/complete").count() == info["rows"]

    sweep = jobs.find_k(spark, f"{out}/complete", os.path.join(scratch, "findk"), ks=[2, 3])
    got = sweep.collect()
    assert sorted(r.k for r in got) == [2, 3]
    assert sum(r.chosen for r in got) == 1
    assert all(r.wss >= 0 and (r.silhouette is None or -1 <= r.silhouette <= 1) for r in got)
    assert spark.read.parquet(os.path.join(scratch, "findk", "predictions")).count() == info["rows"]


def test_sweep_identical_points(spark):
    rows = [(i, 1, [0, 3], [1.0, 2.0]) for i in range(20)]
    df = spark.createDataFrame(rows, "post_id long, user_id long, bucket_ids array<int>, weights array<double>")
    df = df.withColumn("features", arrays_to_vector("bucket_ids", "weights", 4))
    sweep = cl.sweep_k(df, [2, 3])
    assert [r.silhouette for r in sweep.orderBy("k").collect()] == [None, None]
    assert cl.best_k(sweep).count() == 0
