"""Plan shape: filters reach the scan, cleaning has one Python step and no shuffle."""

import os

import pyspark.sql.functions as F

from topicmill.operators import reports as rp
from topicmill.operators.cleaning import Cleaner
from topicmill.plans import catalog
from topicmill.sources.tables import PostTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_filter_reaches_scan(spark, small, scratch):
    t = PostTables(spark, small)
    path = os.path.join(scratch, "assigned")
    t.raw_posts().select("post_id", "user_id", (F.col("post_id") % 12).cast("int").alias("cluster")) \
        .write.parquet(path)
    plan = _plan(rp.profile_user(spark.read.parquet(path), 48113006))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,48113006)]" in plan


def test_user_filter_reaches_scan(spark, small):
    plan = _plan(catalog.posts_of_user(spark, small, 7204551919))
    assert "EqualTo(user_id,7204551919)" in plan.split("PushedFilters")[1]


def test_cleaning_has_one_python_step_and_no_shuffle(spark, small):
    t = PostTables(spark, small)
    plan = _plan(Cleaner(t.lexicon, t.exceptions)(t.raw_posts()))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "ReadSchema: struct<post_id:bigint,user_id:bigint,text:string>" in plan


def test_term_counts_single_scan(spark, small):
    t = PostTables(spark, small)
    assigned = Cleaner(t.lexicon, t.exceptions)(t.raw_posts()).withColumn("cluster", F.pmod("post_id", F.lit(3)))
    top = _plan(rp.cluster_terms(assigned, top_n=10))
    assert top.count("FileScan parquet") == 1
    assert "WindowGroupLimit" in top
    full = _plan(rp.cluster_terms(assigned))
    assert "windowspecdefinition(cluster" not in full and "rangepartitioning" in full
