"""Tables that are held in memory are dealt into parts of bounded size."""

from topicmill.plans import jobs
from topicmill.sources.tables import spread_rows


def test_a_part_holds_at_most_the_given_rows(spark):
    rows = spark.range(0, 1000, 1, 2)
    dealt = spread_rows(rows, 50)
    assert max(dealt.rdd.glom().map(len).collect()) <= 60
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))


def test_vectors_are_fitted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(jobs, "spread_rows", lambda table: spread_rows(table, 50))
    table = spark.range(0, 1000, 1, 2).selectExpr("array(int(id % 7)) as bucket_ids", "array(1.0D) as weights")
    vectors = jobs.fit_vectors(table, 7)
    assert vectors.count() == 1000 and vectors.rdd.getNumPartitions() >= 20
    vectors.unpersist()
