"""Bounded-error frequent terms against exact counts; streamed cleaning against batch."""

import pyspark.sql.functions as F

from topicmill.operators.cleaning import Cleaner
from topicmill.operators.sketches import approx_top_terms
from topicmill.plans import catalog
from topicmill.sources.tables import PostTables


def test_approx_top_terms_bound(spark, sf001):
    t = PostTables(spark, sf001)
    cleaned = Cleaner(t.lexicon, t.exceptions)(t.posts).persist()
    exact = {r.token: r.n for r in cleaned.select(F.explode("tokens").alias("token")).groupBy("token")
             .agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    got = approx_top_terms(cleaned.repartition(7)).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r.n_est - exact[r.token]) <= 0.001 * total
    top20 = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    reported = {r.token for r in got}
    for tok, n in top20:
        if n > 0.002 * total:
            assert tok in reported
    assert [r.n_est for r in got] == sorted((r.n_est for r in got), reverse=True)
