"""Property tests: random text through the cleaning chain, random sample sizes,
and per-author counts that add up.  Each example is evaluated as one Spark job."""

import hashlib
import re
from collections import Counter

import pyspark.sql.functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topicmill.functions import text as tx
from topicmill.operators import reports as rp
from topicmill.operators import sampling as sp
from test_text import _py_normalize, _py_tokenize

# Made-up text fragments for the test: links, mentions, e-mail, odd spaces.
PIECES = ["http://a.b/c1", "https://x.example/AB?q", "HTTP://T.CO/X", "@ann", "@zoè_k", "me@mail.example",
          "well-known", "l'amore", "città", "2018abc", "covid19", "«x»", "😀", "perché", "#Tag", "a_b", "A-B"]
SPACES = [" ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", "　", ""]

texts = st.lists(st.lists(st.one_of(st.sampled_from(PIECES), st.sampled_from(SPACES),
                                    st.text(alphabet="abcÉé!?.,:;@#-_'\"0123456789 ", max_size=6)),
                          max_size=12).map("".join), min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(texts)
def test_text_chain_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, text string")
    rows = df.select("id", "text", tx.normalize_text("text").alias("n"),
                     tx.tokenize(tx.normalize_text("text")).alias("t")).collect()
    for r in rows:
        assert r.n == _py_normalize(r.text)
        assert r.t == _py_tokenize(r.n)
        assert not re.search(r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]""", r.n)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.integers(min_value=1, max_value=400), min_size=1, max_size=4),
       st.integers(min_value=1, max_value=6))
def test_samples_exact_and_nested(spark, sizes, parts):
    df = spark.createDataFrame([(i % 250, i) for i in range(300)], "post_id long, user_id long").repartition(parts)
    got = sp.nested_samples(df, sizes).collect()
    by = {}
    for r in got:
        by.setdefault(r.size, Counter())[(r.post_id, r.user_id)] += 1
    keep = sorted({s for s in sizes if s <= 300})
    assert sorted(by) == keep
    order = sorted(range(300), key=lambda i: hashlib.md5(f"1:{i % 250}".encode()).hexdigest())
    keys = [hashlib.md5(f"1:{i % 250}".encode()).hexdigest() for i in order]
    for a, b in zip(keep, keep[1:]):
        assert not (by[a] - by[b])
    for s in keep:
        assert sum(by[s].values()) == s
        # every member's key is among the first s keys of the seeded order
        cut = keys[s - 1]
        assert all(hashlib.md5(f"1:{p}".encode()).hexdigest() <= cut for p, _ in by[s])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 11)), min_size=1, max_size=80))
def test_author_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, cluster int")
    counts = rp.user_cluster_counts(df).groupBy("user_id").agg(F.sum("n_posts").alias("n")).collect()
    want = Counter(u for u, _ in rows if u is not None)
    assert {r.user_id: r.n for r in counts} == dict(want)
    top = rp.user_top_clusters(df, 3).collect()
    per = {}
    for r in top:
        per.setdefault(r.user_id, []).append((r.rank, r.n_posts))
    for u, ranks in per.items():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
