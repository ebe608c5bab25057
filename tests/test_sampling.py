"""Seeded order and nested samples: brute force, nesting and partitioning independence."""

import hashlib

from topicmill.operators import sampling as sp


def test_seeded_shuffle_brute_force(spark):
    rows = [(i % 700, f"t{i}") for i in range(1000)]  # copies share a post id
    df = spark.createDataFrame(rows, "post_id long, text string")
    got = sp.seeded_shuffle(df).collect()
    keys = sorted(hashlib.md5(f"1:{i}".encode()).hexdigest() for i, _ in rows)
    assert [r.sort_key for r in sorted(got, key=lambda r: r.pos)] == keys
    assert sorted(r.pos for r in got) == list(range(1, 1001))


def test_nested_samples(spark):
    df = spark.createDataFrame([(i, i % 13) for i in range(3000)], "post_id long, user_id long")
    out = sp.nested_samples(df, [10, 100, 2000, 5000]).collect()
    by = {}
    for r in out:
        by.setdefault(r.size, []).append(r.post_id)
    assert sorted(by) == [10, 100, 2000]
    assert {s: len(v) for s, v in by.items()} == {10: 10, 100: 100, 2000: 2000}
    assert set(by[10]) <= set(by[100]) <= set(by[2000])
    order = sorted(range(3000), key=lambda i: hashlib.md5(f"1:{i}".encode()).hexdigest())
    assert set(by[100]) == set(order[:100])
    again = sp.nested_samples(df.repartition(5), [100]).collect()
    assert {r.post_id for r in again} == set(by[100])


def test_hot_key_copies_keep_exact_positions(spark):
    # one post copied over a third of the rows, the rest distinct
    rows = [(42, "hot")] * 1000 + [(i, "x") for i in range(1000, 3000)]
    df = spark.createDataFrame(rows, "post_id long, text string").repartition(6)
    got = sp.seeded_shuffle(df).collect()
    assert sorted(r.pos for r in got) == list(range(1, 3001))
    ordered = [r.sort_key for r in sorted(got, key=lambda r: r.pos)]
    assert ordered == sorted(ordered)
    sample = sp.nested_samples(df, [1500]).collect()
    assert len(sample) == 1500
