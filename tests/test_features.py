"""Hashed TF-IDF: bucket ids against a reference MurmurHash3, IDF and weights by formula."""

import math
from collections import Counter

import pyspark.sql.functions as F

from topicmill.operators import features as ft
from topicmill.sources.tables import PostTables
from topicmill.operators.cleaning import Cleaner

M = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & M


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference 32-bit MurmurHash3 (x86), as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    nblocks = len(data) // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = _rotl((k * c1) & M, 15) * c2 & M
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & M
    tail = data[4 * nblocks:]
    k = 0
    for i, b in enumerate(tail):
        k ^= b << (8 * i)
    if tail:
        h ^= _rotl((k * c1) & M, 15) * c2 & M
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & M
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & M
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def test_buckets_and_tf(spark, sf001):
    t = PostTables(spark, sf001)
    cleaned = Cleaner(t.lexicon, t.exceptions)(t.posts).limit(2000)
    rows = ft.hashed_tf_table(cleaned.select("post_id", "user_id", "tokens"), 8192).join(
        cleaned.select("post_id", "tokens").dropDuplicates(["post_id"]), "post_id").collect()
    for r in rows:
        want = Counter(murmur3_32(tok.encode("utf-8")) % 8192 for tok in r.tokens)
        assert r.bucket_ids == sorted(want)
        assert r.tf == [float(want[b]) for b in sorted(want)]


def test_non_power_of_two_width(spark):
    toks = ["città", "perché", "zoè", "spark", "a", "", "über"]
    df = spark.createDataFrame([(1, 1, toks)], "post_id long, user_id long, tokens array<string>")
    r = ft.hashed_tf_table(df, 1009).first()
    want = Counter(murmur3_32(t.encode("utf-8")) % 1009 for t in toks)
    assert r.bucket_ids == sorted(want)


def test_idf_example(spark):
    # six rows; buckets 0, 1, 2 occur in 6, 5 and 4 of them
    rows = [(i, [0] + ([1] if i < 5 else []) + ([2] if i < 4 else [])) for i in range(6)]
    df = spark.createDataFrame(rows, "post_id long, bucket_ids array<int>")
    got = {r.bucket: (r.doc_freq, r.idf) for r in ft.document_frequency(df, 3, 5).collect()}
    assert got[0] == (6, 0.0)
    assert got[1][0] == 5 and abs(got[1][1] - math.log(7 / 6)) < 1e-12
    assert got[2] == (4, 0.0)


def test_featurize_weights(spark, sf001):
    t = PostTables(spark, sf001)
    cleaned = Cleaner(t.lexicon, t.exceptions)(t.posts)
    fs = ft.featurize(cleaned)
    idf = {r.bucket: r.idf for r in ft.document_frequency(fs.tf_table()).collect()}
    table = fs.table().join(fs.tf_table().select("post_id", F.col("tf")).dropDuplicates(["post_id"]), "post_id")
    n = 0
    for r in table.limit(3000).collect():
        assert r.weights == [tf * idf[b] for b, tf in zip(r.bucket_ids, r.tf)] or all(
            abs(w - tf * idf[b]) < 1e-12 for w, b, tf in zip(r.weights, r.bucket_ids, r.tf))
        assert sum(r.tf) == len(r.tokens)
        n += 1
    assert n > 0


def test_features_to_columns(spark):
    df = spark.createDataFrame([(1, 2, [0, 3, 9], [0.5, 1.5, 2.0])],
                               "post_id long, user_id long, bucket_ids array<int>, weights array<double>")
    r = ft.features_to_columns(df, range(4)).first()
    assert (r.f_0, r.f_1, r.f_2, r.f_3) == (0.5, 0.0, 0.0, 1.5)


def test_vocabulary_sizes(spark, sf001):
    t = PostTables(spark, sf001)
    cleaned = Cleaner(t.lexicon, t.exceptions)(t.posts).persist()
    exact = ft.vocabulary_size(cleaned).first().n_terms
    brute = len({tok for r in cleaned.collect() for tok in r.tokens})
    assert exact == brute
    est = ft.approx_vocabulary_size(cleaned).first().n_terms_est
    assert abs(est - exact) <= 0.05 * exact
