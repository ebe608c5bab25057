"""Text cleaning: hand-built cases and a brute-force comparison with Python's re."""

import re

import pyspark.sql.functions as F
import pytest

from topicmill.functions import text as tx
from topicmill.operators.cleaning import Cleaner, tokenized

# Hand-built posts, made up for the test.
CASES = [
    (1, "Nuovo MODELLO https://t.co/Ab12Cd grazie @mario_r!", "nuovo modello  grazie", ["nuovo", "modello", "grazie"]),
    (2, "@alice hello @bob", "alice hello", ["alice", "hello"]),
    (3, "ciao @niccolò amico", "ciao amico", ["amico"]),
    (4, "write me@example.com", "write meexamplecom", ["write", "meexamplecom"]),
    (5, "visit https://example.com", "visit httpsexamplecom", ["visit", "httpsexamplecom"]),
    (6, "https://a.io/x/extra?q=1", "extraq1", ["extraq1"]),
    (7, "HTTP://T.CO/ABC", "httptcoabc", ["httptcoabc"]),
    (8, "#Spark well-known l'amore", "spark wellknown lamore", ["spark", "wellknown", "lamore"]),
    (9, "they're about 2018abc covid19", "theyre about 2018abc covid19", ["theyre", "covid19"]),
    (10, "«città» perché", "«città» perché", ["«città»"]),
    (11, "spark spark", "spark spark", ["spark", "spark"]),
    (12, "!!!", "", None),
    (13, None, None, None),
]


def _py_normalize(t):
    s = re.sub(r"https*://[a-zA-Z0-9.]+/[a-zA-Z0-9]+", "", t)
    s = re.sub(r"\s@[\w-]+", "", s)
    s = s.lower()
    return re.sub(r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]""", "", s)


def _py_tokenize(t):
    parts = re.split(r"[ \t\n\x0b\x0c\r]", t.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame([(i, 1, t) for i, t, _, _ in CASES], "post_id long, user_id long, text string")


def test_normalize_cases(cases):
    got = {r.post_id: r.c for r in cases.select("post_id", tx.normalize_text("text").alias("c")).collect()}
    for i, _, want, _ in CASES:
        assert got[i] == want, i


def test_clean_tokens_cases(spark, cases):
    lex = spark.createDataFrame([("unused",)], "lemma string")
    exc = spark.createDataFrame([("unused", "unused")], "form string, lemma string")
    got = {r.post_id: r.tokens for r in Cleaner(lex, exc)(cases).collect()}
    for i, _, _, want in CASES:
        assert got.get(i) == want, i


def test_tokenize_edges(spark):
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, " a  b \n"), (4, "a b\x0bc"), (5, "x y")],
                               "post_id long, text string")
    got = {r.post_id: r.tokens for r in tokenized(df.withColumn("user_id", F.lit(1))).collect()}
    assert got[1] == [""]
    assert got[2] == []
    assert got[3] == ["", "a", "", "b"]
    assert got[4] == ["a", "b", "c"]
    assert got[5] == ["x y"]


def test_steps_match_python_on_table(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/post_texts.parquet").where("text is not null")
    rows = posts.select("text", tx.normalize_text("text").alias("n"),
                        tx.tokenize(tx.normalize_text("text")).alias("t"),
                        tx.strip_urls("text").alias("u"), tx.strip_punctuation("text").alias("p")).collect()
    assert len(rows) > 1000
    for r in rows:
        assert r.u == re.sub(r"https*://[a-zA-Z0-9.]+/[a-zA-Z0-9]+", "", r.text)
        assert r.p == re.sub(r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]""", "", r.text)
        assert r.n == _py_normalize(r.text)
        assert r.t == _py_tokenize(r.n)


def test_content_tokens_and_format(spark):
    df = spark.createDataFrame([(["covid19", "2018abc", "città", "", "abcd", "٣abcde"],), ([],), (None,)],
                               "w array<string>")
    got = df.select(tx.keep_content_tokens("w").alias("k"), tx.format_array("w").alias("f")).collect()
    assert got[0].k == ["covid19", "città"]
    assert got[0].f == "[covid19,2018abc,città,,abcd,٣abcde]"
    assert got[1].f is None and got[2].f is None
