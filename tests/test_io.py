"""CSV and JSON-lines round trips with awkward rows."""

import gzip
import os

import pytest

from topicmill.sources import posts as ps
from topicmill.sources import store
from topicmill.operators import reports as rp

# Posts made up for the test: quotes, CR/LF, edge spaces, empty and null texts.
ODD = [(1, 2, 'a "q" b\r\nnext'), (2, None, ""), (3, 4, None), (4, 5, "  sp  \t"), (5, 6, "x,y"),
       (6, 7, "\r"), (7, 8, '"'), (8, 9, "ü é")]


def test_posts_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD, "post_id long, user_id long, text string")
    path = os.path.join(scratch, "posts")
    ps.write_posts_csv(df, path)
    assert sorted(ps.read_posts_csv(spark, path).collect()) == sorted(df.collect())
    text = ps.read_text_csv(spark, path).collect()
    assert sorted((r.c0, r.c1, r.c2) for r in text) == sorted(
        (str(a), None if b is None else str(b), c) for a, b, c in ODD)
    with pytest.raises(Exception):
        ps.write_posts_csv(df, path)


def test_posts_csv_table_round_trip(spark, sf001, scratch):
    df = spark.read.parquet(f"{sf001}/post_texts.parquet")
    path = os.path.join(scratch, "table")
    ps.write_posts_csv(df, path)
    back = ps.read_posts_csv(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


LINES = [
    '{"id":1,"lang":"it","text":"Questo cielo","user":{"id":7,"name":"Ada"}}',
    '{"id":2,"lang":"en","text":"questo sky","user":{"id":8,"name":"Bo"}}',
    '{"id":3,"lang":"it","text":"cielo azzurro","user":{"id":7,"name":"Ada"}}',
    '{"limit":{"track":3}}',
    '{bad',
    '{"id":4,"lang":"it","text":"perch\\u00e9 no","user":{"id":9,"name":null}}',
]


def test_json_lines_plain_and_gzip(spark, scratch):
    plain = os.path.join(scratch, "plain")
    os.makedirs(plain)
    with open(os.path.join(plain, "a.json"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    zipped = os.path.join(scratch, "zipped")
    os.makedirs(zipped)
    with gzip.open(os.path.join(zipped, "a.json.gz"), "wt") as f:
        f.write("\n".join(LINES) + "\n")
    for path in (plain, zipped):
        got = ps.read_posts_json(spark, path)
        assert sorted(r.line_no for r in got.collect()) == [1, 2, 3, 6]
        lines = ps.author_lines(got, keys=("line_no",)).orderBy("line_no").collect()
        assert [r.line for r in lines] == ["Ada:: Questo cielo", "Bo:: questo sky", "Ada:: cielo azzurro"]
        assert got.where("id = 4").first().text == "perché no"
        with pytest.raises(ValueError):
            ps.read_posts_json(spark, path, strict=True)


def test_cluster_terms_folders(spark, scratch):
    df = spark.createDataFrame([(0, ["b", "a", "a", "x,y"]), (1, ["c"])], "cluster int, tokens array<string>")
    terms = rp.cluster_terms(df)
    out = os.path.join(scratch, "terms")
    store.write_cluster_terms(terms, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("cluster=")) == ["cluster=0", "cluster=1"]
    back = store.read_cluster_terms(spark, out)
    assert sorted(back.collect()) == sorted(terms.drop("rank").collect())
    files = sorted(f for f in os.listdir(os.path.join(out, "cluster=0")) if f.endswith(".csv"))
    text = "".join(open(os.path.join(out, "cluster=0", f)).read() for f in files)
    assert text.splitlines()[0] == "a,2"
