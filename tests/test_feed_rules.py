"""Feed lines made up for the tests: what counts as a post, folders of files, deletions, and report tokens."""
import pytest
from pyspark.sql import functions as F

from topicmill.functions.text import lowercase
from topicmill.operators.reports import cluster_distinctive_terms, cluster_sizes
from topicmill.plans import catalog
from topicmill.sources import store
from topicmill.sources.posts import author_lines, current_posts, posts_from_lines, utc_time

LINES = {
    '{"id":1,"text":"a","user":{"id":5}}': None,
    '{"id":2,"text":"b","limit":{"track":3}}': None,
    '{"id":3,"text":7}': "other",
    '{"id":4,"text":"a"} junk': "malformed",
    '{"id":5,"text":"a"}{"id":6,"text":"b"}': "malformed",
    '{"id":5,"text":"a"},{"id":6,"text":"b"}': "malformed",
    '{"id":7,"text":null}': "no_text",
    '{"id":"8","text":"a"}': "other",
    '{"limit":{"track":3}}': "limit",
    '{"delete":{"status":{"id":1}}}': "delete",
    "{bad": "malformed",
    "\r\n": "blank",
}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, value) for i, value in enumerate(LINES)], "seq long, value string")


def test_current_posts_drop_deleted_and_keep_the_last(spark, lines):
    again = spark.createDataFrame([(50, '{"id":2,"text":"new"}'), (1, '{"id":1,"text":"late"}')], "seq long, value string")
    assert {tuple(r) for r in current_posts(lines.union(again)).collect()} == {(2, None, "new"), (7, None, None)}


def test_streams_read_folders_of_files(spark, small, scratch):
    whole = spark.read.parquet(f"{small}/stream_lines.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/stream_lines.parquet")
    for query in (catalog.filter_post_stream, catalog.archive_stream, catalog.stream_rejects):
        one, many = query(spark, small), query(spark, scratch)
        assert one.count() == many.count() > 0


def test_lower_case_under_a_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert spark.range(1).select(lowercase(F.concat(F.lit("INIZIO CITTÀ"), F.col("id")))).first()[0] == "inizio città0"
    finally:
        locale.setDefault(before)


def test_reports_return_tokens_exactly(spark, scratch):
    terms = spark.createDataFrame([(0, "\x1fa", 2), (0, "a", 1), (0, 'q"', 1)], "cluster int, token string, n long")
    store.write_cluster_terms(terms, f"{scratch}/terms")
    assert sorted(map(tuple, store.read_cluster_terms(spark, f"{scratch}/terms").collect())) == sorted(map(tuple, terms.collect()))


def test_sizes_and_distinctive_terms(spark):
    rows = spark.createDataFrame([(0, ["alpha", "alpha", "gamma"]), (1, ["gamma"])], "cluster int, tokens array<string>")
    assert sorted(map(tuple, cluster_sizes(rows).collect())) == [(0, 1, 0.5), (1, 1, 0.5)]
    got = sorted((r.cluster, r.rank, r.token, r.n, round(r.score, 4)) for r in cluster_distinctive_terms(rows).collect())
    assert got == [(0, 1, "alpha", 2, 0.5754), (1, 1, "gamma", 1, 0.6931)]


def test_names_that_are_no_strings_give_no_author_line(spark):
    values = ['{"id":1,"text":"a","user":{"name":7}}', '{"id":2,"text":"b","user":{"name":"7"}}', '{"id":3,"text":"c","user":{"name":null}}', '{"id":4,"text":"d"}']
    lines = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    assert [r.line for r in author_lines(posts_from_lines(lines, keys=("seq", "value"))).collect()] == ["7:: b"]


def test_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = {"2024-05-01T10:00:00": 1714557600, "2024-05-01T10:00:00.250Z": 1714557600, "2024-05-01T12:00:00+02:00": 1714557600, "2024-05-01": 1714521600,
             "yesterday": None, None: None}
    rows = spark.createDataFrame([(text,) for text in times], "t string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert {r.t: r.s for r in rows.select("t", F.unix_timestamp(utc_time(F.col("t"))).alias("s")).collect()} == times
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
