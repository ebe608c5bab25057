"""Catalog queries against their reference SQL, run by DuckDB on the same tables."""

import os
from collections import Counter

import duckdb
import pytest

from topicmill.plans import catalog
from topicmill.plans.reference_sql import BY_QUERY

CATALOG = {
    "drop_null_text": catalog.drop_null_text_query,
    "drop_empty_tokens": catalog.drop_empty_tokens_query,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in ("post_texts", "lexicon", "lemma_exceptions", "stream_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(BY_QUERY[name]).fetchall()
    fn = CATALOG.get(name) or getattr(catalog, name)
    got = [tuple(r) for r in fn(spark, folder).collect()]
    assert _bag(got) == _bag(want)


def test_posts_of_user_matches_sql(spark, folder):
    from topicmill.plans.reference_sql import posts_of_user_sql
    con = duckdb.connect()
    for t in ("post_texts", "lexicon", "lemma_exceptions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    user = con.execute("SELECT user_id FROM post_texts WHERE user_id IS NOT NULL "
                       "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchall()[0][0]
    want = con.execute(posts_of_user_sql(user)).fetchall()
    got = [tuple(r) for r in catalog.posts_of_user(spark, folder, user).collect()]
    assert _bag(got) == _bag(want) and len(got) > 0


def test_stop_lists_are_sparks(spark):
    from importlib import resources

    from pyspark.ml.feature import StopWordsRemover
    for lang in ("english", "italian"):
        text = resources.files("topicmill.functions").joinpath("stopwords", f"{lang}.txt").read_text("utf-8")
        words = [w for w in text.splitlines() if w and not w.startswith("#")]
        assert words == StopWordsRemover.loadDefaultStopWords(lang)
