"""Lemmatisation: the hand-built lexicon case and a brute-force check on the tables."""

import pyspark.sql.functions as F
import pytest

from topicmill.operators.lemmas import SUFFIX_RULES, lemma_table, lemmatize, lemmatizer
from topicmill.sources.tables import PostTables


def _py_lemma(t, lexicon, exceptions):
    cands = {t}
    if t in exceptions:
        cands |= exceptions[t]
    else:
        for ending, repl in SUFFIX_RULES:
            if t.endswith(ending):
                cands.add(t[: len(t) - len(ending)] + repl)
    keep = [c for c in cands if c in lexicon]
    return min(keep, key=lambda c: (len(c), c)) if keep else t


def test_fixture_lexicon(spark):
    lex = spark.createDataFrame([(w,) for w in "cluster city church goose glass glasses test".split()], "lemma string")
    exc = spark.createDataFrame([("geese", "goose")], "form string, lemma string")
    toks = ["clusters", "cities", "churches", "geese", "glasses", "running", "tests", ""]
    df = spark.createDataFrame([(toks,)], "tokens array<string>")
    got = lemmatize(df, lex, exc).first().lemmas
    assert got == ["cluster", "city", "church", "goose", "glass", "running", "test", ""]


def test_table_matches_brute_force(spark, sf001):
    lex_df = spark.read.parquet(f"{sf001}/lexicon.parquet")
    exc_df = spark.read.parquet(f"{sf001}/lemma_exceptions.parquet")
    lexicon = {r.lemma for r in lex_df.collect()}
    exceptions = {}
    for r in exc_df.collect():
        exceptions.setdefault(r.form, set()).add(r.lemma)
    table = {r.form: r.lemma for r in lemma_table(lex_df, exc_df).collect()}
    # every token of the posts, plus every form the rules can reach
    posts = spark.read.parquet(f"{sf001}/post_texts.parquet")
    words = {r.w for r in posts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("w")).distinct().collect()}
    words |= set(table) | set(exceptions) | {w + "s" for w in lexicon}
    for w in words:
        assert table.get(w, w) == _py_lemma(w, lexicon, exceptions), w


def test_every_post_keeps_its_own_tokens(spark, small):
    """Posts as queries read them, token by token against plain Python."""
    tables = PostTables(spark, small)
    lexicon, exceptions = {r.lemma for r in tables.lexicon.collect()}, {}
    for r in tables.exceptions.collect():
        exceptions.setdefault(r.form, set()).add(r.lemma)
    tokens = tables.posts.select("post_id", F.split("text", " ").alias("tokens"))
    for row in lemmatize(tokens, tables.lexicon, tables.exceptions).collect():
        assert row.lemmas == (None if row.tokens is None else [_py_lemma(t, lexicon, exceptions) for t in row.tokens])


def test_too_many_forms_raise_before_any_work(spark, small):
    tables = PostTables(spark, small)
    with pytest.raises(ValueError):
        lemmatizer(tables.lexicon, tables.exceptions, max_forms=10)


def test_empty_word_lists_leave_tokens(spark):
    lex = spark.createDataFrame([], "lemma string")
    exc = spark.createDataFrame([], "form string, lemma string")
    df = spark.createDataFrame([(["cats", "", "geese"],)], "tokens array<string>")
    assert lemmatize(df, lex, exc).first().lemmas == ["cats", "", "geese"]
