"""The corpus pipeline stage by stage, on rows made up for the tests."""
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SPOKEN = {"en": "the and that with have this from they", "de": "der und nicht mit eine über aber sich"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Plain documents, exact copies, a shared passage, and null, empty, letterless and long texts."""
    draw = random.Random(1)

    def prose(lang, n):
        return " ".join(draw.choice(SPOKEN[lang].split()) + (f" {lang}{draw.randrange(10**6)}" if i % 2 else "") for i in range(n))

    shared = prose("en", 60)
    texts = [(lang, prose(lang, 80)) for lang in ["en", "de"] * 40]
    texts += [("en", f"{prose('en', 70)}\n{shared}\n{prose('en', 70)}") for _ in range(4)]
    texts += [texts[0]] * 5 + [(None, texts[1][1]), (None, prose("de", 50)), (None, None), ("en", ""), (None, "12 34 \t"), ("en", prose("en", 20_000))]
    rows = [(i, text, lang, ["a", "b", None][i % 3], len(text or ""), "x", 7) for i, (lang, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, language string, n int")
    return docs, {row[0]: row for row in rows}, shared


def test_language_stage_drops_texts_without_language(spark, corpus):
    docs, rows, _ = corpus
    found = {row["doc_id"]: row for row in corpus_pipeline.identify_language(spark, docs, "").collect()}
    letterless = {i for i, row in rows.items() if not any(c.isalpha() for c in row[1] or "")}
    assert set(rows) - set(found) == letterless and len(letterless) == 3
    assert all(tuple(found[i]) == rows[i] for i in found if rows[i][2])
    assert [row["lang"] for i, row in found.items() if rows[i][2] is None] == ["de", "de"]


def test_repeated_passages_stay_in_one_document(spark, corpus):
    docs, rows, shared = corpus
    found = {row["doc_id"]: row for row in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()}
    assert set(found) == set(rows) and all(row["n_chars"] == len(row["text"]) for row in found.values() if row["text"] is not None)
    assert [i for i in range(80, 84) if shared in found[i]["text"]] == [80]
    assert all(found[i]["text"] == rows[i][1] for i in range(80))
    left = set(" ".join(row["text"] or "" for row in found.values()).split())
    assert left == set(" ".join(row[1] or "" for row in rows.values()).split())


def test_one_document_of_each_group_stays(spark, corpus):
    docs, rows, _ = corpus
    found = {row["doc_id"]: row for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    first = {}
    for i, row in rows.items():
        first.setdefault(" ".join((row[1] or "").split()), i)
    assert set(found) == set(first.values()) and all(tuple(found[i]) == rows[i] for i in found)


def test_mixed_documents_are_unchanged(spark, corpus):
    docs, rows, _ = corpus
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert found and all(tuple(row) == rows[row["doc_id"]] for row in found)


def test_all_stages_in_order(spark, corpus, scratch, tokenizers):
    docs, rows, _ = corpus
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    ids = {row["doc_id"]: row["ids"] for row in found.collect()}
    assert found.columns == ["doc_id", "ids"] and len(ids) > 50
    emptied = [i for i, own in ids.items() if not own]  # copies have lost their whole text, and are one group
    assert len(emptied) <= 1 and set(ids) & set(range(84, 90)) == set(emptied)


def test_empty_documents_pass_every_stage(spark, corpus):
    docs = corpus[0].where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == corpus[0].columns and docs.agg(F.count("*")).first()[0] == 0
