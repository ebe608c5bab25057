"""Removal of repeated byte strings against a count of all strings."""

import collections
import random

import pyarrow as pa
import pytest

from topicmill.llm import suffix_dedup
from topicmill.llm.words import text_bytes


def expected(texts, least):
    """Removed runs and remaining bytes of each text, by counting every string."""
    data = [(text or "").encode() for text in texts]
    seen = collections.Counter(own[i:i + least] for own in data for i in range(len(own) - least + 1))
    result = []
    for own in data:
        gone = [False] * len(own)
        for i in range(len(own) - least + 1):
            if seen[own[i:i + least]] > 1:
                gone[i:i + least] = [True] * least
        starts = [i for i, x in enumerate(gone) if x and not (i and gone[i - 1])]
        ends = [i + 1 for i, x in enumerate(gone) if x and not gone[i + 1:i + 2] == [True]]
        result.append((len(own), list(zip(starts, ends)), bytes(b for b, x in zip(own, gone) if not x)))
    return result


def removed(spark, texts, least=200):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = suffix_dedup.remove_repeats(rows, least).collect()
    return [(r["n_bytes"], [tuple(span) for span in r["spans"]], bytes(r["kept"])) for r in sorted(found, key=lambda r: r["doc_id"])]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of just under, exactly and over 200 bytes at various places."""
    draw = random.Random(5)

    def words(count):
        return " ".join("".join(draw.choices("abcdeé☃", k=draw.randint(1, 7))) for _ in range(count))

    passages = [words(90) for _ in range(4)]
    plain = [words(draw.randint(0, 120)) for _ in range(30)]
    mixed = [words(draw.randint(0, 20)) + draw.choice(passages)[draw.randint(0, 60):] + words(draw.randint(0, 30)) for _ in range(30)]
    edge = "xxx" + passages[0][:150]
    short = "".join(draw.choices("abcdefgh", k=200))
    return [*plain, *mixed, None, "", edge, edge, "ab" * 400, "a" * 700, "a" * 199, short, short + "1", "2" + short[1:], "3" + short[:199], plain[0] * 2]


def test_every_repeated_string_goes(spark, texts):
    assert removed(spark, texts) == expected(texts, 200)


def test_strings_of_crowded_anchors_are_compared_one_by_one(spark, texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 2)
    assert removed(spark, texts) == expected(texts, 200)


def test_slices_hold_every_string_once(texts, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "AT_ONCE", 997)
    data, begins = text_bytes(pa.array(texts))
    starts = [start for own in suffix_dedup.cut_pieces(data, begins, 200) for a, b in zip(own.start, own.stop) for start in range(a, b)]
    assert starts == [low + i for low, high in zip(begins, begins[1:]) for i in range(high - low - 199)]


def test_other_lengths_and_no_rows(spark, texts):
    assert removed(spark, texts[:40], 90) == expected(texts[:40], 90)
    assert removed(spark, []) == []
