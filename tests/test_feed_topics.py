"""Topic jobs on a small feed made up for the tests, stopped and restarted, against plain Python."""

import collections
import datetime as dt
import json
import math
import os
import random

import numpy as np
import pytest
from topicmill.operators.cleaning import Cleaner
from topicmill.operators.reports import user_communities

WORDS = ["alpha", "gamma", "delta", "omega", "sigma", "theta"]
START = dt.datetime(2026, 3, 1, 22, 30, tzinfo=dt.UTC)
WIDTH = 64


@pytest.fixture(scope="module")
def cleaner(spark):
    return Cleaner(spark.createDataFrame([("alpha",)], "lemma string"), spark.createDataFrame([], "form string, lemma string"))


@pytest.fixture(scope="module")
def posts():
    """(received_at, created_at, id, tokens): on time, late within and beyond two days, dated in the future, undated, delivered twice."""
    draw = random.Random(1)
    rows = []
    for i in range(240):
        received = START + dt.timedelta(minutes=37 * i)
        delay = draw.choice([0, 0, 0, 0, 5, 47.9, 48, 49, 200, -30, -5000, None])
        created = None if delay is None else received - dt.timedelta(hours=delay)
        rows.append((received, created, 1000 + i, draw.choices(WORDS[:3 + i // 80], k=draw.randint(1, 5))))
        if i % 9 == 4:
            rows.append((received + dt.timedelta(minutes=10), *rows[draw.randrange(max(0, len(rows) - 20), len(rows))][1:]))
    return sorted(rows, key=lambda row: row[0])


def nearest(centres, vector):
    return int(np.argmin(((centres - vector) ** 2).sum(axis=1).round(9)))


def test_communities_of_equal_profiles(spark):
    rows = [(user, (user + i) % 3 if user % 2 else user % 10) for user in range(40) for i in range(1 + user % 7)]
    table = spark.createDataFrame([*rows, (None, 1)], "user_id long, cluster int")
    found = user_communities(table).collect()
    assert len(found) == 40 and all(math.isclose(sum(row["profile"]), 1) and len(row["profile"]) == 10 and 0 <= row["community"] < 10 for row in found)
    counts = collections.Counter(rows)
    assert all(math.isclose(share * row["n_posts"], counts[row["user_id"], c], abs_tol=1e-9) for row in found for c, share in enumerate(row["profile"]))
    groups = collections.defaultdict(set)
    for row in found:
        groups[tuple(row["profile"])].add(row["community"])
    assert all(len(own) == 1 for own in groups.values())
    assert user_communities(table.where("false")).count() == 0
