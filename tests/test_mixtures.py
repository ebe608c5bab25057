"""Topic mixtures on posts made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from topicmill.plans import jobs

SUBJECTS = [["harbour", "anchor", "sailor", "lighthouse"], ["violin", "concert", "melody", "orchestra"]]


@pytest.fixture(scope="module")
def posts(spark):
    draw = random.Random(3)
    lists = [[draw.choice(SUBJECTS[i % 2]) for _ in range(draw.randint(3, 9))] for i in range(300)]
    lists += [list(reversed(lists[0])), lists[0], ["harbour", "anchor", "violin", "concert"], ["onlyhere"]]
    rows = [(i, None if i % 7 == 0 else i % 5, own) for i, own in enumerate(lists)]
    return spark.createDataFrame([*rows, rows[1]], "post_id long, user_id long, tokens array<string>")


def test_mixtures_find_the_subjects(spark, posts, scratch):
    found = jobs.topic_mixtures(posts, f"{scratch}/terms", k=2).collect()
    assert sorted((r.post_id, r.user_id or -1, r.tokens) for r in found) == sorted((r.post_id, r.user_id or -1, r.tokens) for r in posts.collect())
    terms = spark.read.parquet(f"{scratch}/terms").collect()
    weights = defaultdict(dict)
    for row in terms:
        weights[row.topic][row.token] = row.weight
    words = {token for row in found for token in row.tokens}
    for topic in (0, 1):
        ranked = [r.weight for r in sorted((r for r in terms if r.topic == topic), key=lambda r: r.rank)]
        assert set(weights[topic]) == words and sum(ranked) == pytest.approx(1) and ranked == sorted(ranked, reverse=True)
    by_id = {row.post_id: row for row in found}
    for row in found:
        assert len(row.mixture) == 2 and min(row.mixture) >= 0 and sum(row.mixture) == pytest.approx(1)
        assert row.topic == row.mixture.index(max(row.mixture))
    assert by_id[0].mixture == by_id[300].mixture == by_id[301].mixture  # the order of tokens has no say
    assert len({by_id[i].topic for i in range(0, 300, 2)}) == len({by_id[i].topic for i in range(1, 300, 2)}) == 1
    assert by_id[0].topic != by_id[1].topic

    def likelihood(mixture_of):
        return sum(math.log(sum(share * weights[t][token] for t, share in enumerate(mixture_of(row)))) for row in found for token in row.tokens)

    average = [sum(row.mixture[t] for row in found) / len(found) for t in (0, 1)]
    assert likelihood(lambda row: row.mixture) > likelihood(lambda row: average)
