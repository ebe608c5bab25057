"""Phrases, author influence and the growing manifest, on rows made up for the tests."""

import collections
import json
import math
import os
import random

import numpy as np
import pytest

from topicmill.operators import influence, phrases


def test_phrases_against_plain_python(spark):
    draw = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    lists = [[word for _ in range(draw.randint(0, 6)) for word in draw.choice([["alpha", "beta"], ["beta", "beta"], [draw.choice(words)], [draw.choice(words)]])] for _ in range(150)]
    table = spark.createDataFrame([(i % 140, None, own) for i, own in enumerate(lists)], "post_id long, user_id long, tokens array<string>")
    pairs = collections.Counter(pair for own in lists for pair in zip(own, own[1:]))
    total, starts, ends = sum(pairs.values()), collections.Counter(), collections.Counter()
    for (a, b), n in pairs.items():
        starts[a] += n
        ends[b] += n
    expected = {}
    for (a, b), n in pairs.items():
        cells = [(n, starts[a] * ends[b]), (starts[a] - n, starts[a] * (total - ends[b])), (ends[b] - n, (total - starts[a]) * ends[b]),
                 (total - starts[a] - ends[b] + n, (total - starts[a]) * (total - ends[b]))]
        g = 2 * sum(seen * math.log(seen * total / product) for seen, product in cells if seen)
        if n >= 5 and n * total > starts[a] * ends[b] and g >= 10.83:
            expected[a, b] = (n, pytest.approx(g))
    found = phrases.find_phrases(table)
    assert {(row["a"], row["b"]): (row["n"], row["g"]) for row in found.collect()} == expected and expected
    joined = []
    for own in lists:
        result, at = [], 0
        while at < len(own):
            step = 2 if tuple(own[at:at + 2]) in expected else 1
            result.append("_".join(own[at:at + step]))
            at += step
        joined.append(result)
    got = [row["tokens"] for row in phrases.join_phrases(table, found).collect()]
    assert sorted(got) == sorted(joined)
    assert "Exchange" not in phrases.join_phrases(table, found)._jdf.queryExecution().executedPlan().toString()  # rows stay where they are
    many = phrases.join_phrases(table, found, most_sent=0)
    assert sorted(row["tokens"] for row in many.collect()) == sorted(joined)


def test_influence_solves_its_equation(spark):
    draw = random.Random(4)
    lines, posts = [], {}
    for i in range(300):
        post = {"id": i % 280, "text": "x", "user": {"id": draw.randint(1, 25)} if draw.random() > 0.05 else None, "reply_to": draw.choice([None, draw.randint(0, 320)])}
        posts[post["id"]] = post
        lines.append((i, json.dumps(post)))
    found = {row["user_id"]: row for row in influence.author_influence(*influence.replies(spark.createDataFrame(lines, "seq long, value string"))).collect()}
    author = {i: (post["user"] or {}).get("id") for i, post in posts.items()}
    names = sorted({name for name in author.values() if name})
    replies = np.zeros((len(names), len(names)))
    for i, post in posts.items():
        a, b = author[i], author.get(post["reply_to"])
        if a and b and a != b:
            replies[names.index(a), names.index(b)] += 1
    sent = replies.sum(axis=1)
    r = np.full(len(names), 1 / len(names))
    for _ in range(400):
        r = 0.15 / len(names) + 0.85 * ((r / np.maximum(sent, 1)) @ replies + r[sent == 0].sum() / len(names))
    assert sorted(found) == names
    assert np.allclose([found[name]["influence"] for name in names], r, atol=1e-8)
    assert [found[name]["n_replies"] for name in names] == replies.sum(axis=0).tolist()


def test_influence_of_two_authors(spark):
    lines = ['{"id":1,"user":{"id":7}}', '{"id":2,"user":{"id":8},"reply_to":1}', '{"id":3,"user":{"id":7},"reply_to":1}']
    found = influence.author_influence(*influence.replies(spark.createDataFrame(list(enumerate(lines)), "seq long, value string"))).collect()
    assert {row["user_id"]: round(row["influence"], 4) for row in found} == {8: 0.3509, 7: 0.6491}
