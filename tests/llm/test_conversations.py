"""Conversation repair against a search through all edits; the turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from topicmill.llm import conversations


def cheapest(turns):
    """Least cost and letters by trying edits in order of cost; turns are (initial, must go, cut short)."""
    heap = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        steps = [(2, "I", at, name) for name in "ua"]
        if at < len(turns):
            initial, gone, cut = turns[at]
            steps.append((3, "D", at + 1, ""))
            if not gone:
                steps += [(cut, "K", at + 1, initial), *[(2 + cut, "R", at + 1, name) for name in "ua"]]
        for more, letter, then, name in steps:
            if re.fullmatch("s?(ua)*u?", roles + name):
                heapq.heappush(heap, (cost + more, letters + letter, then, roles + name))


def as_bytes(turns):
    return bytes(0 if gone else (ord(initial) if initial in "sua" else 1) + 128 * cut for initial, gone, cut in turns)


def test_all_short_conversations():
    kinds = [("s", 0, 0), ("u", 0, 0), ("a", 0, 0), ("t", 0, 0), ("u", 1, 0), ("a", 0, 1)]
    for length in range(5):
        for turns in itertools.product(kinds, repeat=length):
            assert conversations.edits(as_bytes(turns)) == cheapest(turns)


def test_long_conversations_match_their_cost_without_checkpoints():
    draw = random.Random(3)
    turns = bytes(draw.choice([0, 1, 115, 117, 97, 97 + 128]) for _ in range(5000))
    costs = conversations.AT_END
    for turn in reversed(turns):
        costs = conversations.before(turn, costs)
    total, letters = conversations.edits(turns)
    assert total == costs[0] and sum(letter != "I" for letter in letters) == len(turns)


ROWS = [(1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (2, 0, "user", "Cut sho"), (2, 3, "user", "Well."), (2, 3, "user", "Well."), (2, 4, "assistant", " "),
        (3, None, None, None), (4, 5, "system", "Be kind."), (5, 2, "assistant", "First."), (5, None, "user", "No number."), (None, 1, "user", "x" * 100_000 + "!")]


def test_texts_and_report(spark):
    table = spark.createDataFrame([(*row, "x", 1) for row in ROWS], "conv_id long, turn long, role string, text string, key string, pass int")
    found = {row["conv_id"]: row for row in conversations.report(table).collect()}
    turns: dict = {}
    for row in sorted(conversations.repair(table).collect(), key=lambda row: row["place"]):
        turns.setdefault(row["conv_id"], []).append((row["edit"], row["role"], row["text"]))
    assert turns[1] == [("K", "user", "Hello?"), ("K", "assistant", "Yes.")]
    assert turns[5] == [("K", "user", "No number."), ("K", "assistant", "First.")]
    assert turns[None] == [("K", "user", "x" * 100_000 + "!"), ("I", "assistant", "")]
    assert 3 not in turns and 4 not in turns
    assert (found[2]["gaps"], found[2]["blank"], found[2]["duplicate"], found[2]["truncated"], found[2]["illegal"]) == (2, 1, 1, 1, 2)
    assert (found[3]["audit"], found[3]["cost"], found[3]["gaps"], found[4]["audit"]) == ("D", 3, 0, "D")
    for key, row in found.items():
        lines = "\n".join(f"{role}:{text}" for _, role, text in turns.get(key, []))
        assert row["sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["audit"].replace("D", "") == "".join(edit for edit, _, _ in turns.get(key, []))


def test_no_turns(spark):
    assert conversations.report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
