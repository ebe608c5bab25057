"""Counts of filter interactions against running the filters one after another."""

import collections
import itertools
import re

from topicmill.llm import filter_audit


def one_by_one(docs, labels):
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    rows = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        rows.append((lang or "", fails, labels.get(i, (None, None))))
    result, removals = {}, collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for part in {row[0] for row in rows}:
            every = left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                gone, left = [row for row in left if row[1][name]], [row for row in left if not row[1][name]]
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(row[1][name] for row in every) - len(gone), sum(row[1][name] and sum(row[1].values()) == 1 for row in every),
                    sum(row[2][0] == 1 for row in gone), sum(row[2][1] == 1 for row in gone)]
                removals[part, name] += len(gone)
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_against_filters_run_in_turn(spark):
    many = " ".join(f"word{i}" for i in range(120))
    texts = [None, "", many, many, many + " 5%", "SHOUT " * 150, "again " * 150, many.upper(), many.upper() + "|", "short", "short", many, None]
    docs = [(i, text, [None, "en", "", "de"][i % 4]) for i, text in enumerate(texts)]
    labels = {2: (1, 0), 3: (1, 1), 5: (0, 1), 7: (None, 1), 10: (1, None), 99: (1, 1)}
    table = spark.createDataFrame([(*row, 1, "x", False) for row in docs], "doc_id long, text string, lang string, n int, cell string, good boolean")
    marks = spark.createDataFrame([(i, *values) for i, values in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(row[:3]): tuple(row[3:]) for row in filter_audit.audit(table, marks).collect()}
    assert found == one_by_one(docs, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
