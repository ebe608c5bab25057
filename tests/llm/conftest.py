import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null and empty texts, ties, copies, a very long text, and columns named like results."""
    long = " ".join(f"word{i % 977} and{i % 13}." for i in range(30_000))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "Same words here, three times over.\nAgain and again.", "en", "a"),
            (4, "Same words here, three times over.\nAgain and again.", "en", "b"), (5, " \t\n", None, "b"),
            (6, long, "en", None), (7, "Ünïcode ☃ 你好\x00 <s> <|endoftext|> it's 42!", "de", "b"), (8, "one", "fr", "a")]
    return spark.createDataFrame([(i, t, lang, s, "x", 7, 0.5) for i, t, lang, s in rows],
                                 "doc_id long, text string, lang string, source string, fingerprint string, size int, score double")
