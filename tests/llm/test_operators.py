"""Every operator on small rows that the tests build, against plain Python or the tokenizer libraries."""
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicmill.llm import (language, line_dedup, lm_scoring, mixing, piece_lattice, simhash, syncmers, token_counts,
                           token_files, topk)
from topicmill.workspace import new_folder


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def empty(docs):
    return docs.where("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def passage(seed, n):
    rng = random.Random(seed)
    return "".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 9))) + rng.choice([".\n", ". "]) for _ in range(n))


def test_repeated_passage_stays_once(spark):
    shared = passage(0, 14)
    texts = [passage(i, 12) + (shared if i in (2, 5, 6) else "") + passage(50 + i, 12) for i in range(1, 8)]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = by_id(line_dedup.remove_repeats(docs))
    core = shared[len(shared) // 3: len(shared) // 2]
    assert [i for i in found if core in found[i].text] == [2]
    assert all(found[i].text == texts[i - 1] for i in (1, 2, 3, 4, 7))


def test_line_dedup_odd_rows(odd_docs):
    before, after = by_id(odd_docs), by_id(line_dedup.remove_repeats(odd_docs, least_words=3))
    assert after[1].text is None and after[3].text == before[3].text and after[4].text == ""
    assert all(after[i] == before[i] for i in (2, 5, 7, 8))
    assert line_dedup.remove_repeats(empty(odd_docs)).count() == 0


def test_short_repeated_passages_are_found_whole(spark):
    rng = random.Random(4)
    new = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, want = [], {}
    for i in range(200):
        lines = i % 5 + 1
        shared = new(rng.randrange(50, 61))
        for at in range(1, lines):
            shared[at * len(shared) // lines - 1] += ".\n"
        shared = " ".join(shared).replace("\n ", "\n")
        for doc in (i, 1000 + i):
            before, after = " ".join(new(70)) + "\n", " ".join(new(70))
            rows.append((doc, before + shared + "\n" + after))
            want[doc] = before + (shared + "\n" if doc < 1000 else "") + after
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i].text == want[i] for i in range(200))
    assert sum(found[i].text == want[i] for i in range(1000, 1200)) >= 194


def test_common_phrases_in_a_row_are_no_repeated_passage(spark):
    phrases = [" ".join(f"p{i}x{j}" for j in range(12)) for i in range(6)]
    texts = [*(f"start{i} {phrase} end{i}" for i, phrase in enumerate(phrases)), " ".join(phrases)]
    found = by_id(line_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].text for i in range(7)] == texts


def test_chunks_cover_the_text():
    text = passage(3, 40).encode()
    cut = line_dedup.chunks(text, np.array([0, len(text)]))
    assert b" ".join(text[a:b] for a, b in zip(cut.start, cut.end)).split() == text.split() and len(cut.start) > 5


def test_language_model_scores(odd_docs):
    rows = by_id(lm_scoring.score_texts(odd_docs, F.col("doc_id") % 4 != 0))
    texts = {i: words(row.text) + ["\n"] for i, row in by_id(odd_docs).items()}
    counts = Counter(token for i, own in texts.items() if i % 4 for token in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in texts.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
    assert lm_scoring.score_texts(empty(odd_docs), F.lit(True)).count() == 0


def test_learned_weights_prefer_what_predicts():
    cell = lambda context, pair, word: (context << 20) | (pair << 10) | word
    weights = lm_scoring.learn_weights(np.array([cell(21, 19, 5), cell(21, 0, 5)]), np.array([900.0, 10.0]), 10_000, 500)
    assert weights[6].argmax() == 0 and np.allclose(weights.sum(axis=1), 1)


def test_fingerprints_of_next_and_edited_text(odd_docs):
    rows, texts = by_id(syncmers.document_fingerprints(odd_docs)), by_id(odd_docs)
    assert sorted(rows) == list(range(1, 9))
    assert rows[3].fingerprint == rows[4].fingerprint and rows[3].near_next == 1.0
    assert rows[6].near_edited > 0.3 > rows[6].near_next and rows[6].n_chars == len(texts[6].text)
    assert syncmers.edited("abcdef", "xy") == "abcxy" and syncmers.document_fingerprints(empty(odd_docs)).count() == 0


def test_a_short_passage_shared_by_long_texts_is_placed(spark):
    rng = random.Random(6)
    new = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    rows = []
    for i in range(0, 40, 2):
        shared = new(2000)
        rows += [(i, new(100_000) + shared + new(100_000)), (i + 1, new(50_000) + shared + new(150_000))]
    found = by_id(syncmers.document_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i].near_next > 0 for i in range(0, 40, 2)) and all(0.4 < row.near_edited < 0.6 for row in found.values())


def test_token_ids_of_unusual_letters(spark, tokenizers):
    """Texts made up for the test: letters that change their neighbours, contractions, special tokens."""
    source = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = ["\u0130: \u0130;\tx", "W\u030a w\u030a ẞß. ŉa", "don't I'M a.'s", "Über-Öl###", "x<|endoftext|>y", "ſtraße,\u00a0été", "中文abc!", "", "plain words"]
    rows = token_files.token_ids(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), source, end_id=2).collect()
    tokenizer = Tokenizer.from_file(source)
    for row in rows:
        assert np.frombuffer(row.tokens, "<u4").tolist() == [*tokenizer.encode(texts[row.id], add_special_tokens=False).ids, 2]


def test_token_files_round_trip(spark, odd_docs, tokenizers):
    path, source = new_folder(spark, "test-tokens"), os.path.join(tokenizers, "word_bpe_49k.json")
    token_files.store_documents(odd_docs, source, path, end_id=2)
    rows, start, tokenizer = token_files.read_tokens(spark, path).orderBy("start").collect(), 0, Tokenizer.from_file(source)
    for row, (i, doc) in zip(rows, sorted(by_id(odd_docs).items()), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (row.id, row.start, row.n_tokens) == (i, start, len(ids)) and np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)
    path = new_folder(spark, "test-tokens")
    token_files.store_documents(empty(odd_docs), source, path, end_id=2)
    assert token_files.read_tokens(spark, path).count() == 0


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([2**i for i in range(20)]), 8)
    assert lengths.max() == 8 and sum(2.0**-lengths) == 1
    assert token_files.code_lengths(np.array([5, 9, 12, 13, 16, 45]), 16).tolist() == [4, 4, 3, 3, 3, 1]


def test_close_fingerprints_are_all_linked():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres] + [centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(6)]))
    labels = simhash.close_labels(np.zeros(len(prints), np.int64), prints, 3)
    want, near = np.arange(len(prints)), np.bitwise_count(prints[:, None] ^ prints) <= 3
    while not np.array_equal(new := np.array([want[row].min() for row in near]), want):
        want = new
    assert np.array_equal(labels, want)
    keys = simhash.block_keys(prints, 3)
    assert all((keys[a] == keys[b]).any() for a, b in zip(*np.nonzero(near)))


def test_near_duplicate_groups(odd_docs):
    rows = by_id(simhash.near_duplicate_groups(odd_docs))
    assert [rows[i].component_id for i in range(1, 9)] == [1, 1, 3, 3, 1, 6, 7, 8]
    assert rows[1].fingerprint == "0" * 16 and simhash.near_duplicate_groups(empty(odd_docs)).count() == 0


def test_fingerprint_bits_and_groups_equal_plain_python(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choices("Ab c dé e f gh i jk l".split(), k=rng.randrange(0, 40))) for _ in range(60)]
    texts = base + [base[0]] * 300 + [None, "\t"] + [f"{text} tail" for text in base]
    prints = []
    for text in texts:
        own = words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]), 42) for i in range(max(len(own) - 2, min(len(own), 1)))]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    label, changed = list(range(len(texts))), True
    while changed:
        new = [min(label[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 3) for own in prints]
        label, changed = new, new != label
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = by_id(simhash.near_duplicate_groups(docs))
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{own:016x}" for own in prints]
    assert [found[i].component_id for i in range(len(texts))] == label and len(set(label)) < len(set(prints))


def test_facts_reach_rows_of_common_and_rare_keys(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id % 4000) as key")
    facts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    found = simhash.join_facts(rows, facts, "key").collect()
    least = {}
    for i in range(6000):
        least.setdefault(-1 if i % 3 == 0 else i % 4000, i)
    assert len(found) == 6000 and all(row["least"] == least[row["key"]] for row in found)


def test_language_identification(spark, odd_docs):
    rng, spoken = random.Random(2), {"en": "the and that with have this", "de": "der und nicht mit eine über", "fr": "le et que avec été une", "es": "el y que con está niño"}
    rows = [(i, lang, " ".join(rng.choices(spoken[lang].split(), k=30))) for i, lang in enumerate(list(spoken) * 40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string").where("doc_id % 5 <> 0"))
    found = by_id(language.predict(spark.createDataFrame(rows, "doc_id long, lang string, text string"), model))
    assert sum(row.lang == row.lang_pred for row in found.values()) >= 0.95 * len(rows)
    odd = by_id(language.predict(odd_docs, model))
    assert [odd[i].lang_pred for i in (1, 2, 5)] == ["und"] * 3 and all(0 <= row.score <= 1 for row in odd.values())
    assert {row.lang_pred for row in language.predict(odd_docs, language.fit(empty(odd_docs))).collect()} == {"und"}


def test_languages_of_many_copies_are_learned(spark):
    few = [("en", "the and that with have this"), ("de", "der und nicht mit eine über")]
    docs = spark.range(40_000).select(F.expr("if(id % 2 = 0, 'en', 'de')").alias("lang"), F.when(F.col("id") % 2 == 0, few[0][1]).otherwise(few[1][1]).alias("text"))
    found = language.predict(spark.createDataFrame(few, "lang string, text string"), language.fit(docs)).collect()
    assert all(row.lang == row.lang_pred for row in found)
    many = spark.range(60_000).selectExpr("'en' as label", "concat('text ', if(id < 30000, id % 3, id % 5000)) as text")
    labels, drawn = language.draw(many, 500)
    assert labels == ["en"] and 400 < drawn.count() < 600 and drawn.count() == drawn.distinct().count()


def test_token_counts_equal_the_library(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library, rows = sentencepiece.SentencePieceProcessor(model_file=path), by_id(token_counts.token_counts(odd_docs, path, limit=100))
    for i, doc in by_id(odd_docs).items():
        n = len(library.encode(doc.text or ""))
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((doc.text or "").encode()), n > 100)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 4]) for i in range(300)]
    odd = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 5), (1050, [float("inf")] * 5)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = topk.top_k(table.where("vec_id % 50 = 0"), table, group_rows=100).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    want = [(q, rank, -i, s) for q in range(0, 300, 50)
            for rank, (s, i) in enumerate(sorted(((int(whole[q] @ v), -i) for i, v in whole.items() if i != q), reverse=True)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert topk.top_k(table.where("false"), table.where("false")).count() == 0


def test_mix_meets_targets(spark, odd_docs):
    assert mixing.targets([100, 100, 100], [3, 1, 2], 1.5, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.expr("repeat('w ', cast(id % 37 + 1 as int))").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    drawn, (size, _, target, shards) = mixing.draw(docs, shards=5)
    for row in drawn.groupBy("source").agg(F.sum(F.col(size) * F.size(shards)).alias("taken"), F.first(target).alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.01)
    assert drawn.agg(F.max(F.size(shards))).first()[0] <= 2
    mixed = sorted(r.doc_id for r in mixing.mix(docs, shards=5).collect())
    assert mixed == sorted(r.doc_id for r in mixing.mix(docs.repartition(3), shards=5).collect())
    named = odd_docs.selectExpr("*", "1 n", "2 s", "3 ps", "4 pb", "5 pt", "6 own_source", "7 plan_shards")
    assert mixing.mix(named).columns == named.columns and mixing.mix(named).count() == mixing.mix(odd_docs).count()
    assert mixing.mix(odd_docs).columns == odd_docs.columns and mixing.mix(empty(odd_docs)).count() == 0


def test_lattice_gives_the_ids_of_the_library(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found, texts = by_id(piece_lattice.decode(piece_lattice.encode(odd_docs, path), path)), by_id(odd_docs)
    assert all(found[i].decoded == (texts[i].text or "") for i in texts)
    rng = random.Random(5)
    lines = ["one", "Several ordinary words, and some more.", "unbelievable internationalisation of pneumonoultra", "The processing of 1,000  spaces\t\n\n",
             *("".join(rng.choices("etaoinshrdlu ETAOIN.,-'1é☃你", k=300)) for _ in range(50)),
             " ".join(library.id_to_piece(i).replace("▁", "") for i in range(300, library.get_piece_size(), 7))]
    rows = by_id(piece_lattice.encode(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), path))
    assert [rows[i].ids for i in range(len(lines))] == [library.encode(line) for line in lines]
    assert all(found[i].ids == library.encode(texts[i].text or "") for i in texts)
    assert piece_lattice.encode(empty(odd_docs), path).count() == 0
    both = piece_lattice.encode(odd_docs, path, decoded="again").collect()
    assert {row["doc_id"]: row["again"] for row in both} == {i: texts[i].text or "" for i in texts}


def test_decoding_agrees_with_the_library(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [None, [], library.encode("two  spaces, \u65e5\u672c \U0001f9ff"), None, library.encode(" a led line\n"), [300, 200, 1, 5000]]
    encoded = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    found = by_id(piece_lattice.decode(encoded.coalesce(1), path))
    assert [found[i].decoded for i in range(len(ids))] == [None if own is None else library.decode(own) for own in ids]


def test_words_are_cut_where_no_piece_reaches_across():
    begins, parts, _ = piece_lattice.cut_words(pa.array(["abcab", "c", "bca"]), piece_lattice.joints(["ab", "bc", "a", "c"]))
    assert parts.to_pylist() == ["abc", "ab", "c", "bc", "a"] and begins.tolist() == [0, 2, 3, 5]
    whole, few = (piece_lattice.cut_words(pa.array(["abcab", "c", "bca", "ab", "b"]), piece_lattice.joints(["ab", "bc", "a", "c"]), at_once) for at_once in (9, 2))
    assert all(np.array_equal(a, b) for a, b in zip(whole, few))


def test_words_keep_the_spaces_before_them():
    texts = pa.array(["a  b ", "", " c▁▁ d", "\n", " "])
    counts, words = piece_lattice.spaced_words(texts)
    assert counts.tolist() == [3, 0, 2, 1, 1] and words.to_pylist() == [" a", "  b", " ", "  c", "   d", " \n", "  "]
    counts, words = piece_lattice.spaced_words(texts, splits=False)
    assert counts.tolist() == [1, 0, 1, 1, 1] and words.to_pylist() == [" a  b ", "  c   d", " \n", "  "]
    assert len(piece_lattice.spaced_words(pa.array(["", ""]))[1]) == 0


def test_letter_runs_need_little_more_memory_than_their_result():
    letters, texts = language.letter_table(), ["made up words " * 150] * 400
    tracemalloc.start()
    found, n_letters = language.letter_runs(texts, letters)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_letters.tolist() == [11 * 150] * 400 and np.allclose(np.linalg.norm(found, axis=1), 1)
    assert most < found.nbytes + 40e6
