"""Reference SQL (DuckDB dialect) stating what the catalog queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``post_texts``, ``lexicon``, ``lemma_exceptions``).
The cleaning rules are written out directly: the lemma candidates are made
by applying the suffix rules forwards to every distinct token, which checks
the Spark side's backwards-generated lemma table from the other direction.
"""

from __future__ import annotations

from importlib import resources


def _stop_words() -> list[str]:
    words: list[str] = []
    for lang in ("english", "italian"):
        text = resources.files("topicmill.functions").joinpath("stopwords", f"{lang}.txt").read_text("utf-8")
        words.extend(w for w in text.splitlines() if w and not w.startswith("#"))
    return words


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


URL_RE = r"https*://[A-Za-z0-9.]+/[A-Za-z0-9]+"
MENTION_RE = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]@[\p{L}\p{N}_-]+"
PUNCT_RE = r"[!-/:-@\[-`{-~]"
SEP_RE = r"[ \t\n\x{0B}\f\r]"

NORMALIZED = (
    f"lower(regexp_replace(lower(regexp_replace(regexp_replace(text, '{URL_RE}', '', 'g'), "
    f"'{MENTION_RE}', '', 'g')), '{PUNCT_RE}', '', 'g'))"
)

def _tokens_cte(text_expr: str, suffix: str = "", source: str = "post_texts",
                keys: str = "post_id, user_id") -> str:
    """Token lists of posts with text: split at every separator, trailing empties dropped."""
    return f"""
posts0{suffix} AS (
  SELECT row_number() OVER () AS rid, {keys}, text FROM {source} WHERE text IS NOT NULL
),
pieces{suffix} AS (
  SELECT rid, {keys}, string_split_regex({text_expr}, '{SEP_RE}') AS p FROM posts0{suffix}
),
tokens0{suffix} AS (
  SELECT rid, {keys},
         CASE WHEN len(p) = 1 THEN p
              ELSE CASE WHEN coalesce(list_position(list_transform(list_reverse(p), lambda x: x <> ''), true), 0) = 0
                        THEN []::VARCHAR[]
                        ELSE list_slice(p, 1, len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1)
                   END
         END AS tokens
  FROM pieces{suffix}
)"""


_TOKENS_CTE = _tokens_cte(NORMALIZED)

def _cleaned_cte(tokens_cte: str, keys=("post_id", "user_id")) -> str:
    """Content-token lists per post row, from a token CTE with the given key columns."""
    key_list = ", ".join(keys)
    key_values = ", ".join(f"any_value({k}) AS {k}" for k in keys)
    return tokens_cte + f""",
lex AS (SELECT DISTINCT lemma FROM lexicon WHERE lemma IS NOT NULL),
exc AS (SELECT DISTINCT form, lemma FROM lemma_exceptions WHERE form IS NOT NULL AND lemma IS NOT NULL),
rules(ending, repl) AS (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
                               ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
occurrences AS (
  SELECT rid, {key_list}, unnest(tokens) AS t, unnest(generate_series(1, len(tokens))) AS pos
  FROM tokens0 WHERE len(tokens) > 0
),
distinct_tokens AS (SELECT DISTINCT t FROM occurrences),
candidates AS (
  SELECT t, t AS c FROM distinct_tokens
  UNION ALL
  SELECT d.t, e.lemma FROM distinct_tokens d JOIN exc e ON e.form = d.t
  UNION ALL
  SELECT d.t, left(d.t, length(d.t) - length(r.ending)) || r.repl
  FROM distinct_tokens d, rules r
  WHERE ends_with(d.t, r.ending) AND d.t NOT IN (SELECT form FROM exc)
),
best AS (
  SELECT t, first(c ORDER BY length(c), c) AS lemma
  FROM candidates WHERE c IN (SELECT lemma FROM lex) GROUP BY t
),
lemmatized AS (
  SELECT o.rid, {', '.join('o.' + k for k in keys)}, o.pos, coalesce(b.lemma, o.t) AS w
  FROM occurrences o LEFT JOIN best b ON b.t = o.t
),
kept AS (
  SELECT * FROM lemmatized
  WHERE lower(w) NOT IN ({_sql_list(_stop_words())})
    AND length(w) >= 5 AND NOT regexp_matches(w, '^\\p{{Nd}}')
),
cleaned AS (
  SELECT rid, {key_values}, list(w ORDER BY pos) AS tokens
  FROM kept GROUP BY rid
)"""


_CLEANED_CTE = _cleaned_cte(_TOKENS_CTE)

# 32-bit MurmurHash3 (x86 variant) of each token's UTF-8 bytes, written out
# in SQL: bytes from the hex form, 32-bit products taken modulo 2^32 in HUGEINT.
_C1, _C2, _M = 0xCC9E2D51, 0x1B873593, 4294967296


def _byte(j: str) -> str:
    return (f"((instr('0123456789ABCDEF', substr(h, 2*({j})+1, 1)) - 1) * 16"
            f" + (instr('0123456789ABCDEF', substr(h, 2*({j})+2, 1)) - 1))")


def _mul(a: str, c: int) -> str:
    return f"((({a})::HUGEINT * {c}) % {_M})::BIGINT"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295)"


def _mix(k: str) -> str:
    return _mul(_rotl(_mul(k, _C1), 15), _C2)


_BLOCK = "(" + " + ".join(f"({_byte(f'4*i+{b}')}) * {1 << (8 * b)}" for b in range(4)) + ")"
_STEP = f"((({_rotl('xor(acc, k)', 13)}) * 5 + 3864292196) % {_M})"
_TAIL = ("(CASE n % 4 WHEN 0 THEN 0 WHEN 1 THEN " + _byte("n - 1")
         + " WHEN 2 THEN " + _byte("n - 2") + " + " + _byte("n - 1") + " * 256"
         + " ELSE " + _byte("n - 3") + " + " + _byte("n - 2") + " * 256 + " + _byte("n - 1") + " * 65536 END)")


def _hash_cte(vocab: str, width: str, name: str = "bucketed") -> str:
    """CTEs turning ``vocab(t)`` into ``name(t, bucket)`` for a width expression."""
    return f"""
{name}_bytes AS (SELECT t, hex(encode(t)) AS h, octet_length(encode(t)) AS n FROM {vocab}),
{name}_body AS (
  SELECT t, n, list_reduce(list_prepend(42::BIGINT, list_transform(range(0, n // 4), lambda i: {_mix(_BLOCK)})),
                           lambda acc, k: {_STEP}) AS h1, h
  FROM {name}_bytes
),
{name}_tail AS (SELECT t, n, CASE WHEN n % 4 = 0 THEN h1 ELSE xor(h1, {_mix(_TAIL)}) END AS h2 FROM {name}_body),
{name}_f1 AS (SELECT t, xor(h2, n) AS x FROM {name}_tail),
{name}_f2 AS (SELECT t, {_mul('xor(x, x >> 16)', 0x85EBCA6B)} AS x FROM {name}_f1),
{name}_f3 AS (SELECT t, {_mul('xor(x, x >> 13)', 0xC2B2AE35)} AS x FROM {name}_f2),
{name}_f4 AS (SELECT t, xor(x, x >> 16) AS x FROM {name}_f3),
{name} AS (
  SELECT t, ((((CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END) % ({width})) + ({width})) % ({width}))::INTEGER AS bucket
  FROM {name}_f4
)"""


def _features_cte(rows: str, tokens: str, width: str, min_doc_freq: int) -> str:
    """From ``rows(rid, <tokens>)``: ``tf``, ``idf`` and ``vec(rid, bucket_ids, tf, weights)``."""
    return f"""
vocab AS (SELECT DISTINCT unnest({tokens}) AS t FROM {rows}),
{_hash_cte("vocab", width)},
occ AS (SELECT rid, unnest({tokens}) AS t FROM {rows}),
tf AS (SELECT o.rid, b.bucket, count(*)::DOUBLE AS tf FROM occ o JOIN bucketed b ON b.t = o.t GROUP BY o.rid, b.bucket),
nrows AS (SELECT count(*) AS n FROM {rows}),
dfs AS (SELECT bucket, count(*) AS doc_freq FROM tf GROUP BY bucket),
idf AS (
  SELECT r.range::INTEGER AS bucket, coalesce(d.doc_freq, 0)::BIGINT AS doc_freq,
         CASE WHEN coalesce(d.doc_freq, 0) >= {min_doc_freq}
              THEN ln((nrows.n + 1.0) / (coalesce(d.doc_freq, 0) + 1.0)) ELSE 0.0 END AS idf
  FROM range({width}) r LEFT JOIN dfs d ON d.bucket = r.range, nrows
),
vec AS (
  SELECT tf.rid, list(tf.bucket ORDER BY tf.bucket) AS bucket_ids, list(tf.tf ORDER BY tf.bucket) AS tf,
         list(tf.tf * idf.idf ORDER BY tf.bucket) AS weights
  FROM tf JOIN idf USING (bucket) GROUP BY tf.rid
)"""


_FEATURES_CTE = _CLEANED_CTE + "," + _features_cte("cleaned", "tokens", "8192", 5)
_FEATURED = "SELECT c.rid, c.post_id, c.user_id, c.tokens, v.bucket_ids, v.tf, v.weights FROM cleaned c JOIN vec v USING (rid)"
_AUTO_FEATURES_CTE = _CLEANED_CTE + "," + _features_cte("cleaned", "tokens", "(SELECT count(DISTINCT w) FROM kept)", 5)
_SIZES = "(VALUES (1000), (10000), (100000), (1000000)) s(size)"

STRIP_URLS_SQL = f"SELECT post_id, regexp_replace(text, '{URL_RE}', '', 'g') AS text_out FROM post_texts"

STRIP_MENTIONS_SQL = f"SELECT post_id, regexp_replace(text, '{MENTION_RE}', '', 'g') AS text_out FROM post_texts"

STRIP_PUNCTUATION_SQL = f"SELECT post_id, regexp_replace(text, '{PUNCT_RE}', '', 'g') AS text_out FROM post_texts"

NORMALIZE_TEXT_SQL = f"SELECT post_id, user_id, {NORMALIZED} AS clean_text FROM post_texts"

DROP_NULL_TEXT_SQL = "SELECT post_id, user_id, text FROM post_texts WHERE text IS NOT NULL"

TOKENIZE_SQL = f"WITH {_TOKENS_CTE} SELECT post_id, user_id, tokens FROM tokens0"

DROP_EMPTY_TOKENS_SQL = f"WITH {_TOKENS_CTE} SELECT post_id, user_id, tokens FROM tokens0 WHERE len(tokens) > 0"

CLEAN_TOKENS_SQL = f"WITH {_CLEANED_CTE} SELECT post_id, user_id, tokens FROM cleaned"

KEEP_CONTENT_TOKENS_SQL = f"WITH {_CLEANED_CTE} SELECT post_id, user_id, tokens AS content FROM cleaned"

ROW_COUNT_SQL = f"WITH {_CLEANED_CTE} SELECT count(*)::BIGINT AS n_rows FROM cleaned"

VOCABULARY_SIZE_SQL = f"WITH {_CLEANED_CTE} SELECT count(DISTINCT w)::BIGINT AS n_terms FROM kept"

EXPLODE_TOKENS_SQL = (
    f"WITH {_CLEANED_CTE} SELECT post_id, user_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, "
    f"unnest(tokens) AS token FROM cleaned"
)



def posts_of_user_sql(user_id: int) -> str:
    """One author's cleaned posts."""
    return f"WITH {_CLEANED_CTE} SELECT post_id, user_id, tokens FROM cleaned WHERE user_id = {int(user_id)}"

FORMAT_ARRAY_SQL = (
    f"WITH {_CLEANED_CTE} SELECT p.post_id, "
    f"CASE WHEN c.tokens IS NULL THEN NULL ELSE '[' || array_to_string(c.tokens, ',') || ']' END AS tokens_text "
    f"FROM posts0 p LEFT JOIN cleaned c ON c.rid = p.rid"
)

HASHED_TF_SQL = f"WITH {_FEATURES_CTE}, f AS ({_FEATURED}) SELECT post_id, user_id, bucket_ids, tf FROM f"

FIT_IDF_SQL = f"WITH {_FEATURES_CTE} SELECT bucket, doc_freq, idf FROM idf"

TFIDF_SQL = f"WITH {_FEATURES_CTE}, f AS ({_FEATURED}) SELECT post_id, user_id, bucket_ids, weights FROM f"

SELECT_FEATURES_SQL = (
    f"WITH {_FEATURES_CTE}, f AS ({_FEATURED}) SELECT post_id, user_id, tokens, bucket_ids, weights FROM f"
)

FEATURES_TO_COLUMNS_SQL = (
    f"WITH {_FEATURES_CTE}, f AS ({_FEATURED}) SELECT post_id, user_id, "
    + ", ".join(f"coalesce(list_extract(weights, list_position(bucket_ids, {b})), 0.0) AS f_{b}" for b in range(16))
    + " FROM f"
)

FEATURIZE_AUTO_WIDTH_SQL = (
    f"WITH {_AUTO_FEATURES_CTE} SELECT c.post_id, c.user_id, c.tokens, v.bucket_ids, v.weights "
    f"FROM cleaned c JOIN vec v USING (rid)"
)

QUICK_FEATURES_SQL = (
    "WITH " + _tokens_cte("lower(text)") + "," + _features_cte("tokens0", "tokens", "20", 0)
    + " SELECT p.post_id, coalesce(v.bucket_ids, []::INTEGER[]) AS bucket_ids,"
    " coalesce(v.weights, []::DOUBLE[]) AS weights FROM tokens0 p LEFT JOIN vec v USING (rid)"
)

_ORDERED = """ordered AS (
  SELECT *, md5('1:' || post_id::VARCHAR) AS sort_key,
         row_number() OVER (ORDER BY md5('1:' || post_id::VARCHAR)) AS pos
  FROM {rows}
)"""

SEEDED_SHUFFLE_SQL = (
    f"WITH {_CLEANED_CTE}, {_ORDERED.format(rows='cleaned')} SELECT post_id, sort_key, pos::BIGINT AS pos FROM ordered"
)

NESTED_SAMPLES_SQL = (
    f"WITH {_CLEANED_CTE}, {_ORDERED.format(rows='cleaned')} "
    f"SELECT s.size::BIGINT AS size, o.post_id, o.user_id, o.tokens FROM ordered o JOIN {_SIZES} ON o.pos <= s.size "
    f"WHERE s.size <= (SELECT count(*) FROM cleaned)"
)

FEATURIZE_SLICES_SQL = (
    f"WITH {_FEATURES_CTE}, f AS ({_FEATURED}), {_ORDERED.format(rows='f')} "
    f"SELECT 'slice_' || s.size::VARCHAR AS slice, o.post_id, o.user_id, o.tokens, o.bucket_ids, o.weights "
    f"FROM ordered o JOIN {_SIZES} ON o.pos <= s.size WHERE s.size <= (SELECT count(*) FROM f) "
    f"UNION ALL SELECT 'complete' AS slice, post_id, user_id, tokens, bucket_ids, weights FROM f"
)

# Feed lines: a post is a JSON object whose "id" is an integer.
_POSTS_CTE = """
parsed AS (
  SELECT seq, value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM stream_lines
),
posts AS (
  SELECT seq, value, (j ->> '$.id')::BIGINT AS id, j ->> '$.lang' AS lang, j ->> '$.text' AS text,
         CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN (j ->> '$.user.id')::BIGINT END AS user_id,
         CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN j ->> '$.user.name' END AS author
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
)"""

_KEYWORDS = "['questo', 'della', 'anche', 'perché', 'molto']"

_KEPT = f"""kept AS (
  SELECT * FROM posts
  WHERE lang IN ('it') AND text IS NOT NULL
    AND list_has_any(regexp_split_to_array(lower(text), '[^\\p{{L}}\\p{{Nd}}]+'), {_KEYWORDS})
)"""

STREAM_CLEAN_TOKENS_SQL = (
    "WITH " + _POSTS_CTE + "," + _cleaned_cte(_tokens_cte(NORMALIZED, source="posts", keys="seq, id, user_id"),
                                              keys=("seq", "id", "user_id"))
    + " SELECT seq, id, user_id, tokens FROM cleaned"
)

AUTHOR_LINES_SQL = (
    f"WITH {_POSTS_CTE} SELECT seq, author, text, author || ':: ' || text AS line FROM posts "
    f"WHERE author IS NOT NULL AND text IS NOT NULL"
)

POSTS_FROM_STREAM_SQL = f"WITH {_POSTS_CTE} SELECT id AS post_id, user_id, text FROM posts"

FILTER_POST_STREAM_SQL = f"WITH {_POSTS_CTE}, {_KEPT} SELECT seq, id, lang, text, user_id, value FROM kept"

ARCHIVED_LINES_SQL = f"WITH {_POSTS_CTE}, {_KEPT} SELECT value FROM kept"

STREAM_REJECTS_SQL = f"""WITH {_POSTS_CTE},
classified AS (
  SELECT l.seq, l.value,
         CASE WHEN po.text IS NOT NULL THEN NULL
              WHEN regexp_matches(l.value, '^[\\t\\n\\x{{0B}}\\f\\r \\p{{Z}}]*$') THEN 'blank'
              WHEN p.j IS NULL THEN 'malformed'
              WHEN json_exists(p.j, '$.limit') THEN 'limit'
              WHEN json_exists(p.j, '$.delete') THEN 'delete'
              WHEN po.seq IS NOT NULL AND po.text IS NULL THEN 'no_text'
              WHEN po.seq IS NULL THEN 'other'
         END AS reason
  FROM stream_lines l JOIN parsed p USING (seq) LEFT JOIN posts po USING (seq)
)
SELECT seq, reason, value FROM classified WHERE reason IS NOT NULL"""

LOWERCASE_SQL = "SELECT post_id, lower(text) AS text_out FROM post_texts"

LEMMATIZE_SQL = (
    f"WITH {_CLEANED_CTE}, lem AS (SELECT rid, any_value(post_id) AS post_id, any_value(user_id) AS user_id, "
    f"list(w ORDER BY pos) AS lemmas FROM lemmatized GROUP BY rid) SELECT post_id, user_id, lemmas FROM lem"
)

REMOVE_STOPWORDS_SQL = (
    f"WITH {_CLEANED_CTE}, ws AS (SELECT rid, any_value(post_id) AS post_id, any_value(user_id) AS user_id, "
    f"list(w ORDER BY pos) AS words FROM lemmatized WHERE lower(w) NOT IN ({_sql_list(_stop_words())}) "
    f"GROUP BY rid) SELECT post_id, user_id, words FROM ws"
)

# Query name -> reference SQL, for the queries the SQL states completely.
BY_QUERY = {
    "strip_urls": STRIP_URLS_SQL,
    "strip_mentions": STRIP_MENTIONS_SQL,
    "strip_punctuation": STRIP_PUNCTUATION_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "drop_null_text": DROP_NULL_TEXT_SQL,
    "tokenize": TOKENIZE_SQL,
    "drop_empty_tokens": DROP_EMPTY_TOKENS_SQL,
    "clean_tokens": CLEAN_TOKENS_SQL,
    "keep_content_tokens": KEEP_CONTENT_TOKENS_SQL,
    "row_count": ROW_COUNT_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "explode_tokens": EXPLODE_TOKENS_SQL,
    "format_array": FORMAT_ARRAY_SQL,
    "hashed_tf": HASHED_TF_SQL,
    "fit_idf": FIT_IDF_SQL,
    "tfidf": TFIDF_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "write_features": SELECT_FEATURES_SQL,
    "features_to_columns": FEATURES_TO_COLUMNS_SQL,
    "featurize_auto_width": FEATURIZE_AUTO_WIDTH_SQL,
    "quick_features": QUICK_FEATURES_SQL,
    "seeded_shuffle": SEEDED_SHUFFLE_SQL,
    "nested_samples": NESTED_SAMPLES_SQL,
    "featurize_slices": FEATURIZE_SLICES_SQL,
    "write_slices": FEATURIZE_SLICES_SQL,
    "author_lines": AUTHOR_LINES_SQL,
    "posts_from_stream": POSTS_FROM_STREAM_SQL,
    "filter_post_stream": FILTER_POST_STREAM_SQL,
    "archive_stream": ARCHIVED_LINES_SQL,
    "mine_stream": ARCHIVED_LINES_SQL,
    "stream_rejects": STREAM_REJECTS_SQL,
    "stream_clean_tokens": STREAM_CLEAN_TOKENS_SQL,
    "lowercase": LOWERCASE_SQL,
    "lemmatize": LEMMATIZE_SQL,
    "remove_stopwords": REMOVE_STOPWORDS_SQL,
}
