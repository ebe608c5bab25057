"""Reading and writing posts: headerless CSV exports and JSON-lines feeds.

CSV: texts may hold quotes, commas, CR and LF, leading and trailing spaces.
Records are read with a declared schema, multi-line quoted fields, ``"``
as the escape of ``"``, LF as the record separator (so CR inside a quoted
text is kept) and whitespace kept as is.  An unquoted empty field is null
and a quoted empty field ``""`` is the empty string.

JSON: one object per line.  Lines are parsed with a declared schema by
``from_json`` (JSON escapes decoded; unknown fields ignored).  A post is an
object with an integer ``id``; blank lines, truncated JSON, objects that name a
field twice, and rate-limit or delete notices are not posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sampling import with_positions

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
])

USER_TYPE = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("screen_name", T.StringType(), True),
])

POST_JSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("created_at", T.StringType(), True),
    T.StructField("lang", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("reply_to", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("user", USER_TYPE, True),
])

# An unquoted empty field reads as this marker, which the reader then turns
# into null; a quoted empty field stays the empty string.
_NULL_MARK = "\u0000\u0001null\u0001\u0000"


def _csv_reader(spark: SparkSession, header: bool = False):
    return (spark.read.option("header", header).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("lineSep", "\n")
            .option("nullValue", _NULL_MARK).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE"))


def read_posts_csv(spark: SparkSession, path: str, schema: T.StructType = POSTS_SCHEMA) -> DataFrame:
    """Headerless ``post_id, user_id, text`` files read with a declared schema."""
    return _csv_reader(spark).schema(schema).csv(path)


def read_text_csv(spark: SparkSession, path: str, header: bool = False, n_columns: int = 3,
                  prefix: str = "c") -> DataFrame:
    """CSV with every column as text, named ``c0, c1, ...`` by position."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(n_columns)])
    df = _csv_reader(spark, header).schema(schema).csv(path)
    return df.toDF(*[f"{prefix}{i}" for i in range(n_columns)])


def write_posts_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``post_id, user_id, text`` as headerless CSV that :func:`read_posts_csv` reads back.

    Texts are always quoted so that CR, LF and edge whitespace survive; null
    stays an empty unquoted field.
    """
    quoted = F.when(F.col("text").isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace("text", '"', '""'), F.lit('"')))
    line = F.concat_ws(",", F.coalesce(F.col("post_id").cast("string"), F.lit("")),
                       F.coalesce(F.col("user_id").cast("string"), F.lit("")), quoted)
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def _json_type(line: Column, path: str) -> Column:
    """SQL type of a value in a line; null where it is missing or the line is not all JSON.

    The line is read as the elements of an array, so anything after a first
    value shows as a syntax error or as a second element.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.schema_of_variant(F.try_variant_get(elements, path, "variant"))


def is_json_object(line: Column) -> Column:
    """Whether a line is one complete JSON object and nothing else."""
    return F.coalesce(_json_type(line, "$[0]").startswith("OBJECT"), F.lit(False)) & _json_type(line, "$[1]").isNull()


def parse_posts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``post``: the line parsed as a JSON post, null when it is not one.

    A post is one JSON object with an integer id and a text that is a string, null or absent.
    """
    line = F.col(value_col)
    parsed = F.from_json(line, POST_JSON_SCHEMA, {"mode": "PERMISSIVE"})
    text = F.coalesce(_json_type(line, "$[0].text"), F.lit("VOID"))
    whole = is_json_object(line) & (_json_type(line, "$[0].id") == "BIGINT") & text.isin("STRING", "VOID")
    return lines.withColumn("post", F.when(parsed["id"].isNotNull() & whole, parsed))


def current_posts(lines: DataFrame) -> DataFrame:
    """``post_id, user_id, text`` of each post as last delivered, without those that a notice deletes."""
    parsed = parse_posts(lines)
    latest = (parsed.where(F.col("post").isNotNull()).groupBy(F.col("post.id").alias("post_id"))
              .agg(F.max_by(F.struct(F.col("post.user.id").alias("user_id"), F.col("post.text").alias("text")), "seq").alias("last")))
    line = F.col("value")
    notices = parsed.where(F.col("post").isNull() & is_json_object(line) & (_json_type(line, "$[0].delete.status.id") == "BIGINT"))
    deleted = notices.select(F.get_json_object(line, "$.delete.status.id").cast("bigint").alias("post_id")).distinct()
    return latest.join(deleted, "post_id", "left_anti").select("post_id", "last.user_id", "last.text")


def utc_time(text: Column) -> Column:
    """An ISO-8601 time as a timestamp, null if it is none; a time without a zone is in UTC, whatever the session's zone."""
    zoned = F.coalesce(F.concat(text, F.lit("Z")).try_cast("timestamp"), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"), text.try_cast("timestamp"))
    return F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(zoned)


def post_columns(prefix: str = "post") -> list[Column]:
    p = F.col(prefix)
    return [
        p["id"].alias("id"),
        utc_time(p["created_at"]).alias("created_at"),
        p["lang"].alias("lang"),
        p["text"].alias("text"),
        p["reply_to"].alias("reply_to"),
        p["user"].alias("user"),
    ]


def posts_from_lines(lines: DataFrame, value_col: str = "value", keys=("seq",)) -> DataFrame:
    """``keys, id, created_at, lang, text, reply_to, user`` for every post line."""
    return parse_posts(lines, value_col).where(F.col("post").isNotNull()).select(*keys, *post_columns())


def read_posts_json(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """JSON-lines post files, plain or gzip, in line order.

    Returns ``line_no`` (1-based over the files in name order), the raw
    ``value`` and the post columns.  Lines that are not posts are dropped; in
    ``strict`` mode the first of them raises instead.
    """
    raw = (spark.read.text(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = with_positions(raw, ["_file", "_mid"], "line_no").drop("_file", "_mid")
    parsed = parse_posts(numbered)
    if strict:
        bad = parsed.where(F.col("post").isNull()).select("line_no").orderBy("line_no").limit(1).collect()
        if bad:
            raise ValueError(f"line {bad[0]['line_no']} of {path} is not a post")
    return parsed.where(F.col("post").isNotNull()).select("line_no", "value", *post_columns())


def author_lines(posts: DataFrame, keys=("seq",), value_col: str = "value") -> DataFrame:
    """``keys, author, text, line`` where ``line = author + ':: ' + text``.

    ``posts`` come with their raw lines.  Only posts with a text and a string as author name give a row.
    """
    named = posts.where(F.col("user.name").isNotNull() & F.col("text").isNotNull() & (_json_type(F.col(value_col), "$[0].user.name") == "STRING"))
    return named.select(*keys, F.col("user.name").alias("author"), "text",
                        F.concat(F.col("user.name"), F.lit(":: "), F.col("text")).alias("line"))


def posts_table(posts: DataFrame) -> DataFrame:
    """``post_id, user_id, text``: the three columns the featurisation job reads."""
    return posts.select(F.col("id").alias("post_id"), F.col("user.id").alias("user_id"), "text")
