"""How much influential authors reply to an author."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.posts import posts_from_lines
from ..workspace import write_scratch

DAMPING = 0.85


def replies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_id`` of every author of a feed, and ``a, b, w``: how often a replies to posts of another author b.

    Of several lines with one post id the last counts.
    """
    posts = posts_from_lines(lines).groupBy("id").agg(F.max_by(F.struct(F.col("user.id").alias("user_id"), "reply_to"), "seq").alias("last"))
    posts = write_scratch(posts.select("id", "last.user_id", "last.reply_to").where("user_id is not null"), "authors")
    answered = posts.select(F.col("id").alias("reply_to"), F.col("user_id").alias("b"))
    links = posts.where("reply_to is not null").select(F.col("user_id").alias("a"), "reply_to").join(answered, "reply_to").where("a <> b")
    return posts.select("user_id").distinct(), links.groupBy("a", "b").agg(F.count("*").alias("w"))


def author_influence(authors: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10) -> DataFrame:
    """``user_id, n_replies, influence`` of every author; influence sums to 1.

    A random reader follows a reply to its addressee with probability ``damping`` and else, or where an author
    replies to nobody, goes on with any author.  As those jumps favour nobody, influence is in proportion to the
    readers that arrive over 0, 1, 2, ... replies after one jump to each author.  Each round adds one more reply, until what is
    left can't change the sum by ``tolerance``.
    """
    sent = links.groupBy("a").agg(F.sum("w").alias("sent"))
    shares = write_scratch(links.join(sent, "a").select("a", "b", "w", (damping * F.col("w") / F.col("sent")).alias("share")), "reply-shares")
    arriving = authors.select("user_id", F.lit(1.0).alias("x"))
    rounds, count = [arriving], authors.count()
    while True:
        arriving = write_scratch(shares.join(arriving, F.col("a") == F.col("user_id")).groupBy(F.col("b").alias("user_id")).agg(
            F.sum(F.col("share") * F.col("x")).alias("x")), "influence")
        rounds.append(arriving)
        left = arriving.agg(F.sum("x")).first()[0] or 0.0
        if left * damping <= tolerance * (1 - damping) * count:
            break
    total = reduce(DataFrame.union, rounds).groupBy("user_id").agg(F.sum("x").alias("x"))
    received = shares.groupBy(F.col("b").alias("user_id")).agg(F.sum("w").alias("n_replies"))
    whole = total.agg(F.sum("x").alias("whole"))
    return total.join(received, "user_id", "left").crossJoin(F.broadcast(whole)).select(
        "user_id", F.coalesce("n_replies", F.lit(0)).cast("long").alias("n_replies"), (F.col("x") / F.col("whole")).alias("influence"))
