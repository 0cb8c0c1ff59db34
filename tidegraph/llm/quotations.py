"""Threading messages by what they quote.

A reply often quotes the message it answers, every line behind a ``>``, and what that
one quoted behind two. Quoted passages (lines, as mail clients write paragraphs) are
normalised, hashed and looked up among the passages that messages wrote themselves, where
each leads to its latest writer so far. Of the least deeply quoted ones those with the
fewest writers tell which message is answered, so a signature doesn't outvote the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.operators.ordering import range_width, running_aggregates, with_range
from tidegraph.session import cut_lineage

QUOTE_MARKS = r"^((?:[ \t]*>)*)"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Hash of a line without its marks, whatever its case and white space; null if nothing is left."""
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " ")))
    return F.when(plain != "", F.md5(plain))


def without_quotes(text: Column) -> Column:
    """The lines that aren't quoted, without blank ones before and after."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def reply_links(messages: DataFrame) -> DataFrame:
    """``id, reply_to`` for ``messages`` (``scope, id, text``) that quote an earlier one of their scope."""
    known = messages.where("id is not null and scope is not null")
    lines = known.select("scope", "id", F.explode(F.split("text", "\n")).alias("line")).select(
        "scope", "id", quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("passage")) \
        .where("passage is not null").distinct()
    # One scan over writers and quotes in order of time, so a passage that everybody writes or quotes makes no pairs.
    # What a message writes itself comes after its quotes, as it can't answer itself.
    writer = F.when(F.col("level") == 0, F.col("id"))
    seen = running_aggregates(with_range(lines, "id", range_width(known, "id")), ["scope", "passage"], ["id", F.desc("level")],
                              [(writer, "origin", "max"), (writer, "writers", "count")], inclusive=False)
    votes = seen.where("level > 0 and origin is not null").groupBy("id", "level", "origin").agg(
        F.min("writers").alias("writers"), F.count("*").alias("passages"))
    best = F.struct(-F.col("level"), -F.col("writers"), "passages", "origin")
    return votes.groupBy("id").agg(F.max_by("origin", best).alias("reply_to"))


def conversations_by_quotes(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                            scope_col: str = "mailbox") -> DataFrame:
    """``conversation, depth, id_col, reply_to, text`` of each row, answers after what they answer.

    Ids rise with time. ``conversation`` is the id of the message that began it,
    ``depth`` the number of answers in between, ``text`` what the message says itself.
    Passages are looked up within ``scope_col`` (a mailbox, list or forum); where
    several messages wrote one, the latest before the quoting message counts.

    Null and empty texts quote nothing and are empty; a null scope is a scope of its own in
    which nothing is found; rows with a null id begin no conversation and get a null one.
    Rows that repeat an id share its links. An empty table gives an empty result.
    """
    rows = messages.select(F.col(scope_col).alias("scope"), F.col(id_col).cast("long").alias("id"),
                           F.col(text_col).cast("string").alias("text"))
    links = cut_lineage(reply_links(rows))
    climbing = cut_lineage(links.select("id", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth")))
    arrived = climbing.limit(0)
    while not climbing.isEmpty():  # each step doubles how far up a message sees; those at a first message stay there
        above = arrived.union(climbing).select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = cut_lineage(climbing.join(above, "top", "left"))
        arrived = arrived.union(moved.where("next is null").select("id", "top", "depth"))
        climbing = moved.where("next is not null").select("id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    return rows.join(links, "id", "left").join(arrived, "id", "left").select(
        F.coalesce("top", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("id").alias(id_col),
        "reply_to", without_quotes(F.coalesce("text", F.lit(""))).alias("text")).orderBy("conversation", "depth", id_col)
