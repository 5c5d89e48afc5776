"""Conversations from messages that quote each other, as in mail and forums.

A reply repeats parts of earlier messages behind ``>`` marks.  Each quoted line and
sentence is looked up among those that people wrote themselves, which tells what a
message replies to; the quotes are then removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcut.session import materialize

#: A line before a quote that only says who wrote it.
ATTRIBUTION = r"^(On|Am|Le|El)\b.*:\s*$"
SENTENCE_END = r"[.!?][^\w\s]*\s+|\n\s*\n"


def quote_lines(text: Column) -> Column:
    """The lines of a text as an array of ``level`` (number of ``>`` marks) and ``words``."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, r"^[> \t]*>", 0)
        return F.struct(F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"), F.substr(line, F.length(marks) + 1).alias("words"))

    return F.transform(F.split(F.regexp_replace(text, "\r", ""), "\n"), parsed)


def own_text(lines: Column) -> Column:
    """What the author wrote: the lines without quotes and their attributions."""
    def is_own(line: Column, i: Column) -> Column:
        quoted_next = F.coalesce(F.get(lines, i + 1)["level"] > 0, F.lit(False))
        return (line["level"] == 0) & ~(quoted_next & line["words"].rlike(ATTRIBUTION))

    return F.btrim(F.array_join(F.transform(F.filter(lines, is_own), lambda x: x["words"]), "\n"), F.lit(" \t\n"))


def passage_hash(words: Column) -> Column:
    """Equal for lines that differ in case, blanks and punctuation only; null without letters or digits."""
    plain = F.btrim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def passages(text: Column) -> Column:
    """Hashes of the lines of a text and of its sentences, both within lines and across them,
    so that a quote is known whether or not its lines were wrapped anew."""
    units = F.concat(F.split(text, "\n"), F.split(text, SENTENCE_END), F.split(text, rf"{SENTENCE_END}|\n"))
    return F.array_distinct(F.filter(F.transform(units, passage_hash), lambda x: x.isNotNull()))


def quoted_passages(lines: Column) -> Column:
    """What a text quotes, as an array of ``level`` and ``passages``.  Lines of other levels
    part the blocks of a level like blank lines."""
    def of_level(level: Column) -> Column:
        block = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["words"]).otherwise("")), "\n")
        return F.struct(level.alias("level"), passages(block).alias("passages"))

    levels = F.array_distinct(F.transform(lines, lambda x: x["level"]))
    return F.transform(F.filter(levels, lambda level: level > 0), of_level)


def latest_writers(written: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each quote with ``source_id``, the latest earlier message of its thread that wrote the passage.

    ``written`` has ``thread``, ``passage`` and ``message_id``, ``quotes`` also ``level``.  Both are sorted
    together into parts of equal size; what a part does not know comes from the parts before
    it.  So a passage that a thread repeats all the time does not land in one task.
    """
    rows = written.select("thread", "passage", "message_id", F.lit(0).alias("level")).unionByName(quotes.select("thread", "passage", "message_id", "level"))
    rows = materialize(rows, "passages")  # read twice: to find the ranges, and to deal the rows
    rows = materialize(rows.repartitionByRange("thread", "passage", "message_id").withColumn("part", F.spark_partition_id()), "sorted_passages")
    writer = F.when(F.col("level") == 0, F.col("message_id"))
    key = ["thread", "passage", "part"]
    earlier = Window.partitionBy(*key).orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy("thread", "passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*key).agg(F.max(writer).alias("last")).withColumn("carried", F.max("last").over(parts_before)).where("carried IS NOT NULL")
    found = rows.withColumn("source_id", F.max(writer).over(earlier)).where("level > 0").join(carried.drop("last"), key, "left")
    return found.withColumn("source_id", F.coalesce("source_id", "carried")).where("source_id IS NOT NULL").drop("part", "carried")


def link_replies(messages: DataFrame, template: str = "<|%s|>\n%s\n") -> DataFrame:
    """Conversations in reply order, without quotes.

    ``messages`` has ``thread`` (mailbox or forum topic), ``message_id`` (long, rising with time), ``role`` and
    ``text``.  Ids need only differ within their thread.  Returns each message with ``conversation_id`` (its first
    message), ``reply_to``, ``role``, ``text`` without quotes, and ``formatted``, its turn in the chat template.  Rows
    are sorted by thread, conversation and message, so an answer never comes before what it answers.

    A quoted passage counts for the latest earlier message of the thread that wrote it.  A message
    replies to the one that wrote most of the passages it quotes (the latest of several), at the
    first level that has any known ones.
    Messages without a known quote start a conversation.  Null and empty texts stay as
    they are, null roles are ``user`` in the template, repeated rows all come back, and
    messages without thread or id stand alone.  Further columns are ignored.
    """
    parsed = materialize(messages.select("thread", F.col("message_id").cast("long"), "role", quote_lines(F.col("text")).alias("lines")).select(
        "thread", "message_id", "role", own_text(F.col("lines")).alias("text"), quoted_passages(F.col("lines")).alias("quoted")), "parsed_messages")
    known = parsed.where("message_id IS NOT NULL AND thread IS NOT NULL")
    written = known.select("thread", "message_id", F.explode(passages(F.col("text"))).alias("passage"))
    quotes = (known.select("thread", "message_id", F.inline("quoted")).select("thread", "message_id", "level", F.explode("passages").alias("passage")))
    replies = materialize(latest_writers(written, quotes).groupBy("thread", "message_id", "level", "source_id").agg(F.count_distinct("passage").alias("passages"))
                          .groupBy("thread", "message_id").agg(F.max(F.struct(-F.col("level"), "passages", "source_id"))["source_id"].alias("reply_to")), "replies")
    linked = parsed.drop("quoted").join(replies, ["thread", "message_id"], "left").join(first_messages(replies), ["thread", "message_id"], "left")
    formatted = F.format_string(template, F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit("")))
    return (linked.select("thread", F.coalesce("first_id", "message_id").alias("conversation_id"), "message_id", "reply_to", "role", "text", formatted.alias("formatted"))
            .repartitionByRange("thread", "conversation_id", "message_id").sortWithinPartitions("thread", "conversation_id", "message_id"))


def first_messages(replies: DataFrame) -> DataFrame:
    """The message at the start of each reply's chain, as ``first_id``.

    Each round looks up where a reply's target points and skips ahead to there, which
    doubles the distance covered.  Replies that have arrived take no further part.
    """
    moving = replies.select("thread", "message_id", F.col("reply_to").alias("first_id"), F.lit(True).alias("moving"))
    arrived = moving.limit(0)
    while not moving.isEmpty():
        targets = arrived.unionByName(moving).select(
            "thread", F.col("message_id").alias("first_id"), F.col("first_id").alias("next_id"), F.col("moving").alias("still"))
        ahead = moving.drop("moving").join(targets, ["thread", "first_id"], "left").select(
            "thread", "message_id", F.coalesce("next_id", "first_id").alias("first_id"), F.coalesce("still", F.lit(False)).alias("moving"))
        ahead = materialize(ahead, "reply_chains")
        arrived, moving = arrived.unionByName(ahead.where("NOT moving")), ahead.where("moving")
    return arrived.drop("moving")
