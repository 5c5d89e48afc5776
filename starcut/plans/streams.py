"""Streaming jobs over the member message topic, run to completion over the
messages available now.  Each run keeps its checkpoint and output in a new
folder under the shared checkpoint folder; the result is read back from the
sink, i.e. the state after every message has been consumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.operators.lines import MEMBER_FIELDS, MEMBER_RECORD_FIELDS
from starcut.operators.masking import WordLists
from starcut.plans import DEFAULT_SEED
from starcut.session import scratch_path
from starcut.sources.keyed import read_current, start_table
from starcut.sources.tables import read_table
from starcut.streaming import jobs as J
from starcut.streaming.masked_feed import FEED_SCHEMA, mask_feed
from starcut.streaming.parse import parse_member_messages


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    # The pattern matches the table whether it is one file or a folder of part files.
    return J.file_messages(spark, f"{folder}/member_messages.parque[t]")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _sink_and_read(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    base = scratch_path(spark, purpose)
    J.stream_to_parquet(stream, f"{base}/data", f"{base}/checkpoint", available_now=True)
    return spark.read.schema(stream.schema).parquet(f"{base}/data")


def stream_parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every message parsed into the 13 member fields, or an error."""
    parsed = parse_member_messages(_messages(spark, folder))
    cols = ["kafka_partition", "kafka_offset", *MEMBER_FIELDS, "raw", "error"]
    return _sink_and_read(spark, parsed.select(*cols), "stream_parse_records")


def member_stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reject sink of the member stream: unparsable messages with raw text and error."""
    parsed = parse_member_messages(_messages(spark, folder)).where(F.col("error").isNotNull())
    cols = ["topic", "kafka_partition", "kafka_offset", "msg_ts", "raw", "error"]
    return _sink_and_read(spark, parsed.select(*cols), "member_stream_rejects")


def member_stream_tap(spark: SparkSession, folder: str, show_rows: int = 20) -> DataFrame:
    """Every consumed message as ``key----value``; the first rows of each batch are printed."""
    base = scratch_path(spark, "member_stream_tap")
    J.tap_messages(_messages(spark, folder), f"{base}/data", f"{base}/checkpoint", show_rows=show_rows,
                   available_now=True)
    out = J.read_appended(spark, f"{base}/data")
    if out is None:
        return _empty(spark, "kafka_partition int, kafka_offset bigint, line string")
    return out.select("kafka_partition", "kafka_offset", "line")


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The member topic without redelivered copies."""
    return _sink_and_read(spark, J.dedup_messages(_messages(spark, folder)), "stream_dedup_messages")


def member_stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and unparsable messages per topic and hour of their producer time."""
    base = scratch_path(spark, "member_stream_hourly")
    J.count_hourly(_messages(spark, folder), f"{base}/counts", f"{base}/checkpoint", available_now=True)
    return spark.read.schema(J.HOURLY_SCHEMA).parquet(f"{base}/counts")


def start_member_table(spark: SparkSession, folder: str, purpose: str) -> str:
    """A new keyed table with the rows of the stored members; returns its folder."""
    path = f"{scratch_path(spark, purpose)}/table"
    start_table(read_table(spark, folder, "member_store"), path, J.MESSAGE_VERSION_TYPE)
    return path


def read_member_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a keyed member table."""
    return read_current(spark, path, "memberid").select(*MEMBER_RECORD_FIELDS, "written_at")


def keyed_table_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed member table after the same batch of messages was applied twice."""
    table = start_member_table(spark, folder, "keyed_table_replay")
    parsed = parse_member_messages(read_table(spark, folder, "member_messages"))
    for attempt in ("first", "second"):
        J.append_updates(parsed, table, attempt)
    return read_member_table(spark, table)


def stream_batch_append(spark: SparkSession, folder: str) -> DataFrame:
    """The table built by appending every parsed message's record, batch by batch."""
    base = scratch_path(spark, "stream_batch_append")
    J.append_parsed_members(_messages(spark, folder), f"{base}/data", f"{base}/checkpoint", available_now=True)
    out = J.read_appended(spark, f"{base}/data")
    if out is None:
        return _empty(spark, ", ".join(f"{c} string" for c in MEMBER_RECORD_FIELDS))
    return out.select(*MEMBER_RECORD_FIELDS)


def member_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed member table after consuming every member message."""
    table = start_member_table(spark, folder, "member_stream_ingest")
    J.ingest_members(_messages(spark, folder), table, f"{table}-progress", rejects_path=f"{table}-rejects", available_now=True)
    return read_member_table(spark, table)


def masked_member_feed(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, as_of: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    """Every parsed message with its member masked, the same way in all of a member's messages."""
    base = scratch_path(spark, "masked_member_feed")
    words = WordLists(read_table(spark, folder, "word_lists"))
    mask_feed(_messages(spark, folder), f"{base}/feed", f"{base}-keys/crosswalk", f"{base}/checkpoint", words, seed, as_of, available_now=True)
    return spark.read.schema(FEED_SCHEMA).parquet(f"{base}/feed").drop("batch_id")
