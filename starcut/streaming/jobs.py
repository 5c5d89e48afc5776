"""Streaming jobs: tap, deduplicate, append, upsert and reject member messages.

Every job checkpoints its progress, so a restart resumes where it stopped;
sinks are idempotent per micro-batch (a replayed batch id rewrites the same
output or merges the same versions), which makes the end-to-end effect
exactly once.  Sources are the topic through the Kafka connector or, where
there is none, a folder of message files with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.operators.lines import MEMBER_RECORD_FIELDS
from starcut.session import HadoopFS
from starcut.sources.keyed import append_changes
from starcut.streaming.parse import FIELD_COUNT, MESSAGE_ID, MESSAGE_SCHEMA, NULL_VALUE, parse_member_messages, tap_line

DEFAULT_TRIGGER = "10 seconds"
# Copies are recognised when they arrive within this time of each other, which bounds the state.
DEFAULT_DEDUP_DELAY = "24 hours"
# Version of a member update: newest producer time, then log position.
MESSAGE_VERSION_TYPE = "struct<ts:timestamp,partition:int,offset:bigint>"


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Stream of a comma-separated list of topics, as message columns."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"))


def file_messages(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the message files (Parquet) in ``directory``, which may be a pattern."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def dedup_messages(messages: DataFrame, delay: str = DEFAULT_DEDUP_DELAY) -> DataFrame:
    """Drop redelivered copies: one row per (topic, partition, offset).

    State is bounded by a watermark on the time of arrival, so a message is kept
    however old its producer time is.
    """
    if messages.isStreaming:
        arrived = messages.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", delay)
        return arrived.dropDuplicatesWithinWatermark(list(MESSAGE_ID)).drop("_arrived")
    return messages.dropDuplicates(list(MESSAGE_ID))


def run_stream(writer, trigger: str | None, available_now: bool):
    """Start a stream: over what is there now, waiting for its end, or in regular batches."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=trigger or DEFAULT_TRIGGER).start()


def stream_to_parquet(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                      available_now: bool = False):
    """Append a stream to Parquet files; the file sink's log makes it exactly once."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_stream(writer, trigger, available_now)


def tap_messages(stream: DataFrame, path: str, checkpoint: str, show_rows: int = 20,
                 trigger: str | None = None, available_now: bool = False,
                 printer: Callable[[str], None] = print):
    """Print the first rows of each batch as ``key----value`` and keep every
    line (with partition and offset) in ``path``."""
    lines = stream.select("kafka_partition", "kafka_offset", tap_line().alias("line"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # written and printed: read the source once
        try:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            for row in batch.select("line").take(show_rows):
                printer(row["line"])
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger, available_now)


def append_parsed_members(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                          available_now: bool = False, delay: str = DEFAULT_DEDUP_DELAY):
    """Append each parsed message's record (all fields but record_id) batch by batch.

    Empty batches write nothing; each batch goes to its own ``batch_id=<n>``
    folder, overwritten if the batch is replayed, so nothing is appended twice.
    """
    parsed = parse_member_messages(dedup_messages(stream, delay)).where(F.col("error").isNull())
    records = parsed.select(*MEMBER_RECORD_FIELDS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # checked for rows, then written: read the source once
        try:
            if batch.isEmpty():
                return
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger, available_now)


HOURLY_SCHEMA = "topic string, hour timestamp, messages bigint, null_values bigint, bad_field_counts bigint"


def count_hourly(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None, available_now: bool = False):
    """Keep the counts of messages and of both parse errors per topic and UTC hour in ``path``.

    The state has a row per topic and hour, and late messages always count.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("msg_ts") / 3_600_000_000) * 3600)
    number = lambda error: F.count_if(F.col("error") == error)
    counts = parse_member_messages(stream).groupBy("topic", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), number(NULL_VALUE).alias("null_values"), number(FIELD_COUNT).alias("bad_field_counts"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: batch.write.mode("overwrite").parquet(path)))
    return run_stream(writer, trigger, available_now)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Rows appended by :func:`append_parsed_members` or :func:`tap_messages`."""
    if not HadoopFS(spark, path).exists(path):
        return None
    return spark.read.parquet(path).drop("batch_id")


def append_updates(parsed: DataFrame, table: str, batch: str) -> None:
    """Append the record that each parsed message proposes to the keyed member table."""
    version = F.struct(F.col("written_at").alias("ts"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
    updates = parsed.where(F.col("error").isNull()).withColumn("written_at", F.col("msg_ts"))
    append_changes(updates, table, "memberid", version, [*MEMBER_RECORD_FIELDS, "written_at"], batch)


def ingest_members(stream: DataFrame, table: str, checkpoint: str, rejects_path: str | None = None,
                   trigger: str | None = None, available_now: bool = False):
    """Upsert every parsed message into the keyed member table in the folder ``table``.

    A message proposes its fields 2 to 13 under memberid = field 2, versioned
    by (msg_ts, partition, offset); per member the highest version wins, also
    against stored rows, and ``written_at`` becomes the winning msg_ts.
    Unparsable messages go to ``rejects_path`` with raw text and error.

    The stream may stop anywhere.  Started again with its ``checkpoint``, it repeats the batch that it
    was in, whose files take the place of the unfinished ones.
    """
    stream_name = f"{crc32(checkpoint.encode()):08x}"  # streams with other checkpoints count their batches anew

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if rejects_path:
                (batch.where(F.col("error").isNotNull())
                 .select("topic", "kafka_partition", "kafka_offset", "msg_ts", "raw", "error")
                 .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={stream_name}-{batch_id}"))
            append_updates(batch, table, f"{stream_name}-{batch_id}")
        finally:
            batch.unpersist()

    writer = parse_member_messages(stream).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger, available_now)
