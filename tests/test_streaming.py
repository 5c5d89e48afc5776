"""Streams: restarts resume without loss or double effect; stream equals batch."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starcut.plans import streams
from starcut.plans.sql import reference_sql
from starcut.sources.keyed import read_current, start_table
from starcut.streaming import jobs as J
from starcut.streaming.parse import MESSAGE_SCHEMA, parse_member_messages
from tests.helpers import duckdb_rows, rows_of


def _write_parts(table, directory, parts):
    import os
    os.makedirs(directory, exist_ok=True)
    n = table.num_rows
    names = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        name = f"{directory}/part{i}.parquet"
        pq.write_table(table.slice(lo, hi - lo), name)
        names.append(name)
    return names


def _member_rows(spark, table):
    return rows_of(streams.read_member_table(spark, table))


def test_ingest_survives_restarts_and_equals_batch(spark, data_dir, scratch_dir, monkeypatch):
    folder = f"{data_dir}/sf0.01"
    messages = pq.read_table(f"{folder}/member_messages.parquet")
    incoming, rejects = f"{scratch_dir}/incoming", f"{scratch_dir}/rejects"
    table = streams.start_member_table(spark, folder, "restarted")

    def ingest():
        J.ingest_members(J.file_messages(spark, incoming, max_files_per_trigger=1), table, f"{scratch_dir}/ckpt", rejects, available_now=True)

    _write_parts(messages.slice(0, messages.num_rows // 2), incoming, 2)
    ingest()
    # The second half arrives with some copies of the first, and the stream breaks off in the middle of
    # its batch: all rows are written, but the batch does not count as done.
    pq.write_table(messages.slice(messages.num_rows // 3), f"{incoming}/part9.parquet")
    write = J.append_updates

    def break_off(parsed, path, batch):
        write(parsed, path, batch)
        raise OSError("lost the connection")

    with monkeypatch.context() as patch:
        patch.setattr(J, "append_updates", break_off)
        with pytest.raises(StreamingQueryException):
            ingest()
    ingest()
    _, expected = duckdb_rows(folder, reference_sql("member_stream_ingest"))
    assert _member_rows(spark, table) == expected
    # Nothing is rejected twice, apart from messages that were sent twice.
    sent = spark.read.parquet(incoming)
    bad = sent.where("msg_value IS NULL OR size(split(msg_value, ',', -1)) <> 13").count()
    assert spark.read.parquet(rejects).count() == bad > 0


def test_only_changes_are_written(spark, data_dir):
    table = streams.start_member_table(spark, f"{data_dir}/sf0.001", "small_batch")
    before = _member_rows(spark, table)
    message = ("members", 0, 1, "k", "1,new-member,Ada,,,,,,,,,,", dt.datetime(2026, 4, 1))
    J.append_updates(parse_member_messages(spark.createDataFrame([message], MESSAGE_SCHEMA)), table, "one")
    assert spark.read.parquet(f"{table}/_batch=one").count() == 1
    added = _member_rows(spark, table) - before
    assert [(r[0], r[1], r[-1]) for r in added] == [("new-member", "Ada", "2026-04-01T00:00:00")]
    # A new table that starts from the current rows holds the same, and versions still count in it.
    compact = f"{table}-compact"
    start_table(read_current(spark, table, "memberid"), compact)
    older = (*message[:4], "1,new-member,Eve,,,,,,,,,,", dt.datetime(2026, 3, 1))
    J.append_updates(parse_member_messages(spark.createDataFrame([older], MESSAGE_SCHEMA)), compact, "late")
    assert _member_rows(spark, compact) == _member_rows(spark, table)


def test_batch_append_never_appends_twice(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{folder}/member_messages.parquet")
    incoming = f"{scratch_dir}/incoming"
    _write_parts(table, incoming, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    J.append_parsed_members(J.file_messages(spark, incoming, max_files_per_trigger=1), out, ckpt, available_now=True)
    J.append_parsed_members(J.file_messages(spark, incoming, max_files_per_trigger=1), out, ckpt, available_now=True)
    got = rows_of(J.read_appended(spark, out))
    _, expected = duckdb_rows(folder, reference_sql("stream_batch_append"))
    assert got == expected


def test_tap_prints_first_rows(spark, data_dir, scratch_dir):
    printed = []
    J.tap_messages(J.file_messages(spark, f"{data_dir}/sf0.001/member_messages.parque[t]"),
                   f"{scratch_dir}/tap", f"{scratch_dir}/ckpt", show_rows=5, available_now=True,
                   printer=printed.append)
    assert 0 < len(printed) <= 5 and all("----" in p for p in printed)


def test_dedup_across_batches_and_restart(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.01"
    # Rows are in arrival order: late messages are at most hours behind, within the dedup delay.
    table = pq.read_table(f"{folder}/member_messages.parquet")
    incoming = f"{scratch_dir}/incoming"
    names = _write_parts(table.slice(0, table.num_rows * 2 // 3), incoming, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    J.stream_to_parquet(J.dedup_messages(J.file_messages(spark, incoming, max_files_per_trigger=1)), out, ckpt,
                        available_now=True)
    pq.write_table(table.slice(table.num_rows * 2 // 3), f"{incoming}/part9.parquet")
    J.stream_to_parquet(J.dedup_messages(J.file_messages(spark, incoming, max_files_per_trigger=1)), out, ckpt,
                        available_now=True)
    assert len(names) == 2
    got = rows_of(spark.read.parquet(out).select("topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value",
                                                 "msg_ts"))
    _, expected = duckdb_rows(folder, reference_sql("stream_dedup_messages"))
    assert got == expected


def test_streams_read_a_folder_of_parts_and_keep_late_messages(spark, data_dir, scratch_dir):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/member_messages.parquet")
    # Make every fifth message a month late, and deal the table over several files.
    late = messages.withColumn("msg_ts", F.when(F.col("kafka_offset") % 5 == 0, F.col("msg_ts") - F.expr("INTERVAL 30 DAYS")).otherwise(F.col("msg_ts")))
    late.repartition(4).write.parquet(f"{scratch_dir}/tables/member_messages.parquet")
    out = J.dedup_messages(J.file_messages(spark, f"{scratch_dir}/tables/member_messages.parque[t]", max_files_per_trigger=1))
    J.stream_to_parquet(out, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", available_now=True)
    expected = messages.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).count()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == expected
    assert streams.stream_parse_records(spark, f"{scratch_dir}/tables").count() == messages.count()
    hourly = streams.member_stream_hourly(spark, f"{scratch_dir}/tables")
    assert hourly.agg(F.sum("messages")).first()[0] == messages.count()
