"""Jobs over members and accounts against plain Python versions."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starcut.operators.lines import MEMBER_RECORD_FIELDS
from starcut.plans import member_store, streams

VALUES = MEMBER_RECORD_FIELDS[1:]


def read(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def plain_history(versions):
    """``versions``: key, time, order and values; returns key, values, start and end."""
    by_key = defaultdict(dict)
    for key, time, order, values in sorted(versions, key=lambda v: (v[1], v[2])):
        by_key[key][time] = values
    out = []
    for key, times in by_key.items():
        kept = [(t, v) for k, (t, v) in enumerate(times.items()) if k == 0 or v != list(times.values())[k - 1]]
        out += [(key, v, t, end) for (t, v), end in zip(kept, [t for t, _ in kept[1:]] + [None])]
    return Counter(out)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_member_history(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    versions = [(r.memberid, r.written_at, (), tuple(r[c] for c in VALUES)) for r in read(spark, folder, "member_store")]
    for m in read(spark, folder, "member_messages"):
        fields = (m.msg_value or "").split(",")
        if len(fields) == 13:
            versions.append((fields[1], m.msg_ts, (m.kafka_partition, m.kafka_offset, m.topic), tuple(fields[2:])))
    found = Counter((r.memberid, tuple(r[c] for c in VALUES), r.valid_from, r.valid_to) for r in member_store.member_history(spark, folder).collect())
    assert found == plain_history(versions)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_messages_per_hour(spark, data_dir, scale):
    expected = defaultdict(lambda: [0, 0, 0])
    for m in read(spark, f"{data_dir}/{scale}", "member_messages"):
        row = expected[m.topic, m.msg_ts.replace(minute=0, second=0, microsecond=0)]
        row[0] += 1
        row[1] += m.msg_value is None
        row[2] += m.msg_value is not None and m.msg_value.count(",") != 12
    found = streams.member_stream_hourly(spark, f"{data_dir}/{scale}").collect()
    assert {(r.topic, r.hour): [r.messages, r.null_values, r.bad_field_counts] for r in found} == expected
    assert all(r.hour.minute == 0 and r.hour + timedelta(hours=1) > r.hour for r in found)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_table_after_a_repeated_batch(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = {r.memberid: ((), tuple(r[c] for c in VALUES), r.written_at) for r in read(spark, folder, "member_store")}
    for m in read(spark, folder, "member_messages"):
        fields = (m.msg_value or "").split(",")
        version = (m.msg_ts, m.kafka_partition, m.kafka_offset)
        if len(fields) == 13 and version > rows.get(fields[1], ((),))[0]:
            rows[fields[1]] = (version, tuple(fields[2:]), m.msg_ts)
    found = streams.keyed_table_replay(spark, folder).collect()
    assert {r.memberid: (tuple(r[c] for c in VALUES), r.written_at) for r in found} == {k: v[1:] for k, v in rows.items()}
    assert len(found) == len(rows)
