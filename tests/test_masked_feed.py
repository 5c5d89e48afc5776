"""The masked member feed over a stream that stops and goes on."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from starcut.operators.masking import WordLists
from starcut.plans import streams
from starcut.streaming import jobs as J
from starcut.streaming import masked_feed
from starcut.streaming.masked_feed import FEED_SCHEMA, mask_feed

AS_OF = dt.date(2026, 4, 1)
PERSON = ("memberid", "firstname", "lastname", "dob", "hicn", "address1", "city", "state", "zip", "phone")


def parsed_messages(folder):
    """Source member and gender by message, each message once."""
    rows = pq.read_table(f"{folder}/member_messages.parquet").to_pylist()
    fields = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): (r["msg_value"] or "").split(",") for r in rows}
    return {k: (f[1], f[5]) for k, f in fields.items() if len(f) == 13}


def check_feed(rows, source):
    assert len(rows) == len(source)
    people = defaultdict(set)
    for r in rows:
        member, gender = source[r.topic, r.kafka_partition, r.kafka_offset]
        people[member].add(tuple(r[c] for c in PERSON))
        assert r.gender == (gender if gender in ("m", "M", "male", "Male", "f", "F", "female", "Female") else None)
        assert re.fullmatch(r"978\d{10}", r.memberid) and sum(int(d) * (1, 3)[i % 2] for i, d in enumerate(r.memberid)) % 10 == 0
        born = dt.date.fromisoformat(r.dob)
        assert 18 <= AS_OF.year - born.year - ((AS_OF.month, AS_OF.day) < (born.month, born.day)) <= 65
    assert all(len(p) == 1 for p in people.values())
    assert len({next(iter(p))[0] for p in people.values()}) == len(people)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_each_member_is_one_fake_person(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    check_feed(streams.masked_member_feed(spark, folder, as_of=AS_OF).collect(), parsed_messages(folder))


def test_same_people_after_a_failure_and_a_restart(spark, data_dir, scratch_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    table = pq.read_table(f"{folder}/member_messages.parquet")
    words = WordLists(spark.read.parquet(f"{folder}/word_lists.parquet"))
    third = table.num_rows // 3
    incoming = f"{scratch_dir}/incoming"
    os.mkdir(incoming)

    def run():
        mask_feed(J.file_messages(spark, incoming, max_files_per_trigger=1), f"{scratch_dir}/feed", f"{scratch_dir}/keys", f"{scratch_dir}/progress",
                  words, 7, AS_OF, available_now=True)

    pq.write_table(table.slice(0, third), f"{incoming}/1.parquet")
    run()
    first = set(spark.read.schema(FEED_SCHEMA).parquet(f"{scratch_dir}/feed").collect())
    pq.write_table(table.slice(third, third), f"{incoming}/2.parquet")
    with monkeypatch.context() as broken:
        # The stream fails after it has stored the keys of new members, before it passes their messages on.
        broken.setattr(masked_feed, "add_fake_columns", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError|division by zero"):
            run()
    pq.write_table(table.slice(2 * third), f"{incoming}/3.parquet")
    run()
    rows = spark.read.schema(FEED_SCHEMA).parquet(f"{scratch_dir}/feed").collect()
    assert first and first <= set(rows)
    check_feed(rows, parsed_messages(folder))
    keys = spark.read.parquet(f"{scratch_dir}/keys")
    assert keys.count() == keys.select("old_key").distinct().count() == keys.select("new_key").distinct().count()
