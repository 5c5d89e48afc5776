"""The member topic as a feed for test systems: real traffic about invented people.

Fake values are a function of the seed and the member's real key, so they need no memory.  New keys must
not collide, so the feed keeps a crosswalk of real and new keys, to which each batch adds
the members that it meets for the first time.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcut.functions.formats import matches_format
from starcut.operators.joins import join_hot_keys_apart
from starcut.operators.keys import extend_crosswalk
from starcut.operators.masking import WordLists, add_fake_columns
from starcut.session import HadoopFS
from starcut.streaming.jobs import DEFAULT_DEDUP_DELAY, dedup_messages, run_stream
from starcut.streaming.parse import MESSAGE_ID, parse_member_messages

FAKES = {"firstname": "firstname", "lastname": "lastname", "dob": "dob", "hicn": "hicn", "address1": "address",
         "city": "city", "state": "state", "zip": "zip", "phone": "phone"}
FEED_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, msg_ts timestamp, memberid string, firstname string, "
               "lastname string, dob string, gender string, hicn string, address1 string, city string, state string, zip string, phone string")
FEED_COLUMNS = [column.split(" ")[0] for column in FEED_SCHEMA.split(", ")]
CROSSWALK_SCHEMA = "old_key string, new_key string"


def mask_feed(stream: DataFrame, feed: str, crosswalk: str, checkpoint: str, words: WordLists, seed: int, as_of: dt.date,
              trigger: str | None = None, available_now: bool = False, delay: str = DEFAULT_DEDUP_DELAY):
    """Pass parsed messages on to the Parquet folder ``feed`` with every member masked.

    A member has the same new key and the same fake values in all messages, also after a restart, as long as ``seed``, ``as_of``
    (the day at which birth dates give an adult age) and the folder ``crosswalk`` stay the same.  The crosswalk undoes the masking:
    keep it apart from the feed.  Only one stream at a time may use it.

    The stream may stop anywhere.  A batch that is repeated finds the keys that it has added already, and its messages take
    the place of those that the first attempt left.  Copies of a message that arrive within ``delay`` are dropped.
    """
    spark = stream.sparkSession
    HadoopFS(spark, crosswalk).mkdirs(crosswalk)
    HadoopFS(spark, feed).mkdirs(feed)
    name = f"{crc32(checkpoint.encode()):08x}"  # streams with other checkpoints count their batches anew

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        read_keys = lambda: batch.sparkSession.read.schema(CROSSWALK_SCHEMA).parquet(crosswalk)
        added = extend_crosswalk(read_keys(), batch, "memberid", seed, "memberid").where("is_new").select("old_key", "new_key").persist()
        try:
            if not added.isEmpty():
                added.write.mode("append").parquet(crosswalk)
            keys = read_keys().join(batch.select(F.col("memberid").alias("old_key")).distinct(), "old_key", "left_semi")
            masked = add_fake_columns(join_hot_keys_apart(batch, keys, "memberid", "old_key"), FAKES, "memberid", seed, words, F.lit(as_of))
            masked.withColumn("memberid", F.col("new_key")).select(FEED_COLUMNS).write.mode("overwrite").parquet(f"{feed}/batch_id={name}-{batch_id}")
        finally:
            added.unpersist()
            batch.unpersist()

    # Of the real values, only the key and the gender get any further than this.
    gender = F.when(matches_format(F.col("gender"), "gender"), F.col("gender"))
    members = parse_member_messages(dedup_messages(stream, delay)).where("error IS NULL").select(
        *MESSAGE_ID, "msg_ts", "memberid", gender.alias("gender"))
    return run_stream(members.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint), trigger, available_now)
