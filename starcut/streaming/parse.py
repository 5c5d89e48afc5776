"""Parsing member messages: one transform for streaming and batch frames.

A message parses when its value is not NULL and splits at every comma, empty
fields kept, into exactly thirteen fields.  Fields are kept as sent: no
trimming, no format check; a header line parses like any other line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcut.operators.lines import MEMBER_FIELDS, with_parts

NULL_VALUE = "null_value"
FIELD_COUNT = "field_count"

# Columns of a message as read from the topic (Kafka's key/value cast to text).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])
MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")


def parse_member_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the thirteen member fields, ``raw`` and ``error``.

    ``error`` is NULL for a parsed message, 'null_value' for a NULL value and
    'field_count' otherwise; the fields are NULL unless the message parsed.
    Narrow and stateless, so it runs unchanged on a stream.
    """
    parts = with_parts(messages, value_col)
    ok = F.col(value_col).isNotNull() & (F.size("_parts") == len(MEMBER_FIELDS))
    error = (F.when(F.col(value_col).isNull(), F.lit(NULL_VALUE))
             .when(F.size("_parts") != len(MEMBER_FIELDS), F.lit(FIELD_COUNT)))
    return parts.select(
        *messages.columns,
        *[F.when(ok, F.get(F.col("_parts"), i)).alias(n) for i, n in enumerate(MEMBER_FIELDS)],
        F.col(value_col).alias("raw"),
        error.alias("error"),
    )


def tap_line(key_col: str = "msg_key", value_col: str = "msg_value"):
    """``key----value`` with a NULL key or value written as the text ``null``."""
    return F.concat(F.coalesce(F.col(key_col), F.lit("null")), F.lit("----"),
                    F.coalesce(F.col(value_col), F.lit("null")))
