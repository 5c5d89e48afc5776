"""Rows of a large table chosen by a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcut.session import materialize, materialize_counted

#: Longer lists are joined by shuffling the table instead of sending them to all tasks.
MOST_SENT_IDS = 2_000_000
#: Column that tells all rows apart, see :func:`with_row_keys`.
ROW_KEY = "_row_key"


def rows_with_ids(rows: DataFrame, ids: DataFrame, keep: bool = True, column: str = "doc_id") -> DataFrame:
    """The rows whose ``column`` is in ``ids`` (one column), or with ``keep=False`` all others.

    Ids are counted while they are written; a short list is broadcast, so the texts
    stay where they are.  Rows without id are never in the list.
    """
    listed, count = materialize_counted(ids.toDF("listed_id").distinct(), "listed_ids")
    listed = F.broadcast(listed) if count <= MOST_SENT_IDS else listed
    return rows.join(listed, rows[column] == listed["listed_id"], "left_semi" if keep else "left_anti")


def with_row_keys(rows: DataFrame) -> DataFrame:
    """The rows with a key of their own: their ``doc_id`` or, where that is null or several rows have it, a
    number larger than all ids."""
    repeated, count = materialize_counted(
        rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated_ids")
    largest, unnamed = rows.agg(F.max("doc_id"), F.count_if(F.col("doc_id").isNull())).first()
    own = F.col("doc_id").cast("long")
    if not count and not unnamed:
        return rows.withColumn(ROW_KEY, own)
    others = rows.where("doc_id IS NULL").unionByName(rows_with_ids(rows, repeated))
    above = F.lit(max(-1 if largest is None else largest, -1) + 1)
    # Written once, since the numbers depend on how rows are dealt to tasks.
    others = materialize(others.withColumn(ROW_KEY, F.monotonically_increasing_id() + above), "rows_without_own_id")
    return rows_with_ids(rows.where("doc_id IS NOT NULL"), repeated, keep=False).withColumn(ROW_KEY, own).unionByName(others)
