"""The keyed member table: read current rows, upsert by key.

A keyed store (for example a Cassandra table keyed by memberid) replaces the row with the same
key on every write.  :func:`read_keyed_table` and :func:`write_keyed_table` use such a store
through its Spark connector when the caller names one.

Without one, a keyed table is a folder of plain Parquet files, one subfolder per batch of
changes.  A batch only appends its own rows (:func:`append_changes`), and an aggregate picks the newest
row of each key on reading (:func:`read_current`).  Every row has the version that wrote it, so batches
may arrive in any order, and a batch that is written again changes nothing.  Reading grows with
the number of changes; to compact a table, start a new one from its current rows
(:func:`start_table`) and let later batches go there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COL = "_version"
_BATCH = "_batch"


def read_keyed_table(spark: SparkSession, fmt: str, options: dict[str, str], schema: T.StructType) -> DataFrame:
    """Current rows of a connector-backed keyed table as typed records."""
    return spark.read.format(fmt).options(**options).load().select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_keyed_table(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Append to a connector-backed keyed table (the store replaces rows by key)."""
    df.write.format(fmt).options(**options).mode("append").save()


def newest_per_key(df: DataFrame, key: str, version: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest version (a partial aggregate,
    so a key updated a million times is reduced before the shuffle)."""
    cols = list(cols or df.columns)
    packed = df.select(key, F.struct(version.alias("v"), F.struct(*[F.col(c) for c in cols]).alias("r")).alias("_p"))
    best = packed.groupBy(key).agg(F.max("_p").alias("_p"))
    return best.select(*[F.col(f"_p.r.{c}").alias(c) for c in cols], F.col("_p.v").alias(VERSION_COL))


def start_table(rows: DataFrame, path: str, version_type: str | None = None) -> None:
    """Write the first rows of a keyed table, one per key, to a new folder.

    Rows that have no version yet, because they come from elsewhere, get a null one of
    ``version_type``, which any change replaces.
    """
    if version_type:
        rows = rows.withColumn(VERSION_COL, F.lit(None).cast(version_type))
    rows.write.parquet(f"{path}/{_BATCH}=start")


def append_changes(changes: DataFrame, path: str, key: str, version: Column, columns: Sequence[str], batch: str) -> None:
    """Append the newest row per ``key`` of a batch of changes, with the table's ``columns``.

    ``batch`` names the batch: written again under its name after a failure, it takes the place of
    what the failed attempt left.  Only its own rows are written, however large the table is.
    """
    newest_per_key(changes, key, version, columns).write.mode("overwrite").parquet(f"{path}/{_BATCH}={batch}")


def read_current(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest row of each key, with its version.  Reads the batches that are complete now."""
    rows = spark.read.parquet(path).drop(_BATCH)
    return newest_per_key(rows, key, F.col(VERSION_COL), [c for c in rows.columns if c != VERSION_COL])
