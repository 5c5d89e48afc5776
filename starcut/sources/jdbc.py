"""Relational tables over JDBC.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is stored here.

* :func:`read_jdbc_table` reads a whole table in parallel partitions, either
  on a numeric column's range or on caller-given predicates (for text keys,
  :func:`text_range_predicates` splits the key space exhaustively).
* :func:`append_jdbc` appends in parallel, 1,000 rows per batch.
* :func:`atomic_load_jdbc` writes all rows in parallel to a staging table and
  publishes them with one ``INSERT ... SELECT`` transaction, so a failure
  leaves the target unchanged; the staging table is dropped either way.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 1000


def text_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Disjoint predicates covering every value of a text column (NULL included).

    The database compares text by its own rules, which may ignore case or order letters in another
    way than Python.  Each range therefore excludes all earlier ones, not only the one before it.
    """
    bounds = ["'" + b.replace("'", "''") + "'" for b in sorted(set(boundaries))]
    earlier = [f"{column} >= {b}" for b in bounds]
    ranges = [" AND ".join([f"{column} < {b}", *earlier[:k]]) for k, b in enumerate(bounds)]
    return [*ranges, f"({' AND '.join(earlier)}) OR {column} IS NULL" if bounds else "1 = 1"]


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    predicates: Sequence[str] | None = None) -> DataFrame:
    """Read a whole table; partitioning of the read never changes the rows."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = DEFAULT_BATCH_SIZE) -> float:
    """Append ``df`` to ``table`` from all tasks in parallel; returns the elapsed seconds."""
    props = {**properties, "batchsize": str(batch_size)}
    start = time.monotonic()
    df.write.jdbc(url, table, mode="append", properties=props)
    return time.monotonic() - start


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    jprops = jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def atomic_load_jdbc(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict[str, str],
                     columns: Sequence[str] | None = None, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Insert all rows of ``df`` into ``table`` under one commit.

    Rows are staged outside the target by a parallel write; the publish is a
    single ``INSERT ... SELECT`` run by the database in one transaction.
    """
    stage = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(columns or df.columns)
    try:
        df.write.jdbc(url, stage, mode="errorifexists", properties={**properties, "batchsize": str(batch_size)})
        conn = _connection(spark, url, properties)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
    finally:
        conn = _connection(spark, url, properties)
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {stage}")
        except Exception:
            pass
        finally:
            conn.close()
