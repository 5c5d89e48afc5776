"""Session helpers: shared scratch folders and Hadoop file-system access.

Jobs that must write intermediate results (stream checkpoints, round trips,
keyed-table versions) put them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, unlike a
machine-local temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse directory
    is used: like the checkpoint folder, the warehouse is shared by the
    cluster, unlike a machine-local temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
            root = jdir.get() if jdir.isDefined() else None
        except Exception:  # sessions without a local SparkContext name it in the conf only
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    folder and read it back, cutting the lineage.

    Later branches read the written rows instead of recomputing the plan, and
    a lost executor costs a re-read, not a recomputation from the sources.
    (``DataFrame.checkpoint`` would compute the plan twice: once to count, once
    to write.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, purpose: str = "materialized") -> tuple[DataFrame, int]:
    """:func:`materialize`, also returning the row count, observed during the
    write (no extra job)."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    obs = Observation(f"{purpose}_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.parquet(path), int(obs.get["rows"])


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starcut/{purpose}/{uuid.uuid4().hex}"


class HadoopFS:
    """Thin access to the Hadoop FileSystem of a path (listing, renaming,
    small text files), so that version pointers work on HDFS, S3A or local
    disks alike."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self.path(src), self.path(dst)))

    def delete(self, p: str, recursive: bool = True) -> None:
        self.fs.delete(self.path(p), recursive)
