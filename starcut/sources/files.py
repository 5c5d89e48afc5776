"""Text, CSV and JSON files.

``read_lines`` numbers the lines of text files without a single-task step:
each file split is read in order, lines are numbered within their split, and
the split's offset comes from a running total over the small table of split
line counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """One row per line of the text files at ``path``: ``file_name``
    (base name), ``line_no`` (1-based within the file), ``value`` and
    ``file_path``, which tells files of one name in several folders apart.

    Lines end at ``line_sep`` only (default ``\n``), so a carriage return
    stays part of its line, as it was sent; ``None`` uses Spark's default
    (``\r``, ``\r\n`` or ``\n``).
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    numbered = _number_lines(reader.text(path), F.col("_metadata.file_path"))
    return numbered.select(F.regexp_extract("_file", r"([^/]*)$", 1).alias("file_name"), "line_no", "value", F.col("_file").alias("file_path"))


def read_line_folders(spark: SparkSession, path: str) -> DataFrame:
    """The lines that :func:`write_lines` wrote to ``path``: ``file_name``, ``line_no`` and ``value``."""
    lines = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    return _number_lines(lines, F.col("file_name")).select(F.col("_file").alias("file_name"), "line_no", "value")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines (``file_name``, ``line_no``, ``value``) as text, in the order of their numbers.

    Each file becomes a folder ``file_name=<name>`` of parts that follow each other by name, so a
    file that holds most of the lines is still written by many tasks.  Replaces what is at ``path``.
    """
    (lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no").select("file_name", "value")
     .write.mode("overwrite").partitionBy("file_name").option("lineSep", "\n").text(path))


def _number_lines(lines: DataFrame, file: Column) -> DataFrame:
    """Number the lines of each file, which may consist of several parts."""
    raw = lines.select(
        "value",
        file.alias("_file"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    # Rows of one split share a task and come in file order, so their ids are consecutive.
    splits = raw.groupBy("_file", "_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file split: the running total per file is a small window.
    before = F.sum("_n").over(Window.partitionBy("_file").orderBy("_path", "_start")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_path", "_start", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    return raw.join(F.broadcast(offsets), ["_path", "_start"]).withColumn("line_no", F.col("_offset") + F.col("_id") - F.col("_first") + 1)


# The reader turns an unquoted empty field into NULL whatever nullValue is; with
# nullValue set to a character text never holds, a quoted "" stays an empty string.
_NO_NULL_TOKEN = "\u0000"


def read_header_csv(spark: SparkSession, path: str, sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """CSV with a header, every column a nullable string (no inference),
    surrounding spaces kept because they can be the reason for a reject.

    An unquoted empty field is NULL and a quoted ``""`` the empty string, which
    is how :func:`write_csv` writes them.  A quote inside a quoted value is doubled.  With
    ``line_breaks``, quoted values may hold them; each file is then read by one task.
    """
    return (spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NO_NULL_TOKEN).option("escape", '"').option("multiLine", line_breaks).csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read with a declared schema."""
    return spark.read.schema(schema).json(path)


#: Files with line breaks in their values are read whole by one task each, so they are kept short.
MOST_CSV_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV files of bounded length, written in parallel.

    Spaces are kept, NULL is written unquoted-empty and the empty string as
    ``""`` so both read back as they were.  ``single_file`` funnels the data
    through one task; use it only for small outputs.
    """
    out = df.repartition(1) if single_file else df
    rows = 0 if single_file else MOST_CSV_ROWS
    (out.write.mode("overwrite").option("header", True).option("sep", sep).option("escape", '"').option("maxRecordsPerFile", rows)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escapeQuotes", True).csv(path))


def write_rejects(rejects: DataFrame, path: str, reasons_col: str = "reasons", sep: str = ",") -> None:
    """Write a quarantine as header CSV; the list of reasons becomes text joined by ``|``."""
    flat = rejects.withColumn(reasons_col, F.array_join(F.col(reasons_col), "|"))
    write_csv(flat, path, sep=sep)
