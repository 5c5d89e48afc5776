"""Delimited lines: header removal and positional splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The thirteen fields of a member line, in file order.
MEMBER_FIELDS = (
    "record_id", "memberid", "firstname", "lastname", "dob", "gender", "hicn",
    "address1", "address2", "city", "state", "zip", "phone",
)
# A member record as the keyed member table holds it: every field but record_id.
MEMBER_RECORD_FIELDS = MEMBER_FIELDS[1:]


def java_literal_pattern(delimiter: str) -> str:
    """A Java regex matching ``delimiter`` literally (``split`` takes a regex)."""
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_fields(value: Column, delimiter: str = ",") -> Column:
    """Split at every delimiter, keeping empty fields (also trailing ones)."""
    return F.split(value, java_literal_pattern(delimiter), -1)


# Header rows (one per file) are broadcast up to this many files; beyond it the anti join shuffles.
MAX_BROADCAST_HEADERS = 100_000


def drop_header_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no",
                      value_col: str = "value") -> DataFrame:
    """Drop every line equal to line 1 of its file, wherever it occurs.

    Concatenated files repeat their header mid-file, so all copies go.  The
    header side has one row per file; when the number of files is under a
    checked bound it is broadcast and the lines never shuffle.  Otherwise the
    anti join is keyed on (file, value), which spreads a huge file over many
    tasks.
    """
    headers = (
        lines.where(F.col(line_col) == 1)
        .select(F.col(file_col).alias("_hdr_file"), F.col(value_col).alias("_hdr_value"))
        .dropDuplicates()
    )
    if headers.limit(MAX_BROADCAST_HEADERS + 1).count() <= MAX_BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    cond = (F.col(file_col) == F.col("_hdr_file")) & (F.col(value_col) == F.col("_hdr_value"))
    return lines.join(headers, cond, "left_anti")


def with_parts(lines: DataFrame, value_col: str = "value", delimiter: str = ",") -> DataFrame:
    """Add the fields of each line as the array ``_parts``.

    The array comes out of an ``explode`` of one element.  The optimiser neither copies that step into later
    columns and filters nor moves it, so each line is split once, however often its fields are used.
    """
    return lines.select("*", F.explode(F.array(split_fields(F.col(value_col), delimiter))).alias("_parts"))


def positional_fields(lines: DataFrame, names=MEMBER_FIELDS, value_col: str = "value",
                      delimiter: str = ",", keep=("file_name", "line_no")) -> DataFrame:
    """Lines with exactly ``len(names)`` fields, split into named text columns.

    Values are untouched: no trimming, an empty field is the empty string.
    Lines with another field count are left out.
    """
    return with_parts(lines, value_col, delimiter).where(F.size("_parts") == len(names)).select(
        *keep, *[F.get(F.col("_parts"), i).alias(n) for i, n in enumerate(names)]
    )
