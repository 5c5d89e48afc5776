"""Jobs over member files: layouts, header removal, validation and typing.

``member_lines`` holds one row per physical line of the comma-delimited
member files (``file_name, line_no, value``); ``layout_lines`` holds the
layout files (``layout_name, line_no, value``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.functions.formats import matches_format
from starcut.functions.text import default_gender as default_gender_expr
from starcut.functions.text import register_sql_functions, to_loose_date
from starcut.operators import validation as V
from starcut.operators.layout import Layout, layout_columns, load_layout
from starcut.operators.lines import drop_header_lines as drop_headers
from starcut.operators.lines import positional_fields
from starcut.operators.profiling import duplicate_keys
from starcut.sources.tables import read_table

MEMBER_LAYOUT = "member"
TYPED_MEMBER_LAYOUT = "member_typed"
KEEP = ("file_name", "line_no")


def member_layout(spark: SparkSession, folder: str, name: str = MEMBER_LAYOUT) -> Layout:
    return load_layout(read_table(spark, folder, "layout_lines"), name)


def member_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines without their headers (every copy of a file's first line).

    The table holds each (file_name, line_no) once, so no deduplication is needed.
    """
    return drop_headers(read_table(spark, folder, "member_lines"))


def checked_member_lines(spark: SparkSession, folder: str, layout_name: str = MEMBER_LAYOUT,
                         check_conversion: bool = False) -> tuple[DataFrame, Layout]:
    layout = member_layout(spark, folder, layout_name)
    flagged = V.validate_lines(member_data_lines(spark, folder), layout, check_conversion=check_conversion)
    return flagged, layout


def layout_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column definitions of every layout: name, type and format in column order."""
    return layout_columns(read_table(spark, folder, "layout_lines"))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines with every copy of their file's header line removed."""
    return member_data_lines(spark, folder)


def scan_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Member data lines with exactly 13 fields, split into untouched text fields."""
    return positional_fields(member_data_lines(spark, folder))


def member_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Valid member lines as rows: trimmed, empty as NULL, typed by the layout."""
    flagged, layout = checked_member_lines(spark, folder)
    return V.valid_rows(flagged, layout)


def member_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of member lines failing the layout: raw line and reasons."""
    flagged, _ = checked_member_lines(spark, folder)
    return V.rejected_rows(flagged)


def validate_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Every member data line with its validity flag and failing columns."""
    flagged, _ = checked_member_lines(spark, folder)
    return flagged.select(*KEEP, "invalidData", "reasons")


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines failing each column or the field count, per file, with valid and total lines."""
    flagged, _ = checked_member_lines(spark, folder)
    return V.validation_summary(flagged)


def scan_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines through the typed layout, with ``invalidData`` on every row."""
    flagged, layout = checked_member_lines(spark, folder, TYPED_MEMBER_LAYOUT, check_conversion=True)
    return flagged.select(*KEEP, *layout.names, "invalidData")


def check_types(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every field of a full member line whose text does not convert to its declared type.

    With ``strict`` the job fails at the first violation instead.
    """
    layout = member_layout(spark, folder, TYPED_MEMBER_LAYOUT)
    split = V.split_by_layout(member_data_lines(spark, folder), layout)
    violations = V.type_violations(split, layout)
    return V.fail_on_violation(violations) if strict else violations


def string_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each member line in code points, through the SQL function ``str_len``."""
    register_sql_functions(spark)
    read_table(spark, folder, "member_lines").createOrReplaceTempView("member_lines_for_length")
    return spark.sql("SELECT file_name, line_no, str_len(value) AS chars FROM member_lines_for_length")


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month of loaded members' birth dates (NULL unless a real calendar date)."""
    d = to_loose_date(F.col("dob"))
    return member_file_load(spark, folder).select(*KEEP, F.year(d).alias("year"), F.month(d).alias("month"))


def default_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender of every scanned member line, a missing one as ``U``."""
    return scan_layout(spark, folder).select(*KEEP, default_gender_expr(F.col("gender")).alias("gender"))


def validate_named_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded member columns tested against the stock formats."""
    checks = [("record_id", "number"), ("firstname", "name"), ("lastname", "name"), ("dob", "date"),
              ("gender", "gender"), ("zip", "zip5"), ("zip", "postal")]
    return member_file_load(spark, folder).select(
        *KEEP, *[matches_format(F.col(c), f).alias(f"{c}_{f}") for c, f in checks])


def duplicate_member_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Member keys on two or more valid lines, and how many distinct records they carry."""
    rows = member_file_load(spark, folder)
    record = ["firstname", "lastname", "dob", "gender", "hicn", "address1", "address2", "city", "state", "zip",
              "phone"]
    return duplicate_keys(rows, "memberid", record, count_name="lines")
