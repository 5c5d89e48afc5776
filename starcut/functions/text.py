"""Text clean-up and conversion expressions.

Text arrives dirty (padding, control characters, impossible dates, stray
signs), and Spark 4 runs in ANSI mode, where a bad cast fails the job.  Every
conversion here is a pattern test followed by ``try_cast`` so bad values become
NULL and can be reported instead of aborting.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what "blank" means when trimming.
BLANKS = "".join(chr(i) for i in range(0x21))

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOOSE_DATE_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

OPEN_END_DATE = "2099-12-31"


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (Java regex syntax).

    ``rlike`` finds substrings and ``$`` also matches before a final line
    break, so the pattern is anchored with ``\\A`` and ``\\z``.  NULL stays NULL.
    """
    return c.rlike(r"\A(?:" + pattern + r")\z")


def trim_blanks(c: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, LF, ...) at both ends."""
    return F.btrim(c, F.lit(BLANKS))


def blank_to_null(c: Column) -> Column:
    """Trim blanks, then turn the empty string into NULL."""
    return F.nullif(trim_blanks(c), F.lit(""))


def to_int(c: Column) -> Column:
    """Optional sign and digits within 32 bits, else NULL."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def to_long(c: Column) -> Column:
    """Optional sign and digits within 64 bits, else NULL."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("long"))


def to_double(c: Column, kind: str = "double") -> Column:
    """Decimal text with an optional exponent (``.5`` passes, ``1.`` and ``NaN`` do not)."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(kind))


def to_iso_date(c: Column) -> Column:
    """Zero-padded ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def to_loose_date(c: Column) -> Column:
    """``yyyy-M-d`` with optional zero padding naming a real day, else NULL."""
    y = F.regexp_extract(c, LOOSE_DATE_PATTERN, 1)
    m = F.lpad(F.regexp_extract(c, LOOSE_DATE_PATTERN, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, LOOSE_DATE_PATTERN, 3), 2, "0")
    return F.when(c.rlike(LOOSE_DATE_PATTERN), F.concat_ws("-", y, m, d).try_cast("date"))


def date_text(c: Column) -> Column:
    """A date written as ``yyyy-MM-dd``."""
    return F.date_format(c, "yyyy-MM-dd")


def digits_only(c: Column) -> Column:
    """Keep ASCII digits only, in order; NULL stays NULL."""
    return F.regexp_replace(c, "[^0-9]", "")


def string_length(c: Column) -> Column:
    """Number of Unicode code points; NULL gives NULL."""
    return F.length(c)


def default_gender(c: Column) -> Column:
    """NULL becomes ``U``; every other value, the empty string included, stays."""
    return F.coalesce(c, F.lit("U"))


def default_date(c: Column) -> Column:
    """NULL becomes the open-ended date ``2099-12-31``."""
    return F.coalesce(c, F.lit(OPEN_END_DATE))


def register_sql_functions(spark: SparkSession) -> None:
    """Expose the scalar helpers to SQL as SQL-bodied temporary functions.

    They stay native expressions (no Python in the executor), so a query such
    as ``SELECT str_len(value) FROM lines`` keeps whole-stage codegen.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION str_len(s STRING) RETURNS INT RETURN length(s)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION digits_only(s STRING) RETURNS STRING "
        "RETURN regexp_replace(s, '[^0-9]', '')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION default_gender(s STRING) RETURNS STRING RETURN coalesce(s, 'U')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION default_date(s STRING) RETURNS STRING "
        f"RETURN coalesce(s, '{OPEN_END_DATE}')"
    )
