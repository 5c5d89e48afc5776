"""Validation of delimited text and text columns against a layout.

One pass over the data computes, per row, the cleaned and typed values, a
failure flag per column and the list of reasons.  The valid rows, the
quarantine of rejects, the per-file summary and the type-violation list are
all projections or filters of that one pass, so the regexes run once per
value and stay inside whole-stage codegen (reasons are built with
``concat_ws`` over ``when`` rather than a higher-order array function).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcut.functions.text import blank_to_null, full_match, to_double, to_int, to_iso_date, to_long
from starcut.operators.layout import Layout
from starcut.operators.lines import with_parts

FIELD_COUNT = "field_count"
VALID = "*valid"
TOTAL = "*total"
_SEP = "\u001f"


def convert(c: Column, data_type: str) -> Column:
    """Trim blanks, turn empty into NULL, then convert to the layout type.

    A value that does not convert becomes NULL (it is reported, not fatal).
    """
    clean = blank_to_null(c)
    if data_type == "int":
        return to_int(clean)
    if data_type == "bigint":
        return to_long(clean)
    if data_type in ("float", "double"):
        return to_double(clean, data_type)
    if data_type == "date":
        return to_iso_date(clean)
    return clean


def format_failure(c: Column, pattern: str | None) -> Column | None:
    """True when the untrimmed value does not match the whole format; NULL fails."""
    if not pattern:
        return None
    return ~F.coalesce(full_match(c, pattern), F.lit(False))


def conversion_failure(c: Column, data_type: str) -> Column | None:
    """True when a non-blank value cannot be converted to ``data_type``."""
    if data_type == "string":
        return None
    return blank_to_null(c).isNotNull() & convert(c, data_type).isNull()


def split_by_layout(lines: DataFrame, layout: Layout, value_col: str = "value", delimiter: str = ",",
                    keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Split each line once into the layout's text columns.

    Adds ``_raw`` (the line as read) and ``_count_ok`` (exactly one field per
    layout column).  Missing fields are NULL; extra fields are ignored here and
    flagged through ``_count_ok``.
    """
    return with_parts(lines, value_col, delimiter).select(
        *keep, F.col(value_col).alias("_raw"),
        F.coalesce(F.size("_parts") == len(layout), F.lit(False)).alias("_count_ok"),
        *[F.get(F.col("_parts"), i).alias(c.name) for i, c in enumerate(layout.columns)],
    )


def flag_rows(df: DataFrame, layout: Layout, keep: Sequence[str], check_conversion: bool = False,
              count_ok: str | None = "_count_ok", carry: Sequence[str] = ("_raw",)) -> DataFrame:
    """Check every layout column of ``df`` and flag the row.

    Output: ``keep``, ``carry``, the layout columns cleaned and converted,
    ``reasons`` (``['field_count']`` alone when the count is wrong, else the
    failing columns in layout order) and ``invalidData`` ('1' or NULL).
    """
    carry = [c for c in carry if c in df.columns]
    sel: list[Column] = [F.col(k) for k in keep] + [F.col(c) for c in carry]
    fail_names: list[tuple[str, str]] = []
    for i, c in enumerate(layout.columns):
        raw = F.col(c.name)
        sel.append(convert(raw, c.data_type).alias(c.name))
        fail = format_failure(raw, c.format)
        if check_conversion:
            conv = conversion_failure(raw, c.data_type)
            if conv is not None:
                fail = conv if fail is None else (fail | conv)
        if fail is not None:
            sel.append(fail.alias(f"_fail{i}"))
            fail_names.append((f"_fail{i}", c.name))
    sel.append((F.col(count_ok) if count_ok else F.lit(True)).alias("_count_ok"))
    flagged = df.select(*sel)

    listed = F.concat_ws(_SEP, *[F.when(F.col(f), F.lit(n)) for f, n in fail_names]) if fail_names else F.lit("")
    reasons_text = F.when(~F.col("_count_ok"), F.lit(FIELD_COUNT)).otherwise(listed)
    out_cols = [*keep, *carry, *layout.names]
    return (
        flagged.select(*out_cols, reasons_text.alias("_reasons"))
        .select(
            *out_cols,
            F.when(F.col("_reasons") == "", F.array().cast("array<string>"))
            .otherwise(F.split(F.col("_reasons"), _SEP)).alias("reasons"),
            F.when(F.col("_reasons") != "", F.lit("1")).alias("invalidData"),
        )
    )


def validate_lines(lines: DataFrame, layout: Layout, value_col: str = "value", delimiter: str = ",",
                   keep: Sequence[str] = ("file_name", "line_no"), check_conversion: bool = False) -> DataFrame:
    """Split and check delimited lines: one flagged row per line (see :func:`flag_rows`)."""
    split = split_by_layout(lines, layout, value_col, delimiter, keep)
    return flag_rows(split, layout, keep, check_conversion=check_conversion)


def valid_rows(flagged: DataFrame, layout: Layout, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The typed rows of lines that passed."""
    return flagged.where(F.col("invalidData").isNull()).select(*keep, *layout.names)


def rejected_rows(flagged: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The quarantine: raw line and reasons of every line that failed."""
    return flagged.where(F.col("invalidData").isNotNull()).select(*keep, F.col("_raw").alias("raw"), "reasons")


def validation_summary(flagged: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Lines per file and reason, plus ``*valid`` and ``*total`` per file.

    One aggregation; the partial aggregate before the shuffle collapses the
    lines of a file to a few rows, however large the file.
    """
    extra = F.when(F.size("reasons") == 0, F.array(F.lit(TOTAL), F.lit(VALID))).otherwise(F.array(F.lit(TOTAL)))
    return (
        flagged.select(F.col(file_col), F.explode(F.concat(F.col("reasons"), extra)).alias("reason"))
        .groupBy(file_col, "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def type_violations(split: DataFrame, layout: Layout, keep: Sequence[str] = ("file_name", "line_no"),
                    only_full_rows: bool = True) -> DataFrame:
    """One row per value that cannot be converted to its declared type:
    ``keep``, ``column``, ``data_type`` and the trimmed ``value``."""
    typed = [c for c in layout.columns if c.data_type != "string"]
    if not typed:
        return split.select(*keep, F.lit(None).cast("string").alias("column"),
                            F.lit(None).cast("string").alias("data_type"),
                            F.lit(None).cast("string").alias("value")).limit(0)
    row_ok = F.col("_count_ok") if only_full_rows and "_count_ok" in split.columns else F.lit(True)
    items = [
        F.when(row_ok & conversion_failure(F.col(c.name), c.data_type),
               F.struct(F.lit(c.name).alias("column"), F.lit(c.data_type).alias("data_type"),
                        blank_to_null(F.col(c.name)).alias("value")))
        for c in typed
    ]
    return (
        split.select(*keep, F.explode(F.array(*items)).alias("_v"))
        .where(F.col("_v").isNotNull())
        .select(*keep, "_v.column", "_v.data_type", "_v.value")
    )


def fail_on_violation(violations: DataFrame) -> DataFrame:
    """Strict mode: evaluating the result aborts the job at the first type
    violation met, naming the field, its type and its value.

    The check sits in a filter, where the optimizer cannot prune it away.
    """
    msg = F.concat(F.lit("type violation: field "), F.col("column"), F.lit(" of type "), F.col("data_type"),
                   F.lit(" has value '"), F.col("value"), F.lit("'"))
    return violations.where(F.raise_error(msg).isNull())


def cast_by_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Convert the layout's columns of a text table to their types.

    Rows where any non-blank value fails to convert are left out (list them
    with :func:`type_violations`).  Formats are not checked here.
    """
    present = [c for c in layout.columns if c.name in df.columns]
    fails = [conversion_failure(F.col(c.name), c.data_type) for c in present]
    fails = [f for f in fails if f is not None]
    ok = F.lit(True)
    for f in fails:
        ok = ok & ~f
    others = [c for c in df.columns if c not in {p.name for p in present}]
    return df.where(ok).select(*[convert(F.col(c.name), c.data_type).alias(c.name) for c in present],
                               *others)


def format_rejects(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows of a text table whose untrimmed values break the layout's formats,
    with ``reasons`` naming the failing columns in layout order (NULL fails a
    non-empty format)."""
    return format_reasons(df, layout).where(F.size("reasons") > 0)


def format_reasons(df: DataFrame, layout: Layout) -> DataFrame:
    """All rows of a text table with ``reasons`` as in :func:`format_rejects`, empty
    for a row that breaks no format."""
    checked = [c for c in layout.columns if c.format and c.name in df.columns]
    flags = [format_failure(F.col(c.name), c.format).alias(f"_fail{i}") for i, c in enumerate(checked)]
    listed = F.array_compact(F.array(*[F.when(F.col(f"_fail{i}"), F.lit(c.name)) for i, c in enumerate(checked)]))
    return df.select(*df.columns, *flags).select(*df.columns, listed.alias("reasons"))
