"""Layouts: the column definitions that type and check delimited text.

A layout file has one line per column,
``Position;ScrubName;DisplayName;StoredName;Type;Format;Parent``; lines that
start with ``#`` are comments.  Column order is line order (Position is not
used), ScrubName is the column name, Type is matched without case and Format
is a regular expression the whole untrimmed field must match (empty: no check).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Layout Type (lower-cased) -> Spark SQL type name; anything else is a string.
LAYOUT_TYPES = {"int": "int", "long": "bigint", "float": "float", "double": "double", "date": "date"}

# A layout is schema metadata, one row per column; more than this many columns is not a layout.
MAX_LAYOUT_COLUMNS = 10_000


@dataclass(frozen=True)
class LayoutColumn:
    name: str
    data_type: str
    format: str | None


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple[LayoutColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def __len__(self) -> int:
        return len(self.columns)


def _type_expr(raw_type):
    t = F.lower(F.trim(raw_type))
    expr = F.lit("string")
    for key, spark_type in reversed(LAYOUT_TYPES.items()):
        expr = F.when(t == F.lit(key), F.lit(spark_type)).otherwise(expr)
    return expr


def layout_columns(layout_lines: DataFrame, name_col: str = "layout_name",
                   line_col: str = "line_no", value_col: str = "value") -> DataFrame:
    """Column definitions of every layout: ``layout_name, ordinal, name, data_type, format``.

    ``ordinal`` is the rank of the line among the layout's non-comment lines.
    The window is partitioned by layout, and a layout is a handful of lines.
    """
    lines = layout_lines.dropDuplicates([name_col, line_col]).where(~F.col(value_col).startswith("#"))
    parts = F.split(F.col(value_col), ";", -1)
    w = Window.partitionBy(name_col).orderBy(line_col)
    return lines.select(
        F.col(name_col).alias("layout_name"),
        F.row_number().over(w).cast("int").alias("ordinal"),
        F.get(parts, 1).alias("name"),
        _type_expr(F.get(parts, 4)).alias("data_type"),
        F.nullif(F.get(parts, 5), F.lit("")).alias("format"),
    )


def load_layout(layout_lines: DataFrame, layout_name: str, name_col: str = "layout_name",
                line_col: str = "line_no", value_col: str = "value") -> Layout:
    """Bring one layout's lines to the driver and build its column definitions.

    A layout is schema metadata (one line per column), not data; its size is
    checked before it is collected.
    """
    rows = (layout_lines.where(F.col(name_col) == layout_name).select(line_col, value_col)
            .dropDuplicates([line_col]).limit(MAX_LAYOUT_COLUMNS + 1).collect())
    if len(rows) > MAX_LAYOUT_COLUMNS:
        raise ValueError(f"layout {layout_name!r} has more than {MAX_LAYOUT_COLUMNS} lines")
    layout = parse_layout_text([r[value_col] for r in sorted(rows, key=lambda r: r[line_col])], layout_name)
    if not layout.columns:
        raise ValueError(f"layout {layout_name!r} has no columns")
    return layout


def parse_layout_text(lines: list[str], layout_name: str = "layout") -> Layout:
    """Build a layout from the lines of a small layout file already in memory."""
    cols = []
    for line in lines:
        if line is None or line.startswith("#"):
            continue
        parts = line.split(";")
        parts += [""] * (7 - len(parts))
        cols.append(LayoutColumn(parts[1], LAYOUT_TYPES.get(parts[4].strip().lower(), "string"), parts[5] or None))
    return Layout(layout_name, tuple(cols))
