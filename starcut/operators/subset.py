"""Subsetting a star schema so that its joins still work.

The fact table's foreign keys are reduced to distinct values first (a
pre-aggregated shuffle in which a hot key costs one row per task), and the
dimensions are semi-joined to those keys.  Facts are rewritten to new keys
through crosswalks with one row per old key, so no fact row multiplies, and
the hot keys of the fact side are joined apart (see ``operators.joins``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starcut.operators.joins import MAX_BROADCAST_ROWS, hot_keys_of, join_hot_keys_apart


def distinct_keys(fact: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of a foreign key."""
    alias = alias or key
    return fact.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def subset_dimension(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str | None = None) -> DataFrame:
    """Dimension rows whose key occurs in the fact table (exact match; NULL matches nothing).

    Rows are never multiplied by repeated facts, and a key with two
    dimension rows keeps both.
    """
    fact_key = fact_key or dim_key
    keys = distinct_keys(fact, fact_key, "_subset_key")
    return dim.join(keys, F.col(dim_key) == F.col("_subset_key"), "left_semi")


class RowCounts:
    """Rows that went into a step and came out of it, counted by the action that runs it."""

    def __init__(self) -> None:
        self._before, self._after = Observation(), Observation()

    def before(self, df: DataFrame) -> DataFrame:
        return df.observe(self._before, F.count(F.lit(1)).alias("rows"))

    def after(self, df: DataFrame) -> DataFrame:
        return df.observe(self._after, F.count(F.lit(1)).alias("rows"))

    @property
    def kept(self) -> int:
        return self._after.get["rows"]

    @property
    def dropped(self) -> int:
        return self._before.get["rows"] - self.kept


def remap_foreign_keys(fact: DataFrame, mappings: Sequence[tuple[str, DataFrame]], how: str = "inner",
                       hot_share: float = 0.001, hot: dict[str, list] | None = None,
                       dim_rows: dict[str, int] | None = None, counts: RowCounts | None = None) -> DataFrame:
    """Rewrite foreign keys through crosswalks ``(old_key, new_key)``.

    ``mappings`` pairs a fact column with its crosswalk.  With ``how='inner'``
    facts whose key is NULL or unknown are dropped; with ``how='left'`` they
    keep a NULL new key.  Column order is unchanged.  ``dim_rows`` gives
    crosswalk sizes already counted; a small crosswalk is broadcast whole, the
    others are joined with their hot keys apart.  ``counts`` tells how many facts
    were dropped, once an action has read all of the result.
    """
    dim_rows = dim_rows or {}
    big = [c for c, _ in mappings if dim_rows.get(c, MAX_BROADCAST_ROWS + 1) > MAX_BROADCAST_ROWS]
    if hot is None:
        hot = hot_keys_of(fact, big, hot_share) if big else {}
    out = counts.before(fact) if counts else fact
    for col, xwalk in mappings:
        xw = xwalk.select(F.col("old_key").alias(f"_old_{col}"), F.col("new_key").alias(f"_new_{col}"))
        out = join_hot_keys_apart(out, xw, col, f"_old_{col}", how=how, hot=hot.get(col),
                                  dim_rows=dim_rows.get(col))
    out = out.select(*[F.col(f"_new_{c}").alias(c) if c in dict(mappings) else F.col(c) for c in fact.columns])
    return counts.after(out) if counts else out
