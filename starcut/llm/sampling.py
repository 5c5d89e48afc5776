"""Bounded samples of rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_position(key: Column) -> Column:
    """A number from 0 to 1 by a hash of ``key``; a sample has the rows below its share."""
    return F.pmod(F.xxhash64(F.lit("model sample"), key), F.lit(1 << 40)) / F.lit(float(1 << 40))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of
    ``key``, so that every run takes the same ones."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(sample_position(F.col(key)) < F.lit(rows / total))
