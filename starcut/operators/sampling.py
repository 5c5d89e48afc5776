"""Repeatable row sampling.

Spark's seeded ``sample`` gives different rows when the partitioning changes.
Here each row's draw is a keyed hash of the seed and the row's values, so the
sample is the same on any cluster and after any retry, and identical rows are
drawn together.  Both samplers are narrow (no shuffle) and pipeline with the
scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcut.functions.hashing import UNIT, poisson_count, unit_draw


def _key_cols(df: DataFrame, key: Sequence[str] | None):
    return [F.col(c) for c in (key or df.columns)]


def sample_with_replacement(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None,
                            purpose: str = "sample") -> DataFrame:
    """Emit each row ``k`` times, ``k`` Poisson with mean ``fraction``.

    ``key`` names the columns that identify a row (default: all columns).
    """
    if fraction < 0:
        raise ValueError("fraction must be non-negative")
    k = poisson_count(seed, purpose, fraction, *_key_cols(df, key))
    cols = df.columns
    drawn = df.select(*cols, k.alias("_k")).where(F.col("_k") > 0)
    return drawn.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_k"))).alias("_copy")).select(*cols)


def sample_bernoulli(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None,
                     purpose: str = "bernoulli") -> DataFrame:
    """Keep each row at most once, independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    threshold = int(round(fraction * UNIT))
    return df.where(unit_draw(seed, purpose, *_key_cols(df, key)) < F.lit(threshold))
