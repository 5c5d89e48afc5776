"""Keyed hashing: the single source of repeatable randomness.

Every random choice (sampling, fake values, generated keys) is a function of
``(seed, purpose, key columns)`` only.  Spark's seeded ``sample`` and ``rand``
depend on how rows fall into partitions; a keyed hash does not, so reruns,
retries after a lost executor, and different cluster sizes give the same rows.
The hash is Spark's native ``xxhash64`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK63 = 0x7FFFFFFFFFFFFFFF
UNIT_BITS = 52
UNIT = 1 << UNIT_BITS


def keyed_hash(seed: int, purpose: str, *cols: Column) -> Column:
    """Non-negative 63-bit hash of ``seed``, ``purpose`` and the given columns.

    Each column is followed by its null flag, so rows that differ only in
    where a NULL sits hash differently.
    """
    parts: list[Column] = [F.lit(int(seed)).cast("long"), F.lit(purpose)]
    for c in cols:
        parts.extend([c, c.isNull()])
    return F.xxhash64(*parts).bitwiseAND(F.lit(_MASK63))


def unit_draw(seed: int, purpose: str, *cols: Column) -> Column:
    """A uniform integer in ``[0, 2**52)``, the top bits of :func:`keyed_hash`."""
    return F.shiftright(keyed_hash(seed, purpose, *cols), 63 - UNIT_BITS)


def pick(seed: int, purpose: str, n: int, *cols: Column) -> Column:
    """A uniform integer in ``[0, n)``."""
    if n <= 0:
        raise ValueError("cannot pick from an empty range")
    return F.pmod(keyed_hash(seed, purpose, *cols), F.lit(int(n)))


#: Larger means are drawn as a sum of independent draws with at most this mean.
LARGEST_POISSON_MEAN = 20.0


def poisson_thresholds(mean: float) -> list[int]:
    """Thresholds ``floor(CDF(k) * 2**52)`` of a Poisson distribution.

    A uniform draw ``u`` in ``[0, 2**52)`` yields ``k`` copies, where ``k`` is
    the number of thresholds that ``u`` reaches.  The list stops where further
    counts are less probable than one unit, ``2**-52``.
    """
    if mean < 0:
        raise ValueError("a Poisson mean cannot be negative")
    if mean == 0:
        return [UNIT]
    p = cdf = math.exp(-mean)
    out = [int(cdf * UNIT)]
    while len(out) <= mean or p * UNIT >= 1:
        p *= mean / len(out)
        cdf += p
        out.append(min(int(cdf * UNIT), UNIT))
    return out


def poisson_count(seed: int, purpose: str, mean: float, *cols: Column) -> Column:
    """Number of copies (Poisson with the given mean) drawn for a row key."""
    parts = max(1, math.ceil(mean / LARGEST_POISSON_MEAN))
    thresholds = F.array(*(F.lit(t).cast("long") for t in poisson_thresholds(mean / parts)))
    if parts == 1:
        return _reached(thresholds, unit_draw(seed, purpose, *cols))
    row = keyed_hash(seed, purpose, *cols)
    draws = F.sequence(F.lit(1), F.lit(parts))
    return F.aggregate(draws, F.lit(0), lambda total, k: total + _reached(thresholds, unit_draw(seed, purpose, row, k)))


def _reached(thresholds: Column, draw: Column) -> Column:
    return F.size(F.filter(thresholds, lambda t: t <= draw))
