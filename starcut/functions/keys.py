"""Digits of surrogate keys.

A surrogate key is ``978``, nine digits and an ISBN-13 check digit.  The nine
digits are a seeded bijection of a dense rank, so distinct ranks always give
distinct keys and the keys do not reveal the rank order.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column
from pyspark.sql import functions as F

NINE_DIGITS = 10**9
ISBN_PREFIX = "978"


def affine_params(seed: int, modulus: int, purpose: str) -> tuple[int, int]:
    """Multiplier (coprime to ``modulus``) and offset of a seeded bijection of ``[0, modulus)``."""
    rnd = random.Random(f"{seed}|{purpose}|{modulus}")
    a = rnd.randrange(1, modulus)
    while math.gcd(a, modulus) != 1:
        a += 1
    return a, rnd.randrange(modulus)


def permute(rank: Column, seed: int, modulus: int, purpose: str) -> Column:
    """``(rank * a + b) mod modulus``, a bijection for ranks below ``modulus``.

    Ranks must stay below ``modulus`` and ``modulus**2`` must fit a long; a rank
    out of range fails the job rather than producing a duplicate key.
    """
    a, b = affine_params(seed, modulus, purpose)
    in_range = (rank >= 0) & (rank < F.lit(modulus))
    checked = F.when(in_range, rank).otherwise(
        F.raise_error(F.lit(f"rank outside [0, {modulus}): too many keys for the key width"))
    )
    return F.pmod(checked.cast("decimal(38,0)") * F.lit(a) + F.lit(b), F.lit(modulus)).cast("long")


def unpermute_params(seed: int, modulus: int, purpose: str) -> tuple[int, int]:
    """Inverse multiplier and offset of :func:`permute`."""
    a, b = affine_params(seed, modulus, purpose)
    return pow(a, -1, modulus), b


def isbn13(nine: Column) -> Column:
    """``978`` + nine zero-padded digits + the ISBN-13 check digit (weights 1, 3, 1, 3, ...).

    ``nine`` should be a plain column (project it first): its digits are
    taken arithmetically, twelve references to one value.
    """
    body = F.lit(978 * NINE_DIGITS) + nine.cast("long")
    weighted = None
    for i in range(12):
        digit = F.pmod((body / F.lit(10 ** (11 - i))).cast("long"), F.lit(10))
        term = digit * F.lit(1 if i % 2 == 0 else 3)
        weighted = term if weighted is None else weighted + term
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    return F.concat(body.cast("string"), check.cast("string"))


def base36(n: Column, width: int) -> Column:
    """Upper-case base-36 digits of a non-negative long, left-padded to ``width``."""
    return F.lpad(F.upper(F.conv(n.cast("string"), 10, 36)), width, "0")
