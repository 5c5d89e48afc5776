"""Surrogate keys and key crosswalks.

A crosswalk maps each distinct old key to a new key.  Hashing straight into
nine digits collides (a collision would merge two people), so keys are ranked
instead: distinct keys are ordered by ``(hash, key)`` and numbered densely.
A single global ``row_number`` would run in one task; here keys are bucketed
on the top bits of their hash, numbered inside each bucket, and shifted by the
running total of the (small, bounded) table of bucket counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcut.functions.hashing import keyed_hash
from starcut.functions.keys import NINE_DIGITS, isbn13, permute, unpermute_params
from starcut.session import materialize, materialize_counted

RANK_BUCKET_BITS = 12  # 4,096 buckets: the offsets table stays tiny at any scale


def dense_hash_rank(keys: DataFrame, key: str, seed: int, purpose: str,
                    bucket_bits: int = RANK_BUCKET_BITS) -> DataFrame:
    """Number distinct, non-null keys ``0 .. n-1`` in ``(hash, key)`` order.

    ``keys`` must hold each key once; its other columns are carried along.
    Adds ``rank``.  The numbering depends only on the seed and the set of keys.
    """
    h = keyed_hash(seed, purpose, F.col(key))
    cols = keys.columns
    hashed = keys.select(*cols, h.alias("_h")).withColumn("_b", F.shiftright("_h", 63 - bucket_bits))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 2**bucket_bits rows: a running total over them is cheap in one task.
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    numbered = hashed.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)))
    return numbered.join(F.broadcast(offsets), "_b").select(*cols, (F.col("_off") + F.col("_rn") - 1).alias("rank"))


def with_new_key(df: DataFrame, rank_col: str, seed: int, purpose: str = "surrogate",
                 out: str = "new_key") -> DataFrame:
    """Add ``out``: ``978`` + a seeded permutation of the rank in nine digits +
    check digit.  The permutation is projected first so it is computed once."""
    cols = [c for c in df.columns if c != rank_col]
    nine = df.select(*cols, permute(F.col(rank_col), seed, NINE_DIGITS, purpose).alias("_nine"))
    return nine.select(*cols, isbn13(F.col("_nine")).alias(out))


def surrogate_keys(df: DataFrame, key: str, seed: int, purpose: str = "surrogate") -> DataFrame:
    """Crosswalk ``old_key, new_key``: one row per distinct non-null value of ``key``.

    New keys are ISBN-13 shaped, distinct (a billion keys at most) and never
    equal to an old key.  Store the crosswalk apart from masked output: with it,
    masking is reversible.
    """
    keys = df.select(F.col(key).alias("old_key")).where(F.col("old_key").isNotNull()).distinct()
    taken = keys.where(like_new_key("old_key")).select("old_key")
    return add_new_keys(keys, seed, purpose, None if taken.isEmpty() else taken)


def like_new_key(column: str) -> Column:
    """Whether a source key has the shape of a new one, as in a table masked before."""
    return F.col(column).rlike("^978[0-9]{10}$")


def add_new_keys(keys: DataFrame, seed: int, purpose: str, taken: DataFrame | None = None) -> DataFrame:
    """Add ``new_key`` to rows with distinct ``old_key``; no new key is in ``taken`` (one column).

    Keys that meet a taken one are numbered again behind all others, until none is
    left (two or three turns in practice).
    """
    if taken is None:
        return with_new_key(dense_hash_rank(keys, "old_key", seed, purpose), "rank", seed, purpose)
    taken = materialize(taken.toDF("new_key").distinct(), "taken_keys")
    done, first = None, 0
    left, count = materialize_counted(keys, "keys_to_number")
    while count:
        ranked = dense_hash_rank(left, "old_key", seed, purpose).withColumn("rank", F.col("rank") + F.lit(first))
        named = materialize(with_new_key(ranked, "rank", seed, purpose), "numbered_keys")
        free = named.join(taken, "new_key", "left_anti").select(*keys.columns, "new_key")
        done = free if done is None else done.unionByName(free)
        first += count
        left, count = materialize_counted(named.join(taken, "new_key", "left_semi").select(*keys.columns), "keys_to_number")
    return done


def rank_of_new_key(new_key, seed: int, purpose: str = "surrogate"):
    """Recover the rank behind a new key made by :func:`with_new_key`."""
    inv, b = unpermute_params(seed, NINE_DIGITS, purpose)
    nine = F.substring(new_key, 4, 9).cast("long")
    return F.pmod((nine - F.lit(b)).cast("decimal(38,0)") * F.lit(inv), F.lit(NINE_DIGITS)).cast("long")


def extend_crosswalk(existing: DataFrame, df: DataFrame, key: str, seed: int,
                     purpose: str = "surrogate") -> DataFrame:
    """Add the distinct non-null values of ``key`` missing from ``existing``.

    Existing rows keep their ``new_key``; added keys are numbered after the
    highest rank already used, so they cannot collide with existing keys made
    under the same seed.  Output ``old_key, new_key, is_new``; running it again
    on its own output adds nothing.
    """
    fresh = (
        df.select(F.col(key).alias("old_key")).where(F.col("old_key").isNotNull()).distinct()
        .join(existing.select("old_key"), "old_key", "left_anti")
    )
    # The highest rank in use, as a scalar subquery (one value, no join).
    top = existing.agg(F.max(rank_of_new_key(F.col("new_key"), seed, purpose))).scalar()
    base = F.coalesce(top + F.lit(1), F.lit(0))
    ranked = dense_hash_rank(fresh, "old_key", seed, purpose).select("old_key", (base + F.col("rank")).alias("rank"))
    added = with_new_key(ranked, "rank", seed, purpose).withColumn("is_new", F.lit(True))
    kept = existing.select("old_key", "new_key", F.lit(False).alias("is_new"))
    return kept.unionByName(added)
