"""Equi-joins that survive hot keys.

In claims, one member can hold a large share of all rows.  A shuffle join
sends every row of a key to one task, so that task would do a third of the
job.  :func:`join_hot_keys_apart` finds the hot keys with a pre-aggregated
count (their list is bounded by ``1 / hot_share``) and spreads their fact
rows over salt buckets, replicating only those keys' dimension rows.  A
dimension counted small is broadcast instead, and adaptive execution may
still turn a join into a broadcast when one side proves small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.001
# A dimension with at most this many rows (counted, e.g. while it was written) is broadcast whole.
MAX_BROADCAST_ROWS = 200_000
# Buckets a hot key's fact rows are spread over.
DEFAULT_SALTS = 256


def hot_keys(df: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> list:
    """Keys holding more than ``hot_share`` of the rows (at most ``1 / hot_share`` keys)."""
    return hot_keys_of(df, [key], hot_share)[key]


def hot_keys_of(df: DataFrame, keys: list[str], hot_share: float = DEFAULT_HOT_SHARE) -> dict[str, list]:
    """Hot keys of several key columns in one job.

    The count per (column, key) is aggregated map-side before the shuffle, so
    a hot key costs one partial row per task; the total is a scalar subquery,
    and at most ``1 / hot_share`` keys per column can pass the threshold, so
    the collected list is bounded.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("_col"), F.col(k).cast("string").alias("_key")) for k in keys
    ])).alias("_p")
    limit = len(keys) * (int(1 / hot_share) + 1)
    rows = (
        df.select(pairs).select("_p._col", "_p._key").where(F.col("_key").isNotNull())
        .groupBy("_col", "_key").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.greatest(F.floor(total * F.lit(hot_share)), F.lit(1)))
        .limit(limit).collect()
    )
    out: dict[str, list] = {k: [] for k in keys}
    for r in rows:
        out[r["_col"]].append(r["_key"])
    return out


def join_hot_keys_apart(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner",
                        hot_share: float = DEFAULT_HOT_SHARE, hot: list | None = None,
                        dim_rows: int | None = None, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``fact`` to ``dim`` (one row per key) on ``fact_key == dim_key``.

    When ``dim_rows`` proves the dimension small, it is broadcast whole and
    the fact never shuffles.  Otherwise the rows of hot fact keys are spread
    over ``salts`` buckets by a hash of the row (deterministic, so a retried
    task sends every row to the same place), and the dimension rows of just
    those keys are replicated once per bucket (at most ``1 / hot_share`` keys
    times ``salts`` extra rows); other keys join on bucket 0.  It stays one
    join, so joins in a chain never recompute their input.  Supported joins:
    inner, left, left_semi, left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if dim_rows is not None and dim_rows <= MAX_BROADCAST_ROWS:
        cond = F.col(fact_key) == F.col(dim_key) if fact_key != dim_key else fact_key
        return fact.join(F.broadcast(dim), cond, how)
    if hot is None:
        hot = hot_keys(fact, fact_key, hot_share)
    if not hot:
        cond = F.col(fact_key) == F.col(dim_key) if fact_key != dim_key else fact_key
        return fact.join(dim, cond, how)
    fact_cols = fact.columns
    row_hash = F.xxhash64(*[F.col(c) for c in fact_cols], *[F.col(c).isNull() for c in fact_cols])
    salted_fact = fact.withColumn(
        "_salt_f", F.when(F.coalesce(F.col(fact_key).isin(hot), F.lit(False)), F.pmod(row_hash, F.lit(salts)))
        .otherwise(F.lit(0)))
    dim_key_alias = dim_key if dim_key != fact_key else f"_dk_{dim_key}"
    d = dim if dim_key != fact_key else dim.withColumnRenamed(dim_key, dim_key_alias)
    salted_dim = d.withColumn(
        "_salt_d", F.explode(F.when(F.coalesce(F.col(dim_key_alias).isin(hot), F.lit(False)),
                                    F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    cond = (F.col(fact_key) == F.col(dim_key_alias)) & (F.col("_salt_f") == F.col("_salt_d"))
    joined = salted_fact.join(salted_dim, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_salt_f")
    out = joined.drop("_salt_f", "_salt_d")
    if dim_key == fact_key:
        out = out.drop(dim_key_alias)
    return out
