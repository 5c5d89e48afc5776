"""Connected components of links between rows, for link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcut.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` holds pairs ``(a, b)`` of ids; direction, repeats and self-links
    do not matter.  Returns ``(id, component)`` for every id that has a link to
    another one; no links give no rows.

    Every round first hangs the larger neighbours of an id below its smallest
    neighbour, then the smaller ones, until nothing moves; the number of rounds
    grows with the logarithm of the longest chain.  Each round's links are
    written to the shared checkpoint folder, so a lost executor costs a re-read.
    """
    tree = materialize(_downward(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    before = None
    while (now := _fingerprint(tree)) != before:
        before = now
        hung = _hang(_both_ways(tree), larger=True)
        tree = materialize(_downward(_hang(hung, larger=False)), "links")
    return tree.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component")).unionByName(
        tree.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each ``u`` (those larger than it, or the smaller
    ones and itself) to the smallest of them all."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    if larger:
        joined = links.join(lowest, "u").select("u", "v", F.least("u", "low").alias("low")).where("v > u")
        return joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
    down = links.where("v < u")
    joined = down.join(down.groupBy("u").agg(F.min("v").alias("low")), "u")
    return joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
        joined.select("u", F.col("low").alias("v")))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
