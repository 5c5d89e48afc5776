"""Synthetic member, provider and claim tables.

Generation is a distributed job: ``spark.range`` gives the record numbers and
every value is a keyed hash of ``(seed, column, record number)``, so the same
``n`` and seed give the same rows on any cluster.  Keys that must be distinct
are seeded bijections of the record number, unique by construction.  Claims
draw parents uniformly through a dense index of the parent keys joined on the
drawn position, so no parent list passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.functions.hashing import pick
from starcut.functions.keys import base36, permute
from starcut.operators.keys import dense_hash_rank
from starcut.operators.masking import WordLists, add_fake_columns, fake_phone
from starcut.session import materialize_counted

MEMBER_ID_SPACE = 36**12
PROVIDER_ID_SPACE = 10**10
CLAIM_ID_SPACE = 10**10
# Birth dates of generated members: real days in this range.
BIRTH_FIRST_DAY = "1930-01-01"
BIRTH_LAST_DAY = "2007-12-31"
# Place-of-service codes of generated claims.
POS_CODES = ("11", "12", "13", "14", "15")


def _records(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    if n < 0:
        raise ValueError("n must be non-negative")
    return spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("_rid"))


def generate_members(spark: SparkSession, n: int, seed: int, words: WordLists,
                     partitions: int | None = None) -> DataFrame:
    """``n`` members whose comma lines pass the member layout; memberids distinct."""
    df = add_fake_columns(_records(spark, n, partitions), {
        "firstname": "firstname", "lastname": "lastname", "address1": "address", "city": "city", "state": "state",
    }, "_rid", seed, words)
    rid = F.col("_rid")
    span = F.datediff(F.lit(BIRTH_LAST_DAY).cast("date"), F.lit(BIRTH_FIRST_DAY).cast("date")) + 1
    dob = F.date_add(F.lit(BIRTH_FIRST_DAY).cast("date"),
                     F.pmod(pick(seed, "gen.dob", 1 << 40, rid), span.cast("long")).cast("int"))
    return df.select(
        rid.cast("string").alias("record_id"),
        base36(permute(rid - 1, seed, MEMBER_ID_SPACE, "gen.memberid"), 12).alias("memberid"),
        "firstname", "lastname",
        F.date_format(dob, "yyyy-MM-dd").alias("dob"),
        F.when(pick(seed, "gen.gender", 2, rid) == 0, F.lit("F")).otherwise(F.lit("M")).alias("gender"),
        base36(pick(seed, "gen.hicn", MEMBER_ID_SPACE, rid), 12).alias("hicn"),
        "address1", F.lit("").alias("address2"), "city", "state",
        F.lpad(pick(seed, "gen.zip", 100000, rid).cast("string"), 5, "0").alias("zip"),
        fake_phone(seed, "_rid").alias("phone"),
    )


def generate_providers(spark: SparkSession, n: int, seed: int, words: WordLists,
                       partitions: int | None = None) -> DataFrame:
    """``n`` providers with distinct 10-digit provider keys and fake addresses."""
    df = add_fake_columns(_records(spark, n, partitions), {
        "address1": "address", "city": "city", "state": "state", "zip": "zip", "phone": "phone",
    }, "_rid", seed, words)
    rid = F.col("_rid")
    return df.select(
        rid.cast("string").alias("record_id"),
        F.lpad(permute(rid - 1, seed, PROVIDER_ID_SPACE, "gen.providerid").cast("string"), 10, "0")
        .alias("providerid"),
        "address1", F.lit("").alias("address2"), "city", "state", "zip", "phone",
    )


def _indexed_parents(keys: DataFrame, key: str, seed: int, purpose: str) -> tuple[DataFrame, int]:
    """Distinct non-null parent keys numbered densely, written once to the shared
    checkpoint folder (the index is joined to every claim) and counted while written."""
    parents = keys.select(F.col(key).alias("_pkey")).where(F.col("_pkey").isNotNull()).distinct()
    return materialize_counted(dense_hash_rank(parents, "_pkey", seed, purpose), f"parents_{purpose}")


def generate_claims(spark: SparkSession, n: int, seed: int, members: DataFrame, providers: DataFrame,
                    member_key: str = "memberid", provider_key: str = "providerid",
                    partitions: int | None = None) -> DataFrame:
    """``n`` claims whose member and provider are drawn uniformly and
    independently from the distinct parent keys; claimids distinct.

    The parent indexes are written once and counted while written.
    """
    m_index, m_count = _indexed_parents(members, member_key, seed, "gen.members")
    p_index, p_count = _indexed_parents(providers, provider_key, seed, "gen.providers")
    if m_count == 0 or p_count == 0:
        raise ValueError("claims need at least one member and one provider")
    rid = F.col("_rid")
    claims = _records(spark, n, partitions).select(
        "_rid",
        pick(seed, "gen.claim.member", m_count, rid).alias("_mpos"),
        pick(seed, "gen.claim.provider", p_count, rid).alias("_ppos"),
    )
    # Draws are uniform, so these equi-joins on the drawn position carry no hot key.
    claims = claims.join(m_index.select(F.col("rank").alias("_mpos"), F.col("_pkey").alias(member_key)), "_mpos")
    claims = claims.join(p_index.select(F.col("rank").alias("_ppos"), F.col("_pkey").alias(provider_key)), "_ppos")
    pos = F.element_at(F.array(*[F.lit(p) for p in POS_CODES]),
                       (pick(seed, "gen.pos", len(POS_CODES), rid) + 1).cast("int"))
    return claims.select(
        rid.cast("string").alias("record_id"), member_key, provider_key,
        F.lpad(permute(rid - 1, seed, CLAIM_ID_SPACE, "gen.claimid").cast("string"), 10, "0").alias("claimid"),
        pos.alias("pos"),
    )
