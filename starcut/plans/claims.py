"""Jobs over the claim, provider and member tables: typing, sampling, keys,
subsets and integrity reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.operators import validation as V
from starcut.operators.keys import surrogate_keys as make_crosswalk
from starcut.operators.joins import hot_keys_of, join_hot_keys_apart
from starcut.operators.layout import load_layout
from starcut.operators.lines import split_fields
from starcut.operators.profiling import approx_cardinality, duplicate_keys, key_status, latest_per_key, top_keys
from starcut.operators.sampling import sample_bernoulli as bernoulli
from starcut.operators.sampling import sample_with_replacement
from starcut.operators.screening import mix_deviation
from starcut.operators.subset import RowCounts
from starcut.operators.subset import remap_foreign_keys as remap
from starcut.operators.subset import subset_dimension as semi_subset
from starcut.plans import DEFAULT_SEED
from starcut.plans.member_files import checked_member_lines, member_file_load
from starcut.session import materialize, materialize_counted, scratch_path
from starcut.sources.files import read_header_csv, write_csv, write_rejects
from starcut.sources.tables import read_table

log = logging.getLogger(__name__)

CLAIM_LAYOUT = "claim"
CLAIM_COLUMNS = ("record_id", "memberid", "providerid", "claimid", "pos")


def claims(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "claim_records")


def providers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_records")


def cast_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Claims with text converted to the claim layout's types; rows that do not convert are left out."""
    layout = load_layout(read_table(spark, folder, "layout_lines"), CLAIM_LAYOUT)
    return V.cast_by_layout(claims(spark, folder), layout).select(*CLAIM_COLUMNS)


def claim_format_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Claims breaking the claim layout's formats, with the failing columns."""
    layout = load_layout(read_table(spark, folder, "layout_lines"), CLAIM_LAYOUT)
    return V.format_rejects(claims(spark, folder).select(*CLAIM_COLUMNS), layout)


def sorted_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every claim with its ``status`` and the details of its member and provider.

    A claim is ``malformed`` when it breaks the claim layout or its number does not fit
    64 bits (``reasons`` names the columns), ``unmatched`` when its member or provider is
    not known, else ``loaded``.  A member's details come from its last valid line.
    """
    layout = load_layout(read_table(spark, folder, "layout_lines"), CLAIM_LAYOUT)
    checked = V.format_reasons(claims(spark, folder).select(*CLAIM_COLUMNS), layout)
    too_large = (F.size("reasons") == 0) & F.col("record_id").try_cast("long").isNull()
    checked = checked.withColumn("reasons", F.when(too_large, F.array(F.lit("record_id"))).otherwise(F.col("reasons")))
    members = latest_per_key(member_file_load(spark, folder), "memberid", ["file_name", "line_no"], ["dob", "gender", "state"])
    members = members.select(F.col("memberid").alias("_member"), "dob", "gender", F.col("state").alias("member_state"))
    known = providers(spark, folder).groupBy(F.col("providerid").alias("_provider")).agg(F.max("state").alias("provider_state"))
    hot = hot_keys_of(claims(spark, folder), ["memberid", "providerid"])
    out = join_hot_keys_apart(checked, members, "memberid", "_member", how="left", hot=hot["memberid"])
    out = join_hot_keys_apart(out, known, "providerid", "_provider", how="left", hot=hot["providerid"])
    status = (F.when(F.size("reasons") > 0, "malformed")
              .when(F.col("_member").isNull() | F.col("_provider").isNull(), "unmatched").otherwise("loaded"))
    return out.withColumn("status", status).drop("_member", "_provider")


def claim_detail_table(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed claims of known members and providers, typed, with details of both."""
    return sorted_claims(spark, folder).where("status = 'loaded'").select(
        F.col("record_id").try_cast("long").alias("record_id"), "memberid", "providerid", "claimid",
        F.col("pos").try_cast("int").alias("pos"), "dob", "gender", "member_state", "provider_state")


def write_claim_errors(checked: DataFrame, path: str) -> dict[str, int]:
    """Write the claims that :func:`sorted_claims` sets aside to ``malformed`` (with reasons) and
    ``unmatched`` under ``path``, and return the number of claims by status."""
    checked = materialize(checked.select(*CLAIM_COLUMNS, "reasons", "status"), "sorted_claims")
    for status in ("malformed", "unmatched"):
        write_rejects(checked.where(F.col("status") == status).drop("status"), f"{path}/{status}")
    return {r["status"]: r["count"] for r in checked.groupBy("status").count().collect()}


def provider_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider's claims, patients and how far their places of service are from the usual mix.

    Auditors start with providers whose ``deviation`` is high for their number of claims.  Claims that break the
    claim layout are left out, and a claim that was delivered again counts once.
    """
    layout = load_layout(read_table(spark, folder, "layout_lines"), CLAIM_LAYOUT)
    checked = V.format_reasons(claims(spark, folder).select(*CLAIM_COLUMNS), layout)
    valid = checked.where(F.size("reasons") == 0).select(*CLAIM_COLUMNS).distinct()
    return mix_deviation(valid, "providerid", "pos", "memberid", count_name="claims", member_name="patients")


def claims_sample(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, fraction: float = 0.05) -> DataFrame:
    """Repeatable sample of claims with replacement (Poisson copies per row)."""
    return sample_with_replacement(claims(spark, folder).select(*CLAIM_COLUMNS), fraction, seed)


def sample_bernoulli(spark: SparkSession, folder: str, seed: int = 0, fraction: float = 0.01) -> DataFrame:
    """Repeatable sample of claims without replacement."""
    return bernoulli(claims(spark, folder).select(*CLAIM_COLUMNS), fraction, seed)


def surrogate_keys(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Crosswalk from each distinct member key of the claims to a new ISBN-13-shaped key."""
    return make_crosswalk(claims(spark, folder), "memberid", seed, purpose="memberid")


def remap_foreign_keys(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Claims under new member and provider keys; claims without a match are dropped, and their number is logged."""
    # Crosswalks are written once (apart from the remapped claims), counted while written.
    members, m_rows = materialize_counted(
        make_crosswalk(member_file_load(spark, folder), "memberid", seed, purpose="memberid"), "crosswalk_memberid")
    provs, p_rows = materialize_counted(
        make_crosswalk(providers(spark, folder), "providerid", seed, purpose="providerid"), "crosswalk_providerid")
    counts = RowCounts()
    out = materialize(remap(claims(spark, folder).select(*CLAIM_COLUMNS), [("memberid", members), ("providerid", provs)],
                            dim_rows={"memberid": m_rows, "providerid": p_rows}, counts=counts), "remapped_claims")
    # Spark may skip reading claims that it joins with no keys.
    kept, dropped = (counts.kept, counts.dropped) if m_rows and p_rows else (0, claims(spark, folder).count())
    log.info("remapped %d claims, dropped %d", kept, dropped)
    return out


def subset_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Valid member rows whose key occurs in the claims."""
    return semi_subset(member_file_load(spark, folder), claims(spark, folder), "memberid")


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose member or provider key is NULL, unknown, or belongs only to rejected lines."""
    flagged, _ = checked_member_lines(spark, folder)
    member_keys = (
        # A rejected line's key is its second comma field exactly as sent.
        flagged.select(F.when(F.col("invalidData").isNull(), F.col("memberid"))
                       .otherwise(F.get(split_fields(F.col("_raw")), 1)).alias("_key"),
                       F.when(F.col("invalidData").isNull(), F.lit(1)).otherwise(F.lit(2)).alias("_rank"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key").agg(F.min("_rank").alias("_rank"))
        .select("_key", F.when(F.col("_rank") == 1, F.lit("valid")).otherwise(F.lit("rejected")).alias("_status"))
    )
    provider_keys = (providers(spark, folder).select(F.col("providerid").alias("_key"))
                     .where(F.col("_key").isNotNull()).distinct().withColumn("_status", F.lit("found")))
    fact = claims(spark, folder).select(*CLAIM_COLUMNS)
    hot = hot_keys_of(fact, ["memberid", "providerid"])
    out = key_status(fact, "memberid", member_keys, "member_status", "missing", hot=hot["memberid"])
    out = key_status(out, "providerid", provider_keys, "provider_status", "missing", hot=hot["providerid"])
    return out.where((F.col("member_status") != "valid") | (F.col("provider_status") != "found"))


def top_members_by_claims(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Members with the most claims and their share of all claims."""
    return top_keys(claims(spark, folder), "memberid", k, count_name="claims")


def top_providers_by_claims(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Providers with the most claims and their share of all claims: the
    provider-side hot keys, checked before subsetting."""
    return top_keys(claims(spark, folder), "providerid", k, count_name="claims")


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct member and provider keys of the claims."""
    return approx_cardinality(claims(spark, folder), ["memberid", "providerid"])


def duplicate_provider_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Provider keys listed on more than one provider row."""
    record = ["address1", "address2", "city", "state", "zip", "phone"]
    return duplicate_keys(providers(spark, folder), "providerid", record, count_name="rows")


def sink_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the claims as header CSV into a folder (overwriting it) and read them back."""
    target = target or scratch_path(spark, "sink_csv")
    write_csv(claims(spark, folder).select(*CLAIM_COLUMNS), target)
    return read_header_csv(spark, target, line_breaks=True).select(*CLAIM_COLUMNS)
