"""The masked subset: a small, masked copy of the member/provider/claim star
schema whose joins still work.

1. Member lines are validated through the member layout; rejects are set aside.
2. Claims are sampled with replacement (Poisson copies, keyed on the row).
3. The distinct member and provider keys of the draws are resolved against
   the valid members and the providers (pre-aggregated, so a hot member costs
   nothing extra), and each resolved key gets a new ISBN-13-shaped key.
4. Draws are rewritten through the two crosswalks: a crosswalk counted small
   while it was written is broadcast whole, a large one is joined with the hot
   keys apart.  Draws whose keys do not resolve (NULL, unknown, rejected) are
   dropped.
5. Members with a kept claim and providers named by a draw are masked: every
   personal field is a fake value keyed on ``(seed, column, old key)``.

record_id, claimid, pos and gender keep their source values.  The crosswalks
are outputs of their own, to be stored apart from the masked tables.  The
report's claim count is observed while the claims are read, not re-scanned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starcut.operators import validation as V
from starcut.operators.joins import MAX_BROADCAST_ROWS, hot_keys_of, join_hot_keys_apart
from starcut.operators.keys import add_new_keys, like_new_key
from starcut.operators.layout import Layout, load_layout
from starcut.operators.lines import drop_header_lines
from starcut.operators.masking import WordLists, add_fake_columns
from starcut.operators.sampling import sample_with_replacement
from starcut.operators.subset import distinct_keys
from starcut.plans import DEFAULT_SEED
from starcut.session import materialize, materialize_counted
from starcut.sources.files import read_header_csv, read_line_folders, read_lines, write_csv, write_rejects
from starcut.sources.tables import read_table

CLAIM_COLUMNS = ("record_id", "memberid", "providerid", "claimid", "pos")
MEMBER_OUTPUT = ("record_id", "memberid", "firstname", "lastname", "dob", "gender", "hicn", "address1", "city",
                 "state", "zip", "phone")
PROVIDER_OUTPUT = ("record_id", "providerid", "address1", "city", "state", "zip", "phone")
MEMBER_MASKS = (("firstname", "firstname"), ("lastname", "lastname"), ("dob", "dob"), ("hicn", "hicn"),
                ("address1", "address"), ("city", "city"), ("state", "state"), ("zip", "zip"), ("phone", "phone"))
REPORT_STAGES = ("members_in", "members_rejected", "providers_in", "claims_in", "claims_sampled", "claims_dropped", "claims_out",
                 "members_out", "providers_out")
PROVIDER_MASKS = (("address1", "address"), ("city", "city"), ("state", "state"), ("zip", "zip"), ("phone", "phone"))


class MaskedSubset:
    """One planned run of the masked subset.

    The sample draws and the two crosswalks are written once to the shared
    checkpoint folder; the claim output is planned at once, the member and
    provider outputs and the report when first asked for.
    """

    def __init__(self, flagged: DataFrame, layout: Layout, claims: DataFrame, providers: DataFrame,
                 words: WordLists, seed: int, percent: float, as_of: Column | None, hot_share: float):
        self._flagged, self._words = flagged, words
        self._seed, self._as_of = seed, as_of
        self.source_claims = claims.select(*CLAIM_COLUMNS)
        self.source_members = V.valid_rows(flagged, layout)
        self.source_providers = providers
        # Each input is read once for the run.  Its rows, and keys that a new key could equal, are
        # observed on the way, so neither the report nor the new keys need another pass.
        rows, seen_claims = F.count(F.lit(1)).alias("rows"), Observation("subset_claims")
        claims_seen = self.source_claims.observe(seen_claims, rows, F.count_if(like_new_key("memberid") | like_new_key("providerid")).alias("like_new"))
        # Every later step reads the draws: write them once (a few percent of the claims).
        self._draws, sampled = materialize_counted(
            sample_with_replacement(claims_seen, percent / 100.0, seed), "subset_draws")
        # One source row per resolved key (any of its rows), carried with its new key so the
        # outputs need no second pass over the sources.
        member_rows, members = self._named_rows(
            flagged, lambda df: V.valid_rows(df, layout), "memberid", ("record_id", "gender"),
            rows, F.count("invalidData").alias("rejected"), F.count_if(F.col("_raw").rlike("978[0-9]{10}")).alias("like_new"))
        provider_rows, provided = self._named_rows(
            providers, lambda df: df, "providerid", ("record_id",), rows, F.count_if(like_new_key("providerid")).alias("like_new"))
        claimed = seen_claims.get
        taken = self._keys_like_new_ones() if claimed["like_new"] or members["like_new"] or provided["like_new"] else None
        # Written once, apart from the output, and counted while written.
        self._member_table, m_rows = materialize_counted(
            add_new_keys(member_rows, seed, "memberid", taken), "crosswalk_memberid")
        self._provider_table, p_rows = materialize_counted(
            add_new_keys(provider_rows, seed, "providerid", taken), "crosswalk_providerid")
        self._counts = {"members_in": members["rows"], "members_rejected": members["rejected"], "providers_in": provided["rows"],
                        "claims_in": claimed["rows"], "claims_sampled": sampled, "providers_out": p_rows}
        self.member_crosswalk = self._member_table.select("old_key", "new_key")
        self.provider_crosswalk = self._provider_table.select("old_key", "new_key")
        self._mx = self.member_crosswalk.select(F.col("old_key").alias("_old_m"), F.col("new_key").alias("_new_m"))
        self._px = self.provider_crosswalk.select(F.col("old_key").alias("_old_p"), F.col("new_key").alias("_new_p"))

        # A crosswalk counted small is broadcast whole; a large one is joined with hot keys apart.
        rows = {"memberid": m_rows, "providerid": p_rows}
        big = [k for k, n in rows.items() if n > MAX_BROADCAST_ROWS]
        hot = hot_keys_of(self._draws, big, hot_share) if big else {}
        kept = join_hot_keys_apart(self._draws, self._mx, "memberid", "_old_m", hot=hot.get("memberid"),
                                   dim_rows=m_rows)
        self._kept = join_hot_keys_apart(kept, self._px, "providerid", "_old_p", hot=hot.get("providerid"),
                                         dim_rows=p_rows)
        self._kept_written = False
        self._members: DataFrame | None = None
        self._providers_out: DataFrame | None = None

    def _named_rows(self, table: DataFrame, usable: Callable[[DataFrame], DataFrame], key: str, columns: tuple[str, ...],
                    *counts: Column) -> tuple[DataFrame, dict]:
        """One of the ``usable`` rows of a table for each ``key`` that a draw names, written for later
        steps, and ``counts`` over the whole table from the same pass."""
        seen = Observation(f"subset_{key}")
        source = usable(table.observe(seen, *counts))
        named = source.join(distinct_keys(self._draws, key, "_dk"), F.col(key) == F.col("_dk"), "left_semi")
        rows, found = materialize_counted(_one_row_per_key(named, key, columns).withColumnRenamed(key, "old_key"), f"subset_{key}")
        # Spark may skip reading a table that it joins with no keys.
        return rows, seen.get if found else table.agg(*counts).first().asDict()

    def _keys_like_new_ones(self) -> DataFrame:
        """Source keys that a new key could equal."""
        tables = ((self.source_members, "memberid"), (self.source_providers, "providerid"), (self.source_claims, "memberid"),
                  (self.source_claims, "providerid"))
        return reduce(DataFrame.unionByName, (distinct_keys(df, key, "old_key").where(like_new_key("old_key")) for df, key in tables))

    @property
    def claims(self) -> DataFrame:
        """Sampled claims whose keys resolve, under their new keys."""
        return self._kept.select("record_id", F.col("_new_m").alias("memberid"), F.col("_new_p").alias("providerid"), "claimid", "pos")

    def write_claims(self) -> DataFrame:
        """Write the kept claims once, for outputs and checks that read them several times."""
        if not self._kept_written:
            self._kept, self._kept_written = materialize(self._kept, "subset_claims"), True
        return self.claims

    @property
    def members(self) -> DataFrame:
        """Valid members with a kept claim, masked, under their new keys."""
        if self._members is None:
            kept_members = self._kept.select(F.col("_old_m").alias("_k")).distinct()
            rows = self._member_table.join(kept_members, F.col("old_key") == F.col("_k"), "left_semi")
            masked = _mask(rows, MEMBER_MASKS, "old_key", self._seed, self._words, self._as_of)
            self._members = masked.select(*[F.col("new_key").alias("memberid") if c == "memberid" else F.col(c)
                                            for c in MEMBER_OUTPUT])
        return self._members

    @property
    def providers(self) -> DataFrame:
        """Providers named by a draw, masked, under their new keys."""
        if self._providers_out is None:
            masked = _mask(self._provider_table, PROVIDER_MASKS, "old_key", self._seed, self._words, self._as_of)
            self._providers_out = masked.select(*[F.col("new_key").alias("providerid") if c == "providerid"
                                                  else F.col(c) for c in PROVIDER_OUTPUT])
        return self._providers_out

    @property
    def member_rejects(self) -> DataFrame:
        return V.rejected_rows(self._flagged)

    @cached_property
    def report(self) -> DataFrame:
        """Row counts per stage.  The inputs were counted while the run read them, and each member of
        the output is one that a kept claim names."""
        out = self._kept.agg(F.count(F.lit(1)).alias("claims_out"), F.count_distinct("_new_m").alias("members_out"))
        known = [F.lit(n).cast("long").alias(name) for name, n in self._counts.items()]
        counts = out.select("*", *known).withColumn("claims_dropped", F.col("claims_sampled") - F.col("claims_out"))
        return _as_rows(counts, "stage", "rows", REPORT_STAGES)


def _one_row_per_key(df: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
    """Any one row per key (the first by the other columns), as a partial aggregate."""
    packed = F.min(F.struct(*[F.col(c) for c in cols])).alias("_r")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _mask(df: DataFrame, masks, key: str, seed: int, words: WordLists, as_of: Column | None) -> DataFrame:
    return add_fake_columns(df, dict(masks), key, seed, words, as_of)


def build_masked_subset(member_lines: DataFrame, layout: Layout, claims: DataFrame, providers: DataFrame,
                        words: WordLists, seed: int = DEFAULT_SEED, percent: float = 5.0,
                        as_of: Column | None = None, hot_share: float = 0.001) -> MaskedSubset:
    """Plan the masked subset over DataFrames (see the module doc)."""
    file_col = "file_path" if "file_path" in member_lines.columns else "file_name"
    flagged = V.validate_lines(drop_header_lines(member_lines, file_col), layout)
    return MaskedSubset(flagged, layout, claims, providers, words, seed, percent, as_of, hot_share)


def _as_rows(counts: DataFrame, name: str, value: str, columns: Sequence[str]) -> DataFrame:
    """One row for each column of a single row of counts."""
    return counts.select(F.inline(F.array(*(F.struct(F.lit(c).alias(name), F.col(c).cast("long").alias(value)) for c in columns))))


def integrity_check(run: MaskedSubset) -> DataFrame:
    """Violation counts of a masked subset: unresolved keys, duplicate keys,
    leaked source keys, members without claims (all expected 0) and providers
    without claims (may be above 0).

    All keys of the outputs and sources, each with the column that it is from, go through one
    aggregate, so every table is read once and a frequent key costs one row per task.
    """
    def keys(df: DataFrame, **columns: str) -> DataFrame:
        return df.select(F.inline(F.array(*(F.struct(F.lit(role).alias("role"), F.col(c).alias("key")) for role, c in columns.items()))))

    found = reduce(DataFrame.unionByName, (
        keys(run.write_claims(), claim_member="memberid", claim_provider="providerid"),
        keys(run.members, member="memberid"), keys(run.providers, provider="providerid"),
        keys(run.source_claims, old_member="memberid", old_provider="providerid"),
        keys(run.source_members, old_member="memberid"), keys(run.source_providers, old_provider="providerid")))
    roles = ("claim_member", "claim_provider", "member", "provider", "old_member", "old_provider")
    per_key = found.groupBy("key").agg(*(F.count_if(F.col("role") == role).alias(role) for role in roles))

    def total(rows: str, where: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(where), F.expr(rows))), F.lit(0))

    in_output = "claim_member + claim_provider + member + provider"
    checks = {
        "claim_member_unresolved": total("claim_member", "member = 0 OR key IS NULL"),
        "claim_provider_unresolved": total("claim_provider", "provider = 0 OR key IS NULL"),
        "duplicate_member_key": total("member - 1", "member > 0"),
        "duplicate_provider_key": total("provider - 1", "provider > 0"),
        "old_member_key_present": total(in_output, "old_member > 0 AND key IS NOT NULL"),
        "old_provider_key_present": total(in_output, "old_provider > 0 AND key IS NOT NULL"),
        "member_without_claim": total("member", "claim_member = 0 OR key IS NULL"),
        "provider_without_claim": total("provider", "claim_provider = 0 OR key IS NULL"),
    }
    return _as_rows(per_key.agg(*(n.alias(name) for name, n in checks.items())), "check", "violations", list(checks))


def masked_subset_from_tables(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                              percent: float = 5.0, claims: str = "claim_records") -> MaskedSubset:
    """Plan the masked subset over the tables of a folder, with the named claim table."""
    layout = load_layout(read_table(spark, folder, "layout_lines"), "member")
    return build_masked_subset(
        read_table(spark, folder, "member_lines"), layout,
        read_table(spark, folder, claims), read_table(spark, folder, "provider_records"),
        WordLists(read_table(spark, folder, "word_lists")), seed=seed, percent=percent)


def masked_subset(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, percent: float = 5.0) -> DataFrame:
    """Masked claims of the subset, under the new member and provider keys."""
    return masked_subset_from_tables(spark, folder, seed, percent).claims


def masked_subset_skewed(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, percent: float = 5.0) -> DataFrame:
    """Masked claims of a claim file in which one member may hold a third of all rows."""
    return masked_subset_from_tables(spark, folder, seed, percent, claims="skewed_claim_records").claims


def masked_subset_members(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                          percent: float = 5.0) -> DataFrame:
    """Masked members of the subset: every valid member with a kept claim."""
    return masked_subset_from_tables(spark, folder, seed, percent).members


def masked_subset_providers(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                            percent: float = 5.0) -> DataFrame:
    """Masked providers of the subset: every provider a sampled claim names."""
    return masked_subset_from_tables(spark, folder, seed, percent).providers


def masked_subset_report(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                         percent: float = 5.0) -> DataFrame:
    """Row counts of each stage of one masked subset run."""
    return masked_subset_from_tables(spark, folder, seed, percent).report


def subset_integrity_check(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                           percent: float = 5.0) -> DataFrame:
    """Integrity checks of one masked subset run."""
    return integrity_check(masked_subset_from_tables(spark, folder, seed, percent))


def run_masked_subset(spark: SparkSession, member_path: str, layout_path: str, claims_path: str,
                      providers_path: str, words: DataFrame, output: str, crosswalks: str, seed: int = DEFAULT_SEED,
                      percent: float = 5.0, member_folders: bool = False, line_breaks: bool = True) -> dict[str, int]:
    """Run the subset job from files and write its outputs under ``output``.

    Member files are read as text through the layout file; with ``member_folders`` each of them is a
    folder of parts, as :func:`~starcut.sources.files.write_lines` writes them.  Claims and
    providers are header CSV with every column text, and quoted values may hold line breaks.  Such
    files are read by one task each, so turn ``line_breaks`` off for a very large file without any.

    Writes ``claims``, ``members`` and ``providers`` as header CSV folders (overwriting), the
    member rejects to ``rejects``.  The two crosswalks, which undo the masking, go
    to the folder ``crosswalks``, which must lie outside ``output``.
    Returns the stage row counts.
    """
    out = output.rstrip("/")
    if f"{crosswalks}/".startswith(f"{out}/"):
        raise ValueError("crosswalks must be stored apart from the masked output")
    layout_df = read_lines(spark, layout_path).withColumn("layout_name", F.lit("member"))
    layout = load_layout(layout_df, "member")
    members = (read_line_folders if member_folders else read_lines)(spark, member_path)
    claims, providers = (read_header_csv(spark, path, line_breaks=line_breaks) for path in (claims_path, providers_path))
    run = build_masked_subset(members, layout, claims, providers, WordLists(words), seed=seed, percent=percent)
    write_csv(run.write_claims(), f"{out}/claims")
    write_csv(run.members, f"{out}/members")
    write_csv(run.providers, f"{out}/providers")
    write_rejects(run.member_rejects, f"{out}/rejects")
    run.member_crosswalk.write.mode("overwrite").parquet(f"{crosswalks}/memberid")
    run.provider_crosswalk.write.mode("overwrite").parquet(f"{crosswalks}/providerid")
    return {r["stage"]: r["rows"] for r in run.report.collect()}


def read_subset_claims(spark: SparkSession, output: str) -> DataFrame:
    """The claims that :func:`run_masked_subset` wrote, each with its member's and provider's record and
    the member's gender, joined by the new keys."""
    claims, members, providers = (read_header_csv(spark, f"{output}/{table}", line_breaks=True) for table in ("claims", "members", "providers"))
    members = members.select("memberid", F.col("record_id").alias("member_record_id"), "gender")
    providers = providers.select("providerid", F.col("record_id").alias("provider_record_id"))
    hot = hot_keys_of(claims, ["memberid", "providerid"])
    joined = join_hot_keys_apart(claims, members, "memberid", "memberid", hot=hot["memberid"])
    joined = join_hot_keys_apart(joined, providers, "providerid", "providerid", hot=hot["providerid"])
    return joined.select("record_id", "claimid", "pos", "memberid", "providerid", "member_record_id", "gender", "provider_record_id")
