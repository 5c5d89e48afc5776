"""Claims for analysis: every claim is loaded or set aside, and keys stay apart."""

from collections import Counter

from starcut.operators.keys import surrogate_keys
from starcut.operators.layout import load_layout
from starcut.operators.masking import WordLists
from starcut.operators.subset import remap_foreign_keys
from starcut.plans.claims import CLAIM_COLUMNS, claim_detail_table, claim_format_rejects, sorted_claims, write_claim_errors
from starcut.plans.masked_subset import build_masked_subset, integrity_check
from starcut.plans.member_files import member_file_load
from starcut.sources.tables import read_table


def test_claims_are_loaded_or_set_aside(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    last = {}
    for r in sorted(member_file_load(spark, folder).collect(), key=lambda r: (r["file_name"], r["line_no"])):
        last[r["memberid"]] = (r["dob"], r["gender"], r["state"])
    known = {r["providerid"] for r in spark.read.parquet(f"{folder}/provider_records.parquet").collect()}
    claims = Counter(tuple(r[c] for c in CLAIM_COLUMNS) for r in spark.read.parquet(f"{folder}/claim_records.parquet").collect())
    malformed = Counter(tuple(r[c] for c in CLAIM_COLUMNS) for r in claim_format_rejects(spark, folder).collect())
    expected = Counter()
    for (record, member, provider, claim, pos), n in (claims - malformed).items():
        if member in last and provider in known:
            expected[(int(record), member, provider, claim, int(pos), *last[member])] += n
    got = Counter(tuple(r)[:8] for r in claim_detail_table(spark, folder).collect())
    assert got == expected and expected
    counts = write_claim_errors(sorted_claims(spark, folder), f"{scratch_dir}/errors")
    assert counts["malformed"] == malformed.total() and counts["loaded"] == expected.total()
    assert sum(counts.values()) == claims.total()
    written = spark.read.option("header", True).csv(f"{scratch_dir}/errors/unmatched")
    assert written.count() == counts["unmatched"]


def test_masking_masked_keys_gives_no_source_key(spark):
    first = surrogate_keys(spark.range(50).selectExpr("string(id) k"), "k", 42).select("new_key")
    again = surrogate_keys(first, "new_key", 42).collect()
    old, new = {r["old_key"] for r in again}, {r["new_key"] for r in again}
    assert len(old) == len(new) == 50 and not old & new


def test_subset_of_masked_providers_gives_no_source_key(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    tables = {t: read_table(spark, folder, t) for t in ("member_lines", "layout_lines", "claim_records", "provider_records", "word_lists")}
    keys = [("providerid", surrogate_keys(tables["provider_records"], "providerid", 42, "providerid"))]
    run = build_masked_subset(tables["member_lines"], load_layout(tables["layout_lines"], "member"), remap_foreign_keys(tables["claim_records"], keys),
                              remap_foreign_keys(tables["provider_records"], keys), WordLists(tables["word_lists"]), seed=42)
    found = {r["check"]: r["violations"] for r in integrity_check(run).collect()}
    assert run.claims.count() > 0
    assert not any(n for check, n in found.items() if check != "provider_without_claim")
