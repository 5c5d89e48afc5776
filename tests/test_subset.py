"""The masked subset and its parts, checked by laws and brute force."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcut.operators.joins import hot_keys_of, join_hot_keys_apart
from starcut.operators.subset import RowCounts, remap_foreign_keys, subset_dimension
from starcut.plans import claims as C
from starcut.plans import masked_subset as MS

PHONE = re.compile(r"^(\d{3}-\d{3}-\d{4}|\(\d{3}\) \d{3}-\d{4})( x\d{1,5})?$")


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return MS.masked_subset_from_tables(spark, f"{data_dir}/sf0.01", seed=42, percent=5.0)


def test_integrity_checks_pass(run):
    checks = {r["check"]: r["violations"] for r in MS.integrity_check(run).collect()}
    assert set(checks) >= {"claim_member_unresolved", "claim_provider_unresolved", "duplicate_member_key",
                           "duplicate_provider_key", "old_member_key_present", "old_provider_key_present",
                           "member_without_claim", "provider_without_claim"}
    assert all(v == 0 for k, v in checks.items() if k != "provider_without_claim")


def test_report_laws(run):
    rep = {r["stage"]: r["rows"] for r in run.report.collect()}
    assert rep["claims_sampled"] == rep["claims_dropped"] + rep["claims_out"]
    assert abs(rep["claims_sampled"] - 0.05 * rep["claims_in"]) <= 5 * math.sqrt(0.05 * rep["claims_in"])
    assert rep["members_out"] == run.members.count()
    assert rep["providers_out"] == run.providers.count()
    assert rep["claims_out"] == run.claims.count()


def test_claims_brute_force(spark, data_dir, run):
    """Kept claims are exactly the draws whose keys resolve, under one new key per old key."""
    folder = f"{data_dir}/sf0.01"
    from starcut.operators.sampling import sample_with_replacement
    from starcut.plans.member_files import member_file_load
    draws = sample_with_replacement(C.claims(spark, folder).select(*MS.CLAIM_COLUMNS), 0.05, 42).collect()
    valid = {r[0] for r in member_file_load(spark, folder).select("memberid").collect()}
    provs = {r[0] for r in C.providers(spark, folder).select("providerid").collect() if r[0] is not None}
    expected = Counter((r["record_id"], r["claimid"], r["pos"]) for r in draws
                       if r["memberid"] in valid and r["providerid"] in provs)
    out = run.claims.collect()
    assert Counter((r["record_id"], r["claimid"], r["pos"]) for r in out) == expected
    kept_members = {r["memberid"] for r in draws if r["memberid"] in valid and r["providerid"] in provs}
    assert len({r["memberid"] for r in out}) == len(kept_members)


def test_masked_shapes(run):
    for m in run.members.collect():
        assert re.fullmatch(r"978\d{10}", m["memberid"])
        assert m["firstname"] and m["lastname"] and re.fullmatch(r"\d{9}", m["hicn"])
        assert re.fullmatch(r"\d{4}-\d{2}-\d{2}", m["dob"])
        assert re.fullmatch(r"[A-Z]{2}", m["state"]) and re.fullmatch(r"\d{5}(-\d{4})?", m["zip"])
        assert PHONE.match(m["phone"]) and re.fullmatch(r"\d+ \S+ \S+", m["address1"])
    for p in run.providers.collect():
        assert re.fullmatch(r"978\d{10}", p["providerid"]) and PHONE.match(p["phone"])


def test_masking_repeatable_across_runs(spark, data_dir, run):
    again = MS.masked_subset_from_tables(spark, f"{data_dir}/sf0.01", seed=42, percent=5.0)
    assert Counter(again.members.collect()) == Counter(run.members.collect())
    other = MS.masked_subset_from_tables(spark, f"{data_dir}/sf0.01", seed=43, percent=5.0)
    assert Counter(other.members.collect()) != Counter(run.members.collect())


def test_hot_key_join_equals_plain_join(spark):
    # One key holds a third of the rows.
    fact = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"), "id")
    fact = fact.union(spark.createDataFrame([(None, 9999)], "key string, id long"))
    dim = spark.range(40).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("dk"),
                                 (F.col("id") * 10).alias("v")).union(spark.createDataFrame([("HOT", -1)], "dk string, v long"))
    hot = hot_keys_of(fact, ["key"], 0.1)["key"]
    assert hot == ["HOT"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        a = Counter(join_hot_keys_apart(fact, dim, "key", "dk", how=how, hot=hot).collect())
        b = Counter(fact.join(dim, F.col("key") == F.col("dk"), how).collect())
        assert a == b, how


def test_remap_keeps_claims_per_key(spark):
    fact = spark.createDataFrame([("1", "a", "p"), ("2", "a", "p"), ("3", "b", "q"), ("4", None, "p"),
                                  ("5", "c", "p"), ("5", "c", "p")], "record_id string, memberid string, providerid string")
    mx = spark.createDataFrame([("a", "A"), ("c", "C")], "old_key string, new_key string")
    px = spark.createDataFrame([("p", "P")], "old_key string, new_key string")
    out = Counter(remap_foreign_keys(fact, [("memberid", mx), ("providerid", px)]).collect())
    assert out == Counter({("1", "A", "P"): 1, ("2", "A", "P"): 1, ("5", "C", "P"): 2})


def test_subset_dimension_semi_join(spark):
    dim = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "memberid string, x int")
    fact = spark.createDataFrame([("a",), ("a",), ("c ",), (None,)], "memberid string")
    assert sorted(r["x"] for r in subset_dimension(dim, fact, "memberid").collect()) == [1, 2]


def test_hot_key_path_gives_the_same_subset(spark, data_dir, run, monkeypatch):
    """With broadcasts of whole crosswalks turned off, the hot-key split gives the same rows."""
    import starcut.operators.joins as joins
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(MS, "MAX_BROADCAST_ROWS", 0)
    split = MS.masked_subset_from_tables(spark, f"{data_dir}/sf0.01", seed=42, percent=5.0)
    assert Counter(split.claims.collect()) == Counter(run.claims.collect())
    assert Counter(split.members.collect()) == Counter(run.members.collect())


def test_report_input_counts_equal_direct_counts(spark, data_dir, run):
    from starcut.plans.member_files import member_data_lines, member_file_rejects
    folder = f"{data_dir}/sf0.01"
    rep = {r["stage"]: r["rows"] for r in run.report.collect()}
    assert rep["members_in"] == member_data_lines(spark, folder).count()
    assert rep["members_rejected"] == member_file_rejects(spark, folder).count()
    assert rep["providers_in"] == C.providers(spark, folder).count()
    assert rep["claims_in"] == C.claims(spark, folder).count()


def test_empty_sample_gives_empty_outputs(spark, data_dir):
    empty = MS.masked_subset_from_tables(spark, f"{data_dir}/sf0.001", seed=42, percent=0.0)
    assert empty.claims.count() == 0 and empty.members.count() == 0 and empty.providers.count() == 0
    rep = {r["stage"]: r["rows"] for r in empty.report.collect()}
    assert rep["claims_sampled"] == rep["claims_out"] == rep["claims_dropped"] == 0 and rep["claims_in"] > 0


def test_integrity_check_counts_violations(spark):
    """Made-up outputs that break every rule."""
    from types import SimpleNamespace
    table = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
    run = SimpleNamespace(
        write_claims=lambda: table([("A", "P"), ("A", "P"), ("X", "Q"), (None, "Y"), ("old", "P")], "memberid providerid"),
        members=table([("A",), ("A",), ("B",), ("old",)], "memberid"), providers=table([("P",), ("Q",), ("Q",), ("R",), ("gone",)], "providerid"),
        source_claims=table([("old", "gone"), (None, None)], "memberid providerid"), source_members=table([("old",), ("a",)], "memberid"),
        source_providers=table([("p",), (None,)], "providerid"))
    assert dict(map(tuple, MS.integrity_check(run).collect())) == {
        "claim_member_unresolved": 2, "claim_provider_unresolved": 1, "duplicate_member_key": 1, "duplicate_provider_key": 1,
        "old_member_key_present": 2, "old_provider_key_present": 1, "member_without_claim": 1, "provider_without_claim": 2}


def test_check_and_report_read_each_table_once(spark, data_dir):
    run = MS.masked_subset_from_tables(spark, f"{data_dir}/sf0.001")

    def scans(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return Counter(re.sub(r"#\d+L?", "", columns).split(",")[-1] for columns in re.findall(r"Relation \[(.*?)\]", plan))

    checked = scans(MS.integrity_check(run))
    assert checked["pos"] == 1 and checked["phone"] == 1  # claims and providers
    assert checked["value"] == 2  # member lines, and the headers of their files
    assert set(scans(run.report)) == {"_new_p"}  # only the kept claims are counted again


def test_dropped_claims_are_counted(spark, data_dir, caplog):
    folder = f"{data_dir}/sf0.01"
    with caplog.at_level("INFO", logger="starcut"):
        kept = C.remap_foreign_keys(spark, folder).count()
    logged = re.fullmatch(r"remapped (\d+) claims, dropped (\d+)", caplog.messages[-1])
    assert int(logged[1]) == kept and int(logged[2]) > 0
    assert kept + int(logged[2]) == C.claims(spark, folder).count()


@pytest.mark.parametrize("broadcast", [True, False])
def test_counts_of_a_remap(spark, broadcast):
    fact = spark.createDataFrame([(str(i), "a" if i % 3 else None, "hot" if i % 2 else "p") for i in range(60)], "record_id string, memberid string, providerid string")
    mx = spark.createDataFrame([("a", "A")], "old_key string, new_key string")
    px = spark.createDataFrame([("hot", "H")], "old_key string, new_key string")
    counts = RowCounts()
    rows = {"memberid": 1, "providerid": 1} if broadcast else {}
    out = remap_foreign_keys(fact, [("memberid", mx), ("providerid", px)], dim_rows=rows, counts=counts).collect()
    assert (len(out), 60 - len(out)) == (20, 40) == (counts.kept, counts.dropped)
