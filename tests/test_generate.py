"""Generated tables: shapes, distinct keys, repeatability and resolution."""

import math
import re
from collections import Counter

import pytest

from starcut.operators import generate as G
from starcut.operators import validation as V
from starcut.operators.layout import load_layout
from starcut.operators.masking import WordLists
from starcut.sources.files import read_header_csv, read_lines, write_csv


@pytest.fixture(scope="module")
def words(spark, data_dir):
    return WordLists(spark.read.parquet(f"{data_dir}/sf0.01/word_lists.parquet"))


def test_members_pass_the_layout_after_a_csv_round_trip(spark, data_dir, words, scratch_dir):
    members = G.generate_members(spark, 3000, 42, words)
    rows = members.collect()
    assert len({r["memberid"] for r in rows}) == 3000
    assert all(re.fullmatch(r"[A-Z0-9]{12}", r["memberid"]) and re.fullmatch(r"[A-Z0-9]{12}", r["hicn"]) for r in rows)
    assert all("," not in v for r in rows for v in r if v)
    import datetime as dt
    assert all(dt.date.fromisoformat(r["dob"]).isoformat() == r["dob"] for r in rows)
    assert {r["gender"] for r in rows} == {"F", "M"}
    write_csv(members, f"{scratch_dir}/members")
    lines = read_lines(spark, f"{scratch_dir}/members/*.csv")
    layout = load_layout(spark.read.parquet(f"{data_dir}/sf0.01/layout_lines.parquet"), "member")
    from starcut.operators.lines import drop_header_lines
    flagged = V.validate_lines(drop_header_lines(lines), layout)
    assert flagged.where("invalidData is not null").count() == 0
    assert flagged.count() == 3000


def test_same_rows_whatever_the_partitioning(spark, words):
    a = Counter(G.generate_members(spark, 500, 7, words, partitions=1).collect())
    b = Counter(G.generate_members(spark, 500, 7, words, partitions=9).collect())
    assert a == b


def test_providers(spark, words):
    rows = G.generate_providers(spark, 2000, 42, words).collect()
    assert len({r["providerid"] for r in rows}) == 2000
    for r in rows:
        assert re.fullmatch(r"\d{10}", r["providerid"]) and r["address2"] == "" and r["city"]
        assert re.fullmatch(r"[A-Z]{2}", r["state"]) and re.fullmatch(r"\d{5}(-\d{4})?", r["zip"])


def test_claims_resolve_and_are_uniform(spark, words, scratch_dir):
    members = G.generate_members(spark, 50, 1, words)
    providers = G.generate_providers(spark, 20, 1, words)
    n = 20000
    claims = G.generate_claims(spark, n, 3, members, providers).collect()
    mids = {r["memberid"] for r in members.collect()}
    pids = {r["providerid"] for r in providers.collect()}
    assert len(claims) == n and len({r["claimid"] for r in claims}) == n
    assert all(r["memberid"] in mids and r["providerid"] in pids for r in claims)
    per_member = Counter(r["memberid"] for r in claims)
    assert set(per_member) == mids
    e = n / 50
    assert all(abs(c - e) <= 6 * math.sqrt(e) for c in per_member.values())
    pos = Counter(r["pos"] for r in claims)
    assert set(pos) == {"11", "12", "13", "14", "15"}
    assert all(abs(c - n / 5) <= 6 * math.sqrt(n / 5) for c in pos.values())
    write_csv(spark.createDataFrame(claims), f"{scratch_dir}/claims")
    assert read_header_csv(spark, f"{scratch_dir}/claims").count() == n


def test_generated_tables_run_through_the_subset_without_rejects_or_orphans(spark, data_dir, words):
    from pyspark.sql import functions as F

    from starcut.plans.masked_subset import build_masked_subset
    members = G.generate_members(spark, 400, 5, words)
    providers = G.generate_providers(spark, 40, 5, words)
    claims = G.generate_claims(spark, 8000, 5, members, providers)
    header = spark.createDataFrame([("gen.csv", 1, ",".join(members.columns))], "file_name string, line_no long, value string")
    lines = header.unionByName(members.select(F.lit("gen.csv").alias("file_name"),
                                              (F.col("record_id").cast("long") + 1).alias("line_no"),
                                              F.concat_ws(",", *members.columns).alias("value")))
    layout = load_layout(spark.read.parquet(f"{data_dir}/sf0.01/layout_lines.parquet"), "member")
    run = build_masked_subset(lines, layout, claims, providers, words, seed=1, percent=20)
    report = {r["stage"]: r["rows"] for r in run.report.collect()}
    assert report["members_in"] == 400 and report["members_rejected"] == 0
    assert report["claims_dropped"] == 0 and report["claims_out"] == report["claims_sampled"] > 0
