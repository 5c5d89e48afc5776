"""The subset job from files: text member files through a layout file, header CSV
claims and providers, three CSV folders, rejects and crosswalks out."""

import os
from collections import defaultdict

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from starcut.plans.masked_subset import read_subset_claims, run_masked_subset
from starcut.sources.files import write_csv, write_lines


def test_run_from_files(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    members = defaultdict(list)
    for r in pq.read_table(f"{folder}/member_lines.parquet").to_pylist():
        members[r["file_name"]].append((r["line_no"], r["value"]))
    os.makedirs(f"{scratch_dir}/members")
    for name, lines in members.items():
        with open(f"{scratch_dir}/members/{name}", "w") as fh:
            fh.write("\n".join(v for _, v in sorted(lines)) + "\n")
    layout = [r for r in pq.read_table(f"{folder}/layout_lines.parquet").to_pylist() if r["layout_name"] == "member"]
    with open(f"{scratch_dir}/layout.csv", "w") as fh:
        fh.write("\n".join(r["value"] for r in sorted(layout, key=lambda r: r["line_no"])) + "\n")
    for t in ("claim_records", "provider_records"):
        pacsv.write_csv(pq.read_table(f"{folder}/{t}.parquet"), f"{scratch_dir}/{t}.csv")
    out = f"{scratch_dir}/out"
    counts = run_masked_subset(spark, f"{scratch_dir}/members", f"{scratch_dir}/layout.csv",
                               f"{scratch_dir}/claim_records.csv", f"{scratch_dir}/provider_records.csv",
                               spark.read.parquet(f"{folder}/word_lists.parquet"), out, f"{scratch_dir}/keys", seed=42, percent=5)
    assert counts["claims_sampled"] == counts["claims_dropped"] + counts["claims_out"]
    assert counts["members_in"] == sum(len(v) for v in members.values()) - len(members)

    def read(path):
        return spark.read.option("header", True).csv(path)

    claims, mem, prov = read(f"{out}/claims"), read(f"{out}/members"), read(f"{out}/providers")
    assert claims.count() == counts["claims_out"] and mem.count() == counts["members_out"]
    assert prov.count() == counts["providers_out"]
    assert claims.join(mem, "memberid", "left_anti").count() == 0
    # Raw reject lines may hold carriage returns inside quoted fields.
    rejects = spark.read.option("header", True).option("multiLine", True).csv(f"{out}/rejects")
    assert rejects.count() == counts["members_rejected"]
    from starcut.plans.member_files import member_file_rejects
    assert counts["members_rejected"] == member_file_rejects(spark, folder).count()
    # The command line runs the same job with the same result.
    import contextlib
    import io
    import json

    from starcut.__main__ import main
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["masked-subset", "--members", f"{scratch_dir}/members", "--layout", f"{scratch_dir}/layout.csv",
              "--claims", f"{scratch_dir}/claim_records.csv", "--providers", f"{scratch_dir}/provider_records.csv",
              "--words", f"{folder}/word_lists.parquet", "--output", f"{scratch_dir}/out2", "--crosswalks", f"{scratch_dir}/keys2", "--seed", "42"])
    assert json.loads(buf.getvalue().strip().splitlines()[-1]) == counts
    xw = spark.read.parquet(f"{scratch_dir}/keys/memberid")
    assert xw.join(mem.select("memberid").withColumnRenamed("memberid", "new_key"), "new_key", "left_semi").count() \
        == counts["members_out"]


def test_line_breaks_in_claims_and_providers(spark, data_dir, scratch_dir):
    """Values with line breaks, made up for this test, stay in one row from the input to the output."""
    folder = f"{data_dir}/odd"
    tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("member_lines", "layout_lines", "claim_records", "provider_records", "word_lists")}
    broken = lambda c: F.concat(F.col(c), F.lit('\n"x", \r\n'))
    write_lines(tables["member_lines"], f"{scratch_dir}/members")
    tables["layout_lines"].where("layout_name = 'member'").coalesce(1).sortWithinPartitions("line_no").select("value").write.text(f"{scratch_dir}/layout")
    write_csv(tables["claim_records"].withColumn("claimid", broken("claimid")), f"{scratch_dir}/claims")
    write_csv(tables["provider_records"].withColumn("record_id", broken("record_id")), f"{scratch_dir}/providers")
    counts = run_masked_subset(spark, f"{scratch_dir}/members", f"{scratch_dir}/layout", f"{scratch_dir}/claims", f"{scratch_dir}/providers",
                               tables["word_lists"], f"{scratch_dir}/out", f"{scratch_dir}/keys", percent=50, member_folders=True)
    assert counts["claims_in"] == tables["claim_records"].count() and counts["providers_in"] == tables["provider_records"].count()
    joined = read_subset_claims(spark, f"{scratch_dir}/out").collect()
    assert len(joined) == counts["claims_out"] > 0
    claims = {(r.record_id, r.claimid and r.claimid + '\n"x", \r\n', r.pos) for r in tables["claim_records"].collect()}
    assert all((r.record_id, r.claimid, r.pos) in claims for r in joined)
    assert all(r.provider_record_id is None or r.provider_record_id.endswith('\n"x", \r\n') for r in joined)
