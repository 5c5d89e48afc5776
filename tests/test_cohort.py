"""The masked cohort: eligibility by brute force, sample bounds, shapes and keys."""

import datetime as dt
import math
import re

from starcut.plans.masked_cohort import COHORT_COLUMNS, build_masked_cohort, masked_cohort, write_masked_cohort
from starcut.plans.member_files import member_file_load
from starcut.operators.masking import WordLists


def _real_date(s):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def test_cohort(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.1"
    members = member_file_load(spark, folder)
    eligible = {(r["file_name"], r["line_no"]): r for r in members.collect()
                if r["hicn"] is not None and _real_date(r["dob"]) and _real_date(r["dob"]).year > 1970}
    cohort = build_masked_cohort(members, WordLists(spark.read.parquet(f"{folder}/word_lists.parquet")),
                                 seed=42, fraction=0.05)
    rows = cohort.collect()
    assert cohort.columns == list(COHORT_COLUMNS)
    e = 0.05 * len(eligible)
    assert abs(len(rows) - e) <= 5 * math.sqrt(e)
    by_member = {}
    for r in rows:
        d = _real_date(r["dob"])
        assert d and d.year > 1970 and (r["Year"], r["month"]) == (d.year, d.month)
        assert r["hicn"] is not None and r["gender"] is not None
        assert re.fullmatch(r"\d{10}(\d{1,5})?", r["phone"]) and re.fullmatch(r"[A-Z]{2}", r["state"])
        assert re.fullmatch(r"978\d{10}", r["memberid_new"])
        by_member.setdefault(r["memberid"], set()).add(r["memberid_new"])
    assert all(len(v) == 1 for v in by_member.values())
    news = [next(iter(v)) for v in by_member.values()]
    assert len(set(news)) == len(news)
    write_masked_cohort(cohort, f"{scratch_dir}/cohort")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/cohort").count() == len(rows)


def test_cohort_job_default_fraction(spark, data_dir):
    assert masked_cohort(spark, f"{data_dir}/sf0.01").columns == list(COHORT_COLUMNS)
