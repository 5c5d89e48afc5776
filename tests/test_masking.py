"""Masking: shapes, independence from source values, repeatability, uniformity."""

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcut.operators import masking as M
from starcut.plans import member_store as S


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def words(spark, folder):
    return M.WordLists(spark.read.parquet(f"{folder}/word_lists.parquet"))


def test_mask_columns_shapes_and_unchanged_columns(spark, folder):
    store = spark.read.parquet(f"{folder}/member_store.parquet")
    masked = S.mask_columns(spark, folder, seed=5)
    assert masked.columns == store.columns
    src = {r["memberid"]: r for r in store.collect()}
    today = dt.date.today()
    for r in masked.collect():
        s = src[r["memberid"]]
        assert (r["gender"], r["address2"], r["written_at"]) == (s["gender"], s["address2"], s["written_at"])
        assert r["firstname"] and r["lastname"] and r["city"]
        d = dt.date.fromisoformat(r["dob"])
        assert 18 <= (today - d).days / 365.25 <= 65.01
        assert re.fullmatch(r"\d{9}", r["hicn"]) and re.fullmatch(r"[A-Z]{2}", r["state"])
        assert re.fullmatch(r"\d{5}(-\d{4})?", r["zip"]) and re.fullmatch(r"\d{1,5} \S+ \S+", r["address1"])


def test_unknown_kind_fails_before_reading(spark):
    df = spark.createDataFrame([("a", "x")], "memberid string, firstname string")
    with pytest.raises(ValueError, match="unknown mask kind"):
        M.mask_columns(df, {"firstname": "Nickname"}, "memberid", 1)


def test_kinds_match_without_case(spark, words):
    df = spark.createDataFrame([("a", "x")], "memberid string, firstname string")
    assert M.mask_columns(df, {"firstname": "FirstName"}, "memberid", 1, words).count() == 1


def test_values_ignore_source_values_and_partitioning(spark, words):
    # Made-up members: the same keys with different personal values, NULLs included.
    a = spark.createDataFrame([(f"M{i}", f"name{i}", None) for i in range(200)], "memberid string, firstname string, phone string")
    b = spark.createDataFrame([(f"M{i}", None, "555") for i in range(200)], "memberid string, firstname string, phone string")
    policy = {"firstname": "firstname", "phone": "phone"}
    ma = {r["memberid"]: r for r in M.mask_columns(a, policy, "memberid", 9, words).collect()}
    mb = {r["memberid"]: r for r in M.mask_columns(b.repartition(7), policy, "memberid", 9, words).collect()}
    assert ma == mb


def test_phone_forms(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    formatted = [r[0] for r in df.select(M.fake_phone(1, "k")).collect()]
    digits = [r[0] for r in df.select(M.fake_phone(1, "k", digits_only=True)).collect()]
    pat = re.compile(r"^(\d{3}-\d{3}-\d{4}|\(\d{3}\) \d{3}-\d{4})( x\d{1,5})?$")
    assert all(pat.match(p) for p in formatted)
    assert all(re.fullmatch(r"\d{10,15}", d) for d in digits)
    assert [re.sub(r"\D", "", p) for p in formatted] == digits


def test_email_shape(spark, folder):
    for r in S.mask_email(spark, folder, seed=3).collect():
        local, domain = r["email"].split("@")
        assert domain in M.EMAIL_DOMAINS
        assert 1 <= len(local) <= 64 and re.fullmatch(r"[a-z0-9._]+", local)
        assert not local.startswith(".") and not local.endswith(".")


def test_birth_date_window(spark, folder):
    as_of = dt.date(2026, 3, 1)
    for r in S.mask_birth_date(spark, folder, seed=2, as_of=as_of).collect():
        d = dt.date.fromisoformat(r["dob"])
        assert dt.date(1961, 3, 1) <= d <= dt.date(2008, 3, 1)


def test_digit_id_width(spark, folder):
    assert all(re.fullmatch(r"\d{7}", r["hicn"]) for r in S.mask_digit_id(spark, folder, width=7).collect())


def test_future_timestamp(spark, folder):
    as_of = dt.datetime(2026, 1, 1, 0, 0, 0, 500000)
    for r in S.mask_future_timestamp(spark, folder, seed=4, as_of=as_of, n=21).collect():
        k = (r["ts"] - as_of).total_seconds()
        assert k == int(k) and 1 <= k <= 21


def test_constant_overwrites_nulls(spark, folder):
    assert {r["firstname"] for r in S.mask_constant(spark, folder).collect()} == {"Jane"}


def test_dictionary_picks_positions_uniformly(spark, words):
    n = 40000
    df = spark.range(n).select(F.col("id").cast("string").alias("k"), F.lit(None).cast("string").alias("firstname"))
    picked = M.mask_from_dictionary(df, "firstname", "k", 11, words, "redact_first_names")
    counts = Counter(r[0] for r in picked.select("firstname").collect())
    lst = words.inline("redact_first_names")
    expected = Counter(lst)
    per_position = n / len(lst)
    for word, positions in expected.items():
        assert abs(counts[word] - positions * per_position) <= 5 * math.sqrt(positions * per_position) + 1


def test_every_name_can_be_drawn(spark, words):
    df = spark.range(60000).select(F.col("id").cast("string").alias("k"))
    picked = M.add_fake_columns(df, {"ln": "lastname", "fn": "firstname"}, "k", 1, words).collect()
    assert {r["ln"] for r in picked} == set(words.inline("last_names"))
    assert {r["fn"] for r in picked} == set(words.inline("first_names"))


def test_sql_function_gives_the_same_values(spark, folder, words):
    M.register_mask_sql_function(spark, words, seed=5)
    store = spark.read.parquet(f"{folder}/member_store.parquet")
    store.createOrReplaceTempView("store_for_sql_masking")
    kinds = ["firstname", "lastname", "address", "city", "state", "zip", "phone", "dob", "hicn"]
    sql = ", ".join(f"fake_value('{k.upper() if k == 'city' else k}', memberid) AS {k}" for k in kinds)
    via_sql = {r["memberid"]: r for r in spark.sql(f"SELECT memberid, {sql} FROM store_for_sql_masking").collect()}
    policy = {k: k for k in kinds}
    df = M.add_fake_columns(store.select("memberid"), policy, "memberid", 5, words)
    via_df = {r["memberid"]: r for r in df.select("memberid", *kinds).collect()}
    assert via_sql == via_df
    with pytest.raises(Exception, match="unknown mask kind"):
        spark.sql("SELECT fake_value('nickname', memberid) FROM store_for_sql_masking").collect()


def test_phone_job_digits_only(spark, folder):
    rows = S.mask_phone(spark, folder, seed=8, digits_only=True).collect()
    assert rows and all(re.fullmatch(r"\d{10,15}", r["phone"]) for r in rows)
