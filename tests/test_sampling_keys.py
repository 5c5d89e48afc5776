"""Sampling and surrogate keys: statistical bounds, repeatability and key laws."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcut.functions.hashing import poisson_thresholds
from starcut.operators.keys import dense_hash_rank, extend_crosswalk, surrogate_keys
from starcut.operators.sampling import sample_bernoulli, sample_with_replacement


def _claims(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/claim_records.parquet")


def _isbn_ok(key: str) -> bool:
    if len(key) != 13 or not key.isdigit() or not key.startswith("978"):
        return False
    total = sum(int(d) * (1 if i % 2 == 0 else 3) for i, d in enumerate(key))
    return total % 10 == 0


def test_poisson_thresholds_are_a_cdf():
    t = poisson_thresholds(0.05)
    assert t == sorted(t) and t[-1] >= 2**52 - 1
    assert abs(t[0] / 2**52 - math.exp(-0.05)) < 1e-12


def test_sample_with_replacement_bounds_and_laws(spark, data_dir):
    claims = _claims(spark, data_dir)
    n = claims.count()
    s = sample_with_replacement(claims, 0.05, 42)
    rows = Counter(s.collect())
    e = 0.05 * n
    assert abs(sum(rows.values()) - e) <= 5 * math.sqrt(e)
    source = Counter(claims.collect())
    assert all(r in source for r in rows)
    # Identical source rows get the same number of copies.
    for r, k in rows.items():
        assert k % source[r] == 0


def test_sample_ignores_partitioning(spark, data_dir):
    claims = _claims(spark, data_dir)
    a = Counter(sample_with_replacement(claims, 0.05, 7).collect())
    b = Counter(sample_with_replacement(claims.repartition(13), 0.05, 7).collect())
    c = Counter(sample_with_replacement(claims, 0.05, 8).collect())
    assert a == b and a != c


def test_bernoulli_bounds_and_sub_multiset(spark, data_dir):
    claims = _claims(spark, data_dir)
    n = claims.count()
    s = Counter(sample_bernoulli(claims, 0.01, 0).collect())
    e = 0.01 * n
    assert abs(sum(s.values()) - e) <= 5 * math.sqrt(e)
    assert not (s - Counter(claims.collect()))
    assert s == Counter(sample_bernoulli(claims.repartition(5), 0.01, 0).collect())


def test_surrogate_keys_laws(spark, data_dir):
    claims = _claims(spark, data_dir)
    xw = surrogate_keys(claims, "memberid", 42).collect()
    olds = [r["old_key"] for r in xw]
    news = [r["new_key"] for r in xw]
    distinct_src = {r[0] for r in claims.select("memberid").where("memberid is not null").distinct().collect()}
    assert sorted(olds) == sorted(distinct_src)
    assert len(set(news)) == len(news)
    assert all(_isbn_ok(k) for k in news)
    assert not set(news) & distinct_src
    # Repeats and partitioning do not change the mapping.
    again = {r["old_key"]: r["new_key"] for r in
             surrogate_keys(claims.union(claims).repartition(7), "memberid", 42).collect()}
    assert again == dict(zip(olds, news))


def test_dense_rank_is_dense_and_unique(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    ranks = sorted(r["rank"] for r in dense_hash_rank(keys, "k", 3, "t").collect())
    assert ranks == list(range(5000))


def test_crosswalk_update_keeps_existing_and_adds_distinct(spark, data_dir):
    store = spark.read.parquet(f"{data_dir}/sf0.01/member_store.parquet")
    claims = _claims(spark, data_dir)
    existing = surrogate_keys(store, "memberid", 42, purpose="memberid")
    updated = extend_crosswalk(existing, claims, "memberid", 42, purpose="memberid")
    rows = updated.collect()
    old = {r["old_key"]: r["new_key"] for r in existing.collect()}
    assert all(old[r["old_key"]] == r["new_key"] for r in rows if not r["is_new"])
    assert len({r["new_key"] for r in rows}) == len(rows) == len({r["old_key"] for r in rows})
    assert all(_isbn_ok(r["new_key"]) for r in rows)
    twice = extend_crosswalk(updated.select("old_key", "new_key"), claims, "memberid", 42, purpose="memberid")
    assert twice.where("is_new").count() == 0


def test_approx_key_cardinality_within_five_percent(spark, data_dir):
    from starcut.plans.claims import approx_key_cardinality
    for scale in ("sf0.01", "odd"):
        folder = f"{data_dir}/{scale}"
        claims = spark.read.parquet(f"{folder}/claim_records.parquet")
        got = {r["key_name"]: r["approx_distinct"] for r in approx_key_cardinality(spark, folder).collect()}
        for key in ("memberid", "providerid"):
            exact = claims.where(F.col(key).isNotNull()).select(key).distinct().count()
            assert abs(got[key] - exact) <= 0.05 * exact, (scale, key, got[key], exact)


@pytest.mark.parametrize("mean", [0.05, 5, 500])
def test_copies_follow_the_mean_without_a_cap(spark, mean):
    from starcut.functions.hashing import poisson_count, poisson_thresholds
    assert len(poisson_thresholds(min(mean, 20))) < 80
    row = spark.range(4000).select(poisson_count(3, "copies", mean, F.col("id")).alias("k")).agg(F.avg("k"), F.var_samp("k")).first()
    assert abs(row[0] - mean) < 5 * (mean / 4000) ** 0.5
    assert 0.8 * mean < row[1] < 1.25 * mean
