"""Erasing members, anonymous statistics and the search for unusual providers."""

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from starcut.operators.screening import mix_deviation
from starcut.plans import claims
from tests.helpers import rows_of


def plain_key(key):
    blanks = "".join(map(chr, range(33)))
    return "".join(c.upper() if c.isascii() else c for c in key.strip(blanks)) if key else ""


def test_deviation_of_usual_and_unusual_mixes(spark):
    rows = [("usual", c, m) for c, n in (("x", 3), ("y", 6)) for m in range(n)] + [("also", c, 1) for c, n in (("x", 1), ("y", 2)) for _ in range(n)]
    df = spark.createDataFrame(rows, "g string, c string, m int")
    assert {(r.g, r.rows, r.members, r.deviation) for r in mix_deviation(df, "g", "c", "m").collect()} == {("usual", 9, 6, 0.0), ("also", 3, 1, 0.0)}
    df = df.unionByName(spark.createDataFrame([("odd", "z", 1)] * 4, df.schema))
    found = {r.g: r.deviation for r in mix_deviation(df, "g", "c", "m").collect()}
    assert found["odd"] == pytest.approx(12.0) and found["also"] == pytest.approx(1.0)


def test_claims_delivered_again_change_no_screening(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    once = spark.read.parquet(f"{folder}/claim_records.parquet")
    once.unionByName(once).write.parquet(f"{scratch_dir}/claim_records.parquet")
    spark.read.parquet(f"{folder}/layout_lines.parquet").write.parquet(f"{scratch_dir}/layout_lines.parquet")
    found = claims.provider_screening(spark, folder)
    assert rows_of(found) == rows_of(claims.provider_screening(spark, scratch_dir))
    assert found.where(F.col("deviation") < 0).count() == 0
