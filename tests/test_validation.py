"""Layout validation on small hand-built member lines (all values made up for the test)."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcut.operators import validation as V
from starcut.operators.layout import parse_layout_text
from starcut.operators.lines import drop_header_lines, positional_fields

_LINES = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/layout_lines.parquet").to_pylist()
LAYOUT = parse_layout_text([r["value"] for r in sorted(_LINES, key=lambda r: r["line_no"]) if r["layout_name"] == "member"], "member")
TYPED = parse_layout_text([
    "1;record_id;Row;row;INT;\\d+;",
    "2;dob;Birth;dob;Date;;",
    "3;amount;Amount;amt;double;;",
    "4;big;Big;big;long;;",
], "typed")

# A made-up member line; each case changes one thing.
BASE = "1,M00000000001,Ada,ONeil,1980-03-12,F,H00000000001,12 Elm Street,,Springfield,GA,30014,555-0100"
HEADER = "record_id,memberid,firstname,lastname,dob,gender,hicn,address1,address2,city,state,zip,phone"


def with_field(i, value):
    parts = BASE.split(",")
    parts[i] = value
    return ",".join(parts)


CASES = [
    ("base", BASE, []),
    ("trailing space name", with_field(2, "Ada "), []),
    ("leading space name", with_field(2, " Ada"), ["firstname"]),
    ("hyphen lastname", with_field(3, "Smith-Jones"), ["lastname"]),
    ("inner space lastname", with_field(3, "De Luca"), ["lastname"]),
    ("non ascii lastname", with_field(3, "Muñoz"), ["lastname"]),
    ("unpadded dob", with_field(4, "1980-3-2"), []),
    ("impossible dob", with_field(4, "1980-02-31"), []),
    ("lettered dob", with_field(4, "1980a-03-12"), ["dob"]),
    ("month 13", with_field(4, "1980-13-01"), ["dob"]),
    ("gender K", with_field(5, "K"), ["gender"]),
    ("gender MALE", with_field(5, "MALE"), ["gender"]),
    ("gender empty", with_field(5, ""), ["gender"]),
    ("record id letters", with_field(0, "a1"), ["record_id"]),
    ("record id empty", with_field(0, ""), ["record_id"]),
    ("two failures", with_field(0, "x") .replace(",F,", ",K,"), ["record_id", "gender"]),
    ("14 fields", BASE + ",x", ["field_count"]),
    ("trailing comma", with_field(5, "K") + ",", ["field_count"]),
    ("three fields", "1,M1,Ada", ["field_count"]),
    ("empty line", "", ["field_count"]),
    ("carriage return", BASE + "\r", []),
]


@pytest.fixture(scope="module")
def flagged_df(spark):
    rows = [("f1.csv", 1, HEADER)] + [("f1.csv", i + 2, line) for i, (_, line, _) in enumerate(CASES)]
    rows.append(("f1.csv", 99, HEADER))  # a repeated header mid-file
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    return V.validate_lines(drop_header_lines(lines), LAYOUT)


@pytest.fixture(scope="module")
def flagged(flagged_df):
    return flagged_df.collect()


def test_headers_dropped_everywhere(flagged):
    assert {r["line_no"] for r in flagged} == set(range(2, len(CASES) + 2))


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reasons(flagged, i):
    name, _, reasons = CASES[i]
    row = next(r for r in flagged if r["line_no"] == i + 2)
    assert row["reasons"] == reasons, name
    assert (row["invalidData"] == "1") == bool(reasons)


def test_valid_values_trimmed(flagged):
    row = next(r for r in flagged if r["line_no"] == 3)
    assert row["firstname"] == "Ada"
    cr = next(r for r in flagged if r["line_no"] == len(CASES) + 1)
    assert cr["phone"] == "555-0100" and cr["address2"] is None


def test_valid_plus_rejected_equals_input(flagged_df):
    assert V.valid_rows(flagged_df, LAYOUT).count() + V.rejected_rows(flagged_df).count() == len(CASES)


def test_empty_input_gives_empty_table(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, value string")
    assert V.validate_lines(drop_header_lines(lines), LAYOUT).count() == 0


def test_conversions(spark):
    values = [("+7", "2017-02-03", ".5", "2147483648"), ("007", "2017-2-3", "1e3", "-5"),
              ("1.5", "2017-02-31", "1.", "x"), ("2147483648", "2017-02-03 10:15", "NaN", ""),
              (" 12 ", "", "  ", None)]
    df = spark.createDataFrame(values, "record_id string, dob string, amount string, big string")
    out = df.select(*[V.convert(F.col(c.name), c.data_type).alias(c.name) for c in TYPED.columns]).collect()
    assert [r["record_id"] for r in out] == [7, 7, None, None, 12]
    assert [str(r["dob"]) if r["dob"] else None for r in out] == ["2017-02-03", None, None, None, None]
    assert [r["amount"] for r in out] == [0.5, 1000.0, None, None, None]
    assert [r["big"] for r in out] == [2147483648, -5, None, None, None]


def test_type_violations_and_strict(spark):
    df = spark.createDataFrame([("a1", "1980-3-2", "1", "1"), ("+7", "1980-02-31", "2", "2"), ("8", "", "x", "y")],
                               "record_id string, dob string, amount string, big string")
    split = df.withColumn("_count_ok", F.lit(True)).withColumn("file_name", F.lit("f")).withColumn(
        "line_no", F.monotonically_increasing_id())
    got = sorted((r["column"], r["value"]) for r in V.type_violations(split, TYPED).collect())
    assert got == [("amount", "x"), ("big", "y"), ("dob", "1980-02-31"), ("dob", "1980-3-2"), ("record_id", "a1")]
    with pytest.raises(Exception, match="type violation"):
        V.fail_on_violation(V.type_violations(split, TYPED)).collect()


def test_positional_keeps_values(spark):
    lines = spark.createDataFrame([("f", 2, BASE + "\r"), ("f", 3, "a,b"), ("f", 4, " 1,,,,,,,,,,,,")],
                                  "file_name string, line_no long, value string")
    rows = {r["line_no"]: r for r in positional_fields(lines).collect()}
    assert set(rows) == {2, 4}
    assert rows[2]["phone"] == "555-0100\r" and rows[2]["address2"] == ""
    assert rows[4]["record_id"] == " 1" and rows[4]["phone"] == ""


def test_check_types_job_strict_mode_fails(spark, data_dir):
    from starcut.plans.member_files import check_types
    folder = f"{data_dir}/sf0.001"
    assert check_types(spark, folder).count() > 0
    with pytest.raises(Exception, match="type violation: field (record_id|dob)"):
        check_types(spark, folder, strict=True).collect()


def test_each_line_is_split_once(spark, data_dir):
    from starcut.plans import member_files
    from starcut.plans.streams import parse_member_messages
    folder = f"{data_dir}/sf0.001"
    messages = parse_member_messages(spark.read.parquet(f"{folder}/member_messages.parquet")).where("error IS NULL AND firstname <> ''")
    for df in (member_files.member_file_load(spark, folder), member_files.scan_positional(spark, folder), messages):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
