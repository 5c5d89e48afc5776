"""Readers and writers: line numbering, CSV round trips, the keyed table, crosswalk versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcut.plans.member_store import publish_crosswalk, read_crosswalk
from starcut.session import HadoopFS
from starcut.sources import files
from starcut.sources.files import read_header_csv, read_line_folders, read_lines, write_csv, write_lines
from starcut.sources.keyed import append_changes, read_current, start_table


def test_read_lines_numbers_match_the_files(spark, scratch_dir):
    expected = {}
    for f in range(3):
        lines = [f"file{f} line {i} " + "x" * (i % 50) for i in range(1, 4001)]
        lines[10] = ""  # an empty line
        with open(f"{scratch_dir}/part{f}.txt", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(f"part{f}.txt", i + 1): v for i, v in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {(r["file_name"], r["line_no"]): r["value"] for r in read_lines(spark, f"{scratch_dir}/*.txt").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_csv_round_trip_keeps_odd_values(spark, scratch_dir):
    # Made-up values: padding, commas, quotes, empty strings and NULLs.
    rows = [(" 1", "a,b", 'say "hi"', "", None), ("2 ", None, "x", " ", "tail "), ("3", "", "", None, "")]
    df = spark.createDataFrame(rows, "record_id string, memberid string, providerid string, claimid string, pos string")
    path = f"{scratch_dir}/out"
    write_csv(df.limit(1), path)
    write_csv(df, path)  # overwrites what was there
    back = read_header_csv(spark, path)
    assert Counter(back.collect()) == Counter(df.collect())


def test_csv_keeps_line_breaks_quotes_and_backslashes(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(files, "MOST_CSV_ROWS", 2)
    rows = [("a\nb", "1"), ("\r\n", None), ('say "hi", \\', ""), ('\\"', "\r"), ("ends with \\", " , "), (None, None), ("", "\n")]
    df = spark.createDataFrame(rows, "x string, y string").coalesce(1)
    write_csv(df, f"{scratch_dir}/out")
    assert Counter(read_header_csv(spark, f"{scratch_dir}/out", line_breaks=True).collect()) == Counter(df.collect())
    assert len(HadoopFS(spark, scratch_dir).list_names(f"{scratch_dir}/out")) >= 4  # no file has more than two rows


def test_lines_written_in_parallel_keep_their_order(spark, scratch_dir):
    lines = [("big file.txt", n, f"line {n}\r" if n % 7 else "") for n in range(1, 5001)] + [("007", 1, "a,b"), ("007", 2, "a,b"), ("x=1/y%2", 1, " é ")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, value string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which would write so few rows in one part
    try:
        write_lines(df.repartition(5), f"{scratch_dir}/lines")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted(map(tuple, read_line_folders(spark, f"{scratch_dir}/lines").collect())) == sorted(lines)
    assert len(HadoopFS(spark, scratch_dir).list_names(f"{scratch_dir}/lines/file_name=big file.txt")) > 1


def test_keyed_table_upsert_and_replay(spark, scratch_dir):
    table = f"{scratch_dir}/kt"
    current = lambda: sorted((r.k, r.v) for r in read_current(spark, table, "k").collect())
    start_table(spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "k string, v string"), table, "bigint")
    changes = spark.createDataFrame([("a", "10", 5), ("a", "11", 7), ("d", "4", 1), ("b", "20", 2)], "k string, v string, ver bigint")
    append_changes(changes, table, "k", F.col("ver"), ["k", "v"], "first")
    after = [("a", "11"), ("b", "20"), ("c", "3"), ("d", "4")]
    assert current() == after
    for batch in ("first", "again"):  # the same batch once more, under its name or another, changes nothing
        append_changes(changes, table, "k", F.col("ver"), ["k", "v"], batch)
        assert current() == after
    older = spark.createDataFrame([("a", "old", 6)], "k string, v string, ver bigint")
    append_changes(older, table, "k", F.col("ver"), ["k", "v"], "older")  # a lower version loses
    assert current() == after


def test_crosswalk_versions(spark, scratch_dir):
    root = f"{scratch_dir}/xw"
    v1 = publish_crosswalk(spark, spark.createDataFrame([("a", "1")], "old_key string, new_key string"), root)
    v2 = publish_crosswalk(spark, spark.createDataFrame([("a", "1"), ("b", "2")], "old_key string, new_key string"), root)
    assert v1 != v2
    assert sorted(read_crosswalk(spark, root).collect()) == [("a", "1"), ("b", "2")]
    assert spark.read.parquet(f"{root}/{v1}").count() == 1


def test_of_two_crosswalk_writers_one_fails(spark, scratch_dir, monkeypatch):
    root = f"{scratch_dir}/xw"
    rows = lambda *keys: spark.createDataFrame([(k, k) for k in keys], "old_key string, new_key string")
    publish_crosswalk(spark, rows("a"), root)
    with monkeypatch.context() as patch:  # the second writer looked before the first was done
        patch.setattr(HadoopFS, "list_names", lambda self, path: [])
        with pytest.raises(FileExistsError):
            publish_crosswalk(spark, rows("b", "c"), root)
    assert [r.old_key for r in read_crosswalk(spark, root).collect()] == ["a"]
    assert HadoopFS(spark, root).list_names(root) == ["v0000000001"]
    publish_crosswalk(spark, rows("a", "b", "c"), root)
    assert read_crosswalk(spark, root).count() == 3


def test_bulk_load_into_keyed_table_and_rerun(spark, data_dir, scratch_dir):
    import datetime as dt

    from starcut.plans.member_files import member_data_lines
    from starcut.plans.member_store import BULK_VERSION_TYPE, bulk_load_keyed_table, member_bulk_keyed_load
    folder = f"{data_dir}/sf0.001"
    table = f"{scratch_dir}/members"
    start_table(spark.read.parquet(f"{folder}/member_store.parquet"), table, BULK_VERSION_TYPE)
    lines = member_data_lines(spark, folder)
    t1 = dt.datetime(2026, 4, 1, 12, 0, 0)
    counts = bulk_load_keyed_table(lines, table, t1)
    assert counts["taken"] + counts["skipped"] == lines.count() and counts["taken"] > 0
    first = {r["memberid"]: r for r in read_current(spark, table, "memberid").drop("_version").collect()}
    expected = {r["memberid"]: r for r in member_bulk_keyed_load(spark, folder).collect()}
    assert set(first) == set(expected)

    def strip(r):
        return tuple(v for k, v in r.asDict().items() if k != "written_at")

    assert {k: strip(v) for k, v in first.items()} == {k: strip(v) for k, v in expected.items()}
    bulk_load_keyed_table(lines, table, t1 + dt.timedelta(hours=1))
    second = {r["memberid"]: r for r in read_current(spark, table, "memberid").drop("_version").collect()}
    assert {k: strip(v) for k, v in second.items()} == {k: strip(v) for k, v in first.items()}


def test_read_lines_keeps_carriage_returns(spark, scratch_dir):
    with open(f"{scratch_dir}/crlf.txt", "w", newline="") as fh:
        fh.write("a,b\r\nc\rd\n\ne\n")
    got = [(r["line_no"], r["value"]) for r in read_lines(spark, f"{scratch_dir}/crlf.txt").orderBy("line_no").collect()]
    assert got == [(1, "a,b\r"), (2, "c\rd"), (3, ""), (4, "e")]
