"""Stages that drop documents decide by row: ids may be missing or repeated."""

from collections import Counter

from pyspark.sql import functions as F

from starcut.llm.jaccard_join import drop_near_duplicates
from starcut.llm.language_id import drop_unknown_languages
from starcut.llm.row_filter import ROW_KEY, with_row_keys

COPY = " ".join(f"copied{i}" for i in range(40))
OTHER = " ".join(f"other{i}" for i in range(40))


def test_row_keys(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (7, None)], "doc_id long, text string")
    keyed = with_row_keys(docs).collect()
    assert len({r[ROW_KEY] for r in keyed}) == 6
    assert {r.doc_id: r[ROW_KEY] for r in keyed if r.doc_id in (2, 7)} == {2: 2, 7: 7}
    assert min(r[ROW_KEY] for r in keyed if r.doc_id in (None, 1)) > 7
    assert with_row_keys(docs.limit(0)).count() == 0


def test_one_of_equal_rows_stays(spark):
    rows = [(1, COPY, "x"), (1, COPY, "x"), (2, COPY, "y"), (None, COPY, "z"), (3, OTHER, None), (3, "a text of its own", None), (None, "alone", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = drop_near_duplicates(spark, docs, None)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == {COPY: 1, OTHER: 1, "a text of its own": 1, "alone": 1, None: 1}


def test_unknown_languages_go_with_or_without_id(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    known = drop_unknown_languages(spark, docs, None).select("doc_id")
    unnamed = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = Counter(r.text for r in drop_unknown_languages(spark, unnamed, None).collect())
    assert set(kept) == {r.text for r in docs.join(known, "doc_id").collect()} and all(n > 1 for n in kept.values())
