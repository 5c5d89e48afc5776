"""Removing people from related tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcut.functions.text import blank_to_null
from starcut.operators.joins import join_hot_keys_apart
from starcut.session import materialize_counted

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def loose_key(key: Column) -> Column:
    """A key without blanks and control characters around it and with a-z in upper case; NULL if nothing is left.

    Erasing compares keys this way, because a row with a sloppily typed key is about the same person.
    """
    return F.translate(blank_to_null(key), _LOWER, _UPPER)


def erase_people(people: DataFrame, tables: Mapping[str, tuple[DataFrame, Column]], counts: Mapping[str, list[str]],
                 output: str) -> DataFrame:
    """Write each table without the rows that name one of ``people``, and return how many rows named each.

    ``people`` has a distinct ``memberid`` in the form of :func:`loose_key`, and any other columns, which are returned.
    ``tables`` maps a name to a table and the column expression of its key; the rest of its rows goes unchanged to Parquet
    in the folder ``output``/name.  ``counts`` maps each returned count to the names of the tables that it covers.

    Rows are counted per key before they are joined, and a person with a large share of a table's rows does not
    land in one task.
    """
    people, number = materialize_counted(people, "people_to_erase")
    keys = people.select(F.col("memberid").alias("_erased"))
    named = None
    for name, (table, key) in tables.items():
        keyed = table.withColumn("_key", loose_key(key))
        join_hot_keys_apart(keyed, keys, "_key", "_erased", "left_anti", dim_rows=number).drop("_key").write.parquet(f"{output}/{name}")
        of_table = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_table", F.lit(name))
        named = of_table if named is None else named.unionByName(of_table)
    sums = [F.sum(F.when(F.col("_table").isin(names), F.col("_rows")).otherwise(0)).alias(count) for count, names in counts.items()]
    named = named.groupBy("_key").agg(*sums)
    return people.join(named, F.col("memberid") == F.col("_key"), "left").select(
        *people.columns, *(F.coalesce(count, F.lit(0)).alias(count) for count in counts))
