"""Cleaning of nested finance transactions and date text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcut.functions.text import date_text, to_iso_date

# Declared schema of a transaction JSON line; inference would scan the data twice.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Account", T.StructType([T.StructField("Number", T.StringType())])),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Description", T.StringType()),
])

UNKNOWN_DESCRIPTION = "Unknown"


def clean_transactions(df: DataFrame) -> DataFrame:
    """Drop rows with all five fields NULL, default a NULL Description to
    'Unknown', keep rows with a non-zero Amount or an 'Unknown' Description,
    and lift ``Account.Number`` to ``AccountNumber``.

    A row with a NULL or zero Amount therefore survives only with 'Unknown'.
    All steps are narrow; nothing shuffles.
    """
    return (
        df.where(F.coalesce(*(F.when(F.col(c).isNotNull(), True) for c in TRANSACTION_SCHEMA.names), F.lit(False)))
        .na.fill({"Description": UNKNOWN_DESCRIPTION})
        .where((F.col("Amount").isNotNull() & (F.col("Amount") != 0))
               | (F.col("Description") == UNKNOWN_DESCRIPTION))
        .select(F.col("Account.Number").alias("AccountNumber"), "Amount", "Date", "Description")
    )


def transaction_day(date: Column) -> Column:
    """The calendar day of ``yyyy-MM-dd``, of an instant that begins so, or of ``MM/dd/yyyy``, as
    written; NULL for anything else."""
    day = F.regexp_replace(date, r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})T.*$", "$1")
    return to_iso_date(F.regexp_replace(day, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$1-$2"))


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Number of transactions, money in and money out per account and day.  NULL accounts
    and days are groups of their own; a NaN amount enters neither sum."""
    amount = F.when(~F.isnan("Amount"), F.col("Amount"))
    total = lambda some: F.coalesce(F.sum(F.when(some, amount)), F.lit(0.0))
    return cleaned.groupBy("AccountNumber", transaction_day(F.col("Date")).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), total(amount > 0).alias("money_in"), total(amount < 0).alias("money_out"))


def parse_format_date(df: DataFrame, column: str = "Date", value_out: str = "date_value",
                      text_out: str = "date_text") -> DataFrame:
    """Add the date a ``yyyy-MM-dd`` text names (NULL for anything else) and
    that date written back as ``yyyy-MM-dd``."""
    return df.withColumn(value_out, to_iso_date(F.col(column))).withColumn(text_out, date_text(F.col(value_out)))
