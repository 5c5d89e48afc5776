"""Jobs over nested finance transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcut.operators.cleaning import TRANSACTION_SCHEMA, daily_totals
from starcut.operators.cleaning import clean_transactions as clean
from starcut.operators.cleaning import parse_format_date as parse_dates
from starcut.sources.files import read_json_lines
from starcut.sources.tables import read_table


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "finance_records")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without empty rows, with a default description, meaningful
    amounts and a flat account number."""
    return clean(transactions(spark, folder))


def parse_format_date(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction dates parsed from ``yyyy-MM-dd`` text and written back."""
    return parse_dates(transactions(spark, folder).select("ID", "Date"))


def account_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Money in and out per account and day, from transaction files in JSON lines at ``path``."""
    return daily_totals(clean(read_json_lines(spark, path, TRANSACTION_SCHEMA)))
