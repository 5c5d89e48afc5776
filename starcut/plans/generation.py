"""Jobs that generate synthetic members, providers and claims.

By default each job generates as many rows as the matching real feed holds,
so a synthetic copy of a feed has its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.operators import generate as G
from starcut.operators.masking import WordLists
from starcut.plans import DEFAULT_SEED
from starcut.plans.member_files import member_data_lines, member_file_load
from starcut.sources.files import write_csv
from starcut.sources.tables import read_table


def _words(spark, folder) -> WordLists:
    return WordLists(read_table(spark, folder, "word_lists"))


def generate_members(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic members (as many as the member files have data lines unless ``n`` is given)."""
    n = member_data_lines(spark, folder).count() if n is None else n
    return G.generate_members(spark, n, seed, _words(spark, folder))


def generate_providers(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic providers (as many as the provider feed has rows unless ``n`` is given)."""
    n = read_table(spark, folder, "provider_records").count() if n is None else n
    return G.generate_providers(spark, n, seed, _words(spark, folder))


def generate_claims(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic claims over the loaded members and the providers (as many as the claim feed has rows)."""
    claims = read_table(spark, folder, "claim_records")
    n = claims.count() if n is None else n
    return G.generate_claims(spark, n, seed, member_file_load(spark, folder),
                             read_table(spark, folder, "provider_records").where(F.col("providerid").isNotNull()))


def write_generated(df: DataFrame, path: str) -> None:
    """Write a generated table as a header CSV folder."""
    write_csv(df, path)
