"""The masked cohort: a repeatable 1% sample of valid members born after 1970
who have a birth date and a claim number, with birth year and month, a new
ISBN-13-shaped member key, and fake names, address and phone.

dob, hicn and memberid stay as they are (the cohort is for analyses that need
them), so the output is masked, not anonymous; keep it where the source is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.functions.text import default_gender, to_loose_date
from starcut.operators.keys import surrogate_keys
from starcut.operators.masking import WordLists, add_fake_columns
from starcut.operators.sampling import sample_bernoulli
from starcut.plans import DEFAULT_SEED
from starcut.plans.member_files import member_file_load
from starcut.session import materialize
from starcut.sources.files import write_csv
from starcut.sources.tables import read_table

COHORT_COLUMNS = ("rowNum", "memberid", "firstname", "lastName", "dob", "gender", "hicn", "address1", "city",
                  "state", "zip", "phone", "Year", "month", "memberid_new")
MIN_BIRTH_YEAR_EXCLUSIVE = 1970


def build_masked_cohort(members: DataFrame, words: WordLists, seed: int = DEFAULT_SEED,
                        fraction: float = 0.01, born_after: int = MIN_BIRTH_YEAR_EXCLUSIVE,
                        key: tuple[str, ...] = ("file_name", "line_no"), as_of: Column | None = None) -> DataFrame:
    """Plan the cohort over loaded member rows (see the module doc).

    ``key`` identifies a row for the repeatable sample.
    """
    born = to_loose_date(F.col("dob"))
    # Every row's draw is its own, so drawing first leaves few dates to parse.
    drawn = sample_bernoulli(members, fraction, seed, key=list(key), purpose="cohort")
    eligible = drawn.where(F.col("dob").isNotNull() & F.col("hicn").isNotNull()) \
        .withColumn("_born", born).where(F.year("_born") > born_after)
    # The sample (one row in a hundred) feeds both the key crosswalk and the output: write it once.
    kept = materialize(eligible, "cohort_sample")
    xwalk = surrogate_keys(kept, "memberid", seed, purpose="cohort.memberid").select(
        F.col("old_key").alias("_old"), F.col("new_key").alias("memberid_new"))
    with_key = kept.join(xwalk, F.col("memberid") == F.col("_old"), "left").drop("_old")
    masked = add_fake_columns(with_key, {
        "_firstname": "firstname", "_lastname": "lastname", "_address1": "address", "_city": "city",
        "_state": "state", "_zip": "zip", "_phone": "phone",
    }, "memberid", seed, words, as_of, phone_digits_only=True)
    return masked.select(
        F.col("record_id").alias("rowNum"), "memberid", F.col("_firstname").alias("firstname"),
        F.col("_lastname").alias("lastName"), "dob", default_gender(F.col("gender")).alias("gender"), "hicn",
        F.col("_address1").alias("address1"), F.col("_city").alias("city"), F.col("_state").alias("state"),
        F.col("_zip").alias("zip"), F.col("_phone").alias("phone"),
        F.year("_born").alias("Year"), F.month("_born").alias("month"), "memberid_new",
    )


def masked_cohort(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, fraction: float = 0.01) -> DataFrame:
    """Masked cohort of valid members born after 1970 with a dob and a hicn, sampled at ``fraction``."""
    return build_masked_cohort(member_file_load(spark, folder), WordLists(read_table(spark, folder, "word_lists")),
                               seed=seed, fraction=fraction)


def write_masked_cohort(cohort: DataFrame, path: str) -> None:
    """Write the cohort as header CSV files in the folder ``path``, overwriting it."""
    write_csv(cohort, path)
