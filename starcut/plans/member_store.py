"""Jobs over the keyed member table: reading, defaults, masking, change
detection, crosswalk upkeep and bulk loads."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starcut.functions.text import blank_to_null
from starcut.functions.text import default_date as default_date_expr
from starcut.functions.text import digits_only as digits_only_expr
from starcut.operators import masking as M
from starcut.operators.keys import extend_crosswalk, surrogate_keys
from starcut.operators.lines import MEMBER_RECORD_FIELDS, positional_fields
from starcut.operators.profiling import compare_records, latest_per_key, record_history
from starcut.plans import DEFAULT_SEED
from starcut.plans.member_files import member_data_lines, member_file_load
from starcut.session import HadoopFS, materialize, scratch_path
from starcut.sources.keyed import append_changes, read_current, start_table
from starcut.sources.tables import read_table
from starcut.streaming.parse import MESSAGE_ID, parse_member_messages

RECORD_COLUMNS = MEMBER_RECORD_FIELDS  # memberid .. phone
COMPARED = MEMBER_RECORD_FIELDS[1:]     # firstname .. phone


def member_store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_store")


def words(spark: SparkSession, folder: str) -> M.WordLists:
    return M.WordLists(read_table(spark, folder, "word_lists"))


def keyed_table_read(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of the keyed member table as member records (no write time)."""
    return member_store(spark, folder).select(*RECORD_COLUMNS)


def default_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stored birth dates, a missing one as the open-ended date 2099-12-31."""
    return member_store(spark, folder).select("memberid", default_date_expr(F.col("dob")).alias("dob"))


def digits_only(spark: SparkSession, folder: str) -> DataFrame:
    """Stored phone numbers reduced to their digits."""
    return member_store(spark, folder).select("memberid", digits_only_expr(F.col("phone")).alias("phone_digits"))


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` members by memberid (a top-k: sorted per partition, then merged)."""
    return member_store(spark, folder).orderBy("memberid").limit(n)


def _masked(spark, folder, kinds: dict[str, str], seed: int, as_of: Column | None = None,
            **kw) -> DataFrame:
    needs_words = any(k in ("firstname", "lastname", "address", "city", "state", "email") for k in kinds.values())
    df = member_store(spark, folder).select("memberid")
    df = M.add_fake_columns(df, kinds, "memberid", seed, words(spark, folder) if needs_words else None, as_of, **kw)
    return df.select("memberid", *kinds)


def mask_names(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fake first and last names from the word lists."""
    return _masked(spark, folder, {"firstname": "firstname", "lastname": "lastname"}, seed)


def mask_address(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fake street, city, state and ZIP, drawn independently."""
    return _masked(spark, folder, {"address1": "address", "city": "city", "state": "state", "zip": "zip"}, seed)


def mask_phone(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, digits_only: bool = False) -> DataFrame:
    """Fake phone numbers, formatted or digits only."""
    return _masked(spark, folder, {"phone": "phone"}, seed, phone_digits_only=digits_only)


def mask_birth_date(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                    as_of: dt.date | None = None) -> DataFrame:
    """Fake birth dates giving an age of 18 to 65 at ``as_of`` (default: today)."""
    return _masked(spark, folder, {"dob": "dob"}, seed, F.lit(as_of) if as_of else None)


def mask_digit_id(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, width: int = 9) -> DataFrame:
    """Fake fixed-width digit strings for hicn."""
    return _masked(spark, folder, {"hicn": "hicn"}, seed, hicn_width=width)


def mask_email(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A fake e-mail address per member under a reserved example domain."""
    return _masked(spark, folder, {"email": "email"}, seed)


def mask_constant(spark: SparkSession, folder: str, value: str = "Jane") -> DataFrame:
    """First names overwritten with one constant."""
    return M.mask_constant(member_store(spark, folder).select("memberid", "firstname"), "firstname", value)


def mask_from_dictionary(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                         list_name: str = "redact_first_names") -> DataFrame:
    """First names replaced by uniform picks among the positions of a word list."""
    df = member_store(spark, folder).select("memberid", "firstname")
    return M.mask_from_dictionary(df, "firstname", "memberid", seed, words(spark, folder), list_name)


def mask_future_timestamp(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                          as_of: dt.datetime | None = None, n: int = 21) -> DataFrame:
    """A fake instant 1 to ``n`` whole seconds after ``as_of`` (default: now)."""
    ref = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    return member_store(spark, folder).select(
        "memberid", M.fake_future_timestamp(seed, "memberid", ref, n).alias("ts"))


# Column -> kind policy for masking the keyed member table.
MEMBER_STORE_POLICY = {"firstname": "firstname", "lastname": "lastname", "dob": "dob", "hicn": "hicn",
                       "address1": "address", "city": "city", "state": "state", "zip": "zip", "phone": "phone"}


def mask_columns(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                 policy: dict[str, str] | None = None) -> DataFrame:
    """The keyed member table with its personal columns masked by a column-to-kind policy."""
    return M.mask_columns(member_store(spark, folder), policy or MEMBER_STORE_POLICY, "memberid", seed,
                          words(spark, folder))


def member_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Members new in the files, changed, unchanged, or only in the keyed table."""
    files = latest_per_key(member_file_load(spark, folder), "memberid", ["file_name", "line_no"], COMPARED)
    store = member_store(spark, folder).select("memberid", *[blank_to_null(F.col(c)).alias(c) for c in COMPARED])
    return compare_records(files, store, "memberid", COMPARED)


def crosswalk_update(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The member crosswalk of the keyed table extended with the new member keys of the claims."""
    # The existing crosswalk is read three times (kept rows, anti join, highest rank): write it once,
    # as a stored crosswalk would be.
    existing = materialize(surrogate_keys(member_store(spark, folder), "memberid", seed, purpose="memberid"),
                           "crosswalk_existing")
    return extend_crosswalk(existing, read_table(spark, folder, "claim_records"), "memberid", seed,
                            purpose="memberid")


def _committed_versions(fs: HadoopFS, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed (Spark's ``_SUCCESS`` marker)."""
    names = [n for n in fs.list_names(root) if n.startswith("v") and n[1:].isdigit()]
    return sorted(int(n[1:]) for n in names if fs.exists(f"{root}/{n}/_SUCCESS"))


def publish_crosswalk(spark: SparkSession, crosswalk: DataFrame, root: str) -> str:
    """Write a crosswalk as a new version folder ``v<n>`` under ``root``.

    The rows go to a folder of their own, which becomes the version by a rename, so readers see a
    complete old or new version.  Of two writers that reach for the same number the later one raises
    :class:`FileExistsError`, and its rows are removed again; it can then extend the new version.
    """
    fs = HadoopFS(spark, root)
    existing = [int(n[1:]) for n in fs.list_names(root) if n.startswith("v") and n[1:].isdigit()]
    version, own = f"v{max(existing, default=0) + 1:010d}", f"_new-{uuid.uuid4().hex}"
    crosswalk.write.parquet(f"{root}/{own}")
    renamed = fs.rename(f"{root}/{own}", f"{root}/{version}")
    # Where the version exists, file systems refuse the rename or put the folder inside it, out of readers' sight.
    lost = [f for f in (f"{root}/{own}", f"{root}/{version}/{own}") if fs.exists(f)]
    for folder in lost:
        fs.delete(folder)
    if lost or not renamed:
        raise FileExistsError(f"another writer published {root}/{version}")
    return version


def read_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a crosswalk."""
    versions = _committed_versions(HadoopFS(spark, root), root)
    if not versions:
        raise FileNotFoundError(f"no committed crosswalk under {root}")
    return spark.read.parquet(f"{root}/v{versions[-1]:010d}")


# Version of a member row loaded from a file: load time, then file and line.
BULK_VERSION_TYPE = "struct<ts:timestamp,file:string,line:bigint>"


def bulk_load_keyed_table(lines: DataFrame, table: str, load_time: dt.datetime | None = None) -> dict:
    """Load member lines (headers already dropped) positionally into the keyed table in the folder ``table``.

    Each line with exactly 13 fields replaces the stored row of its memberid (the last by file and line
    among a member's lines); ``written_at`` is the load time, which also leads the version and names the
    batch, so a rerun writes the same rows again.  Returns the numbers of lines ``taken`` and ``skipped``,
    counted while they are loaded.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    all_lines, taken = Observation("lines"), Observation("taken")
    fields = positional_fields(lines.observe(all_lines, F.count(F.lit(1)).alias("n"))).observe(taken, F.count(F.lit(1)).alias("n"))
    version = F.struct(F.col("written_at").alias("ts"), F.col("file_name").alias("file"), F.col("line_no").alias("line"))
    append_changes(fields.withColumn("written_at", F.lit(load_time).cast("timestamp")), table, "memberid", version,
                   [*RECORD_COLUMNS, "written_at"], f"load-{load_time:%Y%m%dT%H%M%S.%f}")
    return {"taken": taken.get["n"], "skipped": all_lines.get["n"] - taken.get["n"]}


def member_bulk_keyed_load(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed member table after loading the member files positionally into it."""
    table = scratch_path(spark, "member_bulk_keyed_load")
    start_table(member_store(spark, folder), table, BULK_VERSION_TYPE)
    bulk_load_keyed_table(member_data_lines(spark, folder), table)
    return read_current(spark, table, "memberid").select(*RECORD_COLUMNS, "written_at")


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's records over time, from the stored table and all update messages."""
    parsed = parse_member_messages(read_table(spark, folder, "member_messages").dropDuplicates(list(MESSAGE_ID)))
    log = ("kafka_partition", "kafka_offset", "topic")
    stored = read_table(spark, folder, "member_store").select(*MEMBER_RECORD_FIELDS, F.col("written_at").alias("valid_from"))
    sent = parsed.where(F.col("error").isNull()).select(*MEMBER_RECORD_FIELDS, F.col("msg_ts").alias("valid_from"), *log)
    return record_history(stored.unionByName(sent, allowMissingColumns=True), "memberid", "valid_from", log)
