"""Web pages as WARC files, and a sorted index of their captures.

Equal payloads are stored once: later records of them are short revisits.  The index
is built like an external sort.  Each archive gives one run of captures sorted by URL
key and time; runs are dealt out by key range and merged with a loser tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starcut.session import materialize_counted, scratch_path

#: Smaller payloads are stored again each time.
LEAST_SHARED_BYTES = 1000
#: More payloads than this that pages share are joined by shuffling the pages.
MOST_SENT_PAYLOADS = 1_000_000
#: Archives are read whole, so they are kept to about 128 MB: records of at most so many payload bytes, and how many share a file.
RECORDS_PER_FILE = ((1 << 17, 1000), (1 << 21, 64), (1 << 25, 4), (1 << 31, 1))
#: Captures that a task of the merge holds.
CAPTURES_PER_RANGE = 100_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, archive string, offset long, length long")
FIELDS = [x.split(" ")[0] for x in CAPTURE.split(", ")]


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each row of ``page_id``, ``url``, ``html`` and ``captured_at`` (timestamp).

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes the one with the largest ``page_id`` is a response, the others revisit
    it.  Null addresses and ids are left out of the record; an empty table gives no records.

    Large payloads are written after the others, fewer to a file, so files stay small.
    """
    rows = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    limits = [limit for limit, _ in RECORDS_PER_FILE]
    sizes, larger = Observation(), lambda limit: F.count_if(F.col("size") > limit).alias(str(limit))
    shared = (rows.observe(sizes, F.count(F.lit(1)).alias("0"), *map(larger, limits)).where((F.col("size") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
              .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    shared, count = materialize_counted(shared, "shared_payloads")
    shared = F.broadcast(shared) if count <= MOST_SENT_PAYLOADS else shared
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("kept_id"), F.col("kept_id")))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "size"))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(http, F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload")))
    head = _lines(
        "WARC/1.1", F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), utc_text("captured_at")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, f"WARC-Profile: {PROFILE}"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        "Content-Type: application/http; msgtype=response", F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    least, number = 0, {} if pages.isEmpty() else sizes.get  # Spark observes nothing where it knows that no rows come
    for limit, records in RECORDS_PER_FILE:
        if not least or number and number[str(least)] > number[str(limit)]:
            some = rows.where((F.col("size") <= limit) & ((F.col("size") > least) | F.lit(not least)))
            (some.withColumn("block", block).select(F.concat(head, F.lit("\r\n"), "block"))
             .write.mode("append").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records).text(path))
        least = limit


def utc_text(time: str) -> Column:
    """A timestamp in UTC to the second, whatever the time zone of the session."""
    since = F.make_dt_interval(secs=F.unix_seconds(time))
    return F.concat(F.translate((F.lit("1970-01-01").cast("timestamp_ntz") + since).cast("string"), " ", "T"), F.lit("Z"))


def _lines(*lines: Column | str) -> Column:
    """Header lines, without those that are null."""
    return F.concat(F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines)), F.lit("\r\n"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files back: one sorted run of captures from each file.

    Sizes and digests of responses are taken from their payloads, those of revisits
    from their headers.
    """
    def run(batches):
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield _record_batch(sorted(captures(name, content), key=_order))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


def captures(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures of one archive, in its order."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        head = _headers(content[at:body])
        end = body + int(head["content-length"])
        payload = content.index(b"\r\n\r\n", body, end) + 4
        revisit = head["warc-type"] == "revisit"
        size = int(_headers(content[body:payload])["content-length"]) if revisit else end - payload
        digest = head["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha1(content[payload:end]).hexdigest()
        url = head.get("warc-target-uri")
        yield (url_key(url), head.get("warc-date", ""), _page(head.get("warc-record-id")), url, head["warc-type"],
               _page(head.get("warc-refers-to")), size, digest, archive, at, end - at)
        at = end + 4


def _headers(lines: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8").split("\r\n")[1:]) if k}


def _page(uri: str | None) -> int | None:
    return int(uri.strip("<>").rpartition(":")[2]) if uri else None


def url_key(url: str | None) -> str:
    """A sort key that keeps a site's pages together: reversed host, then path."""
    scheme, found, rest = (url or "").partition("://")
    host, path = re.fullmatch(r"(?s)([^/?#]*)(.*)", rest if found else scheme).groups()
    host = re.sub(r"^www\d*\.", "", host.lower().rpartition("@")[2])
    return ",".join(reversed(host.split("."))) + ")" + (path.partition("#")[0] or "/")


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], -1 if capture[2] is None else capture[2], capture[8], capture[9]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [*zip(*rows, strict=True)] or [()] * len(FIELDS)
    kinds = [pa.int64() if " long" in x else pa.string() for x in CAPTURE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=FIELDS)


class LoserTree:
    """Merges sorted runs.  Each inner node remembers the run that lost there, so the
    next smallest row takes one comparison per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads: list[Any] = [next(run, None) for run in self.runs]
        self.keys = [h and _order(h) for h in self.heads]
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        return self.keys[a] is not None and (self.keys[b] is None or self.keys[a] < self.keys[b])

    def _play(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # nobody has come here yet: wait for an opponent
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[run := self.losers[0]] is not None:
            yield self.heads[run]
            self.heads[run] = head = next(self.runs[run], None)
            self.keys[run] = head and _order(head)
            self._play(run)


def merge_index(runs: DataFrame, count: int) -> DataFrame:
    """All captures in the order of URL key, time and id: sorted within partitions,
    which follow each other.

    Each partition gets a range of keys from every run, and merges them.  There are as many ranges as the
    ``count`` of captures asks for, so a task's memory does not grow with the index.  A URL with
    very many captures is spread over partitions by time.
    """
    def run(batches):
        own: list[list[tuple]] = []
        last = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                key = _order(row)
                if last is None or key < last:
                    own.append([])
                own[-1].append(row)
                last = key
        merged = []
        for row in LoserTree(own):
            merged.append(row)
            if len(merged) == 10_000:
                yield _record_batch(merged)
                merged = []
        yield _record_batch(merged)

    ranges = max(count // CAPTURES_PER_RANGE + 1, int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return runs.select(FIELDS).repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "offset").mapInArrow(run, CAPTURE)


def archive_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write pages to WARC files below ``path``, read them back and index them."""
    write_archives(pages, path)
    return merge_index(*materialize_counted(read_archives(spark, path), "capture_runs"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index of all pages.  Page ids rise in the order of the crawl, so
    they stand for its seconds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").withColumn("captured_at", F.timestamp_seconds("page_id"))
    index = archive_pages(spark, pages, scratch_path(spark, "archives"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *(c for c in FIELDS if c not in first))
