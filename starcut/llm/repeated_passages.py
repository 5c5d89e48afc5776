"""Remove passages that an earlier document holds already.

A passage is a window of words.  Of the short runs of words inside a window the one with the
smallest hash is its anchor, so equal windows have equal anchors, and windows next to each other
mostly share one.  Only stretches of text whose anchor occurs in several documents are moved: to
the shard of their anchor, where a suffix automaton of the earlier documents' stretches tells how
much of each later one it holds.

An automaton of all documents would be too large to send around, and reading every document against
every automaton would take time that grows with the square of the corpus.  The shards therefore
hold what shares an anchor, and the documents' stretches come to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.llm.arrow_text import find_words, hash_ranges, hash_windows, map_texts, text_blocks, text_bytes
from starcut.llm.row_filter import rows_with_ids
from starcut.llm.suffix_automaton import SuffixAutomaton
from starcut.session import materialize

#: Words of the runs that anchors are chosen from.
ANCHOR_WORDS = 6
#: Stretches with an anchor more frequent than this go to a shard for each of their windows.
FREQUENT = 5000
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_STRETCH = "shard long, doc_id long, text_crc long, start int, passage string"
_SPAN = "doc_id long, text_crc long, start int, stop int"


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """Documents without the words of any ``width`` words in a row that a document with a smaller id has.

    Words are runs of non-blank characters.  Passages are looked up in the documents as they came, not in
    what is left of them.  Returns ``doc_id``, the kept words joined by blanks (``text``), ``n_words`` and
    ``n_removed``.

    A null text has no words.  Rows without id lose nothing and do not count as earlier documents, and
    neither do rows with the same id.  Other columns are ignored; an empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = map_texts(_with_lists(documents, _shared_stretches(documents, width), "inner"), _cut(width), _STRETCH)
    spans = (stretches.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(_match(width), _SPAN)
             .groupBy("doc_id").agg(F.collect_list(F.struct("text_crc", "start", "stop")).alias("found")))
    return map_texts(_with_lists(documents, spans, "left"), _remove, "doc_id long, text string, n_words long, n_removed long")


def _with_lists(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Documents with what was ``found`` in them.  Texts in which nothing was found are not moved."""
    found = materialize(found, "found_in_documents")
    marked = rows_with_ids(documents, found.select("doc_id")).join(found, "doc_id")
    if how == "inner":
        return marked
    return marked.unionByName(rows_with_ids(documents, found.select("doc_id"), keep=False), allowMissingColumns=True)


def _shared_stretches(documents: DataFrame, width: int) -> DataFrame:
    """The stretches of each document whose anchor another document has too."""
    rows = map_texts(documents.where("doc_id IS NOT NULL"), _anchors(width), "anchor long, doc_id long, start int, windows int")
    rows = rows.repartition("anchor")  # once for both sides of the join
    shared = (rows.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
              .where("first < last").select("anchor", (F.col("n") > FREQUENT).alias("frequent")))
    return rows.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "frequent", "start", "windows")).alias("found"))


def _anchors(width: int):
    """Arrow function: the anchors of each document and the windows that have them."""
    span = min(ANCHOR_WORDS, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            data, offsets = text_bytes(texts)
            first, end = find_words(data)
            if len(first) < width:
                continue
            runs = hash_windows(hash_ranges(data, first, end), span)
            anchors = np.lib.stride_tricks.sliding_window_view(runs, width - span + 1).min(axis=1)
            text = np.searchsorted(offsets, first, "right") - 1
            whole = text[:len(anchors)] == text[width - 1:]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:len(anchors)] != text[:len(anchors) - 1]) | ~whole[:-1]
            starts = np.flatnonzero(new & whole)
            windows = np.add.reduceat(whole, starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
            before = np.searchsorted(first, offsets[:-1])  # words in front of each text
            owner = text[starts]
            ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[starts].view(np.int64)), pa.array(ids[owner]), pa.array((starts - before[owner]).astype(np.int32)), pa.array(windows)],
                names=["anchor", "doc_id", "start", "windows"])

    return run


def _cut(width: int):
    """Arrow function: the words of each stretch, on the way to their shard.

    All that shards need is that equal windows meet.  Stretches around a very frequent anchor
    differ at their ends, so they are cut into single windows, which spread over many shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            out = []
            for doc_id, text, found in zip(block.column("doc_id").to_pylist(), texts.to_pylist(), block.column("found").to_pylist()):
                words, checksum = _WORDS.findall(text), crc32(text.encode())
                for at in found:
                    start, stop = at["start"], at["start"] + at["windows"] + width - 1
                    if not at["frequent"]:
                        out.append((at["anchor"], doc_id, checksum, start, " ".join(words[start:stop])))
                        continue
                    for k in range(start, stop - width + 1):
                        window = " ".join(words[k:k + width])
                        out.append((crc32(window.encode()), doc_id, checksum, k, window))
            yield from _batches(out, _STRETCH)

    return run


def _match(width: int):
    """Arrow function: the spans of each document that earlier ones of its shard hold.  Rows come
    sorted by shard and document."""

    def rows(batches):
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for _, shard in groupby(rows(batches), itemgetter(0)):
            earlier = _Earlier(width)
            for doc_id, stretches in groupby(shard, itemgetter(1)):
                new = set()
                for _, _, checksum, start, passage in stretches:
                    out += [(doc_id, checksum, start + a, start + b) for a, b in earlier.spans(passage)]
                    new.add(passage)
                earlier.add(new)
            if len(out) > 10_000:
                yield from _batches(out, _SPAN)
                out = []
        yield from _batches(out, _SPAN)

    return run


class _Earlier:
    """The stretches of the documents so far.  Most shards only hold copies of one stretch, which
    needs no automaton."""

    def __init__(self, width: int) -> None:
        self.width, self.passages, self.waiting, self.automaton = width, set(), [], SuffixAutomaton()

    def add(self, passages: set[str]) -> None:
        new = passages - self.passages
        self.passages |= new
        self.waiting += sorted(new)

    def spans(self, passage: str) -> list[tuple[int, int]]:
        """From and to which word the passage repeats earlier ones."""
        words = passage.split(" ")
        if passage in self.passages:
            return [(0, len(words))]
        if not self.passages:
            return []
        for text in self.waiting:
            self.automaton.add(text.split(" "))
        self.waiting = []
        spans: list[tuple[int, int]] = []
        for stop, length in enumerate(self.automaton.matches(words), 1):
            if length >= self.width:
                start = stop - length
                if spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
        return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: each text without the spans found in it."""
    for block, texts in text_blocks(batches):
        out = []
        for doc_id, text, found in zip(block.column("doc_id").to_pylist(), texts.to_pylist(), block.column("found").to_pylist()):
            words = _WORDS.findall(text)
            keep = np.ones(len(words), bool)
            checksum = crc32(text.encode()) if found else None
            for span in found or ():
                if span["text_crc"] == checksum:
                    keep[span["start"]:span["stop"]] = False
            kept = [word for word, k in zip(words, keep.tolist()) if k]
            out.append((doc_id, " ".join(kept), len(words), len(words) - len(kept)))
        yield from _batches(out, "doc_id long, text string, n_words long, n_removed long")


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if rows:
        names, types = zip(*(field.split() for field in schema.split(", ")))
        yield pa.RecordBatch.from_arrays([pa.array(column, _TYPES[t]) for column, t in zip(zip(*rows), types)], names=list(names))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document of a folder of tables, as counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
