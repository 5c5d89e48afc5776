"""Exact similarity self-join of documents on their sets of word shingles.

Two sets of similar size whose Jaccard similarity reaches the threshold differ
in a bounded number of shingles.  If the hash range is cut into more segments
than that, some segment holds the same shingles in both sets, so documents that
share no segment need never be compared.  Segments come with two refinements:

* **Subsets.**  With a few segments more than needed, every document leaves out
  its costliest ones: those with the fewest shingles, which match by chance.
  All documents rank by the same rule, so two similar ones still share one.
* **One-deletion neighbourhoods.**  Half as many, larger segments suffice if a
  segment may differ by one shingle; then the segment is indexed once as it is and
  once without each of its shingles.

A cost estimate chooses between the two for each band of set sizes.  Candidates
are verified on their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcut.llm.arrow_text import find_words, hash_ranges, hash_windows, map_texts, mix, text_blocks, text_bytes
from starcut.llm.components import connected_components
from starcut.llm.row_filter import MOST_SENT_IDS, ROW_KEY, rows_with_ids, with_row_keys
from starcut.session import materialize, materialize_counted

#: Sizes in one band lie at most this factor apart (but at least 100 / percent).
BAND_GROWTH = 1.5
#: Estimated number of unrelated documents that could match on a key, and the part
#: of them left by each further shingle in it.
CROWD, SHARED = 1000.0, 0.1

#: Parity bits of a set, as columns of 64.
PARITY = tuple(f"p{k}" for k in range(16))
#: Places on which shingles are counted, to tell long texts apart before their sets are compared.
COUNTS = 1021


@dataclass(frozen=True)
class Band:
    """How sets whose larger partner has ``low`` to ``high - 1`` shingles are indexed."""

    number: int
    low: int
    high: int
    segments: int
    left_out: int
    deletions: bool


@lru_cache(maxsize=None)
def bands(percent: int, largest: int) -> tuple[Band, ...]:
    """The bands for all set sizes up to ``largest`` and one beyond."""
    out, low = [], 1
    while not out or out[-1].low <= largest:
        high = max(low + 1, math.ceil(low * max(BAND_GROWTH, 100 / percent)))
        differ = (100 - percent) * 2 * (high - 1) // (100 + percent)
        extra = 1 + differ // 8 if differ else 0
        subset, halves = differ + 1 + extra, differ // 2 + 1
        cost_subset = (differ + 1) * (1 + CROWD * SHARED ** (low / subset))
        cost_deletions = (high + halves) * (1 + CROWD * SHARED ** (low / halves - 1))
        deletions = bool(differ) and cost_deletions < cost_subset
        out.append(Band(len(out), low, high, halves if deletions else subset, 0 if deletions else extra, deletions))
        low = high
    return tuple(out)


def band_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """Index keys of one set (sorted shingle hashes) in one band."""
    segment = ((shingles >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
    sizes = np.bincount(segment, minlength=band.segments)
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(shingles, out=sums[1:])
    ends = np.cumsum(sizes)
    whole = sums[ends] - sums[ends - sizes]
    salt = mix(np.arange(band.segments, dtype=np.uint64) + np.uint64((band.number + 1) << 32))
    if band.deletions:
        return mix(np.concatenate([whole + salt, whole[segment] - shingles + salt[segment]]))
    keys = mix(whole + salt)
    return keys[np.lexsort((keys, sizes))[band.left_out:]]


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All index keys of a set: those of its own band and, if a set of the next
    band can be similar to it, those of that band too."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    scale = bands(percent, 1 << (len(shingles) - 1).bit_length())
    own = next(b for b in scale if b.low <= len(shingles) < b.high)
    keys = band_keys(shingles, own)
    if 100 * len(shingles) >= percent * own.high:
        keys = np.concatenate([keys, band_keys(shingles, scale[own.number + 1])])
    return keys


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    first, end = find_words(data)
    words = hash_ranges(data, first, end)
    bounds = np.searchsorted(first, offsets)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        yield np.unique(hash_windows(words[a:b], min(width, b - a))) if b > a else np.zeros(0, np.uint64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """1024 bits: whether an odd number of shingles falls on each.  Two sets
    differ in at least as many shingles as these bits do."""
    bits = 64 * len(PARITY)
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One 64-bit value for a set, by which equal sets are one node."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _profile(width: int):
    """Arrow function: each document's set, summed up."""

    def run(batches):
        for rows, texts in text_blocks(batches):
            found = [(len(x), _node(x), *_parity(x)) for x in shingle_sets(texts, width)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, pa.int64()) for c in zip(*found, strict=True))], names=["doc_id", "n_shingles", "node", *PARITY])

    return run


def _keys(width: int, percent: int):
    """Arrow function: a row for each index key of each set.  A task lists the keys of
    equal sets once, so that many copies do not flood the index."""

    def run(batches):
        seen: set[int] = set()
        for _, texts in text_blocks(batches):
            nodes, keys = [], [np.zeros(0, np.uint64)]
            for shingles in shingle_sets(texts, width):
                node = _node(shingles)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    keys.append(index_keys(shingles, percent))
                    nodes.append(np.full(len(keys[-1]), node, np.int64))
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], names=["key", "node"])

    return run


def _sets(width: int):
    """Arrow function: the whole set of each document, and how many of its shingles
    fall on each of ``COUNTS`` places."""

    def run(batches):
        for _, texts in text_blocks(batches):
            sets = list(shingle_sets(texts, width))
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            counts = np.concatenate([np.zeros(0, np.int64), *(np.bincount((x % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS) for x in sets)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, sets), pa.int64()), _lists(flat, np.cumsum([0, *map(len, sets)])),
                 _lists(counts.astype(np.int32), np.arange(len(sets) + 1) * COUNTS)], names=["node", "shingles", "counts"])

    return run


def _lists(flat: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def link_documents(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Words are runs of non-blank characters with A-Z lower-cased; a set holds the
    distinct runs of ``width`` words, or the whole text where it has fewer.  Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Null, empty and blank texts have no shingles and stand alone, and so do
    documents without id (their component is null).  Repeated rows are copies of each
    other and all come back.  Further columns are ignored; an empty table gives none.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = ", ".join(f"{c} long" for c in ("doc_id", "n_shingles", "node", *PARITY))
    profile = materialize(map_texts(docs, _profile(width), schema), "shingle_profiles")
    sets = (profile.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("node")
            .agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", *PARITY))))
    keys = map_texts(docs.where("doc_id IS NOT NULL").select("text"), _keys(width, percent), "key long, node long")
    shared = materialize(_shared_keys(keys), "shared_segments")
    known = materialize(sets.join(shared.select("node").distinct(), "node"), "indexed_sets")

    def verified(pairs: DataFrame) -> DataFrame:
        return _verified(materialize(pairs, "candidate_pairs"), known, docs, width, percent)

    hubs = materialize(_hubs(shared), "segment_hubs")
    near = verified(_nearest_hub(shared, hubs, known, percent))
    labels = connected_components(near)
    links = near.unionByName(verified(_pairs_between(shared, hubs, labels, known, percent)))
    ids = sets.select("node", "first_id")
    links = (links.join(ids.withColumnsRenamed({"node": "a", "first_id": "x"}), "a")
             .join(ids.withColumnsRenamed({"node": "b", "first_id": "y"}), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    groups = ids.join(connected_components(links), F.col("first_id") == F.col("id"), "left").select(
        "node", F.coalesce("component", "first_id").alias("component"))
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return profile.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def _shared_keys(keys: DataFrame) -> DataFrame:
    """The rows ``(key, node)`` of all keys that several sets have."""
    in_key = Window.partitionBy("key").orderBy("node")
    return (keys.select("key", "node", F.first("node").over(in_key).alias("lowest"), F.lead("node").over(in_key).alias("next"))
            .where("node > lowest OR next > node").select("key", "node").distinct())


def _hubs(shared: DataFrame) -> DataFrame:
    """For each key the set that shares most keys with others: in a group of
    near copies, the one closest to the rest."""
    degree = shared.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    return shared.join(degree, "node").groupBy("key").agg(F.max(F.struct("degree", "node"))["node"].alias("hub"))


def _can_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether the sizes and parity bits of two sets allow enough similarity."""
    differ = reduce(lambda a, b: a + b, (F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in PARITY))
    sizes = (F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles"))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differ * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def _nearest_hub(shared: DataFrame, hubs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with the hub that it shares most keys with."""
    nearest = (shared.join(hubs, "key").where("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("common"))
               .groupBy(F.col("node").alias("a")).agg(F.max(F.struct("common", "hub"))["hub"].alias("b")))
    x, y = known.alias("x"), known.alias("y")
    return (nearest.join(x, F.col("a") == F.col("x.node")).join(y, (F.col("b") == F.col("y.node")) & _can_be_similar("x", "y", percent)).select("a", "b"))


def _pairs_between(shared: DataFrame, hubs: DataFrame, labels: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a key, are not yet known to be connected, and can be
    similar.  Sets connected with the key's hub are only compared with those that
    are not, so large groups stay cheap."""
    labels = labels.withColumnsRenamed({"id": "node", "component": "label"})
    known = known.drop("first_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    hub_labels = hubs.join(labels, hubs.hub == labels.node, "left").select("key", F.coalesce("label", "hub").alias("hub_label"))
    rows = shared.join(known.select("node", "label"), "node").join(hub_labels, "key")
    mixed = rows.where("label <> hub_label").select("key").distinct()
    rows = materialize(rows.join(mixed, "key", "left_semi").join(known.drop("label"), "node"), "open_segments")
    x, y = rows.where("label <> hub_label").alias("x"), rows.alias("y")
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label")) & _can_be_similar("x", "y", percent))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _verified(pairs: DataFrame, known: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.  Only the texts of these pairs
    are read again."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    texts = rows_with_ids(docs, known.join(nodes, "node", "left_semi").select("first_id")).select("text")
    sets = materialize(map_texts(texts, _sets(width), "node long, shingles array<long>, counts array<int>"), "shingle_sets")
    close = _joined(pairs, sets, F.size("shingles").alias("size"), "counts")
    differ = F.aggregate(F.zip_with("x.counts", "y.counts", lambda m, n: F.abs(m - n)), F.lit(0), lambda total, n: total + n)
    close = close.where(differ * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)).select("a", "b")
    both = _joined(close, sets, "shingles").withColumn("common", F.size(F.array_intersect("x.shingles", "y.shingles")))
    similar = 100 * F.col("common") >= percent * (F.size("x.shingles") + F.size("y.shingles") - F.col("common"))
    return materialize(both.where(similar).select("a", "b"), "links")


def _joined(pairs: DataFrame, sets: DataFrame, *columns: Column | str) -> DataFrame:
    """Pairs with columns of their sets, as ``x`` and ``y``.  A short list of pairs goes to
    the sets, so that sets outside it are not moved."""
    pairs, count = materialize_counted(pairs, "pairs")
    sent = F.broadcast if count <= MOST_SENT_IDS else (lambda rows: rows)
    x = sets.select(F.col("node").alias("a"), F.struct(*columns).alias("x")).join(sent(pairs), "a")
    y = sets.select(F.col("node").alias("b"), F.struct(*columns).alias("y")).join(sent(pairs.select("b").distinct()), "b", "left_semi")
    return x.join(y, "b")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.  Of equal rows, and of
    copies without id, one stays too."""
    docs = with_row_keys(docs)
    copies = link_documents(docs, id_column=ROW_KEY).where("component_id < doc_id").select("doc_id")
    return rows_with_ids(docs, copies, keep=False, column=ROW_KEY).drop(ROW_KEY)
