"""Nearest neighbours by hashing: near vectors mostly fall into the same or nearby buckets.

Each table projects vectors on a few random directions (Gaussian, which is 2-stable:
projections of two vectors differ in proportion to their distance) and cuts these into
intervals.  A query visits the buckets in the order of the estimated chance that a
neighbour lies there, until these chances add up to a target.  Distances to all vectors
in visited buckets are computed exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.llm.arrow_text import mix
from starcut.llm.sampling import bounded_sample
from starcut.session import materialize

TABLES, DIRECTIONS = 2, 4
#: Width of an interval, as a multiple of the distance of a typical neighbour.
WIDTH = 1.4
#: Wanted part of the true neighbours.
RECALL = 0.96
#: Vectors that the neighbour distance is estimated on, at most (about).
SAMPLE_ROWS = 2000
#: Buckets are compared in blocks of about this many vectors, so none outgrows a task.
BLOCK_ROWS = 4000

_erf = np.vectorize(math.erf, otypes=[float])


@dataclass
class HashTables:
    directions: np.ndarray  # tables x dimensions x directions
    shifts: np.ndarray
    width: float
    distance: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Place of each vector in each table, in units of intervals."""
        return np.einsum("nd,tdk->tnk", vectors, self.directions) / self.width + self.shifts[:, None]

    def probes(self, place: np.ndarray, chance: float) -> np.ndarray:
        """Buckets around a place, most promising first, up to a total ``chance``.

        A neighbour's projections differ from the query's by a normal deviate
        whose scale is its distance.
        """
        reach = math.ceil(4 * self.distance / self.width) + 1
        cells = np.floor(place)[:, None] + np.arange(-reach, reach + 2)
        below = _erf((cells - place[:, None]) * self.width / self.distance / math.sqrt(2))
        likely, buckets = np.ones(1), np.zeros((1, 0))
        for cell, part in zip(cells[:, :-1], np.diff(below, axis=1) / 2, strict=True):
            some = part > 1e-4
            likely = np.outer(likely, part[some]).ravel()
            buckets = np.column_stack([np.repeat(buckets, some.sum(), axis=0), np.tile(cell[some], len(buckets))])
        order = np.argsort(-likely, kind="stable")
        return bucket_ids(buckets[order[:np.searchsorted(np.cumsum(likely[order]), chance) + 1]])


def bucket_ids(cells: np.ndarray) -> np.ndarray:
    out = np.zeros(len(cells), np.uint64)
    for column in cells.T:
        out = mix(out * np.uint64(31) + column.astype(np.int64).view(np.uint64) + np.uint64(1))
    return out.view(np.int64)


def fit_tables(sample: np.ndarray, seed: int = 3) -> HashTables:
    """Choose the interval width by how far the vectors of a sample are from the
    nearest other one.  A high quantile of this serves groups of near copies and
    vectors that stand alone."""
    sample = np.unique(sample, axis=0)
    rng, norms = np.random.default_rng(seed), (sample**2).sum(axis=1)
    squares = norms[:, None] + norms - 2 * sample @ sample.T
    np.fill_diagonal(squares, np.inf)
    distance = math.sqrt(max(np.quantile(squares.min(axis=1), 0.75), 0)) if len(sample) > 1 else 0.0
    distance = distance or math.sqrt(norms.max(initial=0)) or 1.0
    return HashTables(rng.standard_normal((TABLES, sample.shape[1], DIRECTIONS)), rng.uniform(0, 1, (TABLES, DIRECTIONS)), WIDTH * distance, distance)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows that can be searched: not null or all
    zero, without null, infinite or NaN components."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), values.alias("vector")).where(F.col("vec_id").isNotNull() & fine)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each row that meets the condition ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    Euclidean distance ``score``; ties go to smaller ids, and a row is no neighbour of its
    own.  Rows that :func:`usable_vectors` leaves out, and vectors whose length is not the
    usual one, take no part.  Equal vectors with different ids are all candidates.  A
    query that finds fewer than ``k`` in its buckets is compared with all rows.
    """
    usable = usable_vectors(vectors)
    sample = [r.vector for r in bounded_sample(usable, "vec_id", SAMPLE_ROWS).select("vector").collect()]
    lengths = [len(v) for v in sample]
    size = max(sorted(set(lengths)), key=lengths.count, default=1)
    rows = materialize(usable.where(F.size("vector") == size), "vectors")
    n = rows.count()
    tables = fit_tables(np.array([v for v in sample if len(v) == size]).reshape(-1, size))
    queries, chance = rows.where(is_query), 1 - (1 - recall) ** (1 / TABLES)
    schema = "vec_id long, vector array<double>, bucket long"
    found = materialize(_compare(rows.mapInArrow(_hashed(tables, None), schema), queries.mapInArrow(_hashed(tables, chance), schema), k), "neighbours")
    enough = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= min(k, n - 1))
    short = queries.join(enough, queries.vec_id == enough.query_id, "left_anti")
    if not short.isEmpty():
        whole = F.lit(0).cast("long").alias("bucket")
        asked = short.select(F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), whole)
        found = found.unionByName(_compare(rows.select("*", whole), asked, k))
    best = F.array_sort(F.collect_set(F.struct("score", "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best")).select("query_id", F.posexplode("best"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))


def _hashed(tables: HashTables, chance: float | None):
    """Arrow function: a row for each table's bucket, or for each bucket to visit."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                for table, places in enumerate(tables.places(values)):
                    if chance is None:
                        at, ids = np.arange(len(places)), bucket_ids(np.floor(places))
                    else:
                        probes = [tables.probes(place, chance) for place in places]
                        at, ids = np.repeat(np.arange(len(places)), [len(p) for p in probes]), np.concatenate(probes)
                    for a in range(0, len(at), 20_000):
                        some = pa.array(at[a:a + 20_000])
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(some), part.column(1).take(some), pa.array(ids[a:a + 20_000] ^ table)], names=["vec_id", "vector", "bucket"])

    return run


def _compare(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query in each bucket, found block by block."""
    blocks = lambda name: F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name)
    sizes = materialize(rows.groupBy("bucket").agg(blocks("row_blocks")).join(queries.groupBy("bucket").agg(blocks("query_blocks")), "bucket"), "bucket_sizes")
    split = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = rows.join(sizes, "bucket").select("bucket", split("row_blocks").alias("x"), every("query_blocks").alias("y"), "vec_id", "vector")
    queries = queries.join(sizes, "bucket").select("bucket", every("row_blocks").alias("x"), split("query_blocks").alias("y"), "vec_id", "vector")

    def nearest(own: pa.Table, asked: pa.Table) -> pa.Table:
        if own.num_rows and asked.num_rows:
            ids, query_ids = (t.column("vec_id").to_numpy() for t in (own, asked))
            data, points = (t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (own, asked))
            norms = (data**2).sum(axis=1)
            found = []
            for start in range(0, len(points), 256):
                part = points[start:start + 256]
                for query_id, point, rough in zip(query_ids[start:start + 256], part, norms - 2 * part @ data.T, strict=True):
                    rough[ids == query_id] = np.inf
                    limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                    some = np.flatnonzero((rough <= limit + 1e-9 * (1 + norms.max())) & (rough < np.inf))
                    exact = np.sqrt(((data[some] - point) ** 2).sum(axis=1))
                    best = np.lexsort((ids[some], exact))[:k]
                    found.append((np.full(len(best), query_id), ids[some][best], exact[best]))
            out = [np.concatenate(c) for c in zip(*found, strict=True)]
        else:
            out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), out, strict=True)))

    keys = ("bucket", "x", "y")
    return rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(nearest, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten neighbours for every hundredth embedding, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
