"""How the filters of a corpus interact: what each removes, alone and in every order.

Documents arrive as files of a stream.  Four filters judge a text by itself; the fifth,
``E``, fails a text that a document with a smaller id has too, which may arrive later.
The stream therefore keeps the smallest id of each text as keyed state.  When a smaller one
arrives, the document that held the place is taken back from its part's counters and counted
again as a copy.  The counters say how many documents of a part fail which set of filters;
every order of the filters is worked out from them without reading texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starcut.session import scratch_path

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Bytes of files that a micro-batch reads.
BATCH_BYTES = 64 << 30
#: Texts whose state is kept together.
GROUP_TEXTS = 1000
_BLANKS = " \t\n\x0b\x0c\r"
_LAST = (1 << 63) - 1
_EVENT = "text_group long, text_key string, place long, part string, fails int, label int, n long"
_CHANGE = "part string, fails int, label int, n long"
_FIRST = "texts array<string>, places array<long>, parts array<string>, labels array<int>"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_filters(text: Column) -> Column:
    """The filters ``A`` to ``D`` that a text fails, as bits: under 50 words, under 65%
    distinct words, over 5% capitals ``A-Z``, any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, f"[{_BLANKS}]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = (F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
              100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(failed)), F.lit(0))


def audit_filters(documents: DataFrame, labels: DataFrame, path: str, groups: int) -> DataFrame:
    """Counts per ``part`` (a document's source), order of the filters and step.

    ``documents`` is a stream of ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  The stream's progress and the changes of its counters are kept
    under ``path``, so a stopped run goes on where it was.  The state is kept in ``groups`` groups of
    texts; choose them so that a group has a few thousand texts, and keep the number for one
    ``path``.  Returns the columns of :func:`count_orders`.

    A null text is empty and a null source an empty part.  Documents without id come after all
    others, and of equal rows one is the first and the others are its copies.  A document with
    several labels is good (toxic) if one of them says so.  Further columns are ignored; an
    empty stream gives no rows.
    """
    changes = _follow_texts(documents, labels, groups)
    query = (changes.writeStream.format("parquet").option("path", f"{path}/changes")
             .option("checkpointLocation", f"{path}/progress").outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    changes = documents.sparkSession.read.schema(_CHANGE).parquet(f"{path}/changes")
    return count_orders(changes.groupBy("part", "fails", "label").agg(F.sum("n").alias("n")))


def _follow_texts(documents: DataFrame, labels: DataFrame, groups: int) -> DataFrame:
    """The changes of the counters ``(part, fails, label)`` as documents arrive."""
    text = F.coalesce("text", F.lit(""))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("text_key"),
                              failed_filters(text).alias("fails"))
    marks = labels.groupBy("doc_id").agg((F.max(F.when(F.col("quality") == 1, 1).otherwise(0))
                                          + F.max(F.when(F.col("toxic") == 1, 2).otherwise(0))).alias("label"))
    events = judged.join(marks, "doc_id", "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(groups)).alias("text_group"), "text_key", F.coalesce("doc_id", F.lit(_LAST)).alias("place"),
        "part", "fails", F.coalesce("label", F.lit(0)).alias("label"), F.lit(0).cast("long").alias("n"))
    return (events.mapInPandas(_count_batch, _EVENT).groupBy("text_group")
            .applyInPandasWithState(_correct_counts, _CHANGE, _FIRST, "append", GroupStateTimeout.NoTimeout))


def _count_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the documents of each batch, taking the first of each text for the first of all.  Only first
    documents (``n`` is 0) go on beside the counts, so a text in very many documents sends few rows."""
    for rows in batches:
        rows = rows.sort_values(["text_key", "place", "part", "label"])
        copy = rows["text_key"].duplicated()
        counts = rows.assign(fails=rows["fails"].where(~copy, rows["fails"] | COPY)).groupby(["part", "fails", "label"], as_index=False).agg(
            text_group=("text_group", "first"), text_key=("text_key", "first"), place=("place", "first"), n=("n", "size"))
        yield pd.concat([rows[~copy], counts[rows.columns]])


def _correct_counts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass counts on, and take back those of documents that turn out not to be the first with their text.
    The state holds the first document of each text of the group."""
    first = {text: row for text, *row in zip(*state.get)} if state.exists else {}
    changes = []
    for rows in batches:
        for text, place, part, fails, label, n in zip(*(rows[c].tolist() for c in ("text_key", "place", "part", "fails", "label", "n"))):
            if n:
                changes.append((part, fails, label, n))
                continue
            here = [place, part, label]
            there = first.setdefault(text, here)
            if there is not here:
                first[text], (_, part, label) = min(here, there), max(here, there)
                changes += [(part, fails, label, -1), (part, fails | COPY, label, 1)]
    if first:
        state.update((list(first), *map(list, zip(*first.values()))))
    yield pd.DataFrame(changes, columns=["part", "fails", "label", "n"])


def count_orders(counters: DataFrame) -> DataFrame:
    """What each filter removes at its step of every order.

    ``counters`` has the number ``n`` of documents by ``part``, failed filters (``fails``, as bits) and
    ``label`` (1 good, 2 toxic, or both).  Per part, ``filter_order`` and ``step`` the result has the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (it would remove them, but they are gone),
    ``unique_fails`` (no other filter removes them), the good and toxic ones among the removed, and
    ``shapley``: what the filter removes, added up over all orders.
    """
    bits = [1 << i for i in range(len(FILTERS))]
    others = [(bit, sum(before)) for bit in bits for size in range(len(bits)) for before in combinations([b for b in bits if b != bit], size)]
    orders = [("".join(FILTERS[bits.index(b)] for b in order), step + 1, bit, sum(order[:step]))
              for order in permutations(bits) for step, bit in enumerate(order)]
    n_orders = len(orders) // len(bits)

    fails, n = F.col("fails"), F.col("n")
    hit = fails.bitwiseAND(F.col("bit")) != 0
    gone = fails.bitwiseAND(F.col("before")) != 0
    total = lambda condition, value=n: F.sum(F.when(condition, value).otherwise(0)).cast("long")
    # What a step does depends on the set of filters before it, not on their order.
    steps = (counters.withColumn("at", F.explode(F.array(*(F.struct(F.lit(b).alias("bit"), F.lit(s).alias("before")) for b, s in others))))
             .select("part", "fails", "label", "n", "at.bit", "at.before").groupBy("part", "bit", "before").agg(
        total(~hit & ~gone).alias("kept"), total(hit & ~gone).alias("removed"), total(hit & gone).alias("redundant"),
        total(fails == F.col("bit")).alias("unique_fails"), total(hit & ~gone & (F.col("label").bitwiseAND(1) != 0)).alias("good_lost"),
        total(hit & ~gone & (F.col("label").bitwiseAND(2) != 0)).alias("toxic_lost"),
        total(hit, n * (n_orders / F.bit_count(fails)).cast("long")).alias("shapley")))
    orders = counters.sparkSession.createDataFrame(orders, "filter_order string, step int, bit int, before int")
    return steps.join(F.broadcast(orders), ["bit", "before"]).select("part", "filter_order", "step", *_COUNTS)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents of a folder of tables, read as a stream of files."""
    table = f"{folder}/documents.parquet"
    rows = spark.read.parquet(table)
    # The pattern matches the table whether it is one file or a folder of part files.
    documents = (spark.readStream.schema(rows.schema).option("maxBytesPerTrigger", BATCH_BYTES)
                 .parquet(table.removesuffix("t") + "[t]"))
    return audit_filters(documents, spark.read.parquet(f"{folder}/labels.parquet"), scratch_path(spark, "filter_audit"),
                         groups=rows.count() // GROUP_TEXTS + 1)
