"""Words that differ from each other by one letter, and the common form that each stands for.

Comparing every word with every other would grow with the square of the vocabulary.  If two
words differ by one edit, the part before it or the part after it has half the letters of the
longer word, so only words that share such a half meet.  They are compared in tiles: two blocks
of words as matrices of code points, whose rows have a single edit between them where common
prefix and common suffix together reach the longer length less one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcut.operators.joins import join_hot_keys_apart
from starcut.session import materialize, materialize_counted

#: Letters in a block of words.  A tile compares two blocks, so this bounds its memory.
BLOCK_LETTERS = 1 << 13
WORD = "[A-Za-z\\u00C0-\\u00FF]"
_FOUND = "word string, n_near long, near string, near_n long"


def group_spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """The frequent words of the column ``text``, each with the common form that it is a variant of.

    Words are runs of ``A-Z``, ``a-z`` and ``U+00C0`` to ``U+00FF`` with ``A-Z`` lower-cased, at least ``min_length``
    letters long and found ``min_count`` times.  Returns one row per ``word``: how often it occurs (``n``), how
    many words are one inserted, deleted or replaced letter away (``n_near``), the most frequent of
    these if it is at least ``factor`` times as frequent (``form`` and ``form_n``, of equal ones the
    first in code-point order), and the last form that forms lead to (``root``; the word itself without form).

    Null, empty and repeated texts are allowed; a null has no words.  Other columns are ignored, and
    no texts give no rows.
    """
    words = materialize(count_words(documents, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= factor * F.col("n")
    forms = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    roots = _follow(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """The words of the texts and their number ``n``."""
    found = F.explode(F.regexp_extract_all("text", F.lit(f"{WORD}{{{min_length},}}"), F.lit(0)))
    return (documents.select(found.alias("word")).select(lower_ascii(F.col("word")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def lower_ascii(word):
    """``A-Z`` in lower case, all other letters as they are."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near_words(words: DataFrame) -> DataFrame:
    """For words one letter away from others, the number of these and the most frequent one.

    A word can have several rows, one for each tile in which it met such words; no pair of words
    counts twice.  ``words`` has each ``word`` once, with ``n``.
    """
    # A word meets words of its length or one less, and words that are one longer.
    length = F.length("word")
    halves = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("length")).select(
        "word", "n", "length", F.explode(F.array(
            F.concat_ws(" ", F.lit("prefix"), "length", F.expr("left(word, length div 2)")),
            F.concat_ws(" ", F.lit("suffix"), "length", F.expr("right(word, length div 2)")))).alias("half"))
    blocks = F.ceil(F.count(F.lit(1)) * F.first("length") / BLOCK_LETTERS).cast("int")
    large, rows = materialize_counted(halves.groupBy("half").agg(blocks.alias("blocks")).where("blocks > 1"), "large_groups")
    spread = join_hot_keys_apart(halves, large.withColumnRenamed("half", "large_half"), "half", "large_half", "left", dim_rows=rows)
    block = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    tiles = spread.withColumn("block", block).withColumn("other", other).select(
        F.concat_ws(" ", "half", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        "length", (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"), "word", "n")
    return tiles.repartition("tile").sortWithinPartitions("tile", "word").mapInArrow(_compare_tiles, _FOUND)


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each tile; rows come sorted by tile and word."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        tiles = rows["tile"].combine_chunks().dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.diff(tiles, prepend=-1))
        yield from _found(rows, starts, starts[1:])
        rest = rows.slice(starts[-1]) if len(starts) else None
    if rest is not None:
        yield from _found(rest, [0], [len(rest)])


def _found(rows: pa.Table, starts, ends) -> Iterator[pa.RecordBatch]:
    """What the tiles of rows, from each start to its end, have in common with :func:`near_words`."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    lengths, left, right = (rows[c].to_numpy() for c in ("length", "left", "right"))
    suffix = [tile.startswith("s") for tile in rows["tile"].take(pa.array(starts, pa.int64())).to_pylist()]
    out = []
    for start, end, by_suffix in zip(starts, ends, suffix):
        if end - start < 2:
            continue
        a, b = single_edits(words[start:end], int(lengths[start]), left[start:end], right[start:end], by_suffix)
        if len(a):
            # Of each word's neighbours the most frequent comes first, and of equal ones the smallest.
            a, b = np.concatenate([a, b]) + start, np.concatenate([b, a]) + start
            order = np.lexsort((b, -counts[b], a))
            word, first, number = np.unique(a[order], return_index=True, return_counts=True)
            out.append((word, number, b[order][first]))
    if out:
        word, number, near = map(np.concatenate, zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in word], pa.string()), pa.array(number, pa.int64()),
                                          pa.array([words[i] for i in near], pa.string()), pa.array(counts[near], pa.int64())],
                                         names=["word", "n_near", "near", "near_n"])


def single_edits(words: list[str], length: int, left: np.ndarray, right: np.ndarray, by_suffix: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of words with one edit between them.

    All words have ``length`` letters or one less, and pairs have at least one of the longer.  Each pair
    has one word of the ``left`` block and one of the ``right``.  Words grouped ``by_suffix`` leave out pairs
    that share the first half too, since these have met there.
    """
    letters = lambda padded: np.array(padded, f"<U{length}").view(np.uint32).reshape(len(padded), length)
    from_left, from_right = letters(words), letters([w.rjust(length, "\0") for w in words])[:, ::-1]
    long = np.fromiter(map(len, words), np.int64, len(words)) == length
    one, two = np.flatnonzero(left), np.flatnonzero(right)
    common = lambda m: np.logical_and.accumulate(m[one][:, None] == m[two][None], axis=2).sum(axis=2, dtype=np.int32)
    prefix = common(from_left)
    near = (prefix + common(from_right) >= length - 1) & (long[one][:, None] | long[two][None])
    if by_suffix:
        near &= prefix < length // 2
    if len(one) == len(words) == len(two):
        near = np.triu(near, 1)
    a, b = np.nonzero(near)
    return one[a], two[b]


def _follow(links: DataFrame) -> DataFrame:
    """The end of the chain that starts with each ``word``; every step at least doubles the part behind it.
    Forms are more frequent than their variants, so there are no circles."""
    while True:
        links, rows = materialize_counted(links, "roots")
        ahead = links.select(F.col("word").alias("at"), F.col("root").alias("next"))
        if not rows or links.join(ahead, F.col("root") == F.col("at"), "left_semi").isEmpty():
            return links
        links = join_hot_keys_apart(links, ahead, "root", "at", "left", dim_rows=rows).select("word", F.coalesce("next", "root").alias("root"))
