"""Whole columns of text as byte arrays, for vectorised work on words.

Blanks are the ASCII ones (space and 0x09-0x0D), so words can be found in
UTF-8 bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are worked on in blocks of about this many bytes, which bounds the memory of a task.
BLOCK_BYTES = 1 << 20
#: Spark hands texts to Python in batches of about this many bytes; by default, it counts rows.
BATCH_BYTES, BATCH_BYTES_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = 0xD6E8FEB86659FD93


def map_texts(rows: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` for rows with long texts: the session's Arrow batches are limited to
    ``BATCH_BYTES``, unless it has a limit of its own."""
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)


def text_blocks(batches, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut Arrow batches into blocks of at most ``BLOCK_BYTES`` of text (one row
    at least), each with its text column; null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a newline behind each, and the offsets at
    which texts start (one more than there are texts)."""
    joined = pc.binary_join_element_wise(texts, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end offsets of all words of bytes that end with a blank."""
    solid = np.zeros(len(data) + 1, np.int8)
    solid[1:] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(solid)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = n + n // 4 + 1
        base, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, _MASK + 1), np.uint64)
        base[0] = inverse[0] = 1
        _powers = np.cumprod(base), np.cumprod(inverse)
    return _powers[0][:n], _powers[1][:n]


def hash_ranges(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, equal for equal contents."""
    if not len(first):
        return np.zeros(0, np.uint64)
    power, inverse = _powers_of_base(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbouring word hashes."""
    n = len(words) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_SHINGLE) + words[k:k + n]
    return mix(total)


def byte_trigrams(data: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits for each three bytes in a row; 0 where fewer are
    left of the text."""
    wide = data.astype(np.uint32)
    grams = np.zeros(len(data), np.uint32)
    grams[:-2] = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    grams[offsets[1:] - 1] = 0
    grams[np.maximum(offsets[1:] - 2, offsets[:-1])] = 0
    return grams


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds."""
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])
