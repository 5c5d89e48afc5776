"""Byte-level BPE: texts to token ids and back, for tokenizer files in JSON form.

A word's merges are found with a segment tree over the ranks of its adjacent
pairs.  The root names the leftmost pair of lowest rank; after a merge only the
paths above the touched pairs change, so a word of n bytes takes O(n log n) steps.
Many words are merged side by side as rows of one array.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.llm.arrow_text import map_texts, text_blocks

#: How byte-level tokenizers split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Longer words are merged one by one.
LONGEST_ROW = 128
#: Words whose ids a worker remembers.
REMEMBERED = 400_000

_NONE = np.int64(1) << 60
_remembered: dict[str, dict[str, bytes]] = {}


def byte_letters() -> list[str]:
    """The character that stands for each byte in vocabulary files: printable
    Latin-1 characters for themselves, then those from 256 on in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with one vocabulary; it travels to the workers as data."""

    def __init__(self, definition: str):
        self.name = hashlib.sha256(definition.encode()).hexdigest()
        content = json.loads(definition)
        vocabulary = content["model"]["vocab"]
        letters = byte_letters()
        values = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
        self.token_bytes = {i: bytes(values[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.width = max(self.token_bytes) + 1
        left, right = (np.array([vocabulary[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(left * self.width + right)
        self.pairs, self.ranks = (left * self.width + right)[order], order

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def special_pattern(self):
        longest = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text.  Names of special tokens in a text are those tokens."""
        known = _remembered.setdefault(self.name, {})
        if len(known) > REMEMBERED:
            known.clear()
        known |= {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        words = [self._split(text) for text in texts]
        new = [*set().union(*words).difference(known)]
        known.update(zip(new, self._merge([w.encode() for w in new]), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.uint32) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens by name; bytes that are no UTF-8
        become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _split(self, text: str) -> list[str]:
        if not self.special_pattern or not any(t in text for t in self.special):
            return WORDS.findall(text)
        parts = self.special_pattern.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORDS.findall(part))]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words, as bytes."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        leaves = 4
        while leaves <= LONGEST_ROW:
            group = np.flatnonzero((sizes <= leaves) & (sizes > (leaves // 2 if leaves > 4 else 0)))
            for rows in np.array_split(group, max(1, len(group) // 16384)):
                if len(rows):
                    for row, ids in zip(rows.tolist(), self._merge_rows([words[r] for r in rows], sizes[rows], leaves), strict=True):
                        out[row] = ids
            leaves *= 2
        for row in np.flatnonzero(sizes > LONGEST_ROW).tolist():
            out[row] = self._merge_long(words[row])
        return out

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """Tree values: rank and place of each pair that can merge."""
        key = left * self.width + right
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[found] == key, self.ranks[found] * leaves + at, _NONE)

    def _merge_rows(self, words: list[bytes], sizes: np.ndarray, leaves: int) -> list[bytes]:
        n, place = len(words), np.arange(leaves)
        raw = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(n, leaves)
        alive = place < sizes[:, None]
        # A column on each side stands for what lies beyond the word; no pair with it can merge.
        token = np.full((n, leaves + 2), -self.width**2, np.int64)
        token[:, 1:-1][alive] = self.byte_ids[raw[alive]]
        after = np.tile(np.arange(1, leaves + 3), (n, 1))
        before = np.tile(np.arange(-1, leaves + 1), (n, 1))
        tree = np.full((n, 2 * leaves), _NONE)
        tree[:, leaves:] = self._pair_ranks(token[:, 1:-1], token[:, 2:], place, leaves)
        for level in range(leaves.bit_length() - 2, -1, -1):
            low = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(low[:, ::2], low[:, 1::2])
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], leaves)
            at += 1
            gone = after[rows, at]
            beyond, previous = after[rows, gone], before[rows, at]
            token[rows, at] = self.merged[rank]
            after[rows, at], before[rows, beyond] = beyond, at
            alive[rows, gone - 1] = False
            tree[rows, leaves + gone - 1] = _NONE
            tree[rows, leaves + at - 1] = self._pair_ranks(token[rows, at], token[rows, beyond], at - 1, leaves)
            inner = previous > 0
            r, p = rows[inner], previous[inner]
            tree[r, leaves + p - 1] = self._pair_ranks(token[r, p], token[r, at[inner]], p - 1, leaves)
            above = np.concatenate([rows, rows, r]), leaves - 1 + np.concatenate([gone, at, p])
            path = above[1]
            while path[0] > 1:
                path = path >> 1
                tree[above[0], path] = np.minimum(tree[above[0], 2 * path], tree[above[0], 2 * path + 1])
            rows = rows[tree[rows, 1] < _NONE]
        flat, ends = token[:, 1:-1][alive].astype(np.uint32).tobytes(), 4 * np.cumsum(alive.sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, word: bytes) -> bytes:
        """The same for a single word of any length."""
        n, none = len(word), int(_NONE)
        leaves = 1 << (n - 1).bit_length()
        token = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        levels = np.full(2 * leaves, none)
        ids = np.array(token)
        levels[leaves:leaves + n - 1] = self._pair_ranks(ids[:-1], ids[1:], np.arange(n - 1), leaves)
        for level in range(leaves.bit_length() - 2, -1, -1):
            low = levels[2 << level:4 << level]
            levels[1 << level:2 << level] = np.minimum(low[::2], low[1::2])
        tree, rank_of, width, merged = levels.tolist(), self.rank_of, self.width, self.merged.tolist()

        def put(at: int) -> None:
            beyond = after[at] if token[at] >= 0 else n
            rank = rank_of.get(token[at] * width + token[beyond]) if beyond < n else None
            at, value = leaves + at, none if rank is None else rank * leaves + at
            while at and tree[at] != value:
                tree[at] = value
                at >>= 1
                value = min(tree[2 * at], tree[2 * at + 1]) if at else none

        while tree[1] < none:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            token[at], token[gone] = merged[rank], -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            put(gone)
            put(at)
            if before[at] >= 0:
                put(before[at])
        return np.array([t for t in token if t >= 0], np.uint32).tobytes()


def encode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array<int>) of each whole text.

    Null and empty texts have no tokens; repeated rows are encoded alike; further
    columns are ignored.
    """
    def run(batches):
        for batch, texts in text_blocks(batches):
            ids = codec.encode(texts.to_pylist())
            flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat))], names=["doc_id", "token_ids"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``token_ids``; null ids give a null text."""
    def run(batches):
        for batch in batches:
            texts = [None if x is None else codec.decode(np.array(x, np.int64)) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode every text in one pass, and keep digests of ids and text."""
    def run(batches):
        names = [str(i) for i in range(codec.width)]
        for batch, texts in text_blocks(batches):
            ids = codec.encode(texts.to_pylist())
            lists = [",".join(map(names.__getitem__, x.tolist())).encode() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in lists]),
                 pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"), BytePairCodec.from_file(tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
