"""Pack tokenised documents into training sequences of one length.

Pieces are grouped by how many of their size fit into a sequence: a piece of class
k takes at most a k-th of it, so k pieces of the class always fill one sequence.
No search for a place is needed, and every task packs its own documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcut.llm.arrow_text import map_texts, text_blocks
from starcut.llm.bpe import BytePairCodec, byte_letters, default_tokenizer

CAPACITY = 2048
END_ID = 1
#: Documents are cut into halves, quarters and so on of a sequence, down to this length.
SHORTEST_CUT = 128

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens), Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens)


@dataclass
class HarmonicPacker:
    """Open sequences of one task, one for each class."""

    capacity: int = CAPACITY
    shortest_cut: int = SHORTEST_CUT
    open: dict[int, list[Piece]] = field(default_factory=dict)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Cut a document into pieces and yield the sequences that they fill."""
        size = self.capacity
        while len(document.ids):
            while size > self.shortest_cut and len(document.ids) < size:
                size //= 2
            piece, document = document.cut(size) if len(document.ids) >= size else (document, document.cut(len(document.ids))[1])
            full = self.capacity // len(piece.ids)
            group = self.open.setdefault(full, [])
            group.append(piece)
            if len(group) == full:
                yield self.open.pop(full)

    def rest(self) -> Iterator[list[Piece]]:
        """Lay the pieces of unfilled sequences end to end, cut them into full
        sequences, and what is left into powers of two, which need no padding."""
        pieces = [p for k in sorted(self.open) for p in self.open[k]]
        left, size, group, room = sum(len(p.ids) for p in pieces), self.capacity, [], 0
        for piece in pieces:
            while len(piece.ids):
                if not room:
                    while size > left:
                        size //= 2
                    room = size
                part, piece = piece.cut(min(room, len(piece.ids)))
                group.append(part)
                room, left = room - len(part.ids), left - len(part.ids)
                if not room:
                    yield group
                    group = []
        self.open.clear()


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file in JSON form, for the fast tokenizer library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
    value = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(value[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``capacity`` tokens (a power of two).

    Returns a row for each piece: ``doc_id``, ``start`` (its place in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.  Every document ends
    with ``end_id``, so null and empty texts have one token.  Repeated rows are
    packed each; further columns are ignored; an empty table gives no rows.
    """
    encoding = load_tokenizer(tokenizer)
    parts = {"pat_str": encoding._pat_str, "mergeable_ranks": encoding._mergeable_ranks, "special_tokens": encoding._special_tokens}
    codec = BytePairCodec.from_file(tokenizer)

    def run(batches):
        fast = tiktoken.Encoding("packing", **parts)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # a run of blanks is too long for its pattern matcher
                return codec.encode([text])[0]

        packer, number = HarmonicPacker(capacity), TaskContext.get().partitionId() << 40
        for batch, texts in text_blocks(batches):
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts.to_pylist(), strict=True):
                ids = np.append(encode(text), end_id).astype("<u4")
                done += packer.add(Piece(doc_id, 0, ids, len(ids)))
            yield sequence_rows(done, number)
            number += len(done)
        yield sequence_rows([*packer.rest()], number)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, schema)


def sequence_rows(sequences: list[list[Piece]], number: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, number):
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence_id, offset))
            offset += len(p.ids)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = [*zip(*rows, strict=True)] or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(columns, names, strict=True)], names=names)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    return pack_corpus(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder, tokenizer)


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The given documents packed into sequences of 2048 tokens."""
    packed = pack_documents(docs, tokenizer or default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
