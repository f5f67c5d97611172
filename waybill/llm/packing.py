"""Packing documents into fixed-length training sequences with next to no padding.

Documents are encoded and ended with an id of their own. Whole sequences are cut
off the front of long documents. What is left, pieces shorter than a sequence,
is packed by multiway differencing (Karmarkar and Karp): each piece starts as a
partial partition with one filled window; the two most uneven partial partitions
are merged again and again, full windows of one onto empty windows of the other,
until one partition with nearly equal windows remains. If its fullest window is
over capacity, the pieces are spread over one window more. Slices of the
documents that follow close the small gaps, so only the last sequence of a task
is padded and most documents stay in one piece.

A group of windows is levelled at a time, within a task: nothing is shuffled and
memory doesn't grow with the table.

Defined results: a NULL text counts as empty and gives a piece with the end id
alone. Repeated rows are packed each for itself. Columns other than ``doc_id``
and ``text`` are ignored. A table without rows gives no pieces.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.token_files import encode_texts

END_ID = 0
SEQUENCE_TOKENS = 1024
#: Windows that are levelled against each other at a time.
GROUP_WINDOWS = 64
#: The share of a window that levelled pieces leave free on average; slices of later documents fill it.
GAP = 1 / 18

#: ``ids`` holds little-endian 32-bit ids, as trainers map them into memory.
PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def level(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` so that the sums are nearly equal; returns the items of each window."""
    none = [()] * (windows - 1)
    parts = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        parts.append((-size, i, sums, [*none, i]))  # sums ascend; the least is always 0
    heapify(parts)
    for i in range(len(sizes), 2 * len(sizes) - 1):
        _, _, sums, items = heappop(parts)
        _, _, others, other_items = parts[0]
        sums = sums + others[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        both = [b if a == () else a if b == () else (a, b) for a, b in zip(items, reversed(other_items))]
        heapreplace(parts, (-int(sums[-1]), i, sums, [both[j] for j in order]))
    return [_members(tree) for tree in parts[0][3]] if parts else [[] for _ in range(windows)]


def _members(tree) -> list[int]:
    """The numbers in nested pairs."""
    found, rest = [], [tree]
    while rest:
        node = rest.pop()
        if isinstance(node, tuple):
            rest.extend(node)
        else:
            found.append(node)
    return found


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(ids=self.ids[at:], start=self.start + at)


class Packer:
    """Packs the documents of one task; sequences are numbered from ``first_id``."""

    def __init__(self, first_id: int, capacity: int = SEQUENCE_TOKENS, windows: int = GROUP_WINDOWS):
        self.next_id, self.capacity, self.windows = first_id, capacity, windows
        self.waiting: deque[Piece] = deque()
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Take one document; yields the rows of the sequences that are complete."""
        view = memoryview(ids).cast("i")
        rest = Piece(doc_id, 0, len(view), view)
        while len(rest.ids) >= self.capacity:
            whole, rest = rest.cut(self.capacity)
            yield from self._sequence([whole])
        if len(rest.ids):
            self.waiting.append(rest)
            self.tokens += len(rest.ids)
        # Enough for a group, for one window more and for the pieces that fill the gaps.
        if self.tokens >= (self.windows + 3) * self.capacity:
            yield from self._group(self.windows)

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._group(min(self.windows, -(-self.tokens // self.capacity)))

    def _group(self, windows: int) -> Iterator[tuple]:
        pieces, held = [], 0
        while self.waiting and held < windows * self.capacity * (1 - GAP):
            pieces.append(self.waiting.popleft())
            held += len(pieces[-1].ids)
        sizes = [len(p.ids) for p in pieces]
        while True:
            groups = [[pieces[i] for i in items] for items in level(sizes, windows)]
            if max(sum(len(p.ids) for p in group) for group in groups) <= self.capacity:
                break
            windows += 1
        self.tokens -= held
        for group in groups:
            free = self.capacity - sum(len(p.ids) for p in group)
            while free and self.waiting:
                piece = self.waiting.popleft()
                if len(piece.ids) > free:
                    piece, rest = piece.cut(free)
                    self.waiting.appendleft(rest)
                group.append(piece)
                free -= len(piece.ids)
                self.tokens -= len(piece.ids)
            if group:
                yield from self._sequence(group)

    def _sequence(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, piece.doc_tokens, self.next_id, offset, piece.ids.tobytes()
            offset += len(piece.ids)
        self.next_id += 1


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS,
                   batch_rows: int = 1000) -> DataFrame:
    """Encode all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document and where in its ids the piece
    begins, and the sequence and where in it the piece lies.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<i4").tobytes()
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    types = [*[pa.int64()] * 5, pa.binary()]

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = Packer(TaskContext.get().partitionId() << 33, capacity)
        for batch in batches:
            for begin in range(0, batch.num_rows, batch_rows):
                part = batch.slice(begin, batch_rows)
                texts = [text or "" for text in part.column(1).to_pylist()]
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode_texts(texts, content.value)):
                    rows.extend(packer.add(doc_id, ids + end))
                if rows:
                    yield to_batch(rows)
        rows = list(packer.finish())
        if rows:
            yield to_batch(rows)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents with a byte-level vocabulary; one row per piece with the checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json")
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
