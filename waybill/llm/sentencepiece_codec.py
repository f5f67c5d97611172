"""SentencePiece encoding and decoding with bounded memory.

A text is read once from left to right. For every position the last piece that
ends there is kept, with a pointer to where that piece begins; as soon as all
pointers of the last few positions lead back to one boundary, the ids before it
are final and leave the window. The window holds positions back to the longest
piece only, so texts of any length can be encoded.

The vocabulary is of the merging kind: a piece may follow another exactly if
merging their joint text would leave these two pieces. One chain of such pieces
exists for every text, and it equals the result of merging the whole text.

Defined results: a NULL text counts as empty and has no ids. Equal texts get
equal ids. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Marks that most vocabularies never join to the letter before them.
MARKS = ".,;:!?"
LETTER = r"[^\W\d_]"
#: Segments up to this length are remembered, so many of them in each of two generations, and as many pairs of pieces.
SHORT = 48
REMEMBERED = 300_000

SCHEMA = "doc_id bigint, n_ids bigint, ids array<int>, ids_crc32 bigint, restored boolean"


class Codec:
    """Encodes and decodes with the vocabulary of a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        normal = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i)
                                                 or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        self.pieces = {vocabulary.id_to_piece(i): i for i in normal}
        # Merges with a lower cost come first.
        self.costs = {piece: -vocabulary.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = {i: piece.replace(SPACE, " ").encode() for piece, i in self.pieces.items()}
        self.raw |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.longest = max(map(len, self.pieces))
        # By their last three characters, the lengths that pieces can have, longest first.
        tails: dict[str, set[int]] = {}
        for piece in self.pieces:
            if len(piece) > 2:
                tails.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.lengths = {tail: sorted(sizes, reverse=True) for tail, sizes in tails.items()}
        # No piece goes on past a character into the next space, nor past a letter into these marks, so the text
        # between such places is encoded on its own.
        marks = "".join(m for m in MARKS if not re.search(LETTER + re.escape(m), "\n".join(self.pieces))) or SPACE
        rest = f"[^{SPACE}{marks}]*(?:(?<!{LETTER})[{marks}][^{SPACE}{marks}]*)*"
        self.segments = re.compile(f"{SPACE}+{rest}|[{marks}]{rest}" if marks != SPACE else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.halves: dict[str, tuple[str, str]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def last_merge(self, piece: str) -> tuple[str, str]:
        """The two parts whose merging made a piece, last of all merges in it."""
        parts = self.halves.get(piece)
        if parts is None:
            parts = list(piece)
            while len(parts) > 2:
                i = min((self.costs[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.costs)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = parts = (parts[0], parts[-1])
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the joint text of two pieces leaves exactly these two.

        Merges are undone from the last to the first. The pieces hold unless at
        some time the parts on either side of their border would have merged
        before the merge undone; among equals the left pair merges first.
        """
        costs, left, right, limit = self.costs, before, piece, math.inf
        while True:
            found = costs.get(left + right, math.inf) >= limit or left + right not in costs
            if not found or len(left) == len(right) == 1:
                break
            undone_left = costs[left] if len(left) > 1 else -1
            undone_right = costs[right] if len(right) > 1 else -1
            if undone_left > undone_right:
                left, limit = self.last_merge(left)[1], undone_left
            else:
                right, limit = self.last_merge(right)[0], undone_right + 0.5
        if len(self.follows) >= REMEMBERED:
            self.follows.clear()
        self.follows[before, piece] = found
        return found

    def stream(self, segment: str) -> Iterator[str]:
        """The pieces of a segment, each given out as soon as no later character can change it."""
        pieces, follows, lengths, last, done = self.pieces, self.follows, self.lengths, {0: ""}, 0
        for end in range(1, len(segment) + 1):
            for size in lengths.get(segment[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                begin = end - size
                if begin < done:
                    continue
                piece = segment[begin:end]
                if size == 1 or piece in pieces:
                    fits = not begin or follows.get((last[begin], piece))
                    if fits or fits is None and self.may_follow(last[begin], piece):
                        last[end] = piece
                        break
            if end - done >= 4 * self.longest or end == len(segment):
                live = {end} if end == len(segment) else set(range(end - self.longest + 1, end + 1))
                while len(live) > 1:
                    latest = max(live)
                    live.remove(latest)
                    live.add(latest - len(last[latest]))
                boundary = at = live.pop()
                final = []
                while at > done:
                    final.append(last[at])
                    at -= len(last[at])
                yield from reversed(final)
                last = {i: piece for i, piece in last.items() if i >= boundary}
                done = boundary

    def _ids(self, segment: str) -> bytes:
        ids: list[int] = []
        for piece in self.stream(segment):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if not text:
            return b""
        known, segments = self.known, self.segments(SPACE + text.replace(" ", SPACE))
        for segment in set(segments).difference(known):
            ids = self.older.get(segment)
            known[segment] = self._ids(segment) if ids is None else ids
        out = b"".join(map(known.__getitem__, segments))
        if len(known) > REMEMBERED:
            self.known, self.older = {}, known
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids; the space that encoding puts first is taken off."""
        return b"".join(map(self.raw.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode(errors="replace")[1:]


@cache
def codec(model: bytes) -> Codec:
    """The codec of a model in this process, with all that it remembers."""
    return Codec(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """The ids of every document, their number and crc32, and whether decoding gives the text back.

    Only a text that holds the vocabulary's own sign for a space isn't restored.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = [pieces.encode(t) for t in texts]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts),
                     pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4")),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     pa.array([pieces.decode(x) == t for x, t in zip(ids, texts)])],
                    names=["doc_id", "n_ids", "ids", "ids_crc32", "restored"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, SCHEMA)


def sentencepiece_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary and decode it again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
