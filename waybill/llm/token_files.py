"""Token files: documents as token ids in Parquet, readable in part.

A row holds a document's ids as a list column, dictionary encoded, since a
vocabulary has few ids compared with a corpus. Rows are in ascending order of
``doc_id`` across and within files; row groups are small and pages carry
indexes, so a reader fetches the token counts without the ids, or the ids of a
few documents without the rest. Positions in the whole token stream follow from
the counts alone and are computed on reading.

Defined results: a NULL text counts as empty, so its row holds the end id only.
Rows with equal ``doc_id`` are ordered by text. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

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
from tokenizers import Tokenizer

from waybill.session import output_dir, shuffle_partitions

END_ID = 2
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
#: Words that a process keeps in each of its two generations, at most some 150 MB altogether.
REMEMBERED = 500_000

FILE_SCHEMA = "doc_id bigint, shard int, before bigint, n_tokens int, ids array<int>"
#: A run of white space belongs to the next word only by its last space; byte-level tokenizers never join across that.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Byte-level vocabularies spell a printable byte as its Latin-1 character and number the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SPELLING = {byte: chr(0x100 + i) for i, byte in enumerate(sorted(set(range(256)).difference(PRINTABLE)))}


class Words:
    """A byte-level tokenizer with the ids of the words it has met lately, as bytes."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.merge = self.tokenizer.model.tokenize
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {mark: self._merged(mark) for mark in ",."}

    def _merged(self, word: str) -> bytes:
        """The ids of a word of letters or of a mark, which the tokenizer would not split before merging."""
        plain = word if word.isascii() else word.encode().decode("latin-1")
        spelt = plain.replace(" ", SPELLING[0x20]) if plain is word else plain.translate(SPELLING)
        return array("i", [token.id for token in self.merge(spelt)]).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Make sure that ``ids`` has all pieces; words that no recent text used are forgotten."""
        if len(self.ids) > REMEMBERED:
            self.ids, self.older = {}, self.ids
        ids, older, rest = self.ids, self.older, []
        for piece in pieces.difference(ids):
            known = older.get(piece)
            if known is None:
                # A mark after a letter is a token of its own, so the word is shared with its other uses.
                mark = piece[-1] if piece[-1] in ",." else ""
                word = piece[:-1] if mark else piece
                if not word.lstrip(" ").isalpha() or not word.isascii() and max(word) >= "\u0250":
                    rest.append(piece)
                    continue
                known = ids.get(word) or older.get(word) or self._merged(word)
                if mark:
                    ids[word] = known
                    known += self.marks[mark]
            ids[piece] = known
        for piece, coded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.ids[piece] = array("i", coded.ids).tobytes()


@cache
def _words(content: str) -> Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return Words(content)


def encode_texts(texts: list[str], content: str) -> Iterator[bytes]:
    """The ids of each text as little-endian 32-bit integers, equal to encoding whole texts with the tokenizer.

    ``content`` is the tokenizer's file. Natural text repeats its words, so each distinct word is encoded once.
    """
    words = _words(content)
    split = [None if words.special.search(text) else PIECE.findall(text) for text in texts]
    words.learn(set().union(*filter(None, split)))
    for text, pieces in zip(texts, split):
        if pieces is None:
            yield array("i", words.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        else:
            yield b"".join(map(words.ids.__getitem__, pieces))


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every document and write token files to the new folder ``path``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<i4").tobytes()

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids = [x + end for x in encode_texts(texts, content.value)]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                flat = np.frombuffer(b"".join(ids), "<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), shard, np.int32)), pa.array(before + offsets[:-1]),
                     pa.array(counts.astype(np.int32)), pa.ListArray.from_arrays(offsets.astype(np.int32), flat)],
                    names=["doc_id", "shard", "before", "n_tokens", "ids"])
                before += int(offsets[-1])

    (documents.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange(shuffle_partitions(documents.sparkSession), "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(to_ids, FILE_SCHEMA)
     .write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES).option("parquet.enable.dictionary", "true")
     .parquet(path))


def positions(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids begin in the whole token stream; reads the counts, not the ids.

    The running sum over files takes one row per file.
    """
    tokens = spark.read.schema(FILE_SCHEMA).parquet(path)
    files = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("size")).collect()
    begin, total = {}, 0
    for shard, size in sorted(files):
        begin[shard], total = total, total + size
    starts = spark.createDataFrame(list(begin.items()), "shard int, shard_start bigint")
    return (tokens.join(F.broadcast(starts), "shard")
            .withColumn("start", F.col("shard_start") + F.col("before")).drop("shard_start"))


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: its position, token count and the crc32 of its ids."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
            crc = [zlib.crc32(flat[a:b].astype("<u4", copy=False)) for a, b in zip(offsets[:-1], offsets[1:])]
            counts = pa.array(np.diff(offsets).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts, pa.array(crc, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return positions(spark, path).select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        sums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_checksums(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, write them and sum up what the files hold."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = output_dir(spark, "token_files")
    write_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", path)
    return checksums(spark, path)
