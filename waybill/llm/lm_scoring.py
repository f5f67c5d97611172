"""Language-model scores of documents.

The model is a backoff automaton. Its states are the root and every pair of
words after which some word was seen at least twice. From a pair, a failure arc
with the probability mass that discounting leaves leads to the root, where every
word has its smoothed frequency; the words seen after the pair have arcs of
their own, which add their discounted frequency to that. So the probabilities of
all words sum to 1 in every state. A text is read once from left to right: the
state follows from the last two words, and each step adds the logarithm of its
probability.

Both the counts and the arcs grow with the corpus, so no task holds them all.
Documents are packed into blocks of bounded size. Each block asks for the
n-grams that it contains, once each, however often it has them; requests meet
by n-gram, where counts are summed and arcs are weighed; and every block gets
back the part of the automaton that its texts can reach.

Defined results: a NULL text counts as empty and consists of the end token.
Equal texts get equal scores. Columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.language_id import fold
from waybill.llm.textarrays import NOT_SPACE, mix, pack, span_hashes
from waybill.session import cut_lineage

#: Text in one block; a longer document forms a block of its own.
BLOCK_BYTES = 12 << 20
#: N-grams are summed up by bucket; there is one bucket for so many blocks.
BLOCKS_PER_BUCKET = 2
#: Added to every count at the root, and taken from every count on an arc.
ADDED, DISCOUNT = 0.5, 0.75
#: Times a word must follow a pair to get an arc.
LEAST = 2
END, START = np.uint64(1), np.uint64(2)
#: Texts and answers are stored and sent, so they are worth some more time to compress; keys hardly get smaller.
LEVEL = 5
#: Stands for a missing id inside a block.
NO_ID = -(1 << 63)
#: Bits of an n-gram's key that tell its pair, and those that tell the word after it.
PAIR_BITS, WORD_BITS = 40, 24

BLOCKS = "block bigint, doc_id binary, trains binary, sizes binary, text binary, raw_size bigint"
REQUESTS = "bucket int, block bigint, n_words bigint, n_triples bigint, words binary, triples binary"
REPLIES = "bucket int, block bigint, tokens bigint, vocabulary bigint, words binary, kinds binary, triples binary"
SCHEMA = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def _squeeze(data: bytes | np.ndarray, level: int = LEVEL) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(memoryview(data).cast("B"), asbytes=True)


def _columns(array: np.ndarray) -> np.ndarray:
    """The first bytes of all values, then their second bytes, and so on: alike bytes lie together."""
    return array.view(np.uint8).reshape(-1, array.itemsize).T.ravel()


def _spread(data: bytes, count: int, kind: type) -> np.ndarray:
    size = count * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True), kind)


def _pack_keys(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys as the steps between them, and their counts, by column of bytes."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return _squeeze(np.concatenate([_columns(steps), _columns(counts.astype(np.uint32))]), level=1)


def _unpack_keys(data: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    columns = _spread(data, 12 * count, np.uint8).reshape(12, count)
    steps = np.ascontiguousarray(columns[:8].T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64), np.ascontiguousarray(columns[8:].T).view(np.uint32).ravel()


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    ids, trains, texts, held = [], [], [], 0

    def block() -> pa.RecordBatch:
        raw = b"".join(texts)
        row = [number, np.array(ids, np.int64).tobytes(), np.array(trains, bool).tobytes(),
               np.fromiter(map(len, texts), np.int64, len(texts)).tobytes(),
               _squeeze(raw), len(raw)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=[x.split()[0] for x in BLOCKS.split(", ")])

    for batch in batches:
        for doc_id, train, text in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1),
                                                                 batch.column(2).cast(pa.binary())))):
            text = text or b""
            if ids and held + len(text) > BLOCK_BYTES:
                yield block()
                number += 1
                ids, trains, texts, held = [], [], [], 0
            ids.append(NO_ID if doc_id is None else doc_id)
            trains.append(train)
            texts.append(text)
            held += len(text)
    if ids:
        yield block()


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct keys, and the place of every key among them."""
    found, place = np.unique(keys, return_inverse=True)
    return found, place.astype(np.int32)


class Tokens:
    """The tokens of a block: their documents, their distinct words, and their distinct triples of words."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["doc_id"], np.int64)
        self.trains = np.frombuffer(row["trains"], bool)
        raw = pa.decompress(row["text"], decompressed_size=row["raw_size"], codec="zstd", asbytes=True)
        ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
        texts = pack([raw[a:b] for a, b in zip(np.append(0, ends[:-1]), ends)], lower=True)
        del raw
        starts, stops = texts.spans(NOT_SPACE)
        owner = texts.owner(starts)
        counts = texts.counts(owner) + 1
        last = np.cumsum(counts) - 1
        hashes = np.full(int(counts.sum()), END)
        hashes[np.arange(len(starts)) + owner] = span_hashes(texts.buffer, starts, stops)
        del texts, starts, stops, owner
        first = last - counts + 1
        before = np.append(START, hashes[:-1])
        before[first] = START
        earlier = np.append(START, before[:-1])
        earlier[first] = START
        triples = mix(mix(earlier) + before) >> np.uint64(64 - PAIR_BITS) << np.uint64(WORD_BITS)
        triples |= hashes >> np.uint64(64 - WORD_BITS)
        del earlier, before
        self.owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.words, self.word_of = _distinct(hashes)
        del hashes
        self.triples, self.triple_of = _distinct(triples)

    def __len__(self) -> int:
        return len(self.ids)


def _cuts(keys: np.ndarray, buckets: int, bits: int, low: int) -> np.ndarray:
    """Where each bucket's share of ascending keys begins; all keys that agree but for ``low`` bits share a bucket."""
    edges = np.array([(b << (bits - low)) // buckets << low for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _ask(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(row)
                learned = tokens.trains[tokens.owner]
                words = np.bincount(tokens.word_of[learned], minlength=len(tokens.words))
                triples = np.bincount(tokens.triple_of[learned], minlength=len(tokens.triples))
                a, b = _cuts(tokens.words, buckets, 64, 0), _cuts(tokens.triples, buckets, PAIR_BITS + WORD_BITS, WORD_BITS)
                yield pa.RecordBatch.from_pylist([
                    {"bucket": k, "block": row["block"], "n_words": a[k + 1] - a[k], "n_triples": b[k + 1] - b[k],
                     "words": _pack_keys(tokens.words[a[k]:a[k + 1]], words[a[k]:a[k + 1]]),
                     "triples": _pack_keys(tokens.triples[b[k]:b[k + 1]], triples[b[k]:b[k + 1]])}
                    for k in range(buckets)], schema=_arrow(REQUESTS))

    return ask


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _sum_up(requests: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all requests, their summed counts, and the place of every requested key among them."""
    keys, place = np.unique(np.concatenate([k for k, _ in requests]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([c for _, c in requests]), len(keys)), place


def weigh_arcs(triples: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each triple, the probability that its own arc adds, and the weight of its pair's failure arc.

    A pair without arcs is no state: its triples get 0 and 1, as the step begins at the root.
    """
    if not len(triples):
        return np.empty((2, 0), np.float32)
    new = np.append(True, np.diff(triples >> np.uint64(WORD_BITS)) != 0)
    pair, heads = np.cumsum(new) - 1, np.flatnonzero(new)
    seen = np.maximum(np.add.reduceat(counts, heads), 1)
    arcs = np.where(counts >= LEAST, counts - DISCOUNT, 0) / seen[pair]
    return np.stack([arcs, (1 - np.add.reduceat(arcs, heads))[pair]]).astype(np.float32)


def _pack_arcs(arcs: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct pairs of weights, the most frequent first, and the number of each triple's pair among them."""
    kinds, place, times = np.unique(np.ascontiguousarray(arcs.T).view(np.uint64).ravel(), return_inverse=True,
                                    return_counts=True)
    order = np.argsort(-times, kind="stable")
    number = np.empty(len(kinds), np.uint32)
    number[order] = np.arange(len(kinds), dtype=np.uint32)
    return _squeeze(kinds[order]), _squeeze(_columns(number[place]))


def _unpack_arcs(kinds: bytes, triples: bytes) -> np.ndarray:
    """Undo :func:`_pack_arcs`, with one row per triple."""
    return np.frombuffer(_open(kinds), np.float32).reshape(-1, 2)[_numbers(triples)]


def _answer(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    _, counts, place = _sum_up([_unpack_keys(r["words"], r["n_words"]) for r in rows])
    triples, seen, triple_place = _sum_up([_unpack_keys(r["triples"], r["n_triples"]) for r in rows])
    words, arcs = counts[place].astype(np.uint32), weigh_arcs(triples, seen)[:, triple_place]
    out, a, b = [], 0, 0
    for k, r in enumerate(rows):
        kinds, numbers = _pack_arcs(arcs[:, b:b + r["n_triples"]])
        out.append({"bucket": r["bucket"], "block": r["block"], "tokens": 0 if k else int(counts.sum()),
                    "vocabulary": 0 if k else int((counts > 0).sum()), "kinds": kinds, "triples": numbers,
                    "words": _squeeze(_columns(words[a:a + r["n_words"]]))})
        a, b = a + r["n_words"], b + r["n_triples"]
    return pa.Table.from_pylist(out, schema=_arrow(REPLIES))


def _score(total: int, vocabulary: int):
    """Walk the texts of a block through its part of the automaton."""

    def score(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        parts = []
        answers = sorted(replies.to_pylist(), key=lambda r: r["bucket"])
        for row in blocks.to_pylist():
            tokens = Tokens(row)
            counts = np.concatenate([_numbers(r["words"]) for r in answers])[tokens.word_of]
            own, left = np.concatenate([_unpack_arcs(r["kinds"], r["triples"]) for r in answers])[tokens.triple_of].T
            share = (counts + ADDED) / (total + ADDED * (vocabulary + 1))
            root, steps = np.log10(share), np.log10(own + left * share)
            per_text = lambda values=None: np.bincount(tokens.owner, values, len(tokens))
            parts.append(pa.table({
                "doc_id": pa.array(tokens.ids, mask=tokens.ids == NO_ID), "held_out": ~tokens.trains, "n_tokens": per_text(),
                "n_known": per_text(counts > 0).astype(np.int64), "train_tokens": np.full(len(tokens), total),
                "base_score": per_text(root), "score": per_text(steps)}))
        return pa.concat_tables(parts)

    return score


def _open(data: bytes) -> bytes:
    """Undo :func:`_squeeze` for data of unknown size."""
    with pa.CompressedInputStream(pa.BufferReader(data), "zstd") as stream:
        return stream.read()


def _numbers(data: bytes) -> np.ndarray:
    """32-bit numbers that were stored by column of bytes."""
    return np.ascontiguousarray(np.frombuffer(_open(data), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def score_documents(documents: DataFrame) -> DataFrame:
    """Score ``documents`` (doc_id, text, trains) with a model of those that have ``trains`` true.

    ``base_score`` is the logarithm to base 10 of the text's probability by
    smoothed word frequencies alone, ``score`` that of the whole automaton.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("trains", F.lit(False)), "text")
    blocks = cut_lineage(rows.mapInArrow(_to_blocks, BLOCKS))
    buckets = max(1, -(-blocks.count() // BLOCKS_PER_BUCKET))
    requests = blocks.mapInArrow(_ask(buckets), REQUESTS)
    replies = cut_lineage(requests.groupBy("bucket").applyInArrow(_answer, REPLIES))
    total, vocabulary = replies.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    return (blocks.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(_score(total or 0, vocabulary or 0), SCHEMA))


def lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them; the rest is held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return score_documents(documents.select("doc_id", "text", (fold(F.col("doc_id")) != 1).alias("trains")))
