"""Benchmark decontamination: find test items that training documents repeat verbatim.

Documents are indexed shard by shard with suffix arrays over words, and every
suffix of every test item is looked up by binary search. The matches found are
as long as the text stays equal, with their places; documents of which test
items make up a twentieth or more are contaminated.

Words are runs of letters, digits and characters beyond ASCII, compared without
regard to the case of A-Z. An item is matched in windows of 13 words, or as a
whole if it is shorter.

Defined results: NULL texts and items without words match nothing. Repeated
items and rows all count. An item without an id is listed as ``null``. Columns
of the documents other than ``text`` are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.textarrays import ALPHANUMERIC, Texts, pack, slices, span_hashes

WINDOW = 13
#: A document is contaminated when one in so many of its words, or more, lies in a match.
ONE_IN = 20
#: Bytes of documents in one suffix array, and of test items that one pass over the documents looks up.
SHARD_BYTES = 8 << 20
PASS_BYTES = 32 << 20

MATCHES = "array<struct<item_id: string, begin: int, n_words: int>>"


@dataclass
class Items:
    """Test items as one sequence of word codes, in which 0 ends an item.

    ``vocabulary`` holds the hashes of their words in order; a word's code is its place there, from 1.
    """

    ids: list[str]
    vocabulary: np.ndarray
    codes: np.ndarray
    owner: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray


def _sequence(texts: Texts, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vocabulary, the codes of all words with a 0 after each text, and the text of each place.

    A word outside the vocabulary is a 0 as well: every match ends there.
    """
    starts, ends = texts.spans(ALPHANUMERIC)
    hashes, owner = span_hashes(texts.buffer, starts, ends), texts.owner(starts)
    if vocabulary is None:
        vocabulary = np.unique(hashes)
    place = np.arange(len(hashes)) + owner
    codes = np.zeros(len(hashes) + len(texts) + 1, np.int64)
    if len(vocabulary):
        near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        codes[place] = np.where(vocabulary[near] == hashes, near + 1, 0)
    text_of = np.repeat(np.arange(len(texts) + 1), np.append(texts.counts(owner) + 1, 1))
    return vocabulary, codes, text_of


def prepare(ids: list[str], texts: list[bytes]) -> Items:
    vocabulary, codes, owner = _sequence(pack(texts, lower=True))
    sizes = np.bincount(owner, codes > 0, minlength=len(ids)).astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    windows = np.flatnonzero(codes)
    lengths = np.minimum(WINDOW, sizes[owner[windows]])
    fits = windows + lengths <= ends[owner[windows]]
    return Items(ids, vocabulary, codes, owner, windows[fits], lengths[fits])


def suffix_array(codes: np.ndarray, highest: int, depth: int) -> np.ndarray:
    """All places with a code above 0, ordered by the codes of the next ``depth`` places, or up to the next 0.

    The first sort packs several codes into one key. After that, each round
    doubles the number of codes looked at, for places that still have equals.
    """
    at = np.flatnonzero(codes)
    last = len(codes) - 1
    bits = int(highest).bit_length()
    covered = min(63 // bits, depth)
    key = codes[at]
    for k in range(1, covered):
        # Past a 0 nothing counts, so equal beginnings stay equal.
        key = key << bits | np.where(key & ((1 << bits) - 1), codes[np.minimum(at + k, last)], 0)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    breaks = np.flatnonzero(codes == 0)
    run = breaks[np.searchsorted(breaks, at)] - at
    head = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1])[:len(key)], np.arange(len(key)), 0))
    rank = np.zeros(len(codes), np.int64)
    rank[at] = head + 1
    slots = np.arange(len(at))
    while covered < depth:
        slots = slots[run[slots] >= covered]
        if not len(slots):
            break
        part = at[slots]
        key = rank[part] << 32 | rank[np.minimum(part + covered, last)]
        order = np.argsort(key, kind="stable")
        key = key[order]
        at[slots], run[slots] = part[order], run[slots][order]
        head = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), slots, 0))
        rank[at[slots]] = head + 1
        covered *= 2
    return at


def _first(codes: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
           wanted: np.ndarray) -> np.ndarray:
    """For each range of the suffix array, its first suffix whose code at ``depth`` is ``wanted`` or more."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) >> 1
        less = codes[suffixes[middle] + depth] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]


def find(texts: Texts, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and all longest matches as rows (text, item, first word, words)."""
    _, codes, text_of = _sequence(texts, items.vocabulary)
    starts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    n_words = np.diff(starts) - 1
    suffixes = suffix_array(codes, len(items.vocabulary), WINDOW) if len(items.vocabulary) else np.empty(0, np.int64)
    active = np.arange(len(items.windows))
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(suffixes))
    for depth in range(WINDOW):
        active = active[(high[active] > low[active]) & (items.lengths[active] > depth)]
        if not len(active):
            break
        wanted = items.codes[items.windows[active] + depth]
        begin = _first(codes, suffixes, low[active], high[active], depth, wanted)
        high[active] = _first(codes, suffixes, begin, high[active], depth, wanted + 1)
        low[active] = begin
    found = high - low
    window = np.repeat(np.arange(len(found)), found)
    step = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
    place, source = suffixes[low[window] + step], items.windows[window]
    # Windows that follow each other in both the item and the document are one match.
    order = np.lexsort((place, place - source))
    place, source, window = place[order], source[order], window[order]
    new = np.append(True, (np.diff(place) != 1) | (np.diff(source) != 1))[:len(place)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place))[:len(first)] - 1
    text = text_of[place[first]]
    rows = np.stack([text, items.owner[source[first]], place[first] - starts[text],
                     place[last] - place[first] + items.lengths[window[last]]], axis=1)
    return n_words, rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]


def _blocks(items: DataFrame, size: int = PASS_BYTES) -> Iterator[Items]:
    """The test items in blocks of about ``size`` bytes; one block, empty or not, at least."""
    ids, texts, held = [], [], 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")), "text").toLocalIterator():
        text = (row[1] or "").encode()
        if held and held + len(text) > size:
            yield prepare(ids, texts)
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(text)
        held += len(text)
    yield prepare(ids, texts)


def _hit(matches: list[dict]) -> int:
    """Words inside at least one match."""
    total = reached = 0
    for begin, end in sorted((m["begin"], m["begin"] + m["n_words"]) for m in matches):
        total += max(0, end - max(begin, reached))
        reached = max(reached, end)
    return total


def overlaps(documents: DataFrame, items: DataFrame, keep: list[str], pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Match every document with every test item.

    Returns ``document`` (a struct of the columns ``keep``), ``n_words``,
    ``n_hit`` (words inside matches) and ``matches`` (item, first word, number
    of words). Items beyond ``pass_bytes`` take further passes over the
    documents, so no task holds more of them than that.
    """
    sc = documents.sparkSession.sparkContext
    blocks = [sc.broadcast(block) for block in _blocks(items, pass_bytes)]
    out = documents.select(F.struct(*[documents[c] for c in keep]).alias("document"), documents["text"].alias("text"),
                           F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                           F.array().cast(MATCHES).alias("matches"))
    for k, block in enumerate(blocks):
        out = out.mapInArrow(_matcher(block, k == len(blocks) - 1), out.schema)
    return out.drop("text")


def _matcher(block, last: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value
        for batch in batches:
            matches = batch.column(4).to_pylist()
            words = [np.empty(0, np.int64)]
            for part, texts in slices(batch.column(1), SHARD_BYTES, lower=True):
                n_words, rows = find(texts, items)
                words.append(n_words)
                for text, item, begin, size in rows.tolist():
                    matches[part.start + text].append({"item_id": items.ids[item], "begin": begin, "n_words": size})
            text = pa.nulls(batch.num_rows, pa.string()) if last else batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), text, pa.array(np.concatenate(words)),
                 pa.array([_hit(m) if m else 0 for m in matches], pa.int64()),
                 pa.array(matches, batch.schema.field(4).type)], names=batch.schema.names)

    return match


#: Whether a row of :func:`overlaps` is contaminated.
CONTAMINATED = f"n_hit > 0 and {ONE_IN} * n_hit >= n_words"


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return overlaps(documents, items, documents.columns).where(~F.expr(CONTAMINATED)).select("document.*")


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark items, which items, and whether it is contaminated."""
    found = overlaps(spark.read.parquet(f"{base_dir}/documents.parquet"),
                     spark.read.parquet(f"{base_dir}/benchmark.parquet"), ["doc_id"])
    ids = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select("document.doc_id", "n_words", "n_hit", F.size(ids).cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        F.expr(CONTAMINATED).alias("contaminated"), "matches")
