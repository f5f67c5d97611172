"""Hashed word and character n-grams of texts, and labelled samples to train on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.textarrays import NOT_SPACE, Texts, ngram_hashes, slices, span_hashes


def byte_ngrams(buffer: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The bucket of the ``n`` bytes that begin at each position; the last ``n - 1`` positions have none."""
    count = max(0, len(buffer) - n + 1)
    total = np.full(count, n, np.uint32)
    for k in range(n):
        total *= np.uint32(0x01000193)
        total ^= buffer[k:k + count]
    total *= np.uint32(0x9E3779B1)
    return (total >> np.uint32(32 - bits)).astype(np.int64)


def distinct_buckets(texts: Texts, bits: int, words: tuple[int, ...] = (1, 2), chars: tuple[int, ...] = (5,)
                     ) -> Iterator[np.ndarray]:
    """Per text, the distinct buckets of its word n-grams and byte n-grams.

    The line feeds around a text take part in its byte n-grams, so that its
    first and last characters count as such.
    """
    starts, ends = texts.spans(NOT_SPACE)
    owner, hashes = texts.owner(starts), span_hashes(texts.buffer, starts, ends)
    parts = []
    for n in words:
        grams, at = ngram_hashes(hashes, owner, n)
        bounds = np.searchsorted(owner[at], np.arange(len(texts) + 1))
        parts.append(((grams >> np.uint64(64 - bits)).astype(np.int64), bounds[:-1], bounds[1:]))
    for n in chars:
        begin = texts.first - 1
        parts.append((byte_ngrams(texts.buffer, n, bits), begin, np.maximum(begin, texts.last - n + 2)))
    last_seen = np.zeros(1 << bits, np.int32)
    for i in range(len(texts)):
        found = np.concatenate([grams[a[i]:b[i]] for grams, a, b in parts])
        place = np.arange(len(found), dtype=np.int32)
        last_seen[found] = place
        yield found[last_seen[found] == place]


def rows_of(column: pa.Array, bits: int, **kinds) -> list[np.ndarray]:
    """:func:`distinct_buckets` of every text of an Arrow column."""
    return [row for _, texts in slices(column, lower=True) for row in distinct_buckets(texts, bits, **kinds)]


def labelled(labels: DataFrame, limit: int, *columns: str) -> DataFrame:
    """At most ``limit`` labelled ids, spread evenly over all of them, with their labels.

    A document that is labelled more than once has the lowest ``quality`` and
    the highest of every other label. Rows without an id don't count.
    """
    keep = [F.min(c).alias(c) if c == "quality" else F.max(c).alias(c) for c in columns]
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*keep)
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def fetch(rows: DataFrame, count: int) -> pa.Table:
    """Bring about ``count`` rows with texts to the driver, in small parts, ordered by id and text."""
    return rows.repartition(1 + count // 200).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int, *columns: str) -> DataFrame:
    """The texts and labels of :func:`labelled` documents; those without a text don't count."""
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(labelled(labels, limit, *columns)), "doc_id")
