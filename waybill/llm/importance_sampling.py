"""Quality classifier by importance resampling.

Two generative models of hashed word n-grams, one of target documents and one
of all documents, give each document a weight: how much likelier the target
model makes it. A sample in proportion to the weights is drawn by adding Gumbel
noise to the logarithms and taking the highest; documents outside the sample
are rejected.

The size of the sample follows from the weights: a document counts in full once
its weight reaches ``e ** -slack``, and in proportion below that. So documents
like the target stay, and the sample holds as many others as their weights
allow.

New words make any document a little less like the target, and in a long one
that adds up. So the sum over a document's n words and pairs is scaled by
L / (L + n): it grows with the length at first, and approaches that of L average
ones. L is the number at which target documents that the model wasn't trained on
keep their place.

Defined results: a NULL or empty text has weight 1. Equal rows are drawn or
rejected together. Without target documents all weights are 1 and everything
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.features import labelled
from waybill.llm.textarrays import ALPHANUMERIC, NOT_SPACE, Texts, ngram_hashes, slices, span_hashes
from waybill.session import cut_lineage

BITS = 14
#: Labelled documents that the target model reads at most.
MAX_TARGET = 50_000
#: How far below 0 the logarithm of a weight may be before a document counts for less than one.
SLACK = 5.0
#: One in so many target documents is held out of the target model.
HELD_OUT = 5
#: Share of held-out documents that may be worse than half the slack, as labels can be wrong.
MISLABELLED = 0.02
#: Share of the target's words that the prior of its model counts for, so a corpus of any size is judged alike.
PRIOR = 0.4
SEED = 20

#: Letters and digits, other visible characters, and white space fall into classes of their own.
KINDS = ALPHANUMERIC.astype(np.int8) + NOT_SPACE


@dataclass
class Model:
    """Per bucket, the logarithm of its share in good documents over that in all; and the length L of the scaling."""

    ratios: np.ndarray
    length: float = np.inf

    def weigh(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of each text's weight, and its number of words and pairs."""
        found, owner = buckets(texts)
        sizes = texts.counts(owner)
        return texts.counts(owner, self.ratios[found]) / (1 + sizes / self.length), sizes


def buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, marks and pairs of neighbours, and the text of each."""
    kind = KINDS[texts.buffer]
    edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    inside = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    owner, hashes = texts.owner(starts), span_hashes(texts.buffer, starts, ends)
    pairs, at = ngram_hashes(hashes, owner, 2)
    found = np.concatenate([hashes, pairs]) >> np.uint64(64 - BITS)
    return found.astype(np.int64), np.concatenate([owner, owner[at]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        target = np.array(batch.column(1).to_pylist(), bool)
        for part, texts in slices(batch.column(0), lower=True):
            found, owner = buckets(texts)
            total[0] += np.bincount(found, minlength=1 << BITS)
            total[1] += np.bincount(found[target[part][owner]], minlength=1 << BITS)
    used = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                     names=["bucket", "every", "target"])


def train(documents: DataFrame, labels: DataFrame, max_target: int = MAX_TARGET) -> Model:
    """The model that tells good documents from all documents."""
    good = labelled(labels, max_target, "quality").where("quality = 1").select(
        "doc_id", (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) != 0).alias("good"))
    rows = documents.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
    counts = (rows.select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(_count, "bucket bigint, every bigint, target bigint")
              .groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("target").alias("target")).toArrow())
    total = np.zeros((2, 1 << BITS))
    total[:, counts["bucket"].to_numpy()] = [counts["every"].to_numpy(), counts["target"].to_numpy()]
    if not total[1].any():
        return Model(np.zeros(1 << BITS))
    every = (total[0] + 1) / (total[0] + 1).sum()
    # The share in all documents serves as the prior, so that a bucket without evidence weighs nothing.
    prior = PRIOR * total[1].sum()
    target = (total[1] + every * prior) / (total[1].sum() + prior)
    model = Model(np.log(target / every))
    held = documents.select("doc_id", "text").join(F.broadcast(good.where("not good")), "doc_id")
    model.length = longest(held.select("text"), model)
    return model


def longest(held: DataFrame, model: Model) -> float:
    """The length at which the texts of ``held`` weigh at least half the slack, but for mislabelled ones."""

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0), lower=True):
                weights, sizes = model.weigh(texts)
                low = weights < -SLACK / 2
                out = np.full(len(texts), np.inf)
                out[low] = SLACK / 2 * sizes[low] / (-weights[low] - SLACK / 2)
                yield pa.RecordBatch.from_arrays([pa.array(out)], names=["length"])

    found = np.sort(held.mapInArrow(limits, "length double").toArrow()["length"].to_numpy())
    return float(found[int(MISLABELLED * len(found))]) if len(found) else np.inf


def weigh(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with ``log_weight`` and the noisy ``draw`` in a struct ``sampling`` beside their columns' struct."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"),
                            F.lit(0.0).alias("log_weight"))
    at = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.empty(0)]
            for _, texts in slices(batch.column(0).field(at), lower=True):
                out.append(shared.value.weigh(texts)[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out))],
                                             names=["document", "log_weight"])

    return rows.mapInArrow(score, rows.schema).withColumn(
        "draw", F.col("log_weight") + gumbel(F.xxhash64(F.lit(SEED), "document.doc_id")))


def gumbel(bits: Column) -> Column:
    """Gumbel noise from a hash, so that a task that runs again draws the same."""
    return -F.log(-F.log((F.pmod(bits, F.lit(1 << 50)) + 0.5) / float(1 << 50)))


def highest(values: DataFrame, k: int, bins: int = 4096, few: int = 10_000) -> float:
    """The ``k``-th highest value of a one-column table, found by counting in ever finer bins."""
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / bins
        rows = values.where(column.between(low, high))
        if width <= abs(high) * 1e-15:
            return low
        place = F.least(F.floor((column - low) / width), F.lit(bins - 1))
        for bin_, count in sorted(rows.groupBy(place).count().collect(), reverse=True):
            if k <= count:
                break
            k -= count
        inside = rows.where(place == bin_)
        if count <= few:
            return sorted((r[0] for r in inside.collect()), reverse=True)[k - 1]
        low, high = inside.agg(F.min(column), F.max(column)).first()


def resample(documents: DataFrame, model: Model, slack: float = SLACK) -> DataFrame:
    """Every document as a struct with its ``log_weight``, its ``draw`` and whether it is in the sample (``kept``)."""
    weighed = weigh(documents, model)
    draws = cut_lineage(weigh(documents.select("doc_id", "text"), model).select("draw", "log_weight"))
    size = draws.agg(F.sum(F.exp(F.least(F.col("log_weight") + slack, F.lit(0.0))))).first()[0] or 0
    limit = highest(draws.select("draw"), max(1, round(size))) if size else 0.0
    return weighed.withColumn("kept", F.col("draw") >= limit)


def keep_sampled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents in the sample, with all their columns."""
    return resample(documents, train(documents, labels)).where("kept").select("document.*")


def importance_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weight of every document and whether it is in the sample."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return resample(documents, train(documents, labels)).select("document.doc_id", "log_weight", "draw", "kept")
