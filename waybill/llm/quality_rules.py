"""Quality rules: text measures with fixed limits and a trained verdict.

A document passes if its measures are within limits and a classifier finds it
good. The classifier is a logistic regression on hashed word and character
n-grams, trained on labelled documents; its scores are calibrated to
probabilities on labelled documents that training didn't see, so that fixed
thresholds keep their meaning. A second classifier tells toxic documents.

Defined results: a NULL text counts as empty and fails the limits. Equal texts
get equal results. Without labelled documents of both kinds a classifier
rejects nothing. Input columns other than ``doc_id`` and ``text`` are ignored
by :func:`measure` and kept by :func:`keep_good`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import linear
from waybill.llm.features import distinct_buckets, labelled_sample, rows_of
from waybill.llm.textarrays import (NOT_SPACE, Texts, byte_class, ngram_hashes, seen_before, slices, span_hashes,
                                    with_owner)

BITS = 20
#: Fewest words of a document, and the highest share of words inside repeated 3-word windows, in percent.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Reject a document when the calibrated probability of being bad or toxic is above this.
BAD_ABOVE = 0.5
TOXIC_ABOVE = 0.5
#: Labelled documents that training reads at most.
MAX_LABELLED = 10_000

SYMBOLS = byte_class(b"#*$%&|<>")
NOT_LINE_FEED = ~byte_class(b"\n")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, bad_probability double, "
          "toxic_probability double")


@dataclass
class Verdict:
    """Weights per bucket and the calibration of one classifier."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _fit(rows: list[np.ndarray], positive: np.ndarray) -> Verdict:
    """Train on four fifths of the rows and calibrate on the rest."""
    held = np.arange(len(rows)) % 5 == 0
    if min(positive[held].sum(), positive[~held].sum(), (~positive[held]).sum(), (~positive[~held]).sum()) == 0:
        return Verdict(np.zeros(1 << BITS, np.float32), 0.0, 0.0, -30.0)
    weights, bias = linear.fit([r for r, h in zip(rows, held) if not h], positive[~held], 1 << BITS)
    scores = np.array([weights[r].sum() + bias for r, h in zip(rows, held) if h])
    return Verdict(weights, bias, *linear.calibrate(scores, positive[held]))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The verdicts on bad and on toxic documents, one row each, from all labelled documents."""
    parts = list(batches)
    if not parts:
        return
    sample = pa.Table.from_batches(parts).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    rows = rows_of(sample["text"].combine_chunks(), BITS)
    bad = np.array([q == 0 for q in sample["quality"].to_pylist()], bool)
    toxic = np.array([t == 1 for t in sample["toxic"].to_pylist()], bool)
    for v in (_fit(rows, bad), _fit(rows, toxic)):
        yield pa.RecordBatch.from_pylist(
            [{"weights": v.weights.tobytes(), "bias": v.bias, "slope": v.slope, "offset": v.offset}])


def train(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[Verdict, Verdict]:
    """Classifiers of bad and of toxic documents, from ``labels`` (doc_id, quality 0 or 1, toxic 0 or 1).

    One task trains on the at most ``max_labelled`` documents; only the weights
    reach the driver.
    """
    fitted = (labelled_sample(documents, labels, max_labelled, "quality", "toxic").repartition(1)
              .mapInArrow(_train, "weights binary, bias double, slope double, offset double").collect())
    if not fitted:
        return _fit([], np.zeros(0, bool)), _fit([], np.zeros(0, bool))
    bad, toxic = (Verdict(np.frombuffer(bytes(r.weights), np.float32), r.bias, r.slope, r.offset) for r in fitted)
    return bad, toxic


def text_measures(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text: words are runs without white space, lines end at line feeds.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside 3-word windows that the text has twice
    or more often.
    """
    starts, ends = texts.spans(NOT_SPACE)
    owner, buffer = texts.owner(starts), texts.buffer
    characters = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    windows, at = ngram_hashes(span_hashes(buffer, starts, ends), owner, 3)
    repeated = at[seen_before(with_owner(windows, owner[at]))]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[repeated + k] = True
    begin, end = texts.spans(NOT_LINE_FEED)
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[worded], end[worded]
    of_line = texts.owner(begin)
    distinct = np.unique(with_owner(span_hashes(buffer, begin, end), of_line), return_index=True)[1]
    return {
        "n_words": texts.counts(owner),
        "word_chars": texts.counts(owner, characters[ends] - characters[starts]).astype(np.int64),
        "n_symbols": texts.counts(texts.owner(np.flatnonzero(SYMBOLS[buffer]))),
        "n_dup_lines": texts.counts(of_line) - texts.counts(of_line[distinct]),
        "n_repeat_words": texts.counts(owner[covered]),
    }


def _judged(column: pa.Array, verdicts: tuple[Verdict, Verdict]) -> dict[str, np.ndarray]:
    weights = np.stack([v.weights for v in verdicts], axis=1)
    parts, scores = [], []
    for _, texts in slices(column):
        scores += [weights[row].sum(axis=0, dtype=np.float64) for row in distinct_buckets(texts.lower(), BITS)]
        out = text_measures(texts)
        out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                              | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"]))
        parts.append(out)
    out = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    for k, (name, v) in enumerate(zip(("bad_probability", "toxic_probability"), verdicts)):
        out[name] = linear.probability(np.array([s[k] for s in scores]) + v.bias, v.slope, v.offset)
    out["kept"] = ~out["base_failed"] & (out["bad_probability"] <= BAD_ABOVE)
    return out


def measure(documents: DataFrame, verdicts: tuple[Verdict, Verdict]) -> DataFrame:
    """One row per document: its measures, whether they break a limit, and the verdict."""
    shared = documents.sparkSession.sparkContext.broadcast(verdicts)
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = {"doc_id": batch.column(0)} | _judged(batch.column(1), shared.value)
                yield pa.RecordBatch.from_pydict({n: out[n] for n in names})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(judge, SCHEMA)


def keep_good(documents: DataFrame, verdicts: tuple[Verdict, Verdict]) -> DataFrame:
    """The documents within all limits that are neither bad nor toxic, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(verdicts)
    at = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = _judged(batch.column(at), shared.value)
                yield batch.filter(pa.array(out["kept"] & (out["toxic_probability"] <= TOXIC_ABOVE)))

    return documents.mapInArrow(choose, documents.schema)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every document, trained on the labelled ones."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return measure(documents, train(documents, labels))
