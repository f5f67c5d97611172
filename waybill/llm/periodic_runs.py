"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it, long enough to hold several periods and not extendable on either
side. Texts of one batch are compressed together into a run-length grammar:
rounds of block compression (a repeated symbol becomes one symbol) and pair
compression (symbols are split into left and right ones by their hash, and every
left symbol joins a right one that follows it) shrink the words until one round
changes nothing. Names of symbols follow from what they stand for, so equal
stretches have equal names and the longest common extension of two positions
is found by stepping over the largest equal symbols of both.

A run with at least ``repeats`` periods covers two neighbouring points of the
grid with that period's spacing. For every period, the points at multiples of
``repeats - 1`` periods are compared with the words one period on; where they
agree, the extensions to both sides are the run. The points of all periods
together number n log n.

Defined results: a NULL text has no words, no runs and an empty collapsed text.
Very long texts are compressed whole; candidates are taken in portions. Columns
other than ``doc_id`` and ``text`` are ignored. Symbols are named by 64-bit
hashes; two different stretches of a batch share a name with a probability below
one in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.textarrays import NOT_SPACE, Texts, mix, slices, span_hashes

MIN_WORDS = 6
REPEATS = 4
#: Candidates that are looked at together.
PORTION = 1 << 20

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_BLOCK, _PAIR = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


class Grammar:
    """A run-length grammar of a sequence of hashes, laid out by position.

    Position ``x`` begins a symbol on the levels 0 to ``top[x]``. Those symbols
    lie at ``at[x]`` onwards in ``name``, ``size`` (words) and ``again`` (how
    often the symbol follows itself from there on, itself included).
    """

    def __init__(self, words: np.ndarray):
        levels, names, starts = [], words, np.arange(len(words), dtype=np.int64)
        idle = 0
        while True:
            ends = np.append(starts[1:], len(words))
            edge = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            again = np.diff(np.append(edge, len(names)))
            left = np.repeat(edge + again, again) - np.arange(len(names))
            levels.append((starts, names, ends - starts, left))
            if len(names) <= 1 or idle > 8:
                break
            before = len(names)
            # Blocks: a symbol that occurs again and again becomes one symbol.
            names = np.where(again > 1, mix(names[edge] * _BLOCK + again.astype(np.uint64)), names[edge])
            starts = starts[edge]
            # Pairs: a left symbol takes in the right symbol behind it.
            right = (mix(names + np.uint64(len(levels))) & np.uint64(1)).astype(bool)
            joined = np.flatnonzero(~right[:-1] & right[1:])
            names = names.copy()
            names[joined] = mix(mix(names[joined] + _PAIR) + names[joined + 1])
            keep = np.ones(len(names), bool)
            keep[joined + 1] = False
            names, starts = names[keep], starts[keep]
            idle = idle + 1 if len(names) == before else 0
        height = np.zeros(len(words), np.int64)
        for begins, *_ in levels:
            height[begins] += 1
        self.top, self.at = height - 1, np.cumsum(height) - height
        total = int(height.sum())
        self.name, self.size = np.empty(total, np.uint64), np.empty(total, np.int64)
        self.again = np.empty(total, np.int64)
        for level, (begins, names, sizes, left) in enumerate(levels):
            where = self.at[begins] + level
            self.name[where], self.size[where], self.again[where] = names, sizes, left

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, for pairs of positions with a < b."""
        length = len(self.top)
        out = np.zeros(len(a), np.int64)
        live, level = np.flatnonzero(b < length), np.zeros(len(a), np.int64)
        while len(live):
            x, y, h = a[live] + out[live], b[live] + out[live], level[live]
            h = np.minimum(h, np.minimum(self.top[x], self.top[y]))
            i, j = self.at[x] + h, self.at[y] + h
            same = self.name[i] == self.name[j]
            out[live] += np.where(same, self.size[i] * np.minimum(self.again[i], self.again[j]), 0)
            level[live] = np.where(same, h + 1, h - 1)
            live = live[(level[live] >= 0) & (b[live] + out[live] < length)]
        return out


def find_runs(words: np.ndarray, first: np.ndarray, last: np.ndarray, min_words: int = MIN_WORDS,
              repeats: int = REPEATS) -> tuple[np.ndarray, ...]:
    """The runs in texts whose words are ``words[first[i]:last[i]]``.

    Returns text, start (within the text), length and period, in that order.
    """
    found = [np.empty((0, 4), np.int64)]
    if len(words) >= min_words:
        onward, backward = Grammar(words), Grammar(words[::-1])
        for text, period, point in _grid(first, last, repeats):
            hit = words[point] == words[point + period]
            text, period, point = text[hit], period[hit], point[hit]
            after = np.minimum(onward.common(point, point + period), last[text] - point - period)
            mirrored = len(words) - point
            before = np.minimum(backward.common(mirrored - period, mirrored), point - first[text])
            length = before + after + period
            long = length >= np.maximum(min_words, repeats * period)
            found.append(np.stack([text, point - before - first[text], length, period], 1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[[3, 2, 1, 0]])]
    # A run also repeats with multiples of its period; the smallest one counts.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return tuple(rows[new].T)


def _grid(first: np.ndarray, last: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, period and position of all candidates, in portions."""
    longest = (last - first) // repeats
    periods = np.concatenate([[0], np.cumsum(longest)])
    step = PORTION
    for begin in range(0, int(periods[-1]), step):
        pair = np.arange(begin, min(begin + step, int(periods[-1])))
        text = np.searchsorted(periods, pair, side="right") - 1
        period = pair - periods[text] + 1
        points = -(-(last[text] - first[text] - period) // ((repeats - 1) * period))
        sums = np.concatenate([[0], np.cumsum(points)])
        cuts = np.searchsorted(sums, np.arange(0, sums[-1], PORTION), side="left").tolist()
        for a, b in zip(cuts, [*cuts[1:], len(pair)]):
            which = np.repeat(np.arange(a, b), points[a:b])
            number = np.arange(len(which)) - (sums[which] - sums[a])
            yield text[which], period[which], first[text[which]] + number * (repeats - 1) * period[which]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first period."""
    words = text.split()
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """All runs of each text, by start and period, and the text with every run cut down to its first period."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch.column(1)):
                yield _search(batch.column(0)[part], texts, min_words, repeats)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, RUNS)


def _search(ids: pa.Array, texts: Texts, min_words: int, repeats: int) -> pa.RecordBatch:
    begins, ends = texts.spans(NOT_SPACE)
    bounds = np.searchsorted(begins, np.append(texts.first, len(texts.buffer)))
    owner, *run = find_runs(span_hashes(texts.buffer, begins, ends), bounds[:-1], bounds[1:], min_words, repeats)
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs = np.stack(run, 1)
    # By start and period; the search orders by start and length.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0], owner))]
    collapsed = [_collapsed(texts.buffer[a:b].tobytes(), runs[i:j])
                 for a, b, i, j in zip(texts.first, texts.last, offsets, offsets[1:])]
    struct = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct),
         pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
