"""Words and n-grams of a batch of texts as flat numpy arrays.

A batch of texts becomes one byte buffer. Words are spans of that buffer, and
every word or n-gram has a 64-bit hash that depends only on its bytes, so
hashes agree between tasks, executors and runs. With 64 bits, a billion
different n-grams collide with a probability of about 3%.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Batches are worked through in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_class(members: bytes | range, *more: range) -> np.ndarray:
    """A table of 256 booleans, true for the given byte values."""
    table = np.zeros(256, bool)
    for part in (members, *more):
        table[list(part)] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class(b" ", range(9, 14))
#: ASCII digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Texts:
    """Texts of one slice: ``buffer`` holds them one after another, each followed by a line feed.

    Text ``i`` lies in ``buffer[first[i]:last[i]]``.
    """

    buffer: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __len__(self) -> int:
        return len(self.first)

    def spans(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes in the class ``member``; no run crosses two texts."""
        inside = member[self.buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        return edges[0::2], edges[1::2]

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.buffer], self.first, self.last)

    def owner(self, starts: np.ndarray) -> np.ndarray:
        """The index of the text in which each position lies."""
        return np.searchsorted(self.first, starts, side="right") - 1

    def counts(self, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Per text, the number of entries of ``owner``, or the sum of their weights."""
        return np.bincount(owner, weights, minlength=len(self))


def pack(texts: list[bytes], lower: bool = False) -> Texts:
    # The leading line feed lets every run of bytes begin with an edge.
    buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    last = np.cumsum(lengths + 1)
    return Texts(LOWER[buffer] if lower else buffer, last - lengths, last)


def slices(column: pa.Array, size: int = SLICE_BYTES, lower: bool = False) -> Iterator[tuple[slice, Texts]]:
    """The texts of an Arrow column in order, in slices of about ``size`` bytes; NULL counts as empty.

    A text longer than ``size`` forms a slice of its own and stays whole.
    """
    raw = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    begin = held = 0
    for i, text in enumerate(raw):
        if held and held + len(text) > size:
            yield slice(begin, i), pack(raw[begin:i], lower)
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(raw):
        yield slice(begin, len(raw)), pack(raw[begin:], lower)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
            steps = np.full(n + n // 4, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: int = 1 << 17) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap.

    Differences of a running polynomial give all hashes of a chunk at once.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + chunk, side="right")))
        part = buffer[base:ends[j - 1]]
        up, down = _power(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:len(part)], out=total[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(out)


def ngram_hashes(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each run begins among the words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = mix(total + hashes[k:k + count])
    at = np.flatnonzero(owner[:count] == owner[n - 1:])
    return total[at], at


def seen_before(keys: np.ndarray) -> np.ndarray:
    """For each key, whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def with_owner(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only within the same text."""
    return mix(keys ^ (owner.astype(np.uint64) * np.uint64(_FACTOR)))
