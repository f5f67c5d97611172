"""Main text of web pages.

A page's block elements form a tree, together with those inside a line whose
names speak of adverts or actions. Each is part of the main text or not; what
speaks for either are its tag, the words in its class, id and role, and how
much of its text is links, and it tends to agree with the element around it.
These potentials are trained on labelled pages. Messages passed up and down the
tree then give every element's probability given the whole page, so a
paragraph counts by where it stands. All pages of a batch form one forest and
are worked out together.

Defined results: the text of each block has character references decoded and
white space turned into single spaces; blocks are joined by line feeds in page
order. Scripts, styles, controls and markup are never text. A page that is
NULL, empty or without main text gives an empty text. Damaged markup is read as
far as possible: what is never closed ends with the element around it, and a
control or other silent element already where the next block begins. Only an
unclosed script, style, textarea, title or comment, and a tag without its
closing bracket, last to the end of the page. Elements nested deeper than
:data:`DEEPEST` count as children of the one at that depth, so the time for a
page grows with its length alone. Columns other than those named are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.labelled_pages import PAGES

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements whose content isn't text of the page: those that hold no markup, and others.
RAW = "script|style|textarea|title"
SILENT = frozenset("noscript template svg math iframe object canvas audio video select button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Purposes for which an element inside a line is judged by itself.
INLINE = frozenset((".advert", ".action"))
#: How deep a page's tree gets; browsers stop at the same depth.
DEEPEST = 512
#: Elements that end when one of these begins right inside them; ``p`` ends with any block.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}

_ATTRIBUTES = r"""(?>"[^"]*"|'[^']*'|[^>])*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_MARK = re.compile(r'data-main="([01])"')

#: Beginnings of words in class, id and role that tell what an element is for.
PURPOSES = {
    "menu": "nav menu breadcrumb toc pagination pager tabs toolbar",
    "frame": "header masthead banner footer copyright imprint contentinfo",
    "side": "sidebar aside widget related recommend popular archive complementary",
    "reader": "comment reply replies discussion disqus respond feedback",
    "advert": "ad ads advert advertisement sponsor promo outbrain taboola",
    "notice": "cookie consent notice alert popup modal overlay dialog gdpr paywall",
    "action": "share social subscribe newsletter login signup search form",
    "main": "article content post entry story main body text page",
}
_WHOLE = {"ad", "ads", "nav", "toc", "form", "text", "page", "body", "main", "post"}


@dataclass
class Forest:
    """Elements of many pages. ``parent`` is -1 for roots.

    ``texts`` has each block of text in page order: its page, and its parts with the element that each stands in.
    """

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    traits: list[tuple[str, ...]] = field(default_factory=list)
    marks: list[bool] = field(default_factory=list)
    length: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    texts: list[tuple[int, list[tuple[int, str]]]] = field(default_factory=list)

    def add(self, parent: int, tag: str, attributes: str) -> int:
        mark = _MARK.search(attributes) if "data-main" in attributes else None
        if parent >= 0 and self.depth[parent] == DEEPEST:
            parent = self.parent[parent]
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.traits.append(traits(tag, attributes) if attributes else (tag,))
        self.marks.append(mark[1] == "1" if mark else parent >= 0 and self.marks[parent])
        self.length.append(0)
        self.linked.append(0)
        return len(self.parent) - 1


@cache
def _purpose(word: str) -> str | None:
    for purpose, beginnings in PURPOSES.items():
        if any(word == b if b in _WHOLE else word.startswith(b) for b in beginnings.split()):
            return purpose
    return None


def traits(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag of an element and the purposes that its names tell."""
    words = re.findall(r"[a-z]+", " ".join("".join(m) for m in _NAMES.findall(attributes)).lower())
    return (tag, *sorted({f".{p}" for p in map(_purpose, words) if p}))


def _silent_ends(tags: list[re.Match], size: int) -> dict[int, tuple[int, int]]:
    """For each start of a silent element, by its place in ``tags``, the tag and the character where reading goes on.

    That is behind its end tag or, without one, at the next block's tag or the end of the page, which has ``size``.
    """
    waiting: dict[str, list[int]] = {}
    ends: dict[int, tuple[int, int]] = {}
    for k, found in enumerate(tags):
        tag = found[3] and found[3].lower()
        if tag in SILENT:
            if found[2]:
                if waiting.get(tag):
                    ends[waiting[tag].pop()] = k + 1, found.end()
            elif tag not in ("svg", "math") or not found[4].endswith("/"):
                waiting.setdefault(tag, []).append(k)
    unclosed = {k for places in waiting.values() for k in places}
    if unclosed:
        block = len(tags), size
        for k in range(len(tags) - 1, -1, -1):
            if k in unclosed:
                ends[k] = block
            elif tags[k][3] and tags[k][3].lower() in BLOCKS:
                block = k, tags[k].start()
    return ends


class OpenElements:
    """The elements around the place that is being read, the innermost last, with their numbers in the forest."""

    def __init__(self, root: int):
        self.tags, self.numbers = [""], [root]
        self.blocks = [""]
        self.count: Counter[str] = Counter()

    def begin(self, tag: str, number: int) -> None:
        self.tags.append(tag)
        self.numbers.append(number)
        self.count[tag] += 1
        if tag in BLOCKS:
            self.blocks.append(tag)

    def end(self, tag: str) -> None:
        """End the innermost element of this kind, if there is one, and all inside it."""
        while self.count[tag]:
            self.numbers.pop()
            last = self.tags.pop()
            self.count[last] -= 1
            if last in BLOCKS:
                self.blocks.pop()
            if last == tag:
                return


def parse(page: int, html: str, forest: Forest) -> None:
    """Add the elements and texts of a page to the forest."""
    around = OpenElements(forest.add(-1, "", ""))
    pieces: list[tuple[int, str]] = []
    links = at = 0

    def say(text: str) -> None:
        if text:
            element = around.numbers[-1]
            pieces.append((element, text))
            size = len(text.strip())
            forest.length[element] += size
            if links:
                forest.linked[element] += size

    def end_block() -> None:
        if pieces:
            forest.texts.append((page, pieces.copy()))
            pieces.clear()

    tags = list(_MARKUP.finditer(html))
    silent, resume = _silent_ends(tags, len(html)), 0
    for place, found in enumerate(tags):
        if place < resume:
            continue
        say(html[at:found.start()])
        at = found.end()
        if place in silent:
            resume, at = silent[place]
            continue
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag not in BLOCKS:
            if tag == "a":
                links = 0 if found[2] else 1
            if tag == "br":
                pieces.append((around.numbers[-1], " "))
            elif tag == "hr":
                end_block()
            elif found[2]:
                # What a block inside it leaves open, an element of a line can't end.
                if around.count[tag] and around.tags[-1] not in BLOCKS:
                    around.end(tag)
            elif tag not in VOID:
                if "=" in found[4] and not INLINE.isdisjoint(traits(tag, found[4])):
                    around.begin(tag, forest.add(around.numbers[-1], tag, found[4]))
                elif around.count[tag]:
                    around.begin(tag, around.numbers[-1])
            continue
        end_block()
        links = 0
        if found[2]:
            around.end(tag)
            continue
        block = around.blocks[-1]
        if block == "p" or tag in ENDS.get(block, "").split():
            around.end(block)
        around.begin(tag, forest.add(around.numbers[-1], tag, found[4]))
    say(html[at:])
    end_block()


@dataclass
class Potentials:
    """Log-potentials: of each trait, of agreement between an element (column) and the one around it (row)."""

    traits: dict[str, float]
    pairs: np.ndarray

    def singles(self, forest: Forest) -> np.ndarray:
        known = cache(lambda names: sum(self.traits.get(name, 0.0) for name in names))
        return np.fromiter(map(known, _all_traits(forest)), np.float64, len(forest.parent))


def _all_traits(forest: Forest) -> Iterator[tuple[str, ...]]:
    """Traits of each element, with the amount of its own text and whether that is mostly links."""
    for names, length, linked in zip(forest.traits, forest.length, forest.linked):
        size = "none" if not length else "short" if length < 60 else "long"
        yield (*names, f"text {size}", "links" if 2 * linked > length else "no links")


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def pass_messages(forest: Forest, singles: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each element's probability of being main text, and the expected number of each pair of neighbouring states."""
    parent, depth = np.array(forest.parent), np.array(forest.depth)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 1)))
    below = np.stack([np.zeros(len(singles)), singles], axis=1)
    message = np.zeros_like(below)
    for level in levels[:0:-1]:
        message[level] = _log_sum(pairs[None] + below[level][:, None, :], 2)
        np.add.at(below, parent[level], message[level])
    belief, expected = below.copy(), np.zeros((2, 2))
    for level in levels[1:]:
        above = belief[parent[level]] - message[level]
        both = above[:, :, None] + pairs[None]
        belief[level] = below[level] + _log_sum(both, 1)
        both = both + below[level][:, None, :]
        both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), expected


def train(pages: tuple[str, ...] = PAGES, steps: int = 400, rate: float = 0.1, penalty: float = 0.02) -> Potentials:
    """Potentials under which the marks of the labelled ``pages`` are likeliest, by gradient ascent."""
    forest = Forest()
    for number, html in enumerate(pages):
        parse(number, html, forest)
    rows = [list(dict.fromkeys(names)) for names in _all_traits(forest)]
    names = {name: k for k, name in enumerate(sorted({n for row in rows for n in row}))}
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used = np.array([names[n] for row in rows for n in row])
    truth, parent = np.array(forest.marks, np.float64), np.array(forest.parent)
    inner = np.flatnonzero(parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[parent[inner]].astype(int), truth[inner].astype(int)), 1)
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(steps):
        likely, expected = pass_messages(forest, np.bincount(of, weights[used], len(rows)), pairs)
        weights += rate * (np.bincount(used, (truth - likely)[of], len(names)) - penalty * weights)
        pairs += rate * 0.2 * (seen - expected - penalty * pairs)
    return Potentials({name: float(weights[k]) for name, k in names.items()}, pairs)


def main_texts(pages: list[str | None], potentials: Potentials) -> list[str]:
    """The main text of each page."""
    forest = Forest()
    for number, html in enumerate(pages):
        if html:
            parse(number, html, forest)
    out: list[list[str]] = [[] for _ in pages]
    if forest.parent:
        likely, _ = pass_messages(forest, potentials.singles(forest), potentials.pairs)
        for page, pieces in forest.texts:
            text = " ".join(unescape("".join(piece for element, piece in pieces if likely[element] > 0.5)).split())
            if text:
                out[page].append(text)
    return ["\n".join(blocks) for blocks in out]


def extract(pages: DataFrame, potentials: Potentials | None = None) -> DataFrame:
    """One row per page of ``pages`` (page_id, url, html): its main text and the text's length."""
    shared = pages.sparkSession.sparkContext.broadcast(potentials or train())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = main_texts(part.column(2).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        read, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
