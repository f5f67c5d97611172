"""Similarity join of documents on their sets of 5-word shingles.

Two documents are linked if they share at least four fifths of their shingles
(Jaccard similarity 0.8). Documents with equal sets are copies: they are
compared once, through the one with the smallest id.

Candidates come from chosen paths. Every set has 128 sampled tokens, the
minima of its shingles under as many hash functions. A run splits all sets by
one of these tokens; a group that is too large is split again, in a few ways by
one further token each, and small groups are compared outright. A pair meets in
a split with a probability of its similarity. Every run splits by tokens of its
own, so that all runs together find a pair with the target recall, also if all
its groups are large. What is still large after the last split is connected as
a whole. All documents that candidates connect are then compared exactly, in
blocks of bounded size, so the links reported are those of the full texts.

Within a family of many different but similar texts every pair is a link, and
counting these takes time in proportion to the square of the family's size; its
blocks are spread over tasks, and only sums leave them.

Defined results: words are runs without white space. A text of one to four words
is a single shingle. A NULL text or one without words is linked to nothing.
Repeated rows are copies of each other. Columns other than ``doc_id`` and
``text`` are ignored by :func:`similar` and kept by :func:`keep_one`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.components import components
from waybill.llm.textarrays import NOT_SPACE, Texts, mix, ngram_hashes, pack, slices, span_hashes, with_owner
from waybill.session import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
TOKENS = 128
TARGET_RECALL = 1 - 1e-6
#: Largest group that is compared outright, and most sets of one side in an exact comparison.
GROUP, BLOCK = 4096, 512
#: How often a group that is too large is split again, and in how many ways each time.
SPLITS, BRANCHES = 2, 3
#: Share of equal tokens that makes a candidate, and that makes two sets interchangeable for finding others.
CANDIDATE, SAME = 0.6, 0.9
#: Probability that a pair at the least similarity meets in a run if its groups are large at every split.
MEETS = SIMILARITY * (1 - (1 - SIMILARITY) ** BRANCHES) ** SPLITS
#: Runs after which such a pair has met with the target recall.
RUNS = math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - MEETS))

_FACTORS = np.random.default_rng(11).integers(0, 1 << 62, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)

PRINTS = "doc_id bigint, text_hash bigint, set_hash bigint, n_shingles int, tokens binary, nodes array<bigint>"


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, and their texts in ascending order."""
    starts, ends = texts.spans(NOT_SPACE)
    owner, words = texts.owner(starts), span_hashes(texts.buffer, starts, ends)
    found, at = ngram_hashes(words, owner, SHINGLE)
    parts, owners = [found], [owner[at]]
    counts = texts.counts(owner)
    for n in range(1, SHINGLE):
        short = counts[owner] == n
        whole, at = ngram_hashes(words[short], owner[short], n)
        parts.append(whole)
        owners.append(owner[short][at])
    found, of = np.concatenate(parts), np.concatenate(owners)
    first = np.unique(with_owner(found, of), return_index=True)[1]
    first = first[np.argsort(of[first], kind="stable")]
    return found[first], of[first]


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch.column(2)):
            found, of = shingles(texts)
            sizes = texts.counts(of)
            filled = np.flatnonzero(sizes)
            heads = np.cumsum(sizes)[filled] - sizes[filled]
            tokens = np.zeros((TOKENS, len(texts)), np.uint64)
            sets = np.zeros(len(texts), np.uint64)
            if len(filled):
                sets[filled] = np.add.reduceat(mix(found), heads)
                for k, factor in enumerate(_FACTORS):
                    tokens[k, filled] = np.minimum.reduceat(found * factor, heads)
            tokens = mix(tokens + np.arange(TOKENS, dtype=np.uint64)[:, None])
            rows, nodes = tokens.astype(np.uint16).T.copy(), tokens[:RUNS].T.copy().view(np.int64)
            offsets = np.arange(0, nodes.size + 1, RUNS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part], batch.column(1)[part], pa.array(sets.view(np.int64)),
                 pa.array(sizes.astype(np.int32)), pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.ListArray.from_arrays(offsets, nodes.ravel())],
                names=[x.split()[0] for x in PRINTS.split(", ")])


def _joined(rows: np.ndarray) -> np.ndarray:
    """For each set of a group, the first one that candidates connect it with.

    Sets that are nearly the same as an earlier one needn't look for others
    themselves: whatever is similar to them is a candidate of that one.
    """
    label, waiting = np.arange(len(rows)), np.ones(len(rows), bool)
    for i in range(len(rows)):
        if waiting[i]:
            share = (rows == rows[i]).mean(axis=1)
            waiting &= share < SAME
            linked = np.unique(label[share >= CANDIDATE])
            if len(linked) > 1:
                label[np.isin(label, linked)] = linked[0]
    return label


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates within consecutive rows of equal node, as edges to the first set connected."""
    held: list[pa.RecordBatch] = []

    def edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        nodes, sets = table["node"].to_numpy(), table["rep"].to_numpy()
        rows = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint16).reshape(-1, TOKENS)
        heads = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        first = np.arange(len(nodes))
        for a, b in zip(heads, np.append(heads[1:], len(nodes))):
            first[a:b] = a + _joined(rows[a:b])
        linked = np.flatnonzero(sets[first] != sets)
        return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[first[linked]])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        nodes = batch.column(0).to_numpy()
        cut = int(np.searchsorted(nodes, nodes[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != nodes[0]):
            yield edges([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield edges(held)


def candidates(sets: DataFrame) -> DataFrame:
    """Edges between the sets of ``sets`` (rep, tokens, nodes) that may be similar."""
    edges = []
    rows = sets.select(F.posexplode("nodes").alias("run", "node"), "rep")
    depth = 0
    while True:
        sizes = rows.groupBy("node").count().where("count > 1")
        rows = cut_lineage(rows.join(sizes, "node"))
        small = rows.where(F.col("count") <= GROUP).select("node", "rep").join(sets.select("rep", "tokens"), "rep")
        edges.append(small.select("node", "rep", "tokens").repartition("node").sortWithinPartitions("node", "rep")
                     .mapInArrow(_compare_groups, "a bigint, b bigint"))
        large = rows.where(F.col("count") > GROUP).select("run", "node", "rep")
        if large.isEmpty():
            break
        if depth == SPLITS:
            # Whatever joins them here, these sets are compared exactly.
            first = large.groupBy("node").agg(F.min("rep").alias("first"))
            edges.append(large.join(first, "node").select(F.col("rep").alias("a"), F.col("first").alias("b")))
            break
        # The first tokens made the nodes; each run, split and branch has one of the others.
        tokens = [RUNS + (F.col("run") * SPLITS + depth) * BRANCHES + k for k in range(BRANCHES)]
        branches = F.array(*[F.xxhash64("node", F.lit(k), F.col("tokens").substr(2 * t + 1, F.lit(2)))
                             for k, t in enumerate(tokens)])
        rows = large.join(sets.select("rep", "tokens"), "rep").select("run", F.explode(branches).alias("node"), "rep")
        depth += 1
    out = edges[0]
    for more in edges[1:]:
        out = out.union(more)
    return out


def similar_pairs(texts: Texts, similarity: float = SIMILARITY) -> np.ndarray:
    """A symmetric table of which texts are similar, by counting common shingles exactly."""
    found, of = shingles(texts)
    sizes = texts.counts(of)
    _, column, uses = np.unique(found, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    column, of = np.unique(column[shared], return_inverse=True)[1], of[shared]
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[order]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        part = np.zeros((len(texts), min(4096, int(column[-1]) + 1 - begin)), np.float32)
        part[of[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    # The share is common / (a + b - common); comparing products avoids a division by zero.
    out = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(out, False)
    return out & (common > 0)


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links within each component of a task, or between its two parts of one component."""
    out = {"rep": [], "root": [], "links": []}
    # A row that the documents repeat stands for one set.
    table = table.take(np.unique(table["rep"].to_numpy(), return_index=True)[1]).sort_by("component")
    root, rep, copies, side, text = (table[c].to_numpy() if c != "text" else table[c].to_pylist()
                                     for c in ("component", "rep", "copies", "side", "text"))
    heads = np.flatnonzero(np.append(True, root[1:] != root[:-1]))
    for a, b in zip(heads, np.append(heads[1:], len(root))):
        links = similar_pairs(pack([t.encode() for t in text[a:b]]))
        if side[a:b].any():
            links &= side[a:b][:, None] != side[a:b][None, :]
        label = np.arange(b - a)
        for i in np.flatnonzero(links.any(axis=1)):
            joined = np.unique(label[np.append(np.flatnonzero(links[i]), i)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
        out["rep"].append(rep[a:b])
        out["root"].append(rep[a:b][label])
        out["links"].append(links @ copies[a:b])
    return pa.table({k: np.concatenate(v).astype(np.int64) for k, v in out.items()})


def _exact(documents: DataFrame, sets: DataFrame, connected: DataFrame) -> DataFrame:
    """Per set that has candidates, the number of documents linked in each comparison and a set it is connected with."""
    sizes = connected.groupBy("root").count()
    members = (connected.join(sizes, "root").join(sets.select(F.col("rep").alias("node"), "text_hash", "copies"), "node")
               .select(F.col("node").alias("rep"), F.col("root").alias("component"), "text_hash", "copies",
                       F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    total = members.count()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = members.join(texts, (members.rep == texts.doc_id) & (members.text_hash == texts.text_hash)).drop(
        texts.text_hash, texts.doc_id)
    own = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    # Small components share a task; of a large one, each two parts meet in a task of their own.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    bundle = F.pmod(F.xxhash64("component"), F.lit(max(1, total // BLOCK)))
    rows = rows.withColumn("own", own).withColumn("other", other).select(
        F.when(F.col("parts") == 1, bundle).otherwise(
            F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("task"),
        "component", "rep", "copies", (F.col("own") > F.col("other")).cast("int").alias("larger"),
        (F.col("own") != F.col("other")).alias("mixed"), "text")
    rows = rows.select("task", "component", "rep", "copies", F.when(F.col("mixed"), F.col("larger") + 1)
                       .otherwise(0).alias("side"), "text")
    return rows.groupBy("task").applyInArrow(_compare_blocks, "rep bigint, root bigint, links bigint")


def _classes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all documents; and per distinct set its first document, copies, links and class."""
    prints = cut_lineage(documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), "text")
                         .mapInArrow(_fingerprint, PRINTS))
    sets = cut_lineage(prints.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("copies"),
        F.any_value("tokens").alias("tokens"), F.any_value("nodes").alias("nodes"))
        .select("set_hash", F.col("first.doc_id").alias("rep"), "first.text_hash", "copies", "tokens", "nodes"))
    connected = components(candidates(sets))
    compared = cut_lineage(_exact(documents, sets, connected))
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = components(compared.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    classes = sets.select("set_hash", "rep", "text_hash", "copies").join(links, "rep", "left").join(roots, "rep", "left")
    return prints, classes.select("set_hash", "rep", "text_hash", F.coalesce("root", "rep").alias("class_id"),
                                  (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def similar(documents: DataFrame) -> DataFrame:
    """One row per document: its class (the smallest id among all that links connect) and its number of links."""
    prints, classes = _classes(documents)
    return (prints.select("doc_id", "set_hash", "n_shingles").join(classes, "set_hash", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_shingles"))


def keep_one(documents: DataFrame) -> DataFrame:
    """The first document of every class, and all without words, with all their columns."""
    prints, classes = _classes(documents)
    first = classes.where("rep = class_id").select(F.col("rep").alias("doc_id"), "text_hash")
    keep = first.union(prints.where("n_shingles = 0").select("doc_id", "text_hash")).distinct()
    repeated = prints.groupBy("doc_id", "text_hash").count().where("count > 1").join(keep, ["doc_id", "text_hash"])
    rows = documents.withColumn("_text_hash", F.xxhash64("text"))
    kept = rows.join(keep, rows.doc_id.eqNullSafe(keep.doc_id) & (rows._text_hash == keep.text_hash), "left_semi")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["doc_id", "_text_hash"])
    return kept.drop("_text_hash")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class and number of links of every document."""
    return similar(spark.read.parquet(f"{base_dir}/documents.parquet"))
