"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted by dynamic itemset counting. The texts are stored once as
numbers of their words in a few shards, which are scanned in turn, over and
over. Single words are counted from the first shard on. As soon as both parts of
a longer phrase (all its words but the last, all but the first) have reached the
threshold, the phrase is counted too, from the next shard on and until it has
seen every shard once. Lengths thus advance together instead of one full scan
after another, and phrases that cannot reach the threshold are never counted.

Which phrases have reached the threshold travels to the tasks as a bitmap of
hashes, whose size is bounded. A phrase begins when the bitmap holds both parts
and ends a cycle later, which follows from the bitmaps alone; hashes that share a
bit make some phrases be counted needlessly, but never change a count. As the parts
of a phrase are only looked for once their own parts are held, a bit counts for a
part from then on, even if another phrase has set it before.

Defined results: a NULL text has no words, a NULL language counts as ``und``.
Repeated documents count each time. Phrases don't reach over punctuation marks or
line ends. A table without words has no phrases. Phrases are told apart by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from waybill.llm.textarrays import byte_class, mix, slices, span_hashes
from waybill.session import cut_lineage, output_dir
from waybill.sources.writes import remove_own

MIN_COUNT = 30
LONGEST = 4
SHARDS = 2
TOP = 2000
#: A phrase goes if a longer one makes up this percentage of its occurrences.
CONTAINED_PERCENT = 80
#: The bitmap has a bit for every eight words of the corpus, within these bounds (4 KB and 32 MB).
BITMAP_BITS = (15, 28)
SLICE_BYTES = 4 << 20

WORD = ~byte_class(b" \t.,;:!?\n\v\f\r")
MARK = byte_class(b".,;:!?\n\v\f\r")
#: ``tokens`` are places in the row's own vocabulary, counted from 1, which takes half the space of the keys themselves.
STREAM = ("shard int, lang string, n_words bigint, tokens array<int>, "
          "vocabulary array<struct<key:bigint,word:string,count:bigint>>")
#: A phrase is told by all its words but the last (``head``) and its ``last`` word; a single word is its own head.
COUNTS = "n int, head bigint, last bigint, count bigint"
STATE = f"{COUNTS}, since int"


def _streams(documents: DataFrame, shards: int) -> DataFrame:
    """The words of all texts as numbers, in long rows of one language each; a 0 stands between pieces."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        turn = TaskContext.get().partitionId()
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                salt = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
                for _, texts in slices(batch.column(1).filter(pa.compute.equal(langs, lang)), SLICE_BYTES, lower=True):
                    starts, ends = texts.spans(WORD)
                    if len(starts):
                        yield _stream(turn % shards, lang, texts.buffer, starts, ends, salt)
                        turn += 1

    return (documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
            .mapInArrow(hashed, STREAM))


def _stream(shard: int, lang: str, buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            salt: np.ndarray) -> pa.RecordBatch:
    keys = np.maximum(mix(span_hashes(buffer, starts, ends) ^ salt), np.uint64(1))
    distinct, at, places, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    # A new piece begins at each word that follows a mark.
    begins = np.unique(np.searchsorted(starts, np.flatnonzero(MARK[buffer])))
    tokens = np.insert(places.astype(np.int32) + 1, begins[(begins > 0) & (begins < len(starts))], 0)
    raw = buffer.tobytes()
    words = pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())], pa.binary()).cast(pa.string())
    vocabulary = pa.StructArray.from_arrays([pa.array(distinct.view(np.int64)), words, pa.array(counts)],
                                            ["key", "word", "count"])
    one_row = [pa.ListArray.from_arrays([0, len(column)], column) for column in (pa.array(tokens), vocabulary)]
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([lang]), pa.array([len(keys)]), *one_row],
                                      names=["shard", "lang", "n_words", "tokens", "vocabulary"])


def join_key(head: np.ndarray, last: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """The key of the phrase of ``n`` words that a word makes with the phrase before it."""
    return mix(mix(head + np.asarray(n, np.uint64)) + last)


@F.pandas_udf(LongType())
def phrase_key(head: pd.Series, last: pd.Series, n: pd.Series) -> pd.Series:
    key = join_key(head.to_numpy(np.int64).view(np.uint64), last.to_numpy(np.int64).view(np.uint64), n.to_numpy(np.uint64))
    return pd.Series(key.view(np.int64)).where(n.to_numpy() > 1, head.to_numpy())


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(tokens: np.ndarray, reached: np.ndarray, done: np.ndarray | None, longest: int = LONGEST
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Count the active phrases of one row: those found by ``reached``, but not yet by the earlier bitmap ``done``.

    A bitmap finds a phrase if it holds both parts and finds them, too. Yields
    for each length the phrases' heads, their last words, and counts.
    """
    at, keys = np.flatnonzero(tokens), tokens[tokens != 0]
    found_before = np.full(len(keys), done is not None)
    for n in range(2, longest + 1):
        in_reached = _has(reached, keys)
        # Parts side by side, both frequent; a part that begins at a gap has no neighbour.
        first = np.flatnonzero(in_reached[:-1] & in_reached[1:] & (at[1:] == at[:-1] + 1))
        heads, last = keys[first], tokens[at[first] + n - 1]
        whole = join_key(heads, last, n)
        if done is None:
            found_before = found_before[first]
        else:
            found_before &= _has(done, keys)
            found_before = found_before[first] & found_before[first + 1]
        active = ~found_before
        _, where, counts = np.unique(whole[active], return_index=True, return_counts=True)
        yield n, heads[active][where], last[active][where], counts
        at, keys = at[first], whole


def _scan(stream: DataFrame, reached, done) -> DataFrame:
    """Counts of the active phrases in one shard, by row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, vocabulary in zip(*batch.columns):
                keys = np.append(0, vocabulary.values.to_numpy()).view(np.uint64)
                tokens = keys[places.values.to_numpy()]
                for n, head, last, counts in count_phrases(tokens, reached.value, done and done.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(head), n, np.int32)), pa.array(head.view(np.int64)),
                         pa.array(last.view(np.int64)), pa.array(counts)], names=["n", "head", "last", "count"])

    return stream.select("tokens", "vocabulary.key").mapInArrow(count, COUNTS)


def _bitmap(state: DataFrame, min_count: int, longest: int, bits: int) -> tuple[int, np.ndarray]:
    """How many phrases have reached the threshold and can be parts of longer ones, and their bitmap."""
    bit = F.shiftrightunsigned("key", 64 - bits) + 1
    parts = (state.where((F.col("count") >= min_count) & (F.col("n") < longest))
             .select(phrase_key("head", "last", "n").alias("key")).groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.count("*").alias("phrases"), F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    bitmap, phrases = np.zeros((1 << bits) // 8, np.uint8), 0
    for row in parts.toLocalIterator():
        phrases += row.phrases
        bitmap[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return phrases, bitmap


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, shards: int = SHARDS
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All words and all longer phrases with at least ``min_count`` occurrences, and the number of words per language.

    A word has its ``key``, text and language; a phrase has the keys of all its words but the last (``head``) and of
    its ``last`` word.
    """
    spark = documents.sparkSession
    sc = spark.sparkContext
    folder = output_dir(spark, "phrases")
    _streams(documents, shards).write.partitionBy("shard").parquet(f"{folder}/streams")
    streams = spark.read.schema(STREAM).parquet(f"{folder}/streams")
    totals = streams.groupBy("lang").agg(F.sum("n_words").alias("n"))
    corpus = streams.agg(F.sum("n_words")).first()[0] or 0
    bits = min(max((corpus // 8).bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])

    state, bitmaps, reached = None, [], []
    while len(reached) <= shards or reached[-1] != reached[-1 - shards]:
        visit = len(reached)
        shard = streams.where(F.col("shard") == visit % shards)
        parts = []
        if visit:
            done = bitmaps[visit - 1 - shards] if visit > shards else None
            parts.append(_scan(shard, bitmaps[visit - 1], done).selectExpr("*", f"{visit} as since"))
        if visit < shards:
            parts.append(shard.select(F.inline("vocabulary")).selectExpr(
                "1 as n", "key as head", "0L as last", "count", "0 as since"))
        if state is not None:
            parts.append(state)
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.unionByName(part)
        counts = counts.groupBy("n", "head", "last").agg(F.sum("count").alias("count"), F.min("since").alias("since"))
        # After a full cycle a count is final, and what is below the threshold then can go.
        counts = counts.where((F.col("count") >= min_count) | (F.col("since") + shards > visit + 1))
        counts.write.parquet(f"{folder}/counts-{visit}")
        state = spark.read.schema(STATE).parquet(f"{folder}/counts-{visit}")
        if visit:
            remove_own(spark, f"{folder}/counts-{visit - 1}")
        phrases, bitmap = _bitmap(state, min_count, longest, bits)
        reached.append(phrases)
        bitmaps.append(sc.broadcast(bitmap))
    # Stored by length, so that Spark knows how small the tables are that it joins below.
    state.where(F.col("count") >= min_count).drop("since").write.partitionBy("n").parquet(f"{folder}/phrases")
    phrases = spark.read.schema(COUNTS).parquet(f"{folder}/phrases")
    frequent = phrases.where("n = 1").select(F.col("head").alias("key"), "count")
    words = (streams.select("lang", F.inline("vocabulary")).drop("count").join(frequent, "key")
             .groupBy("key", "count").agg(F.min("lang").alias("lang"), F.min("word").alias("word")))
    return cut_lineage(words), phrases.where("n > 1"), totals


def score_phrases(words: DataFrame, phrases: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Text and score of all phrases of two words or more.

    Cutting a phrase in two gives the score 2,000,000 a / (l + r), with the
    occurrences of the phrase and of both parts; the lowest-scoring cut counts.
    """
    counts = F.array("count")
    level = words.select("key", "key", "lang", F.col("word").alias("phrase"), counts.alias("heads"),
                         counts.alias("tails")).toDF("key", "tail", "lang", "phrase", "heads", "tails")
    levels = []
    for n in range(2, longest + 1):
        # The tail of a phrase, all words but the first, is the tail of its head with the last word.
        before = level.select(F.col("key").alias("head"), F.col("tail").alias("middle"), "lang", "phrase", "heads")
        tail = F.col("last") if n == 2 else phrase_key("middle", "last", F.lit(n - 1))
        joined = phrases.where(F.col("n") == n).join(before, "head").withColumn("tail", tail)
        behind = level.select(F.col("key").alias("tail"), F.substring_index("phrase", " ", -1).alias("word"), "tails")
        level = joined.join(behind, "tail").select(
            phrase_key("head", "last", "n").alias("key"), "tail", "head", "lang", "n",
            F.concat_ws(" ", "phrase", "word").alias("phrase"), F.concat("heads", counts).alias("heads"),
            F.concat("tails", counts).alias("tails"), F.col("count").alias("a"))
        level = cut_lineage(level)  # the next level reads it twice
        levels.append(level)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    # Products may pass 64 bits, so they are decimals; div is exact.
    cut = F.expr("""array_min(transform(sequence(1, n - 1), k -> named_struct(
        'score', cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))
                 div cast(heads[k - 1] + tails[n - k - 1] as decimal(19, 0)),
        'k', k, 'l', heads[k - 1], 'r', tails[n - k - 1])))""")
    return every.withColumn("cut", cut).select(
        "key", "head", "tail", "n", "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, top: int = TOP, min_count: int = MIN_COUNT,
                 contained_percent: int = CONTAINED_PERCENT, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language by score, without those that mostly occur inside a longer one."""
    words, phrases, totals = frequent_phrases(documents, min_count, shards=shards)
    scored = score_phrases(words, phrases)
    # A phrase that makes up most of a part of a part makes up most of the part in between, too.
    longer = (scored.where("n > 2").select(F.explode(F.array("head", "tail")).alias("key"), "a")
              .groupBy("key").agg(F.max("a").alias("longer")))
    kept = scored.drop("n").join(longer, "key", "left").where(
        f"longer is null or cast(100 as decimal(3, 0)) * longer < {contained_percent} * cast(a as decimal(19, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
