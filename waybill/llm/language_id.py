"""Language identification in two steps: language family first, then the language within it.

Closely related languages share most of their letter sequences, so the family
is told apart first and the classifiers within a family only weigh what
separates its members. All classifiers are linear support vector machines on
hashed words and character n-grams of the whole text: one against the rest for
families, one for each pair of languages within a family.

Defined results: a text that is NULL or has no letter is ``und`` with score 0,
and so is every text if there is nothing to learn from. Equal texts get equal
results. Only the text takes part in a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm import linear
from waybill.llm.features import distinct_buckets, fetch, rows_of
from waybill.llm.textarrays import slices

BITS = 18
KINDS = {"words": (1,), "chars": (3, 4)}
#: About how many labelled documents of each language training reads.
MAX_PER_LANGUAGE = 1500
UNKNOWN = "und"
LETTER = r"\p{L}"

#: Languages by family, as ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "celtic": "br cy ga gd",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double"


@dataclass
class Model:
    """``weights`` has a column for each family, then one for each pair of related languages."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A fixed split of the documents by their id: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def train(labelled: DataFrame, per_language: int = MAX_PER_LANGUAGE) -> Model:
    """Learn from ``labelled`` (doc_id, text, lang) rows, at most about ``per_language`` of each language.

    The sample is the rows with the smallest hashed ids, so it doesn't depend on how the table is split.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(share), "lang").where(drawn < F.col("share"))
    sample = fetch(chosen, 4 * per_language)
    lang = np.array(sample["lang"].to_pylist(), object)
    family = np.array([FAMILY_OF.get(x, x) for x in lang], object)
    rows = rows_of(pc.utf8_lower(sample["text"]).combine_chunks(), BITS, **KINDS) if len(sample) else []
    families = sorted(set(family))
    languages = {f: sorted(set(lang[family == f])) for f in families}
    pairs = [pair for f in families for pair in combinations(languages[f], 2)]
    fitted = [linear.fit(rows, family == f, 1 << BITS, "hinge", scale=True, alpha=1.0, l1=0.0, epochs=3)
              for f in families if len(families) > 1]
    for a, b in pairs:
        chosen = np.flatnonzero((lang == a) | (lang == b))
        fitted.append(linear.fit([rows[i] for i in chosen], lang[chosen] == a, 1 << BITS, "hinge", scale=True,
                                 alpha=1.0, l1=0.0, epochs=3))
    weights = np.stack([w for w, _ in fitted], axis=1) if fitted else np.zeros((1 << BITS, 0), np.float32)
    return Model(families, languages, pairs, weights, np.array([b for _, b in fitted]))


def _decide(model: Model, margins: np.ndarray) -> tuple[str, float]:
    """The language and how sure the least sure classifier on the way to it is."""
    count = len(model.families) if len(model.families) > 1 else 0
    best = int(np.argmax(margins[:count])) if count else 0
    sure = [margins[best]] if count else []
    members = model.languages[model.families[best]]
    votes = dict.fromkeys(members, 0.0)
    for k, (a, b) in enumerate(model.pairs, count):
        if a in votes:
            votes[a] += np.tanh(margins[k])
            votes[b] -= np.tanh(margins[k])
    chosen = max(members, key=lambda x: (votes[x], x))
    sure += [margins[k] * (1 if a == chosen else -1) for k, (a, b) in enumerate(model.pairs, count)
             if chosen in (a, b)]
    return chosen, float(1 / (1 + np.exp(-3 * min(sure, default=10.0))))


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: the language of its text and a score from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            column = batch.column(2)
            lettered = pc.fill_null(pc.match_substring_regex(column, LETTER), False).to_pylist()
            rows = (row for _, texts in slices(pc.utf8_lower(column)) for row in distinct_buckets(texts, BITS, **KINDS))
            out = [_decide(model, model.weights[row].sum(axis=0) / np.sqrt(len(row)) + model.biases)
                   if letters and model.families else (UNKNOWN, 0.0) for row, letters in zip(rows, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x for x, _ in out], pa.string()),
                 pa.array([x for _, x in out], pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    held = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out")
    return documents.select(F.col("doc_id").cast("bigint"), held, "text").mapInArrow(tell, SCHEMA)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return predict(documents, train(documents.where(fold(F.col("doc_id")) != 0)))
