"""Operators on documents against plain versions of the same definitions, on small rows with odd ones among them.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waybill.llm import (decontamination, importance_sampling, jaccard_join, language_id, lm_scoring, quality_rules,
                         sentencepiece_codec, token_files)
from waybill.llm.textarrays import NOT_SPACE, pack, span_hashes

SCHEMA = "doc_id bigint, text string, n_words string"
WORDS = "the of river bridge water stone house Größe été niño market, bread. salt road farmer; night A1 über".split()


def made_up(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


LONG = made_up(1, 400)
TEXTS = [None, "", " \n\t ", "one", "a b c d", LONG, LONG, LONG.replace("stone", "stones", 2), made_up(2, 300),
         "x " * 200, "same line\nsame line\n\nother | # line\nsame line", "日本 語 text", "w" * 5000,
         made_up(3, 60) + "\n" + made_up(4, 30), "It's 5 <b>% & more\r\nthe end"] + [made_up(k, 80) for k in range(5, 25)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(len(TEXTS))]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(documents, labels):
    verdicts = quality_rules.train(documents, labels)
    rows = {r.doc_id: r for r in quality_rules.measure(documents, verdicts).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w = words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + d for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for d in range(3)}
        seen, duplicates = set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                duplicates += line in seen
                seen.add(line)
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated), failed), i
        assert not (failed and r.kept)
    kept = quality_rules.keep_good(documents, verdicts)
    assert kept.columns == documents.columns and kept.count() <= sum(r.kept for r in rows.values())


def test_quality_rules_without_labels_reject_by_limits_alone(documents, labels):
    verdicts = quality_rules.train(documents, labels.where("false"))
    assert all(r.kept != r.base_failed for r in quality_rules.measure(documents, verdicts).collect())


def test_trained_verdicts_hold_for_unseen_documents(spark):
    good = [(i, made_up(i, 80), 1, 0) for i in range(200)]
    bad = [(1000 + i, made_up(i, 80).replace(" ", "### "), 0, 0) for i in range(100)]
    toxic = [(2000 + i, made_up(i, 80) + " dreadword", 1, 1) for i in range(100)]
    rows = spark.createDataFrame(good + bad + toxic, "doc_id bigint, text string, quality int, toxic int")
    verdicts = quality_rules.train(rows.where("doc_id % 2 = 0"), rows)
    unseen = quality_rules.keep_good(rows.where("doc_id % 2 = 1"), verdicts)
    assert {r.doc_id for r in unseen.collect()} == {i for i, *_ in good if i % 2}


def test_rules_learn_from_documents_that_were_rejected_before(spark, scratch):
    good = [(i, made_up(i, 80), 1, 0) for i in range(200)]
    bad = [(1000 + i, made_up(i, 80).replace(" ", "### "), 0, 0) for i in range(100)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int, toxic int")
    rows.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    rows.where("doc_id % 2 = 0").select("doc_id", "quality", "toxic").write.parquet(f"{scratch}/labels.parquet")
    left = rows.where("doc_id < 1000 or doc_id = 1001").select("doc_id", "text")
    kept = {r.doc_id for r in corpus_pipeline.apply_rules(spark, left, scratch).collect()}
    assert kept == {i for i, *_ in good}


def test_sampling_keeps_documents_like_the_target(spark):
    good = [(i, made_up(i, 80), 1) for i in range(300)]
    bad = [(1000 + i, made_up(i, 80).replace(" ", "### "), 0) for i in range(60)] + [(2000, None, None), (2001, "", None)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    kept = {r.doc_id for r in importance_sampling.keep_sampled(rows, rows.where("doc_id % 2 = 0")).collect()}
    assert kept == {i for i, *_ in good} | {2000, 2001}


def test_sampling_keeps_long_clean_documents_on_rarer_topics(spark):
    def on_engines(i: int, count: int) -> str:
        return " ".join(random.Random(i).choices("engine oil wheel brake gear piston valve pump".split(), k=count))

    good = [(i, made_up(i, 800), 1) for i in range(200)] + [(200 + i, on_engines(i, 800), 1) for i in range(60)]
    long = [(1000 + i, on_engines(100 + i, 8000), None) for i in range(20)]
    rows = spark.createDataFrame(good + long, "doc_id bigint, text string, quality int")
    kept = importance_sampling.keep_sampled(rows, rows.where("quality = 1"))
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in good + long}


def test_highest_finds_exact_order_statistics(spark):
    values = [random.Random(3).gauss(0, 1) for _ in range(500)] + [5.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 50, 51, 300, 550):
        assert importance_sampling.highest(table, k, bins=7, few=10) == sorted(values, reverse=True)[k - 1]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    base = [made_up(k, 120).split() for k in range(12)]
    texts = list(TEXTS)
    rnd = random.Random(5)
    for k, b in enumerate(base):
        for _ in range(k):
            changed = list(b)
            for _ in range(rnd.randint(0, 4)):
                changed[rnd.randrange(len(changed))] = f"new{rnd.random()}"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(words, texts)]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(texts))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar(rows).collect()}
    assert found == {i: (root[i], len(links[i])) for i in range(len(texts))}
    kept = {r.doc_id for r in jaccard_join.keep_one(rows).collect()}
    assert kept == set(root)
    assert jaccard_join.keep_one(rows.union(rows)).count() == len(set(root) | {i for i, s in enumerate(sets) if not s})


def test_large_groups_split_and_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 6)
    rows = [(i, " ".join(made_up(1, 300).split()[:-1] + [f"end{i}"])) for i in range(30)]
    found = jaccard_join.similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 29)}


def test_large_groups_keep_links_at_the_least_similarity(spark, monkeypatch):
    # Each text is linked to the next one alone, at a similarity of 0.80 to 0.81, so one lost link makes two classes.
    sequence = [f"word{k}" for k in range(300 + 32 * 400)]
    rows = [(i, " ".join(sequence[32 * i:32 * i + 300])) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    monkeypatch.setattr(jaccard_join, "GROUP", 2)
    found = jaccard_join.similar(table).collect()
    assert {r.class_id for r in found} == {0}
    assert sorted(r.n_links for r in found) == [1, 1] + [2] * 398


def test_benchmark_overlaps_equal_a_plain_search(spark):
    items = [(1, made_up(50, 30)), (2, made_up(51, 13)), (10, "Short Item!"), (3, None), (4, "..."), (5, made_up(50, 30))]
    passage = items[0][1]
    texts = TEXTS + [f"Before {passage.upper()} after", made_up(60, 100) + " short, ITEM " + made_up(61, 100),
                     " ".join(passage.split()[3:20]) + " x", made_up(62, 400) + " " + items[1][1], items[1][1] + " " + passage]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 "".join(c.lower() if c.isascii() else c for c in t or ""))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for size in (1 << 20, 100):
        found = {r.document.doc_id: r for r in decontamination.overlaps(rows, table, ["doc_id"], size).collect()}
        for i, text in enumerate(texts):
            w, hit, ids = split(text), set(), set()
            for item_id, item in items:
                v = split(item)
                n = min(13, len(v))
                for window in {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if v else ():
                    for k in range(len(w) - n + 1):
                        if tuple(w[k:k + n]) == window:
                            hit |= set(range(k, k + n))
                            ids.add(str(item_id))
            assert (found[i].n_words, found[i].n_hit, {m.item_id for m in found[i].matches}) == (len(w), len(hit), ids), i
    assert decontamination.remove_contaminated(rows, table).columns == rows.columns


def test_token_files_hold_the_ids_of_whole_texts(spark, documents, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = os.path.join(scratch, "tokens")
    token_files.write_tokens(documents, file, path)
    tokenizer, start = Tokenizer.from_file(file), 0
    for r in sorted(token_files.checksums(spark, path).collect()):
        ids = [*tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_sentencepiece_ids_equal_the_library(documents):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=file)
    for r in sentencepiece_codec.encode_documents(documents, file).collect():
        assert r.ids == plain.encode(TEXTS[r.doc_id] or "") and r.restored


def test_scores_follow_the_definition(spark, documents):
    rows = documents.withColumn("trains", F.col("doc_id") % 5 != 1)
    tokens = [[*words("".join(c.lower() if c.isascii() else c for c in t or "")), None] for t in TEXTS]
    learned = [t for i, t in enumerate(tokens) if i % 5 != 1]
    counts = Counter(x for t in learned for x in t)
    triples = Counter(x for t in learned for x in zip([0, 0, *t], [0, *t], t))
    pairs = Counter()
    for (a, b, _), n in triples.items():
        pairs[a, b] += n
    arcs = defaultdict(dict)
    for (a, b, x), n in triples.items():
        if n >= 2:
            arcs[a, b][x] = n - 0.75
    total, size = sum(counts.values()), len(counts)
    for r in lm_scoring.score_documents(rows).collect():
        t = tokens[r.doc_id]
        root = [np.log10((counts[x] + 0.5) / (total + 0.5 * (size + 1))) for x in t]
        score = 0.0
        for a, b, x, low in zip([0, 0, *t], [0, *t], t, root):
            known, mass = arcs.get((a, b), {}), pairs[a, b] or 1
            score += np.log10(known.get(x, 0) / mass + (1 - sum(known.values()) / mass) * 10 ** low)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[x] > 0 for x in t), total)
        assert r.base_score == pytest.approx(sum(root)) and r.score == pytest.approx(score, rel=1e-4)


def test_probabilities_after_a_pair_sum_to_one(spark):
    learned = ["x y a", "x y a", "x y b", "x y b", "x y b", "x y c", "d"]
    after = ["a", "b", "c", "d", "x", "y", "", "unseen"]  # the end of the text and one new word complete the vocabulary
    rows = [(i, t, True) for i, t in enumerate(learned)] + [(100 + i, f"x y {w}", False) for i, w in enumerate(after)]
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, trains boolean")).collect()}
    # P(x y w end) = P(x) P(y | x) P(w | x y) P(end | y w); the last factor is that of a state or of the root.
    counts = Counter(w for t in learned for w in [*t.split(), None])
    total, size = sum(counts.values()), len(counts)
    share = lambda w: (counts[w] + 0.5) / (total + 0.5 * (size + 1))
    begin = (5.25 / 7 + (1 - 5.25 / 7) * share("x")) * (5.25 / 6 + 0.75 / 6 * share("y"))
    last = {"a": 1.25 / 2 + 0.75 / 2 * share(None), "b": 2.25 / 3 + 0.75 / 3 * share(None)}
    each = [10 ** found[100 + i] / begin / (last.get(w, share(None)) if w else 1) for i, w in enumerate(after)]
    assert sum(each) == pytest.approx(1, rel=1e-4)


def test_new_words_with_similar_hashes_get_no_arc(spark):
    some = [f"w{k}" for k in range(3000)]
    texts = pack([w.encode() for w in some], lower=True)
    hashes = span_hashes(texts.buffer, *texts.spans(NOT_SPACE)) >> np.uint64(48)
    order = np.argsort(hashes)
    same = np.flatnonzero(np.diff(hashes[order]) == 0)[0]
    known, new = some[order[same]], some[order[same + 1]]
    rows = [(0, f"x y {known}", True), (1, f"x y {known}", True), (2, f"x y {new}", False), (3, "x y unheard", False)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, trains boolean")
    found = {r.doc_id: r.score for r in lm_scoring.score_documents(table).collect()}
    assert found[2] == pytest.approx(found[3]) and found[1] > found[2]


def test_weights_of_arcs_are_sent_in_little_space():
    """Most triples share a few pairs of weights, in no order; they come back unchanged, in under a byte each."""
    rng = np.random.default_rng(5)
    kinds = rng.random((200, 2), np.float32)
    arcs = np.ascontiguousarray(kinds[np.minimum(rng.geometric(0.3, 50_000) - 1, 199)].T)
    sent = lm_scoring._pack_arcs(arcs)
    assert np.array_equal(lm_scoring._unpack_arcs(*sent), arcs.T)
    assert sum(map(len, sent)) < arcs.shape[1]
    assert lm_scoring._unpack_arcs(*lm_scoring._pack_arcs(np.empty((2, 0), np.float32))).shape == (0, 2)


def test_languages_are_told_apart(spark):
    said = {"en": "the river and the house with this water", "de": "der Fluss und das Haus mit diesem Wasser",
            "fr": "la rivière et la maison avec cette eau", "es": "el río y la casa con esta agua"}
    rows = [(k, " ".join(random.Random(k).choices(t.split(), k=12)), lang)
            for k, (lang, t) in enumerate(sorted(said.items()) * 40)] + [(900, None, "en"), (901, "12 ...", "en")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(table.where(language_id.fold(F.col("doc_id")) != 0))
    found = {r.doc_id: r for r in language_id.predict(table, model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:-2])
    assert all((found[k].lang_pred, found[k].score) == ("und", 0) for k in (900, 901))
    assert found[7].held_out == (zlib.crc32(b"7") % 5 == 0)


def test_empty_tables(spark, documents, labels):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert quality_rules.measure(none, quality_rules.train(none, labels)).count() == 0
    assert importance_sampling.keep_sampled(none, labels).count() == 0
    assert jaccard_join.similar(none).count() == 0
    assert decontamination.remove_contaminated(documents, items).count() == len(TEXTS)
    assert lm_scoring.score_documents(none.withColumn("trains", F.lit(True))).count() == 0
    unlabelled = language_id.train(none.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language_id.predict(documents, unlabelled).collect()} == {"und"}
