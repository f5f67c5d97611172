"""Collocations, periodic runs and packing against plain versions of the same definitions; all texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waybill.llm.collocations import _streams, collocations, count_phrases, join_key
from waybill.llm.packing import SEQUENCE_TOKENS, level, pack_documents
from waybill.llm.periodic_runs import periodic_runs

WORDS = "the of river bridge water stone house Größe été niño salt road".split()
SCHEMA = "text string, lang string, doc_id int, key string, n int"


def plain_collocations(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        found = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_level_by_level_counting(spark, shards):
    draw = random.Random(4)
    rows = [(None, "en"), ("", None), (" .,\n", "de"), ("same same same same. " * 40, "en")]
    for i in range(240):
        words = draw.choices(WORDS, [12, 11, *range(10, 0, -1)], k=60)
        for at in range(0, 60, 12):
            words[at:at + 4] = ["Salt", "road", "river", draw.choice(["bridge", "stone,"])]
        rows.append((" ".join(words) + draw.choice([".", "\n", " \t x"]), ["en", "de", None][i % 3]))
    rows += rows[10:20]
    table = spark.createDataFrame([(*r, i, "clash", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = collocations(table, top=25, shards=shards).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 25, 30)


def test_phrases_count_when_others_set_their_bits_first():
    """The bit of a phrase may be set long before the phrase itself is looked for."""
    word = np.uint64(12345)
    pair = join_key(np.array([word]), np.array([word]), 2)
    triple = join_key(pair, np.array([word]), 3)

    def bitmap(*keys):
        bits = np.zeros(1 << 16, np.uint8)
        for key in keys:
            np.bitwise_or.at(bits, (key >> np.uint64(48)).astype(int), np.uint8(1))
        return np.packbits(bits, bitorder="little")

    early, late = bitmap(np.array([word]), triple), bitmap(np.array([word]), pair, triple)
    counts = {n: found.tolist() for n, _, _, found in count_phrases(np.full(10, word), late, early)}
    assert counts == {2: [], 3: [8], 4: [7]}


def test_stored_texts_take_four_bytes_a_word(spark):
    """Tasks hold long rows of words in memory, several at a time."""
    texts = [".Salt road,; salt  river.", "road\nsalt!"]
    stored = _streams(spark.createDataFrame([(t, "en", 1, "clash", 1) for t in texts], SCHEMA).coalesce(1), 1)
    assert dict(stored.dtypes)["tokens"] == "array<int>"
    row, = stored.collect()
    words = [None, *(entry.word for entry in row.vocabulary)]
    assert [words[place] for place in row.tokens] == ["salt", "road", None, "salt", "river", None, "road", None, "salt"]
    assert {entry.word: entry["count"] for entry in row.vocabulary} == {"salt": 3, "road": 2, "river": 1}


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([(None, None, 1, "", 1)], SCHEMA)).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_equal_comparing_all_words(spark):
    draw, texts = random.Random(5), [None, "", " \n", "a a a a a", "a a a a a a", "ab " * 5000, "a b c d e f g " * 700]
    for _ in range(300):
        words = draw.choices("abcdefgh"[:draw.choice([1, 2, 3, 8])], k=draw.choice([6, 7, 30, 60, 200]))
        at = draw.randrange(len(words))
        period = draw.randint(1, 1 + (len(words) - at) // 3)
        if draw.random() < 0.6:
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(draw.choice([" ", "\n\t"]).join(words))
    table = spark.createDataFrame([(t, "en", i, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in found[i].runs] == runs
        dropped = {w for start, period, length in runs for w in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].n_words == len(words)


def test_levelling_spreads_all_items():
    for sizes, windows in (([], 2), ([5], 3), ([8, 7, 6, 5, 4], 2), ([4] * 12, 4)):
        groups = level(sizes, windows)
        assert len(groups) == windows and sorted(i for g in groups for i in g) == list(range(len(sizes)))
        sums = [sum(sizes[i] for i in g) for g in groups]
        assert max(sums) - min(sums) <= max(sizes, default=0)
    assert {sum([4] * len(g)) for g in level([4] * 12, 4)} == {12}


def test_packed_pieces_give_back_all_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(6)
    texts = [None, "", " ", "It's <|endoftext|> 100%", "w" * 9000] + [
        " ".join(draw.choices(WORDS, k=int(draw.lognormvariate(5, 1)) + 1)) for _ in range(600)]
    table = spark.createDataFrame([(t, "en", i, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    pieces = pack_documents(table, file).collect()
    documents, sequences = defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start * 4 == len(documents[p.doc_id]) and len(p.ids) > 0
        documents[p.doc_id] += p.ids
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += len(p.ids) // 4
    tokenizer = Tokenizer.from_file(file)
    assert {i: np.frombuffer(ids, "<i4").tolist() for i, ids in documents.items()} == {
        i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert all(p.doc_tokens * 4 == len(documents[p.doc_id]) for p in pieces)
    assert max(sequences.values()) <= SEQUENCE_TOKENS
    # Two tasks, each with one or two sequences to pad.
    assert len(sequences) <= sum(sequences.values()) / SEQUENCE_TOKENS + 4
    assert pack_documents(table.limit(0), file).select(F.count("*")).first()[0] == 0
