"""Importance resampling against a plain computation over made-up texts."""

import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pytest

from projectlens.llm import resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, weight string, rank string, part long"


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, [crc32(run.encode()) % 10000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Ä", "é1", "tea", "Two", "x", "on", "under", "9", "ß", "wide"]
    made = ["".join(rng.choice(words) + rng.choice([" ", "\n", "-", "\0", "  "]) for _ in range(rng.randint(15, 60)))
            for _ in range(60)]
    return [None, "", " \n", "one", "same text " * 12, "same text " * 12, *made]


@pytest.mark.parametrize("at_once", [1, 7, 1 << 21])
def test_features_do_not_depend_on_the_pieces_read(texts, at_once, monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", at_once)
    found = [[] for _ in texts]
    for _, text, buckets in resampling.features([(t or "").encode() for t in texts]):
        for t, bucket in zip(text, buckets):
            found[t].append(int(bucket))
    assert [sorted(f) for f in found] == [sorted(plain_features(t)[1]) for t in texts]


def test_draw_equals_plain_computation(spark, texts):
    targets = ["tea under ß", None, "tea Two tea"]
    docs = spark.createDataFrame([(i, t, "w", "r", 3) for i, t in enumerate(texts)], SCHEMA)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    corpus, wanted = np.zeros((2, 10000), int)
    for counts, table in ((corpus, texts), (wanted, targets)):
        for t in table:
            np.add.at(counts, plain_features(t)[1], 1)
    size, wanted_size = int(corpus.sum()), int(wanted.sum())
    expected = {}
    for i, t in enumerate(texts):
        words, found = plain_features(t)
        gains = [math.floor(1000 * math.log((int(wanted[b]) + 1) * (size + 10000)
                                            / ((int(corpus[b]) + 1) * (wanted_size + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        even = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[i] = [len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log(even))), None]
    able = sorted((-e[3], i) for i, e in expected.items() if e[0] >= 20)
    for rank, (_, i) in enumerate(able[:len(able) // 4]):
        expected[i][4] = rank + 1
    rows = resampling.resample(docs, target).select("others.doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert {r[0]: list(r[1:]) for r in rows.collect()} == expected
    drawn = resampling.resampled_corpus(docs, target)
    assert drawn.columns == docs.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(i for i, e in expected.items() if e[4])


def test_repeats_null_keys_and_empty_tables(spark, texts):
    long = "tea " * 30
    docs = spark.createDataFrame([(1, long, None, None, None)] * 3 + [(None, long, None, None, None)], SCHEMA)
    ranks = [r.rank for r in resampling.resample(docs, docs, percent=100).collect()]
    assert sorted(ranks) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resampled_corpus(docs, docs.limit(0), percent=50).count() == 2
