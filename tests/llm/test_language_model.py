"""The scoring automaton against a plain backoff model over small made-up texts."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from projectlens.llm import language_model as lm

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [w + " " for w in re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))] + ["\n"]


class PlainModel:
    """Witten-Bell chances worked out sign by sign from counted substrings."""

    def __init__(self, texts):
        self.follow = collections.defaultdict(collections.Counter)
        self.words = collections.Counter(t for text in texts for t in tokens(text))
        for text in texts:
            signs = b"\n" * (lm.ORDER - 1) + "".join(tokens(text)).encode()
            for i in range(lm.ORDER - 1, len(signs)):
                for size in range(lm.ORDER):
                    self.follow[signs[i - size:i]][signs[i]] += 1

    def chance(self, state, sign):
        if state is None:
            return 1 / 256
        shorter, next_signs = self.chance(state[1:] if state else None, sign), self.follow.get(state, {})
        total = sum(next_signs.values())
        return (next_signs[sign] + len(next_signs) * shorter) / (total + len(next_signs)) if total else shorter

    def score(self, text):
        size, state, spelt, by_word = sum(self.words.values()), b"\n" * (lm.ORDER - 1), 0.0, 0.0
        for token in tokens(text):
            letters = 0.0
            for sign in token.encode():
                letters += math.log10(self.chance(state, sign))
                state = state[1:] + bytes([sign])
            spelt += letters
            by_word += math.log10((1 - lm.SPELT) * self.words[token] / size + lm.SPELT * 10 ** letters)
        return math.log10((10 ** spelt + 10 ** by_word) / 2)

    def base(self, text):
        size, kinds = sum(self.words.values()), len(self.words)
        return sum(math.log10((self.words[t] + 0.5) / (size + 0.5 * (kinds + 1))) for t in tokens(text))


@pytest.mark.parametrize("parts", [1, 5])
def test_scores_equal_a_plain_model(spark, parts):
    rng = random.Random(parts)
    words = ["Tea", "té", "a", "ate", "EAT", "tee", "ß", "x-y"]
    texts = [None, "", " \n", "tea"] + ["".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(rng.randint(1, 9)))
                                        for _ in range(36)] + ["new wörds", "tea tea"] * 2
    model = PlainModel(texts[:25])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
    for row in lm.score_texts(docs, F.col("doc_id") < 25).select("others.doc_id", "*").collect():
        text = texts[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(tokens(text)), sum(t in model.words for t in tokens(text)))
        assert row.train_tokens == sum(model.words.values())
        assert row.base_score == pytest.approx(model.base(text), abs=1e-9)
        assert row.score == pytest.approx(model.score(text), abs=1e-4)


def test_chances_of_all_next_signs_sum_to_one():
    rng = np.random.default_rng(1)
    stream = rng.choice(np.frombuffer(b"abc \n", np.uint8), 4000)
    seen, times = np.unique(lm._arcs(stream, np.array([0, len(stream)])), return_counts=True)
    pairs = lm.pair_chances(np.bincount((seen & np.uint64(0xFFFF)).astype(int), times, 1 << 16))
    assert pairs.reshape(256, 256).sum(axis=1) == pytest.approx(np.ones(256))
    states = np.append(np.unique(seen >> np.uint64(8))[:50], np.uint64(0x6162636261))
    every = (states[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)).ravel()
    keys = np.union1d(seen, every)
    counts = np.zeros(len(keys))
    counts[np.searchsorted(keys, seen)] = times
    chances = lm.arc_chances(keys, counts, pairs)[np.searchsorted(keys, every)]
    assert chances.reshape(-1, 256).sum(axis=1) == pytest.approx(np.ones(len(states)))


def test_no_rows_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    rows = lm.score_texts(docs, F.lit(None).cast("boolean")).orderBy("n_tokens").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(1, 0, 0, 0.0, 0.0), (3, 0, 0, 0.0, 0.0)]
