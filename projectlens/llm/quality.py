"""Quality grades by ordinal regression on hashed text features.

A cumulative-link model: one weight per hashed feature places a text on a
scale, ordered thresholds cut the scale into grades, and
``P(grade > k) = logistic(scale - threshold_k)``. The expected grade ranks
texts; the tail probability of reaching a grade selects them.

Features are relative frequencies over the whole text: runs of three
characters by kind (letter, capital, digit, each sign), hashed words, and how
often a word repeats the one before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import Block, blocks

SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 7 + len(SIGNS)
WORD_BUCKETS = 1 << 16
FEATURES = KINDS ** 3 + WORD_BUCKETS + 1
SCALE = 10.0


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.int32)
    kind[97:123], kind[65:91], kind[48:58], kind[32], kind[10], kind[128:] = 1, 2, 3, 4, 5, 6
    kind[list(SIGNS)] = np.arange(7, KINDS)
    return kind


_KIND = _kinds()


def _features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature of each character run and of each word, with the bounds of each text."""
    kind = _KIND[np.concatenate([block.data, np.zeros(2, np.uint8)])]
    runs = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
    words, bounds = block.word_hashes()
    repeats = np.zeros(len(words), bool)
    repeats[1:] = words[1:] == words[:-1]
    repeats[bounds[:-1][bounds[:-1] < len(words)]] = False
    buckets = (words >> np.uint64(48)).astype(np.int64) + KINDS ** 3
    return runs, block.bounds, buckets, bounds, repeats


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class OrdinalModel:
    """``grades`` in rising order, ``thresholds`` between them, ``weights`` per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, scale: np.ndarray) -> np.ndarray:
        """P(grade > k) per text and threshold, falling from left to right."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scale[:, None], -50, 50)))

    def place(self, block: Block) -> np.ndarray:
        runs, run_bounds, buckets, word_bounds, repeats = _features(block)
        n_runs, n_words = np.diff(run_bounds), np.maximum(np.diff(word_bounds), 1)
        by_runs = _sums(self.weights[runs], run_bounds) / np.maximum(n_runs, 1)
        by_words = _sums(self.weights[buckets] + self.weights[-1] * repeats, word_bounds) / n_words
        return SCALE * (by_runs + by_words)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each text as (feature, value) lists."""
    for block in blocks(batches):
        runs, run_bounds, buckets, word_bounds, repeats = _features(block)
        features, values = [], []
        for i in range(block.rows.num_rows):
            own = runs[run_bounds[i]: run_bounds[i + 1]]
            words = buckets[word_bounds[i]: word_bounds[i + 1]]
            share = repeats[word_bounds[i]: word_bounds[i + 1]].mean() if len(words) else 0.0
            (a, n), (b, m) = np.unique(own, return_counts=True), np.unique(words, return_counts=True)
            features.append(np.concatenate([a, b, [FEATURES - 1]]).astype(np.int32))
            values.append(SCALE * np.concatenate([n / max(len(own), 1), m / max(len(words), 1), [share]])
                          .astype(np.float32))
        yield pa.RecordBatch.from_pydict({
            "grade": block.rows.column("grade"), "features": pa.array(features, pa.list_(pa.int32())),
            "values": pa.array(values, pa.list_(pa.float32()))})


def fit_ordinal(grades: np.ndarray, rows: np.ndarray, features: np.ndarray, values: np.ndarray,
                steps: int = 200, rate: float = 0.1, penalty: float = 1e-5) -> OrdinalModel:
    """Fit weights and ordered thresholds by gradient descent with adaptive steps."""
    levels, y = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(levels, np.empty(0), np.zeros(FEATURES, np.float32))
    n, cuts = len(y), len(levels) - 1
    above = np.array([(y > k).mean() for k in range(cuts)])
    gaps = -np.log(above / (1 - above))
    gaps[1:] = np.log(np.maximum(np.diff(gaps), 1e-3))
    theta = np.concatenate([np.zeros(FEATURES), gaps])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, gaps = theta[:FEATURES], theta[FEATURES:]
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        scale = np.bincount(rows, weights[features] * values, n)
        below = 1 / (1 + np.exp(np.clip(scale[:, None] - thresholds, -50, 50)))
        below = np.column_stack([np.zeros(n), below, np.ones(n)])
        slope, pick = below * (1 - below), np.arange(n)
        share = np.maximum(below[pick, y + 1] - below[pick, y], 1e-9)
        by_upper, by_lower = slope[pick, y + 1] / share, slope[pick, y] / share
        by_cut = np.array([by_lower[y == k + 1].sum() - by_upper[y == k].sum() for k in range(cuts)]) / n
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        by_gap[1:] *= np.exp(gaps[1:])
        by_weight = np.bincount(features, values * ((by_upper - by_lower) / n)[rows], FEATURES) + penalty * weights
        gradient = np.concatenate([by_weight, by_gap])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    gaps = theta[FEATURES:]
    return OrdinalModel(levels, np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])),
                        theta[:FEATURES].astype(np.float32))


def train_quality(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                  grade: str = "grade", most_rows: int = 8000) -> OrdinalModel:
    """Fit on at most ``most_rows`` rated documents, picked by a hash of their key.

    Ratings without grade, key or document are ignored. With fewer than two
    different grades the model gives every text that grade (or 0).
    """
    sample = (ratings.where(F.col(key).isNotNull() & F.col(grade).isNotNull())
              .select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade"))
              .orderBy(F.xxhash64("key"), "key", "grade").limit(most_rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key").select("grade", "text")
    rated = texts.mapInArrow(_counted, "grade int, features array<int>, values array<float>").toArrow()
    features, values = (rated.column(c).combine_chunks() for c in ("features", "values"))
    sizes = np.array([len(x) for x in features], np.int64)
    return fit_ordinal(rated.column("grade").to_numpy(), np.repeat(np.arange(len(sizes)), sizes),
                       features.flatten().to_numpy(), values.flatten().to_numpy())


def _scorer(model: OrdinalModel, least: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tails = model.tails(model.place(block))
            lowest = float(model.grades[0]) if len(model.grades) else 0.0
            expected = lowest + tails @ np.diff(model.grades) if tails.shape[1] else np.full(len(tails), lowest)
            cut = int(np.searchsorted(model.grades, least)) - 1
            if cut < 0 or not len(model.grades):
                tail = np.ones(len(tails))
            else:
                tail = tails[:, cut] if cut < tails.shape[1] else np.zeros(len(tails))
            yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(expected, pa.float64()),
                                              pa.array(tail, pa.float64())],
                                             names=[*block.rows.schema.names, "expected", "reaches"])
    return score


def quality_scores(docs: DataFrame, model: OrdinalModel, least: float = 1, keep_text: bool = True,
                   text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its expected grade and the probability of at least ``least``.

    Returns ``others`` (a struct of all columns but the text), ``text`` unless
    ``keep_text`` is off, ``expected`` and ``reaches``. Null and empty texts
    are scored as texts without any feature.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("expected", T.DoubleType()),
                           T.StructField("reaches", T.DoubleType())])
    scored = rows.mapInArrow(_scorer(model, least), schema)
    return scored if keep_text else scored.drop("text")


def drop_poor(docs: DataFrame, model: OrdinalModel, least: float = 1, text: str = "text") -> DataFrame:
    """``docs`` without rows that probably miss grade ``least``, columns unchanged."""
    kept = quality_scores(docs, model, least, text=text).where("reaches >= 0.5")
    return kept.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`").alias(c)
                         for c in docs.columns])
