"""Toxicity by two Kneser-Ney character models, one per class.

Words of toxic and of ordinary documents each give a model of how letters
continue a word. Both discount what they have seen and back off to shorter
contexts and at last to counts shared by both classes, so a new spelling of a
known insult still counts and a rare ordinary word says little. A word's
log-likelihood ratio counts as far as it exceeds what ordinary words reach by
chance; the sum over a text, divided by the root of its number of words and
put through a logistic curve fitted on documents the models had not seen, is
the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import Block, blocks, letters

ORDER = 6
DISCOUNT = 0.75
CHANCE = 4.0
MEMORY = 1 << 20


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """Keys of the last ``order`` bytes at each position; 0 where they would span two words.

    ``data`` holds words between single spaces; a word owns the space before
    it as its start and the space after it as its end."""
    keys, whole = np.zeros(len(data), np.uint64), np.ones(len(data), bool)
    for back in range(order - 1, -1, -1):
        part = np.zeros(len(data), np.uint64)
        part[back:] = data[: len(data) - back]
        keys = (keys << np.uint64(8)) | part
        if 0 < back < order - 1:
            whole &= part != 32
    whole[: order - 1] = False
    return np.where(whole, keys, np.uint64(0))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class ToxicityModel:
    """Per order from 2 up: log-likelihood ratios of seen runs of letters, and
    of leaving each context; then slope and intercept of the score."""

    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    curve: tuple[float, float]

    def ratios(self, data: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio, toxic over ordinary, of each character."""
        ratio = np.zeros(len(data))
        for order, (runs, contexts) in enumerate(zip(self.runs, self.contexts), 2):
            if not len(runs[0]):
                break
            keys = _grams(data, order)
            live = np.flatnonzero(keys)
            at, left = _find(contexts[0], keys[live] >> np.uint64(8))
            live, at = live[left], at[left]
            ratio[live] += contexts[1][at]
            at, seen = _find(runs[0], keys[live])
            ratio[live[seen]] = runs[1][at[seen]]
        return ratio


def _counts(data: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    keys = _grams(data, order)
    return np.unique(keys[keys > 0], return_counts=True)


def fit_ratios(toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
    """Ratios of the two classes' models from their words, joined by single spaces."""
    own = [[_counts(data, order) for order in range(1, ORDER + 1)] for data in (toxic, ordinary)]
    for counts in own:  # below the highest order, a run counts once per letter seen before it
        for order in range(1, ORDER):
            longer = counts[order][0] & np.uint64((1 << 8 * order) - 1)
            before, kinds = np.unique(longer, return_counts=True)
            at, seen = _find(before, counts[order - 1][0]) if len(before) else (None, np.zeros(0, bool))
            if len(before):
                counts[order - 1] = (counts[order - 1][0], np.where(seen, kinds[at], 1))
    keys = np.unique(np.concatenate([own[0][0][0], own[1][0][0]]))
    shared = np.zeros(len(keys))
    for counts in own:
        np.add.at(shared, np.searchsorted(keys, counts[0][0]), counts[0][1])
    lower = (keys, np.stack([shared / shared.sum()] * 2))
    runs, contexts = [], []
    for order in range(2, ORDER + 1):
        keys = np.unique(np.concatenate([c[order - 1][0] for c in own]))
        heads, head = np.unique(keys >> np.uint64(8), return_inverse=True)
        at, _ = _find(lower[0], keys & np.uint64((1 << 8 * (order - 1)) - 1))
        chances, leaving = np.empty((2, len(keys))), np.ones((2, len(heads)))
        for i, counts in enumerate(own):
            count = np.zeros(len(keys))
            count[np.searchsorted(keys, counts[order - 1][0])] = counts[order - 1][1]
            total = np.bincount(head, count, len(heads))
            kinds = np.bincount(head, count > 0, len(heads))
            leaving[i] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            chances[i] = (np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[head]
                          + leaving[i][head] * lower[1][i][at])
        runs.append((keys, np.log(chances[0] / chances[1]).astype(np.float32)))
        contexts.append((heads, np.log(leaving[0] / leaving[1]).astype(np.float32)))
        lower = (keys, chances)
    return ToxicityModel(runs, contexts, (1.0, 0.0))


class WordRatios:
    """Ratios of whole words, remembering the words met before in a table of fixed size."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.names, self.values = model, np.zeros(MEMORY, np.uint64), np.zeros(MEMORY, np.float32)

    def evidence(self, block: Block) -> np.ndarray:
        """Length-normalised ratio of each text; 0 for a text without words."""
        plain = letters(block)
        words, bounds = plain.word_hashes()
        starts, _ = plain.word_starts()
        slots = (words & np.uint64(MEMORY - 1)).astype(np.int64)
        ratio = self.values[slots]
        fresh = np.flatnonzero(self.names[slots] != words)
        if len(fresh):
            names, first, back = np.unique(words[fresh], return_index=True, return_inverse=True)
            begins = starts[fresh[first]]
            spaces = np.append(np.flatnonzero(plain.data == 32), len(plain.data))
            ends = np.minimum(spaces[np.searchsorted(spaces, begins)],
                              plain.bounds[np.searchsorted(plain.bounds, begins, "right")])
            sizes = ends - begins + 1
            at = np.cumsum(sizes) - sizes + 1
            data = np.full(sizes.sum() + 1, 32, np.uint8)
            inside = np.arange(len(data) - 1) - np.repeat(at - 1, sizes) < np.repeat(sizes - 1, sizes)
            source = np.arange(len(data) - 1) - np.repeat(at - 1, sizes) + np.repeat(begins, sizes)
            data[1:][inside] = plain.data[source[inside]]
            found = np.add.reduceat(self.model.ratios(data), at).astype(np.float32)
            ratio[fresh] = found[back]
            home = (names & np.uint64(MEMORY - 1)).astype(np.int64)
            _, only = np.unique(home, return_index=True)
            self.names[home[only]], self.values[home[only]] = names[only], found[only]
        beyond = np.sign(ratio) * np.maximum(np.abs(ratio) - CHANCE, 0)
        total = np.concatenate([[0.0], np.cumsum(beyond, dtype=np.float64)])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1))


def _joined(texts: pa.Table) -> np.ndarray:
    parts = [np.array([32], np.uint8)]
    for block in blocks(texts.to_batches()):
        plain = letters(block)
        kept = plain.data != 32
        for start, end in zip(plain.bounds[:-1], plain.bounds[1:]):
            data, own = plain.data[start:end], kept[start:end].copy()
            own[1:] |= kept[start: max(start, end - 1)]
            parts.append(data[own] if end > start and data[-1] == 32 else np.append(data[own], np.uint8(32)))
    joined = np.concatenate(parts)
    keep = joined != 32
    keep[1:] |= joined[:-1] != 32
    keep[0] = True
    return joined[keep]


def _fit_curve(means: np.ndarray, toxic: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method."""
    spread = means.std() or 1.0
    x = np.column_stack([means / spread, np.ones(len(means))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - toxic) + 1e-2 * w)
    return float(w[0] / spread), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", most_rows: int = 1500) -> ToxicityModel | None:
    """Learn from at most ``most_rows`` labelled documents of each class, picked
    by a hash of their key. None unless both classes have documents."""
    named = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where(
        "key IS NOT NULL AND toxic IN (0, 1)")
    picked = [named.where(F.col("toxic") == c).join(docs.select(F.col(key).alias("key")), "key")
              .orderBy(F.xxhash64("key"), "key").limit(most_rows) for c in (0, 1)]
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(picked[0].union(picked[1]), "key").toArrow().sort_by("key"))
    toxic = rows.column("toxic").to_numpy()
    if len(np.unique(toxic)) < 2:
        return None
    second = np.zeros(len(toxic), bool)
    for c in (0, 1):
        second[np.flatnonzero(toxic == c)[1::2]] = True
    means = np.zeros(len(toxic))
    for half in (second, ~second):
        learned = [_joined(rows.filter(pa.array(~half & (toxic == c)))) for c in (1, 0)]
        judge = WordRatios(fit_ratios(*learned))
        means[half] = np.concatenate([judge.evidence(b) for b in blocks(rows.filter(pa.array(half)).to_batches())] or [[]])
    model = fit_ratios(*[_joined(rows.filter(pa.array(toxic == c))) for c in (1, 0)])
    model.curve = _fit_curve(means, toxic)
    return model


def _scorer(model: ToxicityModel | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = WordRatios(model) if model else None
        for block in blocks(batches):
            scores = np.zeros(block.rows.num_rows)
            if judge:
                slope, level = model.curve
                scores = 1 / (1 + np.exp(-np.clip(slope * judge.evidence(block) + level, -50, 50)))
            yield pa.RecordBatch.from_arrays([block.rows.column("others"), pa.array(scores)], names=["others", "score"])
    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` (all columns but the text in ``others``) with a score
    from 0 to 1. Null and empty texts get the score of a text without evidence;
    without a model every score is 0."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.col(text).alias("text"))
    return rows.mapInArrow(_scorer(model), T.StructType([rows.schema["others"], T.StructField("score", T.DoubleType())]))
