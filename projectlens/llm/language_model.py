"""Scoring texts with a language model that runs as a weighted automaton.

A text is read as its words in lower case, a space after each, and an end. The
automaton's state is the last ``ORDER - 1`` signs read. An arc for the next
sign weighs its probability there, smoothed by Witten and Bell's rule; where
training has no arc, failure arcs lead to the state that forgets the oldest
sign, at the cost of the chance that something new follows. One pass from left
to right carries the state and adds up the weights.

A second way through the automaton takes whole words by their share of all
tokens and leaves ``SPELT`` of the weight to spelling. It ignores the words
before, which suits lists and rare contexts. A text's probability is the mean
of both ways.

Every run of signs in training counts, however rare, so the model grows with
the corpus and stays in shards. Texts are scored in units of one partition: a
unit asks once for each arc that its texts take, the arc's shard follows the
failure arcs and returns its weight, and the unit's texts are then walked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from projectlens.llm.words import IS_SPACE, Block, blocks, mix
from projectlens.session import stored

ORDER = 6
END = 10
END_WORD = 0
SPELT = 0.01
WORDS, ARCS = 0, 1
UNITS_PER_SHARD = 16
MOST_PARTS = 1 << 22
ASKED = "shard int, unit int, kind int, keys array<long>, times array<long>"
ANSWERED = "unit int, kind int, keys array<long>, counts array<long>, weights array<float>"


def _stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Texts as words with one space after each, then the end sign; with the bounds of each."""
    data = block.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    space = IS_SPACE[data]
    data[space] = 32
    kept = ~space
    kept[1:] |= ~space[:-1]
    firsts = block.bounds[:-1][block.bounds[:-1] < len(data)]
    kept[firsts] = ~space[firsts]
    lasts = block.bounds[1:] - 1
    open_end = (np.diff(block.bounds) > 0) & ~space[np.maximum(lasts, 0)] if len(data) else np.zeros(len(lasts), bool)
    before = np.concatenate([[0], np.cumsum(kept)])[block.bounds]
    extra = np.concatenate([[0], np.cumsum(1 + open_end)])
    out = np.full(before[-1] + extra[-1], 32, np.uint8)
    shift = np.repeat(extra[:-1], np.diff(before))
    out[np.arange(before[-1]) + shift] = data[kept]
    bounds = before + extra
    out[bounds[1:] - 1] = END
    return out, bounds


def _arcs(stream: np.ndarray, bounds: np.ndarray, size: int = ORDER) -> np.ndarray:
    """Each sign with the ``size - 1`` before it, the latest in the lowest byte; ends stand before a text."""
    keys, width = stream.astype(np.uint64), 1
    while width < size:
        more = min(width, size - width)
        keys[width:] |= (keys[:-width] & np.uint64((1 << 8 * more) - 1)) << np.uint64(8 * width)
        width += more
    ends = int.from_bytes(bytes([END]) * size)
    for place in range(size - 1):
        at = bounds[:-1][np.diff(bounds) > place] + place
        own = (1 << 8 * (place + 1)) - 1
        keys[at] = keys[at] & np.uint64(own) | np.uint64(ends & ~own)
    return keys


class Lookup:
    """Finds the places of keys that are all in ``known``, a whole array at a time."""

    def __init__(self, known: np.ndarray) -> None:
        self.known, self.bits = known, int(2 * len(known) + 2).bit_length()
        self.slots = np.full(1 << self.bits, -1, np.int32)
        left = np.arange(len(known))
        aim = self._first_slot(known)
        while len(left):
            free = self.slots[aim] < 0
            self.slots[aim[free]] = left[free]
            waiting = self.slots[aim] != left
            left, aim = left[waiting], (aim[waiting] + 1) & (len(self.slots) - 1)

    def _first_slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        aim = self._first_slot(keys)
        found = self.slots[aim]
        wrong = np.flatnonzero(self.known[found] != keys)
        while len(wrong):
            aim[wrong] = (aim[wrong] + 1) & (len(self.slots) - 1)
            found[wrong] = self.slots[aim[wrong]]
            wrong = wrong[self.known[found[wrong]] != keys[wrong]]
        return found


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Words and ends of all texts, with the bounds of each text."""
    hashes, bounds = block.word_hashes()
    return np.insert(hashes, bounds[1:], np.uint64(END_WORD)), bounds + np.arange(len(bounds))


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sign follows each other one."""
    counts = np.zeros(1 << 16, np.int64)
    for block in blocks(batches):
        counts += np.bincount(_arcs(*_stream(block), size=2).astype(np.int64), minlength=1 << 16)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"pair": seen, "times": counts[seen]})


def _smoothed(times: np.ndarray, state: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chance of each arc by its count and the arcs of its ``state``; ``shorter`` is the chance one failure arc on."""
    total, kinds = np.bincount(state, times), np.bincount(state, times > 0)
    all_new = total[state] == 0
    return np.where(all_new, shorter, (times + kinds[state] * shorter) / np.maximum(total + kinds, 1)[state])


def pair_chances(counts: np.ndarray) -> np.ndarray:
    """Chance of a sign (low byte) after another (high byte), for all pairs of signs."""
    signs = counts.reshape(256, 256).sum(axis=0)
    single = _smoothed(signs, np.zeros(256, np.int64), np.full(256, 1 / 256))
    return _smoothed(counts, np.arange(1 << 16) >> 8, np.tile(single, 256))


def arc_chances(keys: np.ndarray, times: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Chances of distinct arcs. ``keys`` holds all arcs whose states end in the same two signs, if it holds one."""
    chance = pairs[(keys & np.uint64(0xFFFF)).astype(np.int64)]
    for size in range(3, ORDER + 1):
        runs, at = np.unique(keys & np.uint64((1 << 8 * size) - 1), return_inverse=True)
        shorter = np.zeros(len(runs))
        shorter[at] = chance
        _, state = np.unique(runs >> np.uint64(8), return_inverse=True)
        chance = _smoothed(np.bincount(at, times), state, shorter)[at]
    return chance


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _asker(shards: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words and arcs of each unit, with how often training texts have them."""
        found = defaultdict(list)
        for block in blocks(batches):
            units = block.rows.column("unit").to_numpy()
            learned = block.rows.column("learned").to_numpy(zero_copy_only=False)
            stream, signs = _stream(block)
            tokens, words = _tokens(block)
            for kind, keys, bounds in ((WORDS, tokens, words), (ARCS, _arcs(stream, signs), signs)):
                text = np.repeat(np.arange(len(units)), np.diff(bounds))
                for unit in np.unique(units):
                    parts = found[int(unit), kind]
                    for counts in (True, False):
                        own, times = np.unique(keys[((units == unit) & (learned == counts))[text]], return_counts=True)
                        parts.append((own, times * counts))
                    if sum(len(k) for k, _ in parts) > len(parts[0][0]) + MOST_PARTS:
                        parts[:] = [_merged(parts)]
        for (unit, kind), parts in found.items():
            keys, times = _merged(parts)
            group = keys if kind == WORDS else (keys >> np.uint64(8)) & np.uint64(0xFFFF)
            shard = (mix(group) % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            used, firsts = np.unique(shard[order], return_index=True)
            offsets = pa.array(np.append(firsts, len(keys)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(np.full(len(used), unit, np.int32)), pa.array(np.full(len(used), kind, np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int64))),
                 pa.ListArray.from_arrays(offsets, pa.array(times[order]))],
                names=["shard", "unit", "kind", "keys", "times"])
    return ask


def _answerer(pairs: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def answer(asked: pa.Table) -> pa.Table:
        """What a shard knows of the words and arcs asked for; its number of words goes to unit -1."""
        tables = []
        for kind in (WORDS, ARCS):
            rows = asked.filter(pc.equal(asked.column("kind"), kind)).combine_chunks()
            if not rows.num_rows:
                continue
            lists = rows.column("keys").combine_chunks()
            flat = lists.flatten().to_numpy().view(np.uint64)
            keys, at = np.unique(flat, return_inverse=True)
            times = np.bincount(at, rows.column("times").combine_chunks().flatten().to_numpy(), len(keys))
            offsets = pa.array(lists.offsets.to_numpy() - lists.offsets[0].as_py())
            value = pa.array(times[at].astype(np.int64)) if kind == WORDS else pa.array(
                np.log10(arc_chances(keys, times, pairs))[at].astype(np.float32))
            told, none = pa.ListArray.from_arrays(offsets, value), pa.nulls(rows.num_rows)
            tables.append(pa.Table.from_arrays(
                [rows.column("unit"), rows.column("kind"), rows.column("keys"),
                 (told if kind == WORDS else none).cast(pa.list_(pa.int64())),
                 (none if kind == WORDS else told).cast(pa.list_(pa.float32()))],
                names=["unit", "kind", "keys", "counts", "weights"]))
            if kind == WORDS:
                tables.append(pa.Table.from_pylist([{"unit": -1, "kind": WORDS, "keys": [], "counts": [
                    int(np.count_nonzero(times))], "weights": None}], tables[0].schema))
        return pa.concat_tables(tables)
    return answer


def _known(answers: pa.Table, kind: int, column: str) -> tuple[Lookup, np.ndarray]:
    rows = answers.filter(pc.equal(answers.column("kind"), kind)).combine_chunks()
    keys, values = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", column))
    return Lookup(keys.view(np.uint64)), values


def text_scores(letters: np.ndarray, counts: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Log10 probabilities of texts, by the spelling of each token and its count among ``size`` in training."""
    by_word = np.log10((1 - SPELT) * counts / max(size, 1) + SPELT * 10.0 ** np.maximum(letters, -300))
    ways = np.stack([np.bincount(text, by_word), np.bincount(text, letters)])
    return ways.max(axis=0) + np.log10((1 + 10.0 ** -np.abs(ways[0] - ways[1])) / 2)


def _walker(size: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def walk(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Scores of a unit's texts; for unit -1, the number of words known."""
        if not texts.num_rows:
            words = sum(sum(counts) for counts in answers.column("counts").to_pylist())
            return pa.Table.from_pylist([{"words": words}], schema)
        words, counts = _known(answers, WORDS, "counts")
        arcs, weights = _known(answers, ARCS, "weights")
        scored = []
        for block in blocks(texts.select(["others", "text"]).to_batches()):
            stream, signs = _stream(block)
            tokens, bounds = _tokens(block)
            n = block.rows.num_rows
            text = np.repeat(np.arange(n), np.diff(bounds))
            count = counts[words.places(tokens)]
            weight = weights[arcs.places(_arcs(stream, signs))].astype(np.float64)
            begins = np.flatnonzero(np.append(True, (stream[:-1] == 32) | (stream[:-1] == END)))
            scored.append(pa.RecordBatch.from_arrays(
                [block.rows.column("others"), pa.array(np.diff(bounds)), pa.array(np.bincount(text[count > 0], minlength=n)),
                 pa.array(np.bincount(text, np.log10(count + 0.5), n)),
                 pa.array(text_scores(np.add.reduceat(weight, begins), count, text, size)),
                 pa.nulls(n, pa.int64())], schema=schema))
        return pa.Table.from_batches(scored, schema)
    return walk


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Every row of ``docs`` (all columns but the text in ``others``) scored by a
    model of the rows where ``training`` holds.

    ``base_score`` is the add-half word model: the sum over words and one end
    of log10((c + 0.5) / (N + 0.5 (V + 1))). ``score`` is the automaton's log10
    probability of the text. ``n_known`` counts tokens met in training and
    ``train_tokens`` is N. Null texts are empty: just an end. Repeated rows
    count and are scored each on its own. Without training rows N and both
    scores are 0; an empty table gives no rows. A unit holds one partition of
    the input, so a very long text is walked as a whole.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("others")
    rows = stored(docs.select(others, F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learned"),
                              F.spark_partition_id().alias("unit")), "model-texts")
    counts = np.zeros(1 << 16, np.int64)
    counted = rows.where("learned").select("text").mapInArrow(_count_pairs, "pair long, times long")
    for row in counted.groupBy("pair").agg(F.sum("times").alias("times")).collect():
        counts[row.pair] = row.times
    size = int(counts.reshape(256, 256)[:, [32, END]].sum())

    units = rows.agg(F.coalesce(F.max("unit"), F.lit(0))).first()[0] + 1
    asked = rows.select("unit", "learned", "text").mapInArrow(_asker(8 + units // UNITS_PER_SHARD), ASKED)
    answers = asked.groupBy("shard").applyInArrow(_answerer(pair_chances(counts)), ANSWERED)
    schema = T.StructType([rows.schema["others"], *[T.StructField(name, kind) for name, kind in (
        ("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base", T.DoubleType()), ("score", T.DoubleType()),
        ("words", T.LongType()))]])
    scored = stored(rows.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(
        _walker(size, to_arrow_schema(schema)), schema), "model-scores")
    words = scored.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    known = F.lit(bool(size))
    return scored.where("words IS NULL").select(
        "others", "n_tokens", "n_known", F.lit(size).cast("long").alias("train_tokens"),
        F.when(known, F.col("base") - F.col("n_tokens") * F.log10(F.lit(size + 0.5 * (words + 1)))).otherwise(0.0).alias("base_score"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"))
