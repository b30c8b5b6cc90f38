"""Language identification by cross-parsing.

Each language is a suffix automaton of labelled text. A text is cut greedily
into the longest phrases that occur in that text; the language that needs the
fewest, weighted by the cost of naming a phrase in it, wins.

Pieces of many texts walk the automata side by side, one character a step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import blocks, letters

PIECE = 256
UNKNOWN = "und"


def suffix_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions (state, symbol) of the automaton of all substrings; -1 where none."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at >= 0:
            target = moves[at][symbol]
            if lengths[target] != lengths[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = links[at]
                target = copy
            links[new] = target
        last = new
    table = np.full((len(moves), alphabet), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


def _squeezed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without spaces that follow a space or begin a text."""
    kept = data != 32
    kept[1:] |= data[:-1] != 32
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    kept[firsts] = data[firsts] != 32
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


@dataclass
class LanguageModel:
    """The automata of all languages in one table; ``symbols`` maps bytes to its columns,
    the last of which pads short pieces and changes nothing."""

    languages: list[str]
    symbols: np.ndarray
    moves: np.ndarray
    restarts: np.ndarray
    phrase_cost: np.ndarray

    def costs(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits per text and language that naming its phrases takes."""
        data, bounds = _squeezed(data, bounds)
        width, n = self.moves.shape[1], len(self.languages)
        pieces = -(-np.diff(bounds) // PIECE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        order = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[text] + order * PIECE
        left = np.minimum(bounds[text + 1] - starts, PIECE)
        padded = np.concatenate([self.symbols[data], np.full(PIECE, width - 1)])
        language = np.repeat(np.arange(n), len(text))
        state, phrases = self.restarts[language, -1].astype(np.int64), np.ones(len(language), np.int64)
        flat, restarts = self.moves.ravel(), self.restarts.ravel()
        for step in range(int(left.max(initial=0))):
            symbol = np.tile(np.where(step < left, padded[starts + step], width - 1), n)
            after = flat[state * width + symbol]
            ends = after < 0
            phrases += ends
            state = np.where(ends, restarts[language * width + symbol], after)
        by_text = [np.bincount(text, part, len(pieces)) for part in phrases.reshape(n, len(text))]
        return np.stack(by_text, axis=1) * self.phrase_cost


def build_model(samples: dict[str, np.ndarray]) -> LanguageModel:
    """One automaton per language from lower-case letters and spaces."""
    languages = sorted(samples)
    seen = np.unique(np.concatenate([np.array([32], np.uint8), *samples.values()]))
    width = len(seen) + 2
    symbols = np.full(256, width - 2)
    symbols[seen] = np.arange(len(seen))
    tables, restarts, size = [], [], 0
    for language in languages:
        table = suffix_automaton(symbols[samples[language]], width)
        restarts.append(np.maximum(table[0], 0) + size)
        table = np.where(table >= 0, table + size, -1)
        table[:, -1] = np.arange(len(table)) + size
        restarts[-1][-1] = size
        tables.append(table)
        size += len(table)
    cost = [np.log2(len(samples[x]) + 2) for x in languages]
    return LanguageModel(languages, symbols, np.concatenate(tables).astype(np.int32),
                         np.array(restarts, np.int64), np.array(cost))


def _spans(shares: dict[str, int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each text the letters of one span, as long as the share of its language,
    that begins where the hash ``place`` says."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            plain = letters(block)
            data, bounds = _squeezed(plain.data, plain.bounds)
            names = block.rows.column("lang")
            share = np.array([shares[x] for x in names.to_pylist()])
            spare = np.maximum(np.diff(bounds) - share, 0)
            starts = bounds[:-1] + block.rows.column("place").to_numpy() % (spare + 1)
            ends = np.minimum(starts + share, bounds[1:])
            spans = [data[a:b].tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([names, block.rows.column("place"), pa.array(spans, pa.binary())],
                                             names=["lang", "place", "span"])
    return cut


def train_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    texts: int = 64, characters: int = 30000) -> LanguageModel | None:
    """Learn from up to ``texts`` documents per language, picked by a hash of
    their key, and ``characters`` bytes of them in equal shares. Each share is a
    span from anywhere in its text, as openings are often headers or licences in
    another language. None without labels."""
    place, labelled = F.xxhash64(key), F.col(lang).isNotNull() & F.col(text).isNotNull()
    picked = (docs.where(labelled)
              .groupBy(F.col(lang).alias("lang"), F.pmod(place, F.lit(texts)).alias("part"))
              .agg(F.min_by(key, place).alias("key")).select("lang", "key").collect())
    parts = Counter(r.lang for r in picked)
    shares = {x: max(1, characters // n) for x, n in parts.items()}
    rows = docs.where(labelled & F.col(key).isin([r.key for r in picked])).select(
        F.col(lang).alias("lang"), F.xxhash64(F.lit("span"), key).alias("place"), F.col(text).alias("text"))
    spans = rows.mapInArrow(_spans(shares), "lang string, place long, span binary").toArrow()
    samples: dict[str, list[np.ndarray]] = {}
    for r in spans.sort_by([("lang", "ascending"), ("place", "ascending")]).to_pylist():
        samples.setdefault(r["lang"], []).append(np.frombuffer(r["span"], np.uint8))
    joined = {x: np.concatenate(found) for x, found in samples.items()}
    joined = {x: sample for x, sample in joined.items() if len(sample)}
    return build_model(joined) if joined else None


def _identifier(model: LanguageModel | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            spoken = pc.match_substring_regex(pc.fill_null(block.rows.column("text"), ""), r"\p{L}")
            spoken = spoken.to_numpy(zero_copy_only=False)
            names, score = np.full(len(spoken), UNKNOWN, object), np.zeros(len(spoken))
            if model:
                plain = letters(block)
                costs = model.costs(plain.data, plain.bounds)
                names = np.where(spoken, np.array(model.languages, object)[costs.argmin(axis=1)], UNKNOWN)
                ranked = np.sort(costs, axis=1)
                if costs.shape[1] > 1:
                    score = np.where(spoken, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0)
                else:
                    score = spoken.astype(float)
            yield pa.RecordBatch.from_arrays([block.rows.column("others"), pa.array(names, pa.string()),
                                              pa.array(score)], names=["others", "language", "score"])
    return identify


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` (all columns but the text in ``others``) with its language.

    ``score`` is the share of the runner-up's cost that the winner saves. A
    null text or one without a letter is ``und`` with score 0; a tie goes to
    the first language by name.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.col(text).alias("text"))
    return rows.mapInArrow(_identifier(model), T.StructType([
        rows.schema["others"], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]))
