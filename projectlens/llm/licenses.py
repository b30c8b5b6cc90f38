"""Licence texts in a corpus, found by voting on diagonals.

Every run of ``GRAM`` words of a text is joined with the places where a
template holds it (a template of fewer words is one run). A match votes for
the diagonal on which the template would lie, that is the text's place less
the template's. Votes are counted per diagonal, neighbouring diagonals are
merged, as a word put in or left out shifts the rest of a template by one, and
the words on them are then compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.license_texts import NOTICES, SHORT_NAMES
from projectlens.llm.words import Block, blocks, mix
from projectlens.session import stored

GRAM, SHIFT = 4, 3
SHORT = 16
PIECE = 1 << 16
BITMAPS = 1024
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_IN_WORD = np.array([bool(WORD.match(bytes([byte]).lower())) for byte in range(256)])
FOUND = "array<struct<label:string,template:int,start:int,end:int,coverage:double>>"
FOUND_ARROW = pa.list_(pa.struct([("label", pa.string()), ("template", pa.int32()), ("start", pa.int32()),
                                  ("end", pa.int32()), ("coverage", pa.float64())]))


def _word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and the word bounds of each text."""
    return Block(block.rows, np.where(_IN_WORD[block.data], block.data, 32).astype(np.uint8), block.bounds).word_hashes()


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that start at each place."""
    runs = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i: i + len(runs)]
    return mix(runs).view(np.int64)


def _lister(sizes: Sequence[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of each text in pieces of bounded length, with the place of a piece's first run."""
        for block in blocks(batches):
            words, bounds = _word_hashes(block)
            texts, firsts, pieces = [], [], []
            for text, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                for size in sizes:
                    runs = run_hashes(words[start:end], size)
                    for first in range(0, len(runs), PIECE):
                        texts.append(text)
                        firsts.append(first)
                        pieces.append(runs[first: first + PIECE])
            if pieces:
                offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("key").take(pa.array(texts)), pa.array(firsts, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces)))],
                    names=["key", "first", "runs"])
    return runs_of


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        _, bounds = _word_hashes(block)
        yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(np.diff(bounds).astype(np.int64))],
                                         names=[*block.rows.schema.names, "n_words"])


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def least_votes(length: int, coverage: float) -> int:
    """Votes that a template's words leave at least when a share of ``coverage`` is there."""
    size, missing = min(GRAM, length), 0 if length <= SHORT else int(length * (1 - coverage) + 1e-9)
    return max(1, length - size + 1 - size * missing)


def spans(words: np.ndarray, template: np.ndarray, diagonals: np.ndarray, coverage: float) -> list[tuple[int, int, float]]:
    """Where ``words`` hold the template: start, end and share of its words found.

    Diagonals that hold all of it are places of their own. Of the others,
    those within ``SHIFT`` of each other are one, if the template is longer
    than ``SHORT``.
    """
    size = len(template)
    padded = np.concatenate([np.full(size, -1), words, np.full(size, -1)])
    found, partial = [], []
    for at in range(0, len(diagonals), PIECE // size + 1):
        part = diagonals[at: at + PIECE // size + 1]
        same = padded[part[:, None] + size + np.arange(size)] == template
        whole = same.all(axis=1)
        found += [(int(d), int(d) + size, 1.0) for d in part[whole]]
        if size > SHORT:
            partial += zip(part[~whole], same[~whole])
    last = None
    merged: list[list] = []
    for diagonal, same in partial:
        if last is None or diagonal - last > SHIFT:
            merged.append([np.zeros(size, bool), len(words), 0])
        held = np.flatnonzero(same)
        if len(held):
            merged[-1] = [merged[-1][0] | same, min(merged[-1][1], diagonal + held[0]),
                          max(merged[-1][2], diagonal + held[-1] + 1)]
        last = diagonal
    return sorted(found + [(int(start), int(end), float(held.mean())) for held, start, end in merged
                           if held.mean() >= coverage])


def _verifier(templates: Sequence[tuple[str, str]],
              coverage: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    split = [_words(text) for _, text in templates]
    known = {word: at for at, word in enumerate(sorted({word for words in split for word in words}))}
    numbered = [np.array([known[word] for word in words]) for words in split]

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, votes in zip(batch.column("checked"), batch.column("votes")):
                rows = []
                if votes.is_valid:
                    words = np.array([known.get(word, -1) for word in _words(text.as_py())], np.int64)
                    for vote in votes.as_py():
                        template = vote["template"]
                        rows += [{"label": templates[template][0], "template": template, "start": start,
                                  "end": end, "coverage": share} for start, end, share in spans(
                                      words, numbered[template], np.unique(vote["diagonals"]), coverage)]
                    rows.sort(key=lambda row: (row["start"], row["template"]))
                found.append(rows)
            kept = [name for name in batch.schema.names if name not in ("checked", "votes")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(found, FOUND_ARROW)], names=[*kept, "licenses"])
    return verify


def _bit(key: Column) -> tuple[Column, Column, Column]:
    """Piece, byte and bit of ``key`` in a bitmap of fixed size."""
    place = F.pmod(F.xxhash64(key), F.lit(BITMAPS << 15)) + 1
    bit = F.bitmap_bit_position(place)
    return F.bitmap_bucket_number(place), bit, (bit / 8).cast("int") + 1


def template_votes(texts: DataFrame, templates: Sequence[tuple[str, str]], coverage: float) -> DataFrame:
    """Per ``key``, the templates its text may hold and the diagonals that got votes."""
    places, sizes = [], set()
    for number, (_, text) in enumerate(templates):
        words, _ = _word_hashes(next(blocks([pa.RecordBatch.from_pydict({"text": [text]})])))
        size = min(GRAM, len(words))
        places += [{"run": run, "template": number, "place": place, "least": least_votes(len(words), coverage)}
                   for place, run in enumerate(run_hashes(words, size))]
        sizes.add(size)
    held = texts.sparkSession.createDataFrame(pa.Table.from_pylist(places))
    runs = texts.mapInArrow(_lister(sorted(sizes)),
                            T.StructType([texts.schema["key"], T.StructField("first", T.IntegerType()),
                                          T.StructField("runs", T.ArrayType(T.LongType()))]))
    diagonals = (runs.select("key", "first", F.posexplode("runs").alias("at", "run")).join(held, "run")
                 .groupBy("key", "template", "least", (F.col("first") + F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.count(F.lit(1)).alias("votes")))
    promising = (diagonals.groupBy("key", "template", "least")
                 .agg(F.sum("votes").alias("votes"), F.collect_list("diagonal").alias("diagonals"))
                 .where("votes >= least"))
    return promising.groupBy("key").agg(F.collect_list(F.struct("template", "diagonals")).alias("votes"))


def find_licenses(docs: DataFrame, keep_text: bool = True, text: str = "text", key: str = "doc_id",
                  templates: Sequence[tuple[str, str]] = (*SHORT_NAMES, *NOTICES), coverage: float = 0.8) -> DataFrame:
    """Every row of ``docs`` with the licences its text names or quotes.

    ``templates`` are (label, text) pairs; words are letters, digits and
    characters outside ASCII, A-Z in either case. Returns ``others`` (a struct
    of all columns but the text), ``text`` unless ``keep_text`` is off,
    ``n_words`` and ``licenses``: label, number of the template, first word,
    end and the share of the template's words found there, in text order.
    Every place with all words of a template in a row is reported, and every
    other that holds ``coverage`` of them; a template of up to ``SHORT`` words
    must be there as a whole, since a single word of it may tell two versions
    apart.

    Null and empty texts have no words and no licences. Very long texts are
    read in pieces. Rows that repeat a key are judged each on its own text.
    """
    keyed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    votes = stored(template_votes(keyed, templates, coverage), "license-votes")
    piece, bit, _ = _bit(F.col("key"))
    marked = votes.select(piece.alias("piece"), bit.alias("bit")).groupBy("piece").agg(
        F.bitmap_construct_agg("bit").alias("bits"))

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.col(text).alias("text"))
    counted = rows.mapInArrow(_count_words, T.StructType([*rows.schema.fields, T.StructField("n_words", T.LongType())]))
    piece, bit, byte = _bit(F.col(f"others.`{key}`"))
    named = F.getbit(F.conv(F.hex(F.substring("bits", byte, F.lit(1))), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    counted = (counted.withColumn("piece", piece).join(F.broadcast(marked), "piece", "left")
               .select("others", *["text"] * keep_text, "n_words", F.when(named, F.col("text")).alias("checked")))
    judged = counted.join(votes, F.col(f"others.`{key}`").eqNullSafe(F.col("key")), "left").drop("key")
    kept = judged.drop("checked", "votes")
    return judged.mapInArrow(_verifier(templates, coverage), T.StructType([
        *kept.schema.fields, T.StructField("licenses", T.DataType.fromDDL(FOUND))]))
