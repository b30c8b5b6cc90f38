"""Resampling a corpus towards a target collection by importance.

Texts are compared through hashed features: all runs of one to ``LONGEST``
words. How much more often the target uses a feature than the corpus is that
feature's gain, and the mean gain of a text is the log-weight with which it is
drawn. Adding independent Gumbel noise and taking the highest sums draws
without replacement in proportion to the weights.

A batch's texts are joined with separators, one pass of a pattern finds all
words, and the texts' offsets tell which runs would cross from one text into
the next.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import blocks
from projectlens.session import stored

LONGEST, BUCKETS = 2, 10000
WORD, BREAK = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
IN_WORD = np.array([bool(WORD.match(bytes([byte]))) for byte in range(256)])
BYTES_AT_ONCE = 1 << 21
_CHECKSUM_STEPS = ~np.array([crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32)


def _followed_by_space(checksums: np.ndarray) -> np.ndarray:
    state = ~checksums
    return ~(_CHECKSUM_STEPS[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8)))


def features(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, texts (by position) and buckets of all features, some words at a time.

    A run's checksum continues that of the run one word shorter which ends
    before its last word, so no run is ever put together.
    """
    joined = b"\n".join([b"", *texts, b""]).lower()
    ends = np.cumsum([len(text) + 1 for text in texts])
    at, text_before, words_before = 0, -1, 0
    sums_before = np.zeros(LONGEST, np.uint32)
    while at < len(joined) - 1:
        pause = BREAK.search(joined, min(at + BYTES_AT_ONCE, len(joined) - 1)).start()
        words = WORD.findall(joined, at, pause)
        inside = IN_WORD[np.frombuffer(joined, np.uint8, pause - at, at)]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + at
        at = pause
        if not words:
            continue
        text = np.searchsorted(ends, starts, "right")
        place = np.arange(len(text)) - np.searchsorted(text, text)
        place[text == text_before] += words_before
        sums = np.fromiter(map(crc32, words), np.uint32, len(words))
        yield 1, text, sums % BUCKETS
        for length in range(1, LONGEST):
            shorter = np.concatenate([sums_before[length:length + 1], sums[:-1]])
            sums_before[length] = sums[-1]
            sums = np.fromiter(map(crc32, words, _followed_by_space(shorter).tolist()), np.uint32, len(words))
            whole = place >= length
            yield length + 1, text[whole], sums[whole] % BUCKETS
        text_before, words_before = text[-1], place[-1] + 1


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for block in blocks(batches):
        yield block.rows, block.rows.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, texts in _texts(batches):
        for _, _, buckets in features(texts):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "features"])


def feature_counts(table: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of the whole table fall into each of the ``BUCKETS`` buckets."""
    counted = table.select(F.col(text).alias("text")).mapInArrow(_count, "bucket long, features long")
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        totals[row.bucket] = row.features
    return totals


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between a bucket's share of the target and of the corpus."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigher(gains: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _texts(batches):
            total, count, words = np.zeros((3, len(texts)), np.int64)
            for length, text, buckets in features(texts):
                total += np.bincount(text, gains[buckets], len(texts)).astype(np.int64)
                count += np.bincount(text, minlength=len(texts))
                if length == 1:
                    words += np.bincount(text, minlength=len(texts))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(words), pa.array(count), pa.array(total // np.maximum(count, 1))],
                names=[*rows.schema.names, "n_words", "n_features", "weight"])
    return weigh


def resample(docs: DataFrame, target: DataFrame, keep_text: bool = True, text: str = "text", order: str = "doc_id",
             percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` with its importance for ``target`` and its rank in the draw.

    Returns ``others`` (a struct of all columns but the text), ``text`` unless
    ``keep_text`` is off, ``n_words``, ``n_features``, ``weight`` (mean gain,
    in thousandths, rounded down), ``score`` (weight plus noise that depends
    on ``seed`` and ``order`` alone, so reruns agree) and ``rank``, from 1 for
    the highest score. Of the rows with ``least_words`` or more, ``percent``
    percent (rounded down) are drawn; the others have no rank. Ties go to the
    smaller ``order``, null last.

    Null and empty texts have no features and weight 0. Very long texts are
    read some words at a time. Repeated rows are drawn each on its own, next
    to each other. An empty corpus gives no rows, an empty target the weights
    of a target that uses all buckets alike.
    """
    gains = feature_gains(feature_counts(docs, text), feature_counts(target, text))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.col(text).alias("text"))
    longs = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    weighed = rows.mapInArrow(_weigher(gains), T.StructType([*rows.schema.fields, *longs]))
    key = F.col(f"others.`{order}`")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))
    scored = stored(weighed.select("others", *["text"] * keep_text, "n_words", "n_features", "weight",
                                   score.alias("score")), "resampling-scored")

    able = F.col("n_words") >= least_words
    ranking = [able.desc(), F.col("score").desc(), key.asc_nulls_last()]
    placed = stored(scored.repartitionByRange(*ranking).sortWithinPartitions(*ranking).withColumn(
        "part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "resampling-placed")
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"),
                                       F.count_if(able).alias("able")).orderBy("part").collect()
    drawn = percent * sum(part.able for part in parts) // 100
    before = np.cumsum([0] + [part.rows for part in parts]).tolist()
    starts = docs.sparkSession.createDataFrame([(part.part, n - part.first) for part, n in zip(parts, before)],
                                               "part int, shift long")
    rank = F.col("place") + F.col("shift") + 1
    return placed.join(starts, "part").withColumn("rank", F.when(able & (rank <= drawn), rank)).drop(
        "part", "place", "shift")


def resampled_corpus(docs: DataFrame, target: DataFrame, text: str = "text", **options) -> DataFrame:
    """The drawn rows of ``docs``, columns unchanged."""
    drawn = resample(docs, target, text=text, **options).where("rank IS NOT NULL")
    return drawn.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`").alias(c)
                          for c in docs.columns])
