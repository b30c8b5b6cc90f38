"""Mixing sources to target weights by systematic sampling.

A source's documents are ordered by size and each expects the same number of
copies. Along the running sum of expected copies, shifted by one random
offset per source, a document is emitted once per integer it crosses. As
neighbours are of like size, a source's words miss their target by little more
than its largest document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import blocks
from projectlens.session import stored


def _sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        _, bounds = block.word_starts()
        yield pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(np.diff(bounds).astype(np.int64))],
                                         names=[*block.rows.schema.names, "size"])


def fill_targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words dealt by weight,
    none above ``most`` times its size; what a full source leaves goes to the
    others by weight."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    caps, left = most * size, share * size.sum()
    target, is_open = np.zeros(len(size)), size > 0
    while is_open.any():
        dealt = left * weight * is_open / (weight * is_open).sum()
        full = is_open & (dealt >= caps)
        if not full.any():
            return np.where(is_open, dealt, target).tolist()
        target[full] = caps[full]
        left -= caps[full].sum()
        is_open &= ~full
    return target.tolist()


def mix_sources(docs: DataFrame, keep_text: bool = True, text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Every document with the number of copies the mix takes of it.

    Sources, in code point order with null last, take the weights in turn and
    repeat them. Returns ``others`` (a struct of all columns but the text),
    ``text`` unless ``keep_text`` is off, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``copies`` (0 to ``most`` rounded up).
    Null and empty texts have size 0 and follow their source's rate; a source
    without words gets target 0 and no copies. Repeated rows are documents of
    their own. Reruns over the same files agree. Sources are a table that
    people name weights for, so their totals fit the driver.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.col(source).alias("source"), F.col(text).alias("text"))
    sized = rows.mapInArrow(_sized, T.StructType([*rows.schema.fields, T.StructField("size", T.LongType())]))
    if not keep_text:
        sized = sized.drop("text")
    keys = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.to_json("others"), F.lit(seed))]
    ordered = stored(sized.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()),
                     "mixing")
    runs = ordered.groupBy("source", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"),
                                                 F.sum("size").alias("words"))
    totals = (runs.groupBy("source").agg(F.sum("words").alias("words"))
              .orderBy(F.col("source").asc_nulls_last()).collect())
    dealt = [weights[i % len(weights)] for i in range(len(totals))]
    targets = fill_targets([t.words for t in totals], dealt, share, most)
    mix = docs.sparkSession.createDataFrame(
        [(t.source, t.words, target) for t, target in zip(totals, targets)],
        T.StructType([rows.schema["source"], T.StructField("source_size", T.LongType()),
                      T.StructField("target", T.DoubleType())]))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (runs.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
              .join(mix.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
              .select(F.col("source").alias("named"), F.col("part").alias("run"), "before", "first",
                      "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit("")), F.lit(seed)),
                    F.lit(1 << 30)) / F.lit(float(1 << 30))
    rank = F.col("before") + F.col("place") - F.col("first")
    return (ordered.join(starts, (F.col("part") == F.col("run")) & F.col("source").eqNullSafe(F.col("named")))
            .withColumn("copies", F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset))
            .select("others", *["text"] * keep_text, "source", "size", "source_size", "target", "copies"))


def mixed_corpus(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    taken = mix_sources(docs, text=text, **options).where("copies > 0")
    repeated = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`").alias(c)
                             for c in docs.columns])
