"""Exact duplicates by distributed radix partitioning on the texts themselves.

Texts count as equal when they are identical after lower-casing A-Z. Rows are
split by their length and leading characters, groups that still hold several
rows by the characters that follow, and so on; a group is settled once it has
one row or its text has ended. No digest decides equality.

Within each block of a scan equal texts are merged first, so a text that a
third of all rows share reaches the shuffles as a few rows per task, not as
one group of a third of the table.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import blocks
from projectlens.session import stored

FIRST_DIGIT, DIGIT_GROWTH = 64, 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def radix_groups(texts: list[bytes]) -> list[list[int]]:
    """Positions of equal texts, split by successive runs of bytes."""
    settled, open_groups = [], [(list(range(len(texts))), 0, FIRST_DIGIT)]
    while open_groups:
        members, depth, width = open_groups.pop()
        digits = defaultdict(list)
        for i in members:
            digits[texts[i][depth: depth + width]].append(i)
        for digit, same in digits.items():
            if len(same) == 1 or len(digit) < width:
                settled.append(same)
            else:
                open_groups.append((same, depth + width, width * DIGIT_GROWTH))
    return settled


def _merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark in each block, per group of equal texts, the row that may stay
    (largest order, then row number); only that row keeps its text."""
    for block in blocks(batches):
        rows = block.rows
        lowered = pc.ascii_lower(pc.fill_null(rows.column("text"), "")).cast(pa.binary()).to_pylist()
        order = rows.column("order").to_numpy()
        number = rows.column("row").to_numpy()
        lead = np.empty(len(lowered), np.int64)
        size = np.zeros(len(lowered), np.int64)
        digests = [""] * len(lowered)
        for same in radix_groups(lowered):
            best = max(same, key=lambda i: (order[i], number[i]))
            lead[same] = number[best]
            size[best] = len(same)
            digest = hashlib.sha256(lowered[best]).hexdigest()
            for i in same:
                digests[i] = digest
        texts = rows.column("text").take(pa.array(np.arange(len(size)), mask=size == 0))
        yield pa.RecordBatch.from_arrays(
            [rows.column("others"), texts, rows.column("order"),
             rows.column("row"), pa.array(lead), pa.array(size), pa.array(digests)],
            names=["others", "text", "order", "row", "lead", "size", "text_sha256"])


def _settle(leads: DataFrame) -> DataFrame:
    """Per leading row: the row its group keeps, that row's order and the group's size."""
    lowered = F.translate("digit", UPPER, LOWER)
    rest = F.coalesce("text", F.lit(""))
    current = leads.select("row", "order", "size", F.octet_length(rest).cast("long").alias("group"),
                           rest.alias("rest"))
    width, done = FIRST_DIGIT, None
    while True:
        digits = (current.withColumn("digit", F.substring("rest", 1, width)).withColumn("digit", lowered)
                  .withColumn("rest", F.expr(f"substring(rest, {width + 1})")))
        groups = digits.groupBy("group", "digit").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("size").alias("group_size"), F.max("order").alias("keep_order"),
            F.max_by("row", "order").alias("keep_row"))
        split = stored(digits.join(groups.hint("merge"), ["group", "digit"]).select(
            "row", "order", "size", "group_size", "keep_order", "keep_row",
            F.when((F.col("rows") > 1) & (F.col("rest") != ""), F.col("rest")).alias("rest")), "radix")
        settled = split.where("rest is null").select("row", "group_size", "keep_order", "keep_row")
        done = settled if done is None else done.union(settled)
        current = split.where("rest is not null").select(
            "row", "order", "size", F.col("keep_row").alias("group"), "rest")
        if current.isEmpty():
            return done
        width *= DIGIT_GROWTH


def exact_groups(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Returns ``others`` (a struct of all columns but the text, whatever their
    names), ``text`` (null for rows that leave), ``kept``, ``keep_order`` (the
    order value of the row that stays), ``group_size`` and ``text_sha256`` of
    the lower-cased text. The row with the largest ``order`` stays; a null
    order counts as smallest, and of rows that tie exactly one stays. A null
    text equals an empty one. An empty table gives an empty result.
    """
    smallest = F.lit(-(1 << 63))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("others"), F.col(text).alias("text"),
                       F.coalesce(F.col(order).cast("long"), smallest).alias("order"),
                       F.monotonically_increasing_id().alias("row"))
    schema = T.StructType(list(rows.schema.fields) + [
        T.StructField("lead", T.LongType()), T.StructField("size", T.LongType()),
        T.StructField("text_sha256", T.StringType())])
    marked = stored(rows.mapInArrow(_merge_locally, schema), "exact-dedup")
    groups = _settle(marked.where("size > 0").select("row", "order", "size", "text"))
    return (marked.join(groups.withColumnRenamed("row", "lead").hint("merge"), "lead")
            .select("others", "text", (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.when(F.col("keep_order") != smallest, F.col("keep_order")).alias("keep_order"),
                    "group_size", "text_sha256"))


def drop_exact_copies(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = exact_groups(docs, text, order).where("kept")
    return kept.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`").alias(c)
                         for c in docs.columns])
