"""Telling rows that can't match from others without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19


def flag_perhaps(rows: DataFrame, column: str, named: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: true where ``column`` is in ``named``'s, and false for most other rows.

    The named values are marked by their hash in a bitmap of ``WORDS`` words of
    64 bits at most, whatever the input, so every task can hold it and look
    rows up while it scans. The more values are named, the more other rows are
    flagged as well. Nulls match nothing.
    """
    place = F.xxhash64(column)
    word, bit = place.bitwiseAND(F.lit(WORDS - 1)), F.shiftrightunsigned(place, 58).cast("int")
    marked = (named.where(F.col(column).isNotNull()).groupBy(word.alias("_word"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))
    found = F.col(column).isNotNull() & F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return rows.withColumn("_word", word).join(F.broadcast(marked), "_word", "left").select(
        *rows.columns, found.alias(flag))


def perhaps_among(rows: DataFrame, column: str, named: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``named``'s, and with all whose is.

    An exact join has to follow (see ``flag_perhaps``).
    """
    return flag_perhaps(rows, column, named, "_perhaps").where("_perhaps").select(*rows.columns)
