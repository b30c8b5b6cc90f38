"""Connected components of a link table, entirely as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from projectlens.session import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked value: ``node`` and the smallest value it reaches.

    ``links`` may repeat, point either way or name the same value twice;
    links with a null end are ignored, and values without a link to another
    value are not returned. Each pass connects every node's larger neighbours
    to its smallest neighbour, then its smaller neighbours likewise, so the
    links shrink towards one star per component in a logarithmic number of
    passes. Neighbour minima are pre-aggregated, so a node with very many
    links is never gathered in one task. Joins sort both sides, since compressed
    links take several times their size once they are broadcast.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    current = stored(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                     "components")
    seen = _signature(current)
    while seen[0]:
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "components")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        current = stored(small, "components")
        now = _signature(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
