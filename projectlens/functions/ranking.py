"""Places of rows in a total order, without bringing them into one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from projectlens.session import stored


def with_place(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` in the ``order`` given, from 1; ties get places of their own.

    Rows are dealt to partitions by ranges of the order. Within one, places
    follow from its sorting; the counts of the partitions before are added.
    """
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "ranking")
    parts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("first")).orderBy("_part").collect()
    before = accumulate((part.n for part in parts), initial=1)
    starts = rows.sparkSession.createDataFrame([(part._part, start - part.first) for part, start in zip(parts, before)],
                                               "_part int, _shift long")
    return sorted_rows.join(starts, "_part").withColumn("place", F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")
