"""Daily change counts kept current from the streamed change feed.

Repeated deliveries are removed with a streaming de-duplication on seq (its
state holds the seqs seen, so a copy arriving any number of batches later is
still dropped), and changes are counted per calendar day of ``changed_at``
and operation. There is no watermark: a late change still counts on the day
it names. Each micro-batch's updated counts are written per batch id, and
the current table is the newest count per (day, op).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def daily_change_count_stream(changes: DataFrame) -> DataFrame:
    """Streaming aggregate of distinct changes per (day, op)."""
    return (changes.dropDuplicates(["seq"])
            .groupBy(F.col("changed_at").cast("date").alias("day"), "op")
            .agg(F.count(F.lit(1)).alias("changes")))


def run_daily_change_counts(spark: SparkSession, changes: DataFrame, state_dir: str,
                            available_now: bool = True):
    """Start the counting stream; reusing ``state_dir`` resumes where it stopped."""
    base = state_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{base}/counts"))

    writer = (daily_change_count_stream(changes).writeStream.outputMode("update")
              .option("checkpointLocation", f"{base}/checkpoint").foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Newest count per (day, op) written by the stream."""
    try:
        log = spark.read.parquet(f"{state_dir.rstrip('/')}/counts")
    except AnalysisException:
        return spark.createDataFrame([], "day date, op string, changes bigint")
    return (log.groupBy("day", "op").agg(F.max_by("changes", "batch_id").alias("changes"))
            .select("day", "op", F.col("changes").cast("long")))
