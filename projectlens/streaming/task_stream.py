"""Keeping the task table and its views current from the streamed change feed.

The stream's state is Spark's own streaming aggregation: per task number the
change with the largest seq (``max_by``). That aggregate is commutative and
idempotent, so repeated deliveries, arrival order and micro-batch
boundaries cannot change it, and a change with a lower seq never overrides
a later one. The state is checkpointed with the query, so a stop and restart
resumes without loss or double application.

Each micro-batch's updated keys are written by ``foreachBatch`` into an
overlay log partitioned by batch id (a replayed batch rewrites its own
partition, so writes are idempotent). The current task table is the base
snapshot with the overlay's latest change per key applied. A view over it is
kept by adding the batch's new rows and taking away those they replace, and
the view's rows that changed go to ``updates/batch_id=N``.
"""

from __future__ import annotations

import glob
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel
from pyspark.errors import AnalysisException

from projectlens.model import TASK, TASK_CHANGES
from projectlens.operators.changes import TASK_COLUMNS, apply_latest, change_key
from projectlens.sources.published import FolderLog
from projectlens.streaming.signed_views import SignedView, StoredView, signed_rows

LATEST = T.StructType([
    T.StructField("taskno", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("after", TASK),
])


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single local file
    as a pattern matching only that file."""
    if not os.path.isfile(path):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{glob.escape(tail[:-1])}[{tail[-1]}]"


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(TASK_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def latest_change_stream(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: per task number, the change with the largest seq."""
    keyed = changes.select(change_key().alias("taskno"), "seq", "op", "after")
    return (keyed.groupBy("taskno")
            .agg(F.max_by(F.struct("seq", "op", "after"), "seq").alias("last"))
            .select("taskno", "last.seq", "last.op", "last.after"))


def latest_of(log: DataFrame) -> DataFrame:
    """Latest change per task number across overlay partitions."""
    return (log.groupBy("taskno").agg(F.max_by(F.struct("seq", "op", "after"), "seq").alias("last"))
            .select("taskno", "last.seq", "last.op", "last.after"))


_LATEST_COLUMNS = ("taskno", "seq", "op", "after")


@dataclass
class Overlay:
    """The durable log of per-key latest changes written by the stream.

    Batch ``b`` is written to ``path/batch_id=b``. Every ``compact_every``
    batches the latest change per key up to that batch is also published as
    one table, so reads cost the newest such table plus the batches after it
    rather than the whole history.
    """

    path: str
    compact_every: int = 50

    def _compacted(self, spark: SparkSession) -> FolderLog:
        """Published tables, each noted with the batch it reaches up to."""
        return FolderLog(spark, self.path.rstrip("/") + "_compacted")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Latest change per key over batches below ``before_batch`` (all when None)."""
        versions = {int(e.note): e.folder for e in self._compacted(spark).entries()
                    if before_batch is None or int(e.note) < before_batch}
        parts = []
        floor = max(versions, default=-1)
        if versions:
            parts.append(spark.read.parquet(versions[floor]).select(*_LATEST_COLUMNS))
        try:
            log = spark.read.parquet(self.path).filter(F.col("batch_id") > F.lit(floor))
            if before_batch is not None:
                log = log.filter(F.col("batch_id") < F.lit(before_batch))
            parts.append(log.select(*_LATEST_COLUMNS))
        except AnalysisException:
            pass
        if not parts:
            return spark.createDataFrame([], LATEST)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return latest_of(out)

    def maybe_compact(self, spark: SparkSession, batch_id: int) -> None:
        """Publish the latest changes up to ``batch_id`` as one table when that is due."""
        if (batch_id + 1) % self.compact_every:
            return
        compacted = self._compacted(spark)
        folder = compacted.new_folder()
        self.read(spark, before_batch=batch_id + 1).write.parquet(folder)
        compacted.publish(folder, str(batch_id))


def current_tasks(base_task: DataFrame, latest: DataFrame) -> DataFrame:
    """The task table with the latest change per key applied."""
    return apply_latest(base_task.select(*TASK_COLUMNS), latest)


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal a row of ``keys`` (nulls equal to nulls).

    The key side is renamed first, so the condition stays a real equi-join
    even when ``keys`` was derived from ``df``.
    """
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in cols])
    cond = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"_key_{c}"))
        cond = part if cond is None else cond & part
    return df.join(renamed, cond, "left_semi")


def run_task_stream(spark: SparkSession, base_task: DataFrame, changes: DataFrame, state_dir: str,
                    kept: StoredView | None = None, available_now: bool = True,
                    processing_time: str | None = None, compact_every: int = 50):
    """Start the stream; returns (query, overlay).

    ``state_dir`` holds the query checkpoint, the overlay log and, if a stored
    view is ``kept`` current, its updates per batch; reusing it resumes the
    stream where it stopped.
    """
    base = state_dir.rstrip("/")
    overlay = Overlay(f"{base}/overlay", compact_every)
    if kept:
        kept.start(base_task)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overlay.write(batch, batch_id)
            if kept:
                keys = batch.select("taskno")
                earlier = _null_safe_semi(overlay.read(spark, before_batch=batch_id), keys, ("taskno",))
                before = current_tasks(base_task.join(keys, "taskno", "left_semi"), earlier)
                after = current_tasks(base_task.limit(0), batch)
                (kept.add(signed_rows(before, after), f"batch {batch_id}")
                 .withColumn("batch_id", F.lit(batch_id).cast("long"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(f"{base}/updates"))
            overlay.maybe_compact(spark, batch_id)
        finally:
            batch.unpersist()

    writer = (latest_change_stream(changes).writeStream.outputMode("update")
              .option("checkpointLocation", f"{base}/checkpoint").foreachBatch(sink))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), overlay


def consume(spark: SparkSession, base_task: DataFrame, changes: DataFrame, state_dir: str,
            view: SignedView | None = None) -> DataFrame:
    """Run the stream over everything available, then return the stored view, or without one the task table."""
    kept = StoredView(spark, view, f"{state_dir.rstrip('/')}/view") if view else None
    query, overlay = run_task_stream(spark, base_task, changes, state_dir, kept)
    query.awaitTermination()
    return kept.read() if kept else current_tasks(base_task, overlay.read(spark))
