"""Loading raw task lines continuously as files arrive.

Arriving lines are logged per micro-batch (partitioned by batch id, so a
replayed batch rewrites its own partition). After logging, the sink judges
the batch's lines together with every earlier line sharing one of their
task numbers (the only lines that can affect them), with the same rules as
the one-off quarantine load:
for each task number, the line that now loads (or that none does) goes to
``task/stream_batch=N``, failing lines with their reasons to
``quarantine/stream_batch=N``. ``current_tasks`` reads the latest entry of
each number, so a resent line loads once and an earlier line that arrives
late takes the place of a later one. The outcome over the whole log equals
the quarantine load over the whole intake, whatever the arrival order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from projectlens.model import TASK_INTAKE, Tables
from projectlens.operators import intake as intake_ops
from projectlens.streaming.task_stream import stream_source_path


def read_intake_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TASK_INTAKE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("stream_batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream_batch").parquet(path))


def _logged_lines(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], TASK_INTAKE)
    if upto is not None:
        log = log.filter(F.col("stream_batch") <= F.lit(upto))
    return log.select(*[f.name for f in TASK_INTAKE.fields])


def _line_in_force(outcome: DataFrame) -> DataFrame:
    """Per task number the line that loads; ``loaded`` is false where none does."""
    rows = intake_ops.typed_task_rows(outcome.filter(F.col("taskno").isNotNull()), keep=("batch_id", "loaded"))
    return rows.groupBy("taskno").agg(F.max_by(F.struct(*rows.columns), "loaded").alias("line")).select("line.*")


def current_tasks(spark: SparkSession, state_dir: str) -> DataFrame:
    """The tasks loaded so far, each task number once, with the batch it came in."""
    log = spark.read.parquet(f"{state_dir.rstrip('/')}/task")
    columns = [c for c in log.columns if c != "stream_batch"]
    latest = log.groupBy("taskno").agg(F.max_by(F.struct(*columns), "stream_batch").alias("line"))
    return latest.select("line.*").filter("loaded").drop("loaded")


def run_intake_stream(spark: SparkSession, t: Tables, lines: DataFrame, state_dir: str,
                      available_now: bool = True):
    """Start the intake stream; reusing ``state_dir`` resumes where it stopped."""
    base = state_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_partition(batch, f"{base}/lines", batch_id)
            # only lines sharing a task number with this batch can change its verdicts
            numbers = batch.select(intake_ops.strip_ws(F.col("taskno")).alias("_no")).distinct()
            seen = _logged_lines(spark, f"{base}/lines", upto=batch_id)
            related = (seen.withColumn("_no", intake_ops.strip_ws(F.col("taskno")))
                       .join(numbers, "_no", "left_semi").drop("_no"))
            outcome = intake_ops.quarantine_outcome(t, related.unionByName(batch.select(*related.columns)))
            mine = outcome.join(batch.select("batch_id", "line_no").distinct(), ["batch_id", "line_no"],
                                "left_semi")
            mine = mine.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                _write_partition(_line_in_force(outcome), f"{base}/task", batch_id)
                _write_partition(mine.filter(~F.col("loaded")).select(
                    "batch_id", "line_no", "taskno", "reasons"), f"{base}/quarantine", batch_id)
            finally:
                mine.unpersist()
        finally:
            batch.unpersist()

    writer = (lines.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def intake_outcome(spark: SparkSession, t: Tables, state_dir: str) -> DataFrame:
    """Per distinct logged line: taskno, loaded and reasons, judged over the whole log."""
    seen = _logged_lines(spark, f"{state_dir.rstrip('/')}/lines")
    return intake_ops.quarantine_outcome(t, seen).select(*intake_ops.QUARANTINE_COLUMNS)


def consume_intake(spark: SparkSession, t: Tables, lines: DataFrame, state_dir: str) -> DataFrame:
    run_intake_stream(spark, t, lines, state_dir).awaitTermination()
    return intake_outcome(spark, t, state_dir)
