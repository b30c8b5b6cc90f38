"""Views of the task table that are kept by adding and taking away.

A change of a task adds its new row and takes away the rows it had before. A
view whose numbers are sums over task rows therefore only needs the sums of
these signed rows. A stored view starts with the sums of the whole table; each
micro-batch adds its own. Reading it adds everything up, and now and then the
sums so far are stored as one, so a read costs the view and the last few
batches, not the task table.

A batch is published once, under its number, so a batch that is replayed after
a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from projectlens.functions.expressions import OVER_TIME, deadline_label, is_complete, percent
from projectlens.model import Tables
from projectlens.operators.reports import company_summary, employee_company_weights
from projectlens.sources.published import Entry, FolderLog

START = "start"


@dataclass(frozen=True)
class SignedView:
    """``parts`` turns task rows with a ``sign`` (1 or -1) into rows of ``keys``
    and numbers to be summed per key; ``finish`` makes the view of the sums.

    Keys whose numbers are all zero don't count as there. ``shown`` names the
    column of the view that tells which rows belong to a key, and that key.
    """

    keys: tuple[str, ...]
    parts: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    shown: tuple[str, str]

    def summed(self, parts: DataFrame) -> DataFrame:
        numbers = [c for c in parts.columns if c not in self.keys]
        there = F.greatest(*[F.col(c) != 0 for c in numbers], F.lit(False))
        return parts.groupBy(*self.keys).agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in numbers]).where(there)


class StoredView:
    """The sums of a view under ``root``, kept by one writer; readers may come at any time."""

    def __init__(self, spark: SparkSession, view: SignedView, root: str, merge_every: int = 20) -> None:
        self.spark, self.view, self.merge_every = spark, view, merge_every
        self.log = FolderLog(spark, root)

    def start(self, task: DataFrame) -> None:
        """Store the sums of the whole task table, unless they are there already."""
        if not self.log.entries():
            self._store(self.view.parts(task.withColumn("sign", F.lit(1).cast("long"))), START)

    def _store(self, parts: DataFrame, note: str) -> Entry:
        folder = self.log.new_folder()
        self.view.summed(parts).write.parquet(folder)
        return self.log.publish(folder, note)

    def add(self, signed: DataFrame, note: str) -> DataFrame:
        """Add the signed rows of one batch, known by ``note``, unless it was added before.

        Returns the rows of the view that belong to the keys it touches.
        """
        entries = self.log.entries()
        added = next((e for e in entries if e.note == note), None) or self._store(self.view.parts(signed), note)
        if len(entries) - self._last_whole(entries) > self.merge_every:
            self._store(self.sums(), f"{START} after {note}")
        column, key = self.view.shown
        touched = self.spark.read.parquet(added.folder).select(F.col(key).alias("_touched")).distinct()
        related = self.sums().join(touched, F.col(key).eqNullSafe(F.col("_touched")), "left_semi")
        return self.view.finish(related).join(touched, F.col(column).eqNullSafe(F.col("_touched")), "left_semi")

    @staticmethod
    def _last_whole(entries: list[Entry]) -> int:
        return max(i for i, entry in enumerate(entries) if entry.note.startswith(START))

    def sums(self) -> DataFrame:
        """Current numbers per key, from the last whole sums and the batches since."""
        entries = self.log.entries()
        return self.view.summed(self.spark.read.parquet(*[e.folder for e in entries[self._last_whole(entries):]]))

    def read(self) -> DataFrame:
        return self.view.finish(self.sums())


def signed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a change of task rows adds (1) and takes away (-1)."""
    return before.withColumn("sign", F.lit(-1).cast("long")).unionByName(after.withColumn("sign", F.lit(1).cast("long")))


def task_count_parts(tasks: DataFrame) -> DataFrame:
    """Tasks and completed tasks per project."""
    done = F.when(is_complete(F.col("status")), F.col("sign")).otherwise(0)
    return tasks.where("pid IS NOT NULL").groupBy("pid").agg(F.sum("sign").alias("total"), F.sum(done).alias("completed"))


def progress_view(t: Tables) -> SignedView:
    """Tasks, completed tasks and progress of every project."""
    def finish(sums: DataFrame) -> DataFrame:
        total, completed = (F.coalesce(c, F.lit(0)).cast("long") for c in ("total", "completed"))
        return t.project.select("pid").distinct().join(sums, "pid", "left").select(
            "pid", total.alias("total"), completed.alias("completed"), percent(completed, total).alias("progress"))

    return SignedView(("pid",), task_count_parts, finish, ("pid", "pid"))


def project_table_view(t: Tables) -> SignedView:
    """The project table with the progress that its tasks give."""
    def finish(sums: DataFrame) -> DataFrame:
        progress = percent(F.coalesce("completed", F.lit(0)), F.coalesce("total", F.lit(0)))
        return t.project.join(sums, "pid", "left").withColumn("progress", progress).select(*t.project.columns)

    return SignedView(("pid",), task_count_parts, finish, ("pid", "pid"))


def status_count_view() -> SignedView:
    """Tasks per status; a status without tasks is gone."""
    return SignedView(("status",), lambda tasks: tasks.groupBy("status").agg(F.sum("sign").alias("tasks")),
                      lambda sums: sums, ("status", "status"))


def overtime_view(t: Tables) -> SignedView:
    """Late tasks with their project's deadline, repeated as often as task and project rows repeat."""
    keys = ("taskno", "pid", "finishtime", "end_date")

    def parts(tasks: DataFrame) -> DataFrame:
        pairs = tasks.select("taskno", "pid", "finishtime", "sign").join(t.project.select("pid", "end_date"), "pid")
        late = deadline_label(F.col("finishtime"), F.col("end_date")) == F.lit(OVER_TIME)
        return pairs.where(late).groupBy(*keys).agg(F.sum("sign").alias("times"))

    def finish(sums: DataFrame) -> DataFrame:
        return sums.withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select(*keys)

    return SignedView(keys, parts, finish, ("taskno", "taskno"))


def company_summary_view(t: Tables) -> SignedView:
    """Projects and cost per company, from the number of task chains between each company and project."""
    def parts(tasks: DataFrame) -> DataFrame:
        pairs = tasks.groupBy("eid", "pid").agg(F.sum("sign").alias("tasks"))
        return (employee_company_weights(t, t.company).join(pairs, "eid").where("pid IS NOT NULL")
                .groupBy("cid", "pid").agg(F.sum(F.col("w") * F.col("tasks")).alias("weight")))

    return SignedView(("cid", "pid"), parts, lambda sums: company_summary(t, reached=sums), ("comid", "cid"))
