"""A project table that stays readable and current while tasks are loaded and changed.

Task batches are loaded call by call, and the change feed is followed as a
stream. Both add to and take away from one stored view of the project table,
so readers find it whole at any time. Whatever stops in between is made up for
by the next call: a load that was published but not yet counted is counted
then, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from projectlens.model import Tables
from projectlens.plans.loads import LOADED, append_batches, loaded_tasks
from projectlens.sources.published import FolderLog
from projectlens.streaming.signed_views import StoredView, project_table_view, signed_rows
from projectlens.streaming.task_stream import Overlay, run_task_stream


class LiveProjects:
    """The project table of ``t`` under ``root``; reusing ``root`` goes on where the last writer stopped."""

    def __init__(self, t: Tables, root: str) -> None:
        self.t, self.root, self.spark = t, root.rstrip("/"), t.task.sparkSession
        self.view = StoredView(self.spark, project_table_view(t), f"{self.root}/view")
        self.view.start(t.task)
        self._count_loads()

    def _count_loads(self) -> None:
        """Count each published load, known by its folder, that the view does not hold yet."""
        for load in FolderLog(self.spark, f"{self.root}/loads").entries():
            rows = self.spark.read.schema(LOADED).parquet(f"{load.folder}/task").select(*self.t.task.columns)
            self.view.add(signed_rows(rows.limit(0), rows), f"load {load.folder}")

    def tasks(self) -> DataFrame:
        """The task table with all loads, before any change of the feed."""
        return self.t.task.unionByName(loaded_tasks(self.spark, f"{self.root}/loads").select(*self.t.task.columns))

    def load(self, intake: DataFrame) -> DataFrame:
        """Append task batches, each all-or-nothing; returns the verdict per batch.

        A task number that the feed has changed or deleted is taken for good.
        """
        changed = Overlay(f"{self.root}/changes/overlay").read(self.spark).select("taskno")
        known = self.t.replace(task=self.t.task.unionByName(changed, allowMissingColumns=True))
        folder = append_batches(known, intake, f"{self.root}/loads")
        self._count_loads()
        return self.spark.read.parquet(f"{folder}/batches")

    def follow(self, changes: DataFrame, **options) -> None:
        """Read the streamed change feed to its present end."""
        query, _ = run_task_stream(self.spark, self.tasks(), changes, f"{self.root}/changes", self.view, **options)
        query.awaitTermination()

    def read(self) -> DataFrame:
        return self.view.read()
