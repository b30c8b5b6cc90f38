"""Tables that change in one step, on storage that can only add files.

Data is first written to a new folder that nobody reads. One small file added
to a log then names the folder, and that is the moment readers see it. A write
that breaks off leaves a folder the log doesn't name; nothing that was
published is ever overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENTRY = "number long, folder string, note string"


def read_if_there(spark: SparkSession, schema: T.StructType | str, *paths: str) -> DataFrame:
    """The rows under ``paths``; none where there is no path yet."""
    try:
        if paths:
            return spark.read.schema(schema).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


@dataclass(frozen=True, order=True)
class Entry:
    """A published folder: its place in the log, and what the writer noted about it."""

    number: int
    folder: str
    note: str


class FolderLog:
    """The folders published under ``root``, oldest first. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> list[Entry]:
        """One entry per publication, so their number doesn't grow with the data."""
        return sorted(Entry(*row) for row in read_if_there(self.spark, ENTRY, f"{self.root}/log").collect())

    def new_folder(self) -> str:
        """A folder that nobody has used."""
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def publish(self, folder: str, note: str = "") -> Entry:
        """Let readers see ``folder``, which has been written completely."""
        entry = Entry(max((e.number for e in self.entries()), default=0) + 1, folder, note)
        row = pa.table({"number": [entry.number], "folder": [folder], "note": [note]})
        self.spark.createDataFrame(row).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return entry


class Releases:
    """Versions of a set of tables; readers see all tables of one version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.log = FolderLog(spark, root)

    def publish(self, tables: Mapping[str, DataFrame], note: str = "") -> int:
        """Write ``tables`` in the order given, then publish them together; returns the version."""
        folder = self.log.new_folder()
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}")
        return self.log.publish(folder, note).number

    def versions(self) -> list[int]:
        return [entry.number for entry in self.log.entries()]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` as of ``version``, by default the one published last."""
        entries = [e for e in self.log.entries() if version in (None, e.number)]
        if not entries:
            raise LookupError(f"no version {version or ''} published under {self.log.root}")
        return self.log.spark.read.parquet(f"{entries[-1].folder}/{name}")
