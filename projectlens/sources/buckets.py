"""A table in hash buckets of its key, of which a change rewrites only those it touches.

Every version is a list that names the folder of each bucket, so an unchanged
bucket is shared between versions and its files stay as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.sources.published import FolderLog, read_if_there

BUCKET = "_bucket"


class BucketedTable:
    """The table under ``root`` in ``buckets`` parts, a number that stays as it is once there are rows.

    Choose it so that a part is some hundred megabytes. One writer at a time;
    readers see a change whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 256) -> None:
        self.spark, self.schema, self.key, self.buckets = spark, schema, key, buckets
        self.log = FolderLog(spark, root)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def folders(self) -> dict[str, str]:
        """The folder of each bucket that has rows."""
        entries = self.log.entries()
        return json.loads(entries[-1].note) if entries else {}

    def read(self) -> DataFrame:
        return read_if_there(self.spark, self.schema, *self.folders().values())

    def _write(self, rows: DataFrame, replaced: set[str]) -> None:
        folder = self.log.new_folder()
        rows.withColumn(BUCKET, self._bucket()).repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
        written = read_if_there(self.spark, f"{BUCKET} int", folder).distinct().collect()
        kept = {bucket: at for bucket, at in self.folders().items() if bucket not in replaced}
        self.log.publish(folder, json.dumps(kept | {str(b): f"{folder}/{BUCKET}={b}" for (b,) in written}))

    def append(self, rows: DataFrame) -> None:
        """Add rows to their buckets."""
        self.rewrite(rows, lambda before: before.unionByName(rows.select(*before.columns)))

    def rewrite(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
        """Replace the buckets that ``keys`` fall into by what ``change`` makes of their rows; returns how many."""
        touched = {str(bucket) for (bucket,) in keys.select(self._bucket()).distinct().collect()}
        if touched:
            before = [folder for bucket, folder in self.folders().items() if bucket in touched]
            self._write(change(read_if_there(self.spark, self.schema, *before)), touched)
        return len(touched)
