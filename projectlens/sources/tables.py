"""Reading the tables with their declared schemas, and writing snapshots.

Tables are never read with an inferred schema: the file's own schema is
compared with the declared one first (a footer read, no data scanned), and a
mismatch in a column's name or type fails the job instead of yielding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.model import LOAD_ORDER, LOOKUP_REQUESTS, SPECS, TASK_CHANGES, TASK_INTAKE, Tables


class SchemaMismatch(ValueError):
    """A file's columns differ from the declared schema."""


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    got = [(f.name, _type_name(f.dataType)) for f in actual.fields]
    want = [(f.name, _type_name(f.dataType)) for f in declared.fields]
    if sorted(got) != sorted(want):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{what}: columns differ from the declared schema; "
                             f"expected but absent {missing}, present but undeclared {extra}")


def table_path(base_dir: str, file_stem: str) -> str:
    return f"{base_dir.rstrip('/')}/{file_stem}.parquet"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing when the files disagree."""
    check_schema(spark.read.parquet(path).schema, schema, what)
    return spark.read.schema(schema).parquet(path)


def read_entity(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    spec = SPECS[name]
    return read_declared(spark, table_path(base_dir, spec.file), spec.schema, name)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """The seven entity tables from ``base_dir``, each read with its declared
    schema when a job first uses it."""
    return Tables(loader=lambda name: read_entity(spark, base_dir, name))


def read_task_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pm_task_changes"), TASK_CHANGES, "task_changes")


def read_task_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pm_task_intake"), TASK_INTAKE, "task_intake")


def read_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pm_lookup_requests"), LOOKUP_REQUESTS,
                         "lookup_requests")


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and null-key count of each entity table, read whole.

    One aggregation per table; each is a single scan of its key column.
    """
    parts = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        df = read_entity(spark, base_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_if(F.col(spec.key).isNull()).alias("null_keys"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_snapshot(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as a complete snapshot at ``path``.

    An existing path is an error unless ``replace`` is set; only loads that
    are meant to be rerun over their own earlier output (full reloads,
    batch appends) replace what they wrote before.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
