"""Jobs that write tables: snapshots, validated reloads and derived-column refreshes.

Parquet has no UPDATE, DELETE or MERGE, so every change is written as a new
snapshot folder; a table being read is never overwritten in place. Inputs
that several rules or outputs share are cached once and released after the
write, so each source table is read a single time per job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.model import LOAD_ORDER, SPECS, Tables
from projectlens.operators import changes as ch
from projectlens.operators import intake as intake_ops
from projectlens.operators import quality as qa
from projectlens.operators.delivery import type_delivery
from projectlens.operators.entity_load import judge_entities
from projectlens.operators.progress import (DEFAULT_AS_OF, age_sql_expr, progress_by_pid, with_age,
                                            with_progress)
from projectlens.session import checkpointed, stored
from projectlens.sources.buckets import BucketedTable
from projectlens.sources.published import FolderLog, Releases, read_if_there
from projectlens.sources.tables import write_snapshot


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a snapshot at ``path`` and return the written table."""
    write_snapshot(df, path)
    return df.sparkSession.read.parquet(path)


def validate_all_tables(t: Tables, out_path: str) -> DataFrame:
    """Run every rule over all seven tables; write and return one violations table."""
    cached = qa.persisted(t)
    try:
        write_snapshot(qa.all_violations(cached), out_path)
    finally:
        qa.unpersist(cached)
    return t.task.sparkSession.read.parquet(out_path)


def derive_all(t: Tables, as_of=DEFAULT_AS_OF) -> Tables:
    """Tables with ages as of ``as_of`` and progress recomputed from tasks."""
    return t.replace(customer=with_age(t.customer, as_of), employee=with_age(t.employee, as_of),
                     project=with_progress(t.project, t.task))


def rebuild_tables(t: Tables, target_dir: str, as_of=DEFAULT_AS_OF, note: str = "") -> DataFrame:
    """All-or-nothing reload of the seven tables into ``target_dir``.

    Derives age and progress, validates every rule over the whole input, and
    publishes all seven tables as one release (parents written first) only
    when no rule fails. Otherwise, and if the load breaks off, readers keep
    the release before. Returns per table: rows_in, violations, written.
    """
    spark = t.task.sparkSession
    cached = qa.persisted(t)
    try:
        derived = derive_all(cached, as_of)
        counts = qa.violation_counts(qa.all_violations(derived, keyed=cached))
        rows = [cached.get(n).agg(F.count(F.lit(1)).alias("rows_in"))
                .select(F.lit(n).alias("table_name"), "rows_in") for n in LOAD_ORDER]
        rows_in = rows[0]
        for r in rows[1:]:
            rows_in = rows_in.unionByName(r)
        summary = (rows_in.join(counts, "table_name", "left")
                   .select("table_name", "rows_in",
                           F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
                   .collect())
        clean = all(r["violations"] == 0 for r in summary)
        if clean:
            Releases(spark, target_dir).publish({n: derived.get(n) for n in LOAD_ORDER}, note)
    finally:
        qa.unpersist(cached)
    order = {n: i for i, n in enumerate(LOAD_ORDER)}
    data = sorted(((r["table_name"], r["rows_in"], r["violations"], clean) for r in summary),
                  key=lambda x: order[x[0]])
    return spark.createDataFrame(data, "table_name string, rows_in bigint, violations bigint, written boolean")


def _with_derived(name: str, rows: DataFrame) -> DataFrame:
    """``rows`` in the table's shape: progress 0.00 and age null until they are derived."""
    start = {"age": F.lit(None).cast("int"), "progress": F.lit(0).cast("decimal(5,2)")}
    return rows.withColumns({c: start[c] for c in SPECS[name].derived}).select(*SPECS[name].columns)


def typed_delivery(spark: SparkSession, delivered: Mapping[str, DataFrame], out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Type text deliveries of the tables and publish them as one release under ``out_dir``.

    The release holds the typed tables (progress 0.00, age derived) and
    ``bad_values``: table_name, row_key, column_name and value of all text
    that couldn't be typed. Returns one row per delivered row: table_name,
    row_key, fields (the typed values as text) and bad_columns.
    """
    typed = {name: stored(type_delivery(name, rows), f"typed-{name}") for name, rows in delivered.items()}
    tables = {name: _with_derived(name, rows) for name, rows in typed.items()}
    tables |= {name: with_age(tables[name], as_of) for name in tables if SPECS[name].person}
    keyed = {name: rows.select(F.lit(name).alias("table_name"), F.col(SPECS[name].key).alias("row_key"), "*")
             for name, rows in typed.items()}
    bad = [rows.select("table_name", "row_key", F.inline("bad_values")) for rows in keyed.values()]
    Releases(spark, out_dir).publish(tables | {"bad_values": reduce(DataFrame.unionByName, bad)})
    told = [rows.select("table_name", "row_key", F.array(*[F.col(c).cast("string") for c in typed[name].columns[:-1]])
                        .alias("fields"), F.col("bad_values.column_name").alias("bad_columns"))
            for name, rows in keyed.items()]
    return reduce(DataFrame.unionByName, told)


def entity_load(t: Tables, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load deliveries of all seven tables row by row, so that what is loaded breaks no rule.

    Publishes one release under ``out_dir``: the seven tables with age and
    progress derived, and per table ``<name>_rejected``, the rows left out
    with their ``reasons``. Returns one row per distinct delivered row:
    table_name, row_key, loaded, reasons.
    """
    judged = judge_entities(t)
    loaded = derive_all(Tables(**{
        name: _with_derived(name, rows.where(F.size("reasons") == 0)) for name, rows in judged.items()}), as_of)
    rejected = {f"{name}_rejected": rows.where(F.size("reasons") > 0) for name, rows in judged.items()}
    Releases(t.task.sparkSession, out_dir).publish({name: loaded.get(name) for name in LOAD_ORDER} | rejected)
    outcome = [rows.select(F.lit(name).alias("table_name"), F.col(SPECS[name].key).alias("row_key"),
                           (F.size("reasons") == 0).alias("loaded"), "reasons") for name, rows in judged.items()]
    return reduce(DataFrame.unionByName, outcome)


def refresh_derived_columns(t: Tables, out_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write customer, employee and project snapshots with age / progress recomputed.

    Returns per table the rows written and how many rows' derived value
    changed (a null stored value counts as changed). Each output is cached
    once so the write and the change count share one computation.
    """
    spark = t.task.sparkSession
    plans = {
        "customer": (t.customer, lambda df: with_age(df, as_of), "age"),
        "employee": (t.employee, lambda df: with_age(df, as_of), "age"),
        "project": (t.project, lambda df: with_progress(df, t.task), "progress"),
    }
    results = []
    for name, (old, derive, col) in plans.items():
        marked = _with_change_flag(old, derive, col).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_snapshot(marked.drop("_changed"), f"{out_dir.rstrip('/')}/{name}")
            stats = marked.agg(F.count(F.lit(1)).alias("rows_written"),
                               F.count_if("_changed").alias("changed")).collect()[0]
        finally:
            marked.unpersist()
        results.append((name, stats["rows_written"], stats["changed"]))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, changed bigint")


def _with_change_flag(old: DataFrame, derive, col: str) -> DataFrame:
    """``derive(old)`` plus ``_changed``: the derived ``col`` differs from the stored one.

    The stored value rides along through the derivation as ``_prev``, so no
    join back to the input is needed.
    """
    derived = derive(old.withColumn("_prev", F.col(col)))
    changed = F.col("_prev").isNull() | ~F.col(col).eqNullSafe(F.col("_prev"))
    return derived.withColumn("_changed", changed).drop("_prev")


def keyed_update(t: Tables, out_path: str) -> DataFrame:
    """New project snapshot whose progress is replaced for projects that have tasks."""
    updates = progress_by_pid(t.task).withColumnRenamed("progress", "_new")
    cols = t.project.columns
    snapshot = (t.project.join(updates, "pid", "left")
                .withColumn("progress", F.coalesce("_new", "progress")).select(*cols))
    return write_and_read(snapshot, out_path)


def apply_changes_snapshot(t: Tables, changes: DataFrame, out_path: str) -> DataFrame:
    """Write the task table after the change feed as a new snapshot."""
    return write_and_read(ch.apply_changes(t.task, changes), out_path)


def apply_changes_to_buckets(table: BucketedTable, changes: DataFrame) -> int:
    """Apply one part of the change feed to a task table in buckets; returns the buckets rewritten.

    Parts must come in the order of their ``seq``, and may overlap.
    """
    latest = stored(ch.latest_changes(changes), "latest-changes")
    return table.rewrite(latest.select("taskno"), lambda tasks: ch.apply_latest(tasks, latest))


def progress_incremental_snapshot(t: Tables, changes: DataFrame, out_path: str) -> DataFrame:
    """Write the project table with touched projects' progress recomputed."""
    return write_and_read(ch.progress_incremental(t, changes), out_path)


LOADED = T.StructType([*SPECS["task"].schema.fields, T.StructField("batch_id", T.StringType()),
                       T.StructField("line_no", T.LongType())])


def loaded_tasks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Task rows that loads have added under ``out_dir``, with their batch and line; none before the first load."""
    return read_if_there(spark, LOADED, *[f"{e.folder}/task" for e in FolderLog(spark, out_dir).entries()])


def _new_lines(t: Tables, intake: DataFrame, earlier: DataFrame) -> tuple[Tables, DataFrame]:
    """Tables that count the tasks loaded ``earlier``, and the lines that are not among them."""
    known = t.replace(task=t.task.unionByName(earlier.select(*t.task.columns)))
    return known, intake.join(earlier.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")


def quarantine_load(t: Tables, intake: DataFrame, out_dir: str) -> DataFrame:
    """Load raw task lines one by one.

    Each call publishes one folder under ``out_dir``: clean lines, typed, as
    ``task`` (see ``loaded_tasks``; the existing task table is not touched),
    failing lines, raw and with their reasons, as ``quarantine``. What earlier
    calls loaded stays, its task numbers are taken, and a line that is sent
    again loads no second time. Returns one row per distinct line.
    """
    spark, log = t.task.sparkSession, FolderLog(t.task.sparkSession, out_dir)
    earlier = loaded_tasks(spark, out_dir)
    known, fresh = _new_lines(t, intake, earlier)
    outcome = checkpointed(intake_ops.quarantine_outcome(known, fresh))
    folder = log.new_folder()
    intake_ops.typed_task_rows(outcome.filter("loaded"), keep=("batch_id", "line_no")).write.parquet(f"{folder}/task")
    failed = outcome.filter(~F.col("loaded")).select("batch_id", "line_no", "reasons")
    failed.join(intake_ops.distinct_lines(intake), ["batch_id", "line_no"]).write.parquet(f"{folder}/quarantine")
    again = (earlier.join(intake.select("batch_id", "line_no").distinct(), ["batch_id", "line_no"], "left_semi")
             .select("batch_id", "line_no", "taskno", F.lit(True).alias("loaded"),
                     F.array().cast("array<string>").alias("reasons")))
    outcome.select(*intake_ops.QUARANTINE_COLUMNS).unionByName(again).write.parquet(f"{folder}/outcome")
    log.publish(folder)
    return spark.read.parquet(f"{folder}/outcome")


def append_batches(t: Tables, intake: DataFrame, out_dir: str) -> str:
    """Append raw task batches, each all-or-nothing; returns the folder this call published.

    It holds the accepted lines, typed, as ``task``, the failing lines of
    rejected batches with their reasons as ``violations``, and one row per
    batch (lines, violations, accepted) as ``batches``. Lines that earlier
    calls loaded stay and are not judged again, so a batch sent twice is
    accepted twice and loaded once.
    """
    spark, log = t.task.sparkSession, FolderLog(t.task.sparkSession, out_dir)
    earlier = loaded_tasks(spark, out_dir)
    known, fresh = _new_lines(t, intake, earlier)
    lines, batches = intake_ops.batch_outcome(known, fresh)
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    folder = log.new_folder()
    try:
        accepted = lines.filter(F.col("state") == "accepted")
        intake_ops.typed_task_rows(accepted, keep=("batch_id", "line_no")).write.parquet(f"{folder}/task")
        (lines.filter(F.col("state") == "rejected").filter("fails").select("batch_id", "line_no", "taskno", "reasons")
         .write.parquet(f"{folder}/violations"))
        again = (earlier.join(intake.select("batch_id", "line_no").distinct(), ["batch_id", "line_no"], "left_semi")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"), F.lit(0).cast("long").alias("violations"),
                                          F.lit(True).alias("accepted")))
        (batches.unionByName(again).groupBy("batch_id")
         .agg(F.sum("lines").alias("lines"), F.sum("violations").alias("violations"), F.min("accepted").alias("accepted"))
         .write.parquet(f"{folder}/batches"))
    finally:
        lines.unpersist()
    log.publish(folder)
    return folder


def validated_append(t: Tables, intake: DataFrame, out_dir: str) -> DataFrame:
    """Append raw task batches, each all-or-nothing, and refresh touched progress.

    The batches go to ``out_dir/loads`` (see ``append_batches``). The project
    table, with progress recomputed over existing plus loaded tasks for the
    projects that loaded lines touch, is released as ``project`` under
    ``out_dir/tables``. Returns one row per batch: lines, violations, accepted.
    """
    spark, base = t.task.sparkSession, out_dir.rstrip("/")
    folder = append_batches(t, intake, f"{base}/loads")
    loaded = loaded_tasks(spark, f"{base}/loads").select(*t.task.columns)
    touched = loaded.select("pid").distinct()
    all_tasks = t.task.join(touched, "pid", "left_semi").unionByName(loaded)
    refreshed = with_progress(t.project.join(touched, "pid", "left_semi"), all_tasks)
    Releases(spark, f"{base}/tables").publish(
        {"project": t.project.join(touched, "pid", "left_anti").unionByName(refreshed)})
    return spark.read.parquet(f"{folder}/batches")


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

_KEYS = {"company": "cid", "department": "did", "customer": "customerid", "requirement": "rid",
         "project": "pid", "employee": "eid", "task": "taskno"}

TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_keys FROM pm_{n}" for n, k in _KEYS.items())

KEYED_UPDATE_SQL = """
WITH upd AS (
  SELECT pid, CAST(CAST((count(*) FILTER (WHERE status = 'Complete') * 20000 + count(*)) // (2 * count(*))
                        AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS progress
  FROM pm_task GROUP BY pid
)
SELECT p.pid, p.p_name, p.cost, p.rid, p.start_date, p.end_date, coalesce(u.progress, p.progress) AS progress
FROM pm_project p LEFT JOIN upd u ON u.pid = p.pid
"""


def _rebuild_sql() -> str:
    rows = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS rows_in FROM pm_{n}" for n in _KEYS)
    return f"""
WITH v AS ({qa.VALIDATE_ALL_TABLES_SQL}),
counts AS (SELECT table_name, count(*) AS n FROM v GROUP BY table_name),
r AS ({rows})
SELECT r.table_name, CAST(r.rows_in AS BIGINT) AS rows_in, CAST(coalesce(c.n, 0) AS BIGINT) AS violations,
       (SELECT count(*) FROM v) = 0 AS written
FROM r LEFT JOIN counts c ON c.table_name = r.table_name
"""


REBUILD_TABLES_SQL = _rebuild_sql()

REFRESH_DERIVED_COLUMNS_SQL = f"""
WITH derived AS (
  SELECT pid, CAST(CAST((count(*) FILTER (WHERE status = 'Complete') * 20000 + count(*)) // (2 * count(*))
                        AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS progress
  FROM pm_task GROUP BY pid
)
SELECT 'customer' AS table_name, CAST(count(*) AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE age IS NULL OR age IS DISTINCT FROM {age_sql_expr()}) AS BIGINT) AS changed
FROM pm_customer
UNION ALL
SELECT 'employee', count(*), count(*) FILTER (WHERE age IS NULL OR age IS DISTINCT FROM {age_sql_expr()})
FROM pm_employee
UNION ALL
SELECT 'project', count(*),
       count(*) FILTER (WHERE p.progress IS NULL
                        OR p.progress IS DISTINCT FROM coalesce(d.progress, CAST(0 AS DECIMAL(5,2))))
FROM pm_project p LEFT JOIN derived d ON d.pid = p.pid
"""
