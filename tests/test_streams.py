"""Streams equal the batch result whatever the micro-batches, duplicates or restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import company, department, employee, project, tables, task
from helpers import same_bag, spark_rows
from projectlens.model import TASK_CHANGES
from projectlens.operators import changes as ch
from projectlens.operators.progress import project_progress
from projectlens.operators.reports import company_summary
from projectlens.sources.tables import load_tables, read_task_changes, read_task_intake
from projectlens.operators.intake import quarantine_outcome, QUARANTINE_COLUMNS
from projectlens.sources.published import FolderLog
from projectlens.streaming import intake_stream as istream
from projectlens.streaming import task_stream as ts
from projectlens.streaming import signed_views as views


def land(df, folder, parts, order=None):
    """Write ``df`` into ``parts`` files under ``folder`` (file names fix arrival order)."""
    chunks = df.withColumn("_part", F.pmod(F.col("seq") if "seq" in df.columns else F.col("line_no"),
                                           F.lit(parts))).toPandas()
    os.makedirs(folder, exist_ok=True)
    order = order or list(range(parts))
    for i, p in enumerate(order):
        chunk = chunks[chunks["_part"] == p].drop(columns="_part")
        tmp = f"{folder}/.tmp{i:03d}"
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(tmp)
        (written,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(f"{tmp}/{written}", f"{folder}/part{i:03d}.parquet")
    return folder


@pytest.fixture(scope="module")
def feed(spark, sf001):
    t = load_tables(spark, sf001)
    changes = read_task_changes(spark, sf001)
    # repeat a slice of the feed so some changes arrive twice, in another file
    doubled = changes.unionByName(changes.filter(F.col("seq") % 7 == 0))
    return t, changes, doubled


def test_stream_with_restart_equals_batch(spark, feed, scratch):
    t, changes, doubled = feed
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    staged = land(doubled, f"{scratch}/staged", 4, order=[2, 0, 3, 1])
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    state = f"{scratch}/state"
    kept = views.StoredView(spark, views.progress_view(t), f"{state}/view", merge_every=2)
    # first run sees half of the files, the second run (same state folder) the rest
    for batch in (parts[:2], parts[2:]):
        for p in batch:
            os.rename(f"{scratch}/staged/{p}", f"{landing}/{p}")
        stream = ts.read_change_stream(spark, landing, max_files_per_trigger=1)
        q, overlay = ts.run_task_stream(spark, t.task, stream, state, kept, compact_every=2)
        q.awaitTermination()
    current = ts.current_tasks(t.task, overlay.read(spark))
    same_bag(spark_rows(current), spark_rows(ch.apply_changes(t.task, changes)))
    final = kept.read()
    batch = project_progress(t.replace(task=ch.apply_changes(t.task, changes)))
    same_bag(spark_rows(final), spark_rows(batch))
    updates = spark.read.parquet(f"{state}/updates")
    assert updates.select("batch_id").distinct().count() >= 4
    assert [e.note for e in FolderLog(spark, f"{state}/overlay_compacted").entries()] == ["1", "3"]
    # the last emitted row of every touched project equals its final progress
    last = (updates.groupBy("pid").agg(F.max_by(F.struct("total", "completed", "progress"), "batch_id").alias("u"))
            .select("pid", "u.total", "u.completed", "u.progress"))
    same_bag(spark_rows(last), spark_rows(batch.join(last.select("pid"), "pid", "left_semi")))


def test_intake_stream_equals_one_off_load(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    intake = read_task_intake(spark, sf001)
    folder = land(intake, f"{scratch}/intake", 3, order=[2, 1, 0])
    lines = istream.read_intake_stream(spark, folder, max_files_per_trigger=1)
    got = istream.consume_intake(spark, t, lines, f"{scratch}/state")
    same_bag(spark_rows(got), spark_rows(quarantine_outcome(t, intake).select(*QUARANTINE_COLUMNS)))


def test_daily_change_counts_stream_equals_batch(spark, feed, scratch):
    from projectlens.operators.changes import daily_change_counts
    from projectlens.streaming import change_counts

    t, changes, doubled = feed
    folder = land(doubled, f"{scratch}/feed", 3, order=[1, 2, 0])
    stream = ts.read_change_stream(spark, folder, max_files_per_trigger=1)
    change_counts.run_daily_change_counts(spark, stream, f"{scratch}/counts").awaitTermination()
    got = change_counts.current_counts(spark, f"{scratch}/counts")
    same_bag(spark_rows(got), spark_rows(daily_change_counts(changes)))


def change(seq, before, after):
    op = "delete" if after is None else "insert" if before is None else "update"
    return (seq, op, dt.datetime(2024, 3, 1), before, after)


def test_views_take_away_what_changes_replace(spark, scratch):
    t = tables(spark, company=[company("CO1"), company("CO2")], department=[department("D1", "CO1"), department("D2", "CO2")],
               employee=[employee("E1"), employee("E2", did="D2")], project=[project("P1"), project("P2", cost="7.00")],
               task=[task("T1", "P1", "E1"), task("T1", "P1", "E1"), task("T2", "P1", "E1", "Late", None), task("T3", "P2", "E2")])
    moved, renamed = task("T1", "P2", "E2", "Open", None), task("T2", "P1", "E1", "Open")
    batches = [[change(5, task("T1", "P1", "E1"), moved), change(6, task("T3", "P2", "E2"), None)],
               [change(2, None, task("T1", "P1", "E1", "Never")), change(5, task("T1", "P1", "E1"), moved)],  # late and resent
               [change(8, task("T2", "P1", "E1", "Late", None), renamed)], [change(9, renamed, None)]]
    made = {"progress": views.progress_view(t), "status": views.status_count_view(), "late": views.overtime_view(t),
            "company": views.company_summary_view(t)}
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TASK_CHANGES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        seen += rows
        tasks = ch.apply_changes(t.task, spark.createDataFrame(seen, TASK_CHANGES))
        now = t.replace(task=tasks)
        expected = {
            "progress": project_progress(now), "company": company_summary(now),
            "status": tasks.groupBy("status").count(),
            "late": tasks.join(t.project, "pid").where("finishtime IS NULL OR finishtime > end_date")
            .select("taskno", "pid", "finishtime", "end_date")}
        for name, view in made.items():
            got = ts.consume(spark, t.task, ts.read_change_stream(spark, f"{scratch}/in"), f"{scratch}/{name}", view)
            same_bag(spark_rows(got), spark_rows(expected[name]))


def test_a_batch_counts_once(spark, scratch):
    t = tables(spark, project=[project("P1")], task=[task("T1", "P1", "E1")])
    kept = views.StoredView(spark, views.status_count_view(), scratch, merge_every=2)
    kept.start(t.task)
    kept.start(t.task)
    for batch in (1, 2, 2, 3, 4, 1, 4):
        kept.add(views.signed_rows(t.task.limit(0), t.task), f"batch {batch}")
    assert [(r.status, r.tasks) for r in kept.read().collect()] == [("Complete", 5)]
