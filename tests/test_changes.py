"""Change-feed laws and edge cases, on small feeds built here and on sf0.01."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import project, tables, task
from helpers import same_bag, spark_rows
from projectlens.model import TASK_CHANGES
from projectlens.operators import changes as ch
from projectlens.operators.progress import project_progress
from projectlens.sources.tables import load_tables, read_task_changes


def row(no, pid, status="Pending", eid="E1"):
    return (no, f"Task {no}", dt.datetime(2024, 1, 1), None, status, pid, eid)


def feed(spark, changes):
    return spark.createDataFrame(changes, TASK_CHANGES)


@pytest.fixture(scope="module")
def small(spark):
    t = tables(spark, project=[project("P1"), project("P2"), project("P3")],
               task=[task("T1", "P1", "E1"), task("T1", "P1", "E1"), task("T2", "P2", "E1", status="Pending"),
                     task("T3", "P3", "E1")])
    at = dt.datetime(2024, 3, 1)
    changes = feed(spark, [
        (1, "update", at, row("T1", "P1", "Complete"), row("T1", "P2", "Complete")),   # move
        (2, "delete", at, row("T3", "P3", "Complete"), None),                          # last task of P3
        (3, "insert", at, None, row("T9", "P2")),
        (3, "insert", at, None, row("T9", "P2")),                                      # repeated delivery
        (4, "update", at, task("T2", "P2", "E1", status="Pending"),
         task("T2", "P2", "E1", status="Pending")),                                    # no-op update
    ])
    return t, changes


def test_apply_changes_replaces_every_row_of_a_key(small):
    t, changes = small
    got = sorted((r.taskno, r.pid) for r in ch.apply_changes(t.task, changes).collect())
    assert got == [("T1", "P2"), ("T2", "P2"), ("T9", "P2")]


def test_apply_changes_twice_equals_once(small):
    t, changes = small
    once = ch.apply_changes(t.task, changes)
    twice = ch.apply_changes(once, changes)
    same_bag(spark_rows(once), spark_rows(twice))


def test_incremental_progress_refreshes_old_and_new_project(small):
    t, changes = small
    got = {r.pid: str(r.progress) for r in ch.progress_incremental(t, changes).collect()}
    assert got == {"P1": "0.00", "P2": "33.33", "P3": "0.00"}


def test_snapshot_diff_skips_identical_rows(small):
    t, changes = small
    got = sorted(tuple(r) for r in ch.snapshot_diff(t.task, changes).collect())
    assert got == [("T1", "update"), ("T3", "delete"), ("T9", "insert")]


def test_progress_as_of_bounds(spark, sf001):
    t = load_tables(spark, sf001)
    changes = read_task_changes(spark, sf001)
    low = ch.progress_as_of(t, changes, max_seq=-1)
    same_bag(spark_rows(low), spark_rows(project_progress(t).select("pid", "progress")))


def test_incremental_equals_full_recompute_for_touched(spark, sf001):
    t = load_tables(spark, sf001)
    changes = read_task_changes(spark, sf001)
    new_task = ch.apply_changes(t.task, changes)
    full = project_progress(t.replace(task=new_task)).select("pid", F.col("progress").alias("full"))
    inc = ch.progress_incremental(t, changes).join(ch.touched_pids(changes), "pid", "left_semi")
    bad = inc.join(full, "pid").filter(F.col("progress") != F.col("full"))
    assert bad.count() == 0
