"""Tables in buckets: a change rewrites the buckets it touches and nothing else."""

from builders import T0, project, tables, task
from helpers import same_bag, spark_rows
from projectlens.model import TASK, TASK_CHANGES
from projectlens.operators import changes as ch
from projectlens.operators.forecast import task_overrun_forecast
from projectlens.plans import loads
from projectlens.sources.buckets import BucketedTable


def test_few_changes_rewrite_few_buckets(spark, scratch):
    tasks = spark.createDataFrame([task(f"T{i}", "P1", "E1") for i in range(2000)] + [task("T5", "P2", "E1")], TASK)
    table = BucketedTable(spark, scratch, TASK, "taskno", 100)
    assert table.read().count() == 0
    table.append(tasks)
    before = table.folders()
    assert len(before) == 100
    feed = spark.createDataFrame([(1, "delete", T0, task("T5", "P1", "E1"), None),
                                  (2, "insert", T0, None, task("N1", "P3", "E1"))], TASK_CHANGES)
    assert loads.apply_changes_to_buckets(table, feed) <= 2
    after = table.folders()
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2
    same_bag(spark_rows(table.read()), spark_rows(ch.apply_changes(tasks, feed)))
    assert loads.apply_changes_to_buckets(table, feed.limit(0)) == 0
    gone = table.read().select("taskno")
    table.rewrite(gone, lambda rows: rows.limit(0))
    assert table.read().count() == 0 and table.folders() == {}


def test_forecast_without_finished_tasks_has_no_risks(spark):
    t = tables(spark, project=[project("P1")], task=[task("T1", "P1", "E1", "Open", None)])
    assert [(r.taskno, r.risk) for r in task_overrun_forecast(t).collect()] == [("T1", None)]
