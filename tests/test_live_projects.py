"""The live project table: calls, micro-batches, stops and restarts never show in the result."""

from pyspark.sql import functions as F

from builders import employee, project, tables, task
from helpers import same_bag, spark_rows
from projectlens.model import TASK_INTAKE
from projectlens.operators import changes as ch
from projectlens.operators.intake import batch_number
from projectlens.operators.progress import with_progress
from projectlens.plans import loads
from projectlens.sources.tables import load_tables, read_task_changes, read_task_intake
from projectlens.streaming.live_projects import LiveProjects
from projectlens.streaming.task_stream import read_change_stream


def test_result_depends_on_no_call_batch_or_restart(spark, sf001, scratch):
    t, intake, changes = load_tables(spark, sf001), read_task_intake(spark, sf001), read_task_changes(spark, sf001)
    loads.append_batches(t, intake, f"{scratch}/once")
    whole = t.task.unionByName(loads.loaded_tasks(spark, f"{scratch}/once").select(*t.task.columns))
    halfway = LiveProjects(t, f"{scratch}/live")
    number = batch_number(F.col("batch_id"))
    for part in ((number <= 4), (number > 4) & (number <= 11), number > 11):
        halfway.load(intake.where(part))
        same_bag(spark_rows(halfway.read()), spark_rows(with_progress(t.project, halfway.tasks())))
    feed = f"{scratch}/feed"
    for third in range(3):
        changes.where(F.col("seq") % 3 <= third).where(F.col("seq") % 3 >= third - 1).coalesce(1).write.mode(
            "append").parquet(feed)
        LiveProjects(t, f"{scratch}/live").follow(read_change_stream(spark, feed, max_files_per_trigger=1))
    same_bag(spark_rows(LiveProjects(t, f"{scratch}/live").read()),
             spark_rows(with_progress(t.project, ch.apply_changes(whole, changes))))


def test_a_load_cut_off_before_it_was_counted_counts_later(spark, scratch):
    t = tables(spark, project=[project("P1"), project("P2")], employee=[employee("E1")], task=[task("T0", "P1", "E1", "Open")])
    live = LiveProjects(t, scratch)
    lines = spark.createDataFrame([("B1", 1, "T1", "n", "2024-01-01", "", "Complete", "P1", "E1")], TASK_INTAKE)
    loads.append_batches(t, lines, f"{scratch}/loads")  # the writer stops here
    assert {r.pid: str(r.progress) for r in live.read().collect()} == {"P1": "0.00", "P2": "0.00"}
    for _ in range(2):
        assert {r.pid: str(r.progress) for r in LiveProjects(t, scratch).read().collect()} == {"P1": "50.00", "P2": "0.00"}
