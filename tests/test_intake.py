"""Raw task intake: line rules on rows built here, batch order against a sequential walk."""

import datetime as dt
import re

import duckdb
import pytest

from builders import employee, project, tables, task
from projectlens.model import TASK_INTAKE
from projectlens.operators import intake as intake_ops
from projectlens.plans import loads
from projectlens.sources.tables import load_tables, read_task_intake
from projectlens.streaming import intake_stream


def test_conform_rows_parsing(spark):
    rows = [("B1", 1, " T1 ", "n", "2024-02-29 10:00:00", "", "s", "P1", "E1"),
            ("B1", 2, "T2", "n", "2023-02-29", None, "s", "P1", "E1"),
            ("B1", 3, "T3", "n", " 2024-01-01 ", "2024-01-01 24:00:00", "s", "P1", "E1"),
            ("B1", 4, "T4", "n", None, "2024-13-01", "s", "P1", "E1"),
            ("B1", 5, "T5", "n", "2024-01-01 10:00:60", "2024-01-02", "s", "P1", "E1")]
    got = {r.line_no: r for r in intake_ops.conform_rows(spark.createDataFrame(rows, TASK_INTAKE)).collect()}
    assert got[1].taskno == "T1" and got[1].accepttime_ts == dt.datetime(2024, 2, 29, 10)
    assert got[1].finishtime_ts is None and got[1].bad_columns == []
    assert got[2].bad_columns == ["accepttime"]
    assert got[3].accepttime_ts == dt.datetime(2024, 1, 1) and got[3].bad_columns == ["finishtime"]
    assert got[4].bad_columns == ["accepttime", "finishtime"]
    assert got[5].bad_columns == ["accepttime"] and got[5].finishtime_ts == dt.datetime(2024, 1, 2)


def test_quarantine_reasons(spark):
    t = tables(spark, project=[project("P1")], employee=[employee("E1")], task=[task("T0", "P1", "E1")])
    ok = "2024-01-01 00:00:00"
    rows = [("B2", 1, "T1", "n", ok, "", "s", "P1", "E1"),
            ("B1", 1, "T1", "n", ok, "", "s", "P1", "E1"),        # earlier batch wins T1
            ("B1", 2, "T0", "n", ok, "", "s", "P1", "E1"),        # already in the task table
            ("B1", 3, "T3", None, "n/a", "", "s", "P9", "E1"),
            ("B1", 4, "T4", "x" * 51, ok, "", "s", "P1", "E1"),
            ("B1", 5, "T5", "n", ok, "", "s", "P1", "E1")]
    got = {(r.batch_id, r.line_no): (r.loaded, r.reasons)
           for r in intake_ops.quarantine_outcome(t, spark.createDataFrame(rows, TASK_INTAKE)).collect()}
    assert got[("B1", 1)] == (True, [])
    assert got[("B2", 1)] == (False, ["primary_key"])
    assert got[("B1", 2)] == (False, ["primary_key"])
    assert got[("B1", 3)] == (False, ["foreign_key", "not_null", "uncastable"])
    assert got[("B1", 4)] == (False, ["length"])
    assert got[("B1", 5)] == (True, [])


def test_only_possible_matches_of_the_task_table_are_shuffled(spark):
    t = tables(spark, task=[task(f"T{i}", "P1", "E1") for i in range(3)])
    plan = intake_ops.classify_lines(t, spark.createDataFrame([], TASK_INTAKE))._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" in plan.lower()


_SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?")


def _parse(s):
    if s is None:
        return None
    m = _SHAPE.fullmatch(s.strip())
    if not m:
        return None
    try:
        return dt.datetime(int(m[1]), int(m[2]), int(m[3]), *(int(x) for x in m.groups()[3:] if x))
    except ValueError:
        return None


def sequential_batches(folder):
    """Accept batches one at a time in batch order (a plain reading of the rules)."""
    con = duckdb.connect()
    rows = con.sql(f"SELECT DISTINCT ON (batch_id, line_no) * FROM '{folder}/pm_task_intake.parquet'").fetchall()
    tasks = {r[0] for r in con.sql(f"SELECT taskno FROM '{folder}/pm_task.parquet'").fetchall()}
    pids = {r[0] for r in con.sql(f"SELECT pid FROM '{folder}/pm_project.parquet'").fetchall()}
    eids = {r[0] for r in con.sql(f"SELECT eid FROM '{folder}/pm_employee.parquet'").fetchall()}
    batches = {}
    for r in rows:
        batches.setdefault(r[0], []).append(r)
    loaded, want = set(), {}
    for b in sorted(batches, key=lambda x: int(x[1:])):
        lines = batches[b]
        nos = [r[2].strip() if r[2] is not None else None for r in lines]
        bad = 0
        for r, no in zip(lines, nos):
            fail = _parse(r[4]) is None
            fail |= r[5] is not None and r[5].strip() != "" and _parse(r[5]) is None
            fail |= any(r[i] is None for i in (2, 3, 6, 7, 8))
            fail |= any(v is not None and len(v.rstrip(" ")) > n
                        for v, n in ((no, 10), (r[7], 10), (r[8], 10), (r[3], 50), (r[6], 20)))
            fail |= no is not None and (no in tasks or no in loaded or nos.count(no) > 1)
            fail |= (r[7] is not None and r[7] not in pids) or (r[8] is not None and r[8] not in eids)
            bad += fail
        if bad == 0:
            loaded.update(nos)
        want[b] = (len(lines), bad, bad == 0)
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validated_append_matches_sequential(spark, data_root, scratch, folder):
    path = f"{data_root}/{folder}"
    t = load_tables(spark, path)
    got = {r.batch_id: (r.lines, r.violations, r.accepted)
           for r in loads.validated_append(t, read_task_intake(spark, path), f"{scratch}/out").collect()}
    assert got == sequential_batches(path)
    appended = loads.loaded_tasks(spark, f"{scratch}/out/loads").count()
    assert appended == sum(v[0] for v in got.values() if v[2])
    # a rerun gives the same verdicts on loaded batches and appends nothing again
    again = {r.batch_id: r.accepted for r in loads.validated_append(t, read_task_intake(spark, path), f"{scratch}/out").collect()}
    assert again == {batch: verdict[2] for batch, verdict in got.items()}
    assert loads.loaded_tasks(spark, f"{scratch}/out/loads").count() == appended


def _line(batch, number, taskno, name="n"):
    return (batch, number, taskno, name, "2024-01-01", "", "Complete", "P1", "E1")


def _loaded(spark, scratch):
    """What either load has written under ``scratch``, which it keeps at different places."""
    written = loads.loaded_tasks(spark, scratch).unionByName(loads.loaded_tasks(spark, f"{scratch}/loads"))
    return sorted((r.taskno, r.batch_id, r.line_no) for r in written.collect())


@pytest.mark.parametrize("load", [loads.validated_append, loads.quarantine_load])
def test_a_later_load_counts_what_earlier_ones_wrote(spark, scratch, load):
    t = tables(spark, project=[project("P1"), project("P2")], employee=[employee("E1")])
    for lines in ([_line("B1", 1, "T1")], [_line("B2", 1, "T1"), _line("B3", 1, "T2")]):
        load(t, spark.createDataFrame(lines, TASK_INTAKE), scratch)
    assert _loaded(spark, scratch) == [("T1", "B1", 1), ("T2", "B3", 1)]


@pytest.mark.parametrize("load", [loads.validated_append, loads.quarantine_load])
def test_a_batch_in_two_calls_keeps_both_parts(spark, scratch, load):
    t = tables(spark, project=[project("P1")], employee=[employee("E1")])
    first, second = [_line("B1", 1, "T1"), _line("B1", 2, "T2")], [_line("B1", 3, "T3"), _line("B1", 2, "T2")]
    for lines in (first, second):
        load(t, spark.createDataFrame(lines, TASK_INTAKE), scratch)
    assert _loaded(spark, scratch) == [("T1", "B1", 1), ("T2", "B1", 2), ("T3", "B1", 3)]


@pytest.mark.parametrize("load", [loads.validated_append, loads.quarantine_load])
def test_a_loaded_task_number_stays_taken(spark, scratch, load):
    t = tables(spark, project=[project("P1")], employee=[employee("E1")])
    load(t, spark.createDataFrame([_line("B5", 1, "T1")], TASK_INTAKE), scratch)
    verdicts = load(t, spark.createDataFrame([_line("B1", 1, "T1"), _line("B5", 1, "T1")], TASK_INTAKE), scratch).collect()
    assert {r.batch_id: r["accepted" if "accepted" in r else "loaded"] for r in verdicts} == {"B1": False, "B5": True}
    assert _loaded(spark, scratch) == [("T1", "B5", 1)]


def test_stream_holds_each_loaded_task_once(spark, scratch):
    t = tables(spark, project=[project("P1")], employee=[employee("E1")])
    arrivals = [[_line("B5", 1, "T1"), _line("B5", 2, "T2"), _line("B5", 3, "T3")],
                [_line("B5", 1, "T1"), _line("B2", 1, "T2")],       # resent, and an earlier line arriving late
                [_line("B1", 1, "T3", "x" * 51)]]                   # earlier still, but too long to load
    for lines in arrivals:
        spark.createDataFrame(lines, TASK_INTAKE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = intake_stream.read_intake_stream(spark, f"{scratch}/in")
        outcome = intake_stream.consume_intake(spark, t, source, f"{scratch}/state")
    got = sorted((r.taskno, r.batch_id) for r in intake_stream.current_tasks(spark, f"{scratch}/state").collect())
    assert got == [("T1", "B5"), ("T2", "B2")]
    assert got == sorted((r.taskno, r.batch_id) for r in outcome.filter("loaded").collect())
