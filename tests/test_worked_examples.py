"""Summaries over one small database, with every result worked out by hand."""

import datetime as dt

import pytest

from builders import company, customer, department, employee, project, requirement, tables, task
from helpers import same_bag, spark_rows
from projectlens.model import TASK_CHANGES
from projectlens.operators import analytics as an
from projectlens.operators import changes as ch
from projectlens.operators import company_shares as shares
from projectlens.operators import progress as prog
from projectlens.operators import reports as rep


@pytest.fixture(scope="module")
def t(spark):
    return tables(
        spark, company=[company("CO1"), company("CO2", "Idle")], department=[department("D1", "CO1"), department("D2", "CO1")],
        employee=[employee("E1"), employee("E2", manager="E1"), employee("E3", manager="E1", did="D2")],
        customer=[customer("C1"), customer("C2")],
        requirement=[requirement("R1", "C1", "150.00"), requirement("R2", "C1", "50.00"), requirement("R3", "C2", "10.00")],
        project=[project("P1"), project("P2", cost="60.00"), project("P3", "R2", "50.00")],
        task=[task("T1", "P1", "E1"), task("T2", "P1", "E2", "Open", None), task("T3", "P2", "E2", finish=dt.datetime(2024, 7, 2)),
              task("T4", "P2", "E3", "complete", dt.datetime(2024, 1, 1, 12))])


MONTHS = {m: f"2024-{m:02d}-01" for m in range(1, 8)}
EXPECTED = {
    an.requirement_budget: [("R1", "150.00", 2, "160.00", True), ("R2", "50.00", 1, "50.00", False),
                            ("R3", "10.00", 0, "0.00", False)],
    an.customer_portfolio: [("C1", 2, "200.00", 3, "210.00"), ("C2", 1, "10.00", 0, "0.00")],
    an.customers_without_projects: [("C2",)],
    an.employee_workload: [("E1", 1, 1, 0, 0), ("E2", 2, 1, 1, 2), ("E3", 1, 0, 0, 0)],
    an.manager_span: [("E1", 2)],
    an.department_activity: [("D1", 2, 3, 2), ("D2", 1, 1, 1)],
    an.late_tasks_by_company: [("CO1", 2, 2), ("CO2", 0, 0)],
    an.task_duration_stats: [("P1", 1, 744.0, 744.0, 744.0), ("P2", 2, 2202.0, 12.0, 4392.0)],
    an.monthly_completions: [(MONTHS[1], 1, 0), (MONTHS[2], 1, 1), (MONTHS[7], 1, 1)],
    an.project_staffing: [("P1", 2, 1, 1), ("P2", 2, 2, 1), ("P3", 0, 0, 0)],
    an.top_projects_per_company: [("CO1", 1, "P1", "100.00"), ("CO1", 2, "P2", "60.00")],
    an.employee_open_load: [("E1", MONTHS[1], 1), *[("E2", MONTHS[m], 2) for m in range(1, 7)], ("E2", MONTHS[7], 1)],
    an.project_idle_periods: [("P3", "2024-01-01 00:00:00", "2024-06-30 00:00:00")],
    prog.projects_without_tasks: [("P3",)],
    prog.stale_progress_report: [("P1", "0.00", "50.00"), ("P2", "0.00", "50.00")],
    rep.requirement_details: [("C1", "Cy Cruz", "Need things", "150.00", "Project P1", "100.00", "50.00"),
                              ("C1", "Cy Cruz", "Need things", "150.00", "Project P2", "60.00", "50.00"),
                              ("C1", "Cy Cruz", "Need things", "50.00", "Project P3", "50.00", "0.00")],
}


@pytest.mark.parametrize("summary", EXPECTED, ids=lambda f: f.__name__)
def test_summary(t, summary):
    plain = [tuple(v.isoformat() if type(v) is dt.date else v for v in row) for row in map(tuple, spark_rows(summary(t)))]
    same_bag(plain, EXPECTED[summary])


def test_costs_are_shared_to_the_cent(spark):
    t = tables(spark, company=[company(c) for c in ("CO1", "CO2", "CO10")], department=[department(f"D{c[2:]}", c) for c in ("CO1", "CO2", "CO10")],
               employee=[employee("E1"), employee("E2", did="D2"), employee("E3", did="D10"), employee("E3", did="D10")],
               project=[project("P1", cost="100.00"), project("P2", cost="-0.05"), project("P3")],
               task=[task(f"T{i}", pid, eid) for i, (pid, eid) in enumerate(
                   [("P1", "E1"), ("P1", "E2"), ("P1", "E3"), ("P2", "E1"), ("P2", "E2"), ("P3", "E9")])])
    assert sorted(spark_rows(shares.project_cost_shares(t)), key=str) == sorted([
        ("P1", "100.00", "CO1", 1, "33.34"), ("P1", "100.00", "CO10", 1, "33.33"), ("P1", "100.00", "CO2", 1, "33.33"),
        ("P2", "-0.05", "CO1", 1, "-0.02"), ("P2", "-0.05", "CO2", 1, "-0.03"), ("P3", "100.00", None, 0, "100.00")], key=str)


def test_open_share_counts_unfinished_tasks_until_today(t):
    # on 2024-02-10: T4 took 0 days, T1 took 31, T2 and T3 have been open for 40
    rows = spark_rows(shares.task_completion_curve(t, dt.datetime(2024, 2, 10)))
    assert sorted(rows) == [("CO1", 0, 4, 1, 0.75), ("CO1", 31, 3, 1, 0.5)]


def test_overdue_open_tasks(t):
    rows = spark_rows(an.overdue_open_tasks(t, dt.datetime(2024, 7, 2)))
    assert rows == [("T2", "P1", "E2", "2024-06-30 00:00:00", 2)]


def test_change_feed_reports(spark):
    day, old, moved = dt.datetime(2024, 3, 1), task("T1", "P1", "E1"), task("T1", "P2", "E2")
    feed = spark.createDataFrame([(3, "update", day, old, moved), (1, "insert", day, None, old), (3, "update", day, old, moved),
                                  (7, "delete", day, moved, None), (4, "insert", day, None, task("T2", "P1", "E1"))], TASK_CHANGES)
    assert [r.seq for r in ch.change_feed_dedup(feed).collect()] == [1, 3, 4, 7]
    history = {r.taskno: tuple(r)[1:4] for r in ch.task_change_history(feed).collect()}
    assert history == {"T1": (3, 1, 7), "T2": (1, 4, 4)}
    assert [(r.taskno, r.seq) for r in ch.task_moves(feed).select("taskno", "seq").collect()] == [("T1", 3)]
