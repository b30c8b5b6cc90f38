"""Report semantics on small tables built here."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import company, customer, department, employee, project, requirement, tables, task
from projectlens.functions.expressions import ALL
from projectlens.operators import reports as rep
from projectlens.operators.progress import project_progress


@pytest.fixture(scope="module")
def t(spark):
    return tables(
        spark,
        company=[company("CO1", "Busy Co"), company("CO2", "Idle Co"), company("CO10", "No Staff"),
                 company("CO3", "No Tasks")],
        department=[department("D1", "CO1"), department("D10", "CO10"), department("D3", "CO3")],
        employee=[employee("E1", "Ann", "Lee", manager=None, did="D1"),
                  employee("E2", "Bo", "Diaz", manager="E1", did="D1"),
                  employee("E3", "Cy", "Ito", manager="E2", did="D1"),
                  employee("E9", "Dee", "Kerr", manager="E9", did="D1"),
                  employee("E5", "Eli", None, manager="E1", did="D3")],
        customer=[customer("C1"), customer("C2", "Ann", None)],
        requirement=[requirement("R1", "C1"), requirement("R2", "C2")],
        project=[project("P1", "R1", "100.00"), project("P2", "R2", "50.00", end=dt.datetime(2024, 1, 15))],
        task=[task("T1", "P1", "E3"), task("T2", "P1", "E3", status="complete"),
              task("T3", "P2", "E2", status="Pending", finish=None), task("T4", "P1", "E9"), task("T5", "P2", "E1"),
              task("T6", "P9", "E3")])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_company_summary_counts_cost_per_task_and_keeps_idle(t):
    got = {r.comid: (r.projectcounting, r.totalcost) for r in rep.company_summary(t).collect()}
    # CO1 staff: T1, T2, T4 on P1 (100 each), T3, T5 on P2 (50 each); T6 names no project
    assert got["CO1"] == (2, Decimal("400.00"))
    assert got["CO2"] == (0, Decimal("0.00"))
    assert got["CO10"] == (0, Decimal("0.00"))
    assert got["CO3"] == (0, Decimal("0.00"))
    distinct = {r.comid: (r.projectcounting, r.totalcost) for r in rep.company_summary_distinct_cost(t).collect()}
    assert distinct["CO1"] == (2, Decimal("150.00"))
    assert distinct["CO2"] == (0, Decimal("0.00"))


def test_company_projects_is_task_grain_and_drops_idle(t):
    got = rows(rep.company_projects(t))
    assert [r[0] for r in got] == ["CO1"] * 5
    assert sum(r[2] == "P1" for r in got) == 3


def test_summary_law_matches_projects(t):
    summary = {r.comid: r for r in rep.company_summary(t).collect()}
    for cid in summary:
        p = [r for r in rep.company_projects(t, cid).collect()]
        assert summary[cid].projectcounting == len({r.projectid for r in p})
        assert summary[cid].totalcost == sum((r.cost for r in p), Decimal("0.00"))


def test_progress_counts_only_exact_complete(t):
    got = {r.pid: (r.total, r.completed, r.progress) for r in project_progress(t).collect()}
    assert got["P1"] == (3, 2, Decimal("66.67"))
    assert got["P2"] == (2, 1, Decimal("50.00"))


def test_employee_tasks_manager_name_and_labels(t):
    got = rows(rep.employee_tasks(t, "E1"))
    assert got == [("E1", "Ann Lee", "Dev", None, "Task T5", "Overtime")]
    lee = rows(rep.employee_tasks(t, "eli"))
    assert lee == []  # Eli has no task


def test_contributors_exclude_managers_and_self_managed(t):
    ids = {r.employee_id for r in rep.contributor_projects(t).collect()}
    assert ids == {"E3"}  # E1, E2 manage someone, E9 manages itself


def test_manager_projects_direct_reports_only(t):
    got = rows(rep.manager_projects(t, "E1"))
    # E1's direct reports: E2 (task T3 on P2) and E5 (no tasks); E3 is indirect
    assert [(r[0], r[3]) for r in got] == [("E1", "Project P2")]
    own = rows(rep.manager_projects(t, "E9"))
    assert [(r[0], r[3]) for r in own] == [("E9", "Project P1")]


def test_timeliness_modes(t):
    assert rows(rep.timeliness(t, "ID", "E2")) == [("E2", "Bo Diaz", "Task T3", "Over Time")]
    assert rows(rep.timeliness(t, "Name", "eli")) == []  # strict name is null: no match
    for bad in ("id", "name", None):
        with pytest.raises(ValueError):
            rep.timeliness(t, bad, "E2")


def test_customer_name_skips_missing_part(t):
    got = rows(rep.customer_details(t, "ann"))
    assert [r[:2] for r in got] == [("C2", "Ann ")]
    assert rows(rep.customer_details(t, None)) == []


def test_roster_sorts_ids_as_text(spark):
    t2 = tables(spark, company=[company("CO2"), company("CO10")],
                department=[department("D1", "CO2"), department("D2", "CO10")],
                employee=[employee("E1", did="D1"), employee("E2", did="D2")],
                task=[task("T1", "P1", "E1"), task("T2", "P1", "E2")])
    assert [r.cid for r in rep.company_task_roster(t2).collect()] == ["CO10", "CO2"]


def test_task_timeliness_exact_id(t):
    assert rows(rep.task_timeliness(t, "T3")) == [("T3", "Task T3", "Over Time")]
    assert rows(rep.task_timeliness(t, "t3")) == []
    assert len(rep.task_timeliness(t, ALL).collect()) == 5  # T6 names no project


def test_large_projects_are_dealt_without_changing_reports(t, monkeypatch):
    reports = (rep.contributor_projects, rep.manager_projects)
    whole = [sorted(map(str, report(t).collect())) for report in reports]
    monkeypatch.setattr(rep, "PART_TASKS", 1)
    assert [sorted(map(str, report(t).collect())) for report in reports] == whole
    assert all(whole)
