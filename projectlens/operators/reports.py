"""The project-delivery reports.

Each report is a function of the tables and an optional search argument
(``ALL`` when omitted, which gives the report for the whole table). Every
report can also be driven by a DataFrame of already matched entity rows
(``matched``) that carries extra columns (``carry``), which is how a whole
table of lookups is answered in one job (see ``operators.search``).

Joins follow foreign keys, are inner unless stated, and keep repeated rows
(no de-duplication): rows repeat at task grain where the report lists
projects per task. Company-level aggregates aggregate the task table per
(employee, project) before joining, so the big table is reduced before any
shuffle of the join chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from projectlens.functions.expressions import (ALL, OVERTIME, deadline_label, exact, full_name,
                                               full_name_strict, id_or_name, name_contains, percent)
from projectlens.model import Tables
from projectlens.operators.progress import task_counts

PART_TASKS = 1_000_000


def _zero_money():
    return F.lit(0).cast("decimal(19,2)")


def _carry(carry: Sequence[str]) -> list:
    return [F.col(c) for c in carry]


def _project_cols(t: Tables) -> DataFrame:
    """Project rows without the stored progress, which reports never show."""
    return t.project.select("pid", "p_name", "cost", "rid", "start_date", "end_date")


def shared_task_counts(t: Tables) -> DataFrame:
    """Tasks and completed tasks per project, worked out once for all reports over ``t``."""
    return t.shared("task_counts", lambda: task_counts(t.task))


def _attach_progress(df: DataFrame, t: Tables) -> DataFrame:
    """Add ``progress`` derived from the task table for ``df.pid`` (0.00 without tasks)."""
    counts = shared_task_counts(t).select("pid", percent(F.col("completed"), F.col("total")).alias("progress"))
    return (df.join(counts, "pid", "left")
            .withColumn("progress", F.coalesce("progress", F.lit(0).cast("decimal(5,2)"))))


def _join_projects(rows: DataFrame, t: Tables) -> DataFrame:
    """Task-grain ``rows`` (with pid and eid) joined to their projects and derived progress.

    A project with more than ``PART_TASKS`` tasks is repeated once per so many
    tasks and its rows are dealt over the copies by employee, so they spread
    over several tasks. The list of such projects is broadcast; it has at most
    one row per ``PART_TASKS`` rows of the task table.
    """
    parts = F.ceil(F.col("total") / PART_TASKS)
    projects = _attach_progress(_project_cols(t), t)
    large = F.broadcast(shared_task_counts(t).where(parts > 1).select("pid", parts.alias("parts")))
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    projects = projects.join(large, "pid", "left").withColumn("part", F.explode(copies)).drop("parts")
    dealt = rows.join(large, "pid", "left").withColumn(
        "part", F.pmod(F.xxhash64("eid"), F.coalesce("parts", F.lit(1)))).drop("parts")
    return dealt.join(projects, ["pid", "part"]).drop("part")


def task_projects(t: Tables) -> DataFrame:
    """Every task with its project and the project's progress."""
    return _join_projects(t.task.select("eid", "pid", "t_name", "finishtime"), t).drop("rid")


def _with_task_projects(employees: DataFrame, t: Tables) -> DataFrame:
    """``employees`` (with eid) once per task, with the task's project and its progress."""
    known = t.known("task_projects")
    if known is not None:
        return employees.join(known, "eid")
    return _join_projects(employees.join(t.task.select("eid", "pid"), "eid"), t)


def _managers(t: Tables) -> DataFrame:
    """Employee rows renamed for the manager side of a self-join."""
    return t.employee.select(F.col("eid").alias("m_eid"), F.col("first_name").alias("m_first"),
                             F.col("last_name").alias("m_last"), F.col("job").alias("m_job"))


# ---------------------------------------------------------------- requirement / customer

def requirement_details(t: Tables, rid=ALL, *, matched: DataFrame | None = None,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Projects of a requirement (exact id) with customer, fund, cost and progress."""
    req = matched if matched is not None else t.requirement.filter(exact(F.col("rid"), rid))
    req = req.select(*carry, "rid", "requirement", "fund", "customerid")
    cust = t.customer.select("customerid", "first_name", "last_name")
    rows = req.join(_project_cols(t), "rid").join(cust, "customerid")
    return _attach_progress(rows, t).select(
        *_carry(carry), F.col("customerid").alias("cusid"),
        full_name(F.col("first_name"), F.col("last_name")).alias("cusname"),
        "requirement", "fund", F.col("p_name").alias("projectname"),
        F.col("cost").alias("costtotal"), "progress")


def match_customers(t: Tables, q=ALL) -> DataFrame:
    return t.customer.filter(id_or_name(F.col("customerid"),
                                        full_name(F.col("first_name"), F.col("last_name")), q))


def customer_details(t: Tables, q=ALL, *, matched: DataFrame | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Every project of the matching customers' requirements."""
    cust = matched if matched is not None else match_customers(t, q)
    cust = cust.select(*carry, "customerid", "first_name", "last_name")
    req = t.requirement.select("rid", "requirement", "fund", "customerid")
    rows = cust.join(req, "customerid").join(_project_cols(t), "rid")
    return _attach_progress(rows, t).select(
        *_carry(carry), F.col("customerid").alias("cusid"),
        full_name(F.col("first_name"), F.col("last_name")).alias("cusname"),
        "requirement", "fund", F.col("p_name").alias("projectname"),
        F.col("cost").alias("costtotal"), "progress")


# ---------------------------------------------------------------- timeliness

def _deadlines(t: Tables) -> DataFrame:
    return t.project.select("pid", "end_date")


def task_timeliness(t: Tables, taskno=ALL, *, matched: DataFrame | None = None,
                    carry: Sequence[str] = ()) -> DataFrame:
    """'In Time' / 'Over Time' per task against its project's end date."""
    task = matched if matched is not None else t.task.filter(exact(F.col("taskno"), taskno))
    rows = task.select(*carry, "taskno", "t_name", "finishtime", "pid").join(_deadlines(t), "pid")
    return rows.select(*_carry(carry), "taskno", F.col("t_name").alias("taskname"),
                       deadline_label(F.col("finishtime"), F.col("end_date")).alias("status"))


def _employee_task_rows(t: Tables, employees: DataFrame) -> DataFrame:
    known = t.known("task_projects")
    if known is not None:
        return employees.join(known.select("eid", "t_name", "finishtime", "end_date"), "eid")
    task = t.task.select("eid", "t_name", "finishtime", "pid")
    return employees.join(task, "eid").join(_deadlines(t), "pid")


def employee_timeliness(t: Tables, eid=ALL, *, matched: DataFrame | None = None,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Timeliness of each task of an employee (by exact id)."""
    emp = matched if matched is not None else t.employee.filter(exact(F.col("eid"), eid))
    rows = _employee_task_rows(t, emp.select(*carry, "eid"))
    return rows.select(*_carry(carry), "eid", F.col("t_name").alias("taskname"),
                       deadline_label(F.col("finishtime"), F.col("end_date")).alias("status"))


def _timeliness_named(t: Tables, emp: DataFrame, carry: Sequence[str]) -> DataFrame:
    rows = _employee_task_rows(t, emp.select(*carry, "eid", "first_name", "last_name"))
    return rows.select(*_carry(carry), F.col("eid").alias("empid"),
                       full_name_strict(F.col("first_name"), F.col("last_name")).alias("empname"),
                       F.col("t_name").alias("taskname"),
                       deadline_label(F.col("finishtime"), F.col("end_date")).alias("status"))


def match_employees_by_strict_name(t: Tables, q) -> DataFrame:
    return t.employee.filter(name_contains(full_name_strict(F.col("first_name"), F.col("last_name")), q))


def timeliness(t: Tables, mode: str, value=ALL, *, matched: DataFrame | None = None,
               carry: Sequence[str] = ()) -> DataFrame:
    """Timeliness with the employee's id and full name, by 'ID' or by 'Name'.

    ``mode`` must be exactly 'ID' (exact employee id) or 'Name' (name
    fragment; the id is not searched). Anything else is an error.
    """
    if mode == "ID":
        emp = matched if matched is not None else t.employee.filter(exact(F.col("eid"), value))
    elif mode == "Name":
        if matched is not None:
            emp = matched
        else:
            emp = t.employee if value is ALL else match_employees_by_strict_name(t, value)
    else:
        raise ValueError(f"search mode must be 'ID' or 'Name', got {mode!r}")
    return _timeliness_named(t, emp, carry)


def timeliness_by_id(t: Tables, eid=ALL, mode: str = "ID", **kw) -> DataFrame:
    if mode != "ID":
        raise ValueError(f"timeliness by id needs mode 'ID', got {mode!r}")
    return timeliness(t, mode, eid, **kw)


def timeliness_by_name(t: Tables, q="", mode: str = "Name", **kw) -> DataFrame:
    if mode != "Name":
        raise ValueError(f"timeliness by name needs mode 'Name', got {mode!r}")
    return timeliness(t, mode, q, **kw)


# ---------------------------------------------------------------- employees and managers

def match_employees(t: Tables, q=ALL) -> DataFrame:
    return t.employee.filter(id_or_name(F.col("eid"), full_name(F.col("first_name"), F.col("last_name")), q))


def _with_manager_name(emp: DataFrame, t: Tables) -> DataFrame:
    m = _managers(t)
    return (emp.join(m, emp["manager"] == m["m_eid"], "left")
            .withColumn("manager_name", full_name_strict(F.col("m_first"), F.col("m_last"))))


def employee_tasks(t: Tables, q=ALL, *, matched: DataFrame | None = None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Tasks of matching employees with job, manager name and a timeliness label."""
    emp = matched if matched is not None else match_employees(t, q)
    emp = emp.select(*carry, "eid", "first_name", "last_name", "job", "manager")
    rows = _employee_task_rows(t, _with_manager_name(emp, t))
    return rows.select(*_carry(carry), F.col("eid").alias("emp_id"),
                       full_name_strict(F.col("first_name"), F.col("last_name")).alias("emp_name"),
                       "job", "manager_name", F.col("t_name").alias("task_name"),
                       deadline_label(F.col("finishtime"), F.col("end_date"), OVERTIME).alias("task_status"))


def non_managers(employees: DataFrame, t: Tables) -> DataFrame:
    """Employees whose id is nobody's manager (a self-managed one is a manager)."""
    managers = t.employee.select(F.col("manager").alias("eid")).filter(F.col("eid").isNotNull())
    return employees.join(managers, "eid", "left_anti")


def contributor_projects(t: Tables, q=ALL, *, matched: DataFrame | None = None,
                         carry: Sequence[str] = ()) -> DataFrame:
    """Per task of each matching non-manager: the project with cost and progress."""
    emp = matched if matched is not None else match_employees(t, q)
    emp = non_managers(emp.select(*carry, "eid", "first_name", "last_name", "job", "manager"), t)
    rows = _with_task_projects(_with_manager_name(emp, t), t)
    return rows.select(*_carry(carry), F.col("eid").alias("employee_id"),
                       full_name_strict(F.col("first_name"), F.col("last_name")).alias("employee_name"),
                       "job", "manager_name", F.col("p_name").alias("project_name"), "cost", "progress")


def manager_projects(t: Tables, q=ALL, *, matched: DataFrame | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Per task of each direct report of the matching managers: project, cost, progress."""
    mgr = matched if matched is not None else match_employees(t, q)
    mgr = mgr.select(*carry, F.col("eid").alias("manager_id"), F.col("first_name").alias("m_first"),
                     F.col("last_name").alias("m_last"), F.col("job"))
    reports = t.employee.select(F.col("eid"), F.col("manager").alias("manager_id"))
    return _with_task_projects(mgr.join(reports, "manager_id"), t).select(
        *_carry(carry), "manager_id",
        full_name_strict(F.col("m_first"), F.col("m_last")).alias("manager_name"),
        "job", F.col("p_name").alias("project_name"), "cost", "progress")


# ---------------------------------------------------------------- companies

def match_companies(t: Tables, q=ALL) -> DataFrame:
    return t.company.filter(id_or_name(F.col("cid"), F.col("c_name"), q))


def employee_company_weights(t: Tables, companies: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(carry, cid, eid, w): w = number of (department row, employee row) chains
    linking the company to the employee id."""
    dept = t.department.groupBy("did", "cid").agg(F.count(F.lit(1)).alias("n_d"))
    emp = (t.employee.filter(F.col("did").isNotNull())
           .groupBy("eid", "did").agg(F.count(F.lit(1)).alias("n_e")))
    return (companies.select(*carry, "cid").join(dept, "cid").join(emp, "did")
            .groupBy(*carry, "cid", "eid").agg(F.sum(F.col("n_d") * F.col("n_e")).alias("w")))


def _company_task_project_weights(t: Tables, companies: DataFrame, carry: Sequence[str],
                                  reached: DataFrame | None = None) -> DataFrame:
    """(carry, cid, pid, chains, cost): chains reaching each existing project, and
    the project cost summed over those chains (cost counted once per task row
    and per repeated row). ``reached`` gives the chains to task rows, if known."""
    proj = t.project.groupBy("pid").agg(F.count(F.lit(1)).alias("n_p"), F.sum("cost").alias("cost_sum"))
    if reached is None:
        ew = employee_company_weights(t, companies, carry)
        tasks = t.task.groupBy("eid", "pid").agg(F.count(F.lit(1)).alias("n_t"))
        reached = (ew.join(tasks, "eid").groupBy(*carry, "cid", "pid")
                   .agg(F.sum((F.col("w") * F.col("n_t")).cast("decimal(20,0)")).alias("weight")))
    weight = F.col("weight").cast("decimal(20,0)")
    return reached.join(proj, "pid").select(*carry, "cid", "pid", (weight * F.col("n_p")).alias("chains"),
                                            (weight * F.col("cost_sum")).alias("cost"))


def company_summary(t: Tables, q=ALL, *, distinct_cost: bool = False, matched: DataFrame | None = None,
                    carry: Sequence[str] = (), reached: DataFrame | None = None) -> DataFrame:
    """Per matching company: distinct projects its staff work on and their cost.

    ``totalcost`` adds a project's cost once per task (and per repeated row)
    that links the company to it; with ``distinct_cost`` each distinct project
    row counts once. Idle companies give 0 and 0.00. ``reached`` can give the
    number of task chains (``weight``) per cid and pid, if it is known.
    """
    comp = matched if matched is not None else match_companies(t, q)
    comp = comp.select(*carry, "cid", "c_name")
    per_pid = _company_task_project_weights(t, comp, carry, reached)
    if distinct_cost:
        distinct_rows = (t.project.select("pid", "p_name", "cost", "rid", "start_date", "end_date")
                         .distinct().groupBy("pid").agg(F.sum("cost").alias("distinct_cost")))
        per_pid = per_pid.join(distinct_rows, "pid").withColumn("cost", F.col("distinct_cost"))
    per_company = (per_pid.groupBy(*carry, "cid")
                   .agg(F.count(F.lit(1)).alias("projectcounting"), F.sum("cost").alias("totalcost")))
    return (comp.join(per_company, [*carry, "cid"], "left")
            .select(*_carry(carry), F.col("cid").alias("comid"), F.col("c_name").alias("comname"),
                    F.coalesce("projectcounting", F.lit(0)).cast("int").alias("projectcounting"),
                    F.coalesce(F.col("totalcost").cast("decimal(19,2)"), _zero_money()).alias("totalcost")))


def company_summary_distinct_cost(t: Tables, q=ALL, **kw) -> DataFrame:
    return company_summary(t, q, distinct_cost=True, **kw)


def company_projects(t: Tables, q=ALL, *, matched: DataFrame | None = None,
                     carry: Sequence[str] = ()) -> DataFrame:
    """The project of every task done by a matching company's staff (task grain)."""
    comp = matched if matched is not None else match_companies(t, q)
    staff = (comp.select(*carry, "cid", "c_name")
             .join(t.department.select("did", "cid"), "cid")
             .join(t.employee.select("eid", "did"), "did"))
    known = t.known("task_projects")
    rows = (staff.join(known, "eid") if known is not None else
            staff.join(t.task.select("eid", "pid"), "eid").join(_project_cols(t), "pid"))
    return rows.select(*_carry(carry), F.col("cid").alias("comid"), F.col("c_name").alias("comname"),
                       F.col("pid").alias("projectid"), F.col("p_name").alias("projectname"), "cost",
                       F.col("start_date").alias("startdate"), F.col("end_date").alias("enddate"))


def company_task_roster(t: Tables) -> DataFrame:
    """All columns of company, department, employee and task, ordered by company id."""
    emp_cols = [c for c in t.employee.columns if c != "did"]
    task_cols = [c for c in t.task.columns if c != "eid"]
    rows = (t.company.join(t.department, "cid").join(t.employee, "did").join(t.task, "eid"))
    cols = list(t.company.columns) + ["did", "d_name"] + emp_cols + task_cols
    # Rows only need to be in company order; the finer sort keys let range
    # partitioning split a company that holds a large share of the rows.
    return rows.select(*cols).orderBy("cid", "did", "eid", "taskno")


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

_DERIVED_PROGRESS = """
derived AS (
  SELECT pid, CAST(CAST((count(*) FILTER (WHERE status = 'Complete') * 20000 + count(*))
                        // (2 * count(*)) AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) AS progress
  FROM pm_task GROUP BY pid
)"""

REQUIREMENT_DETAILS_SQL = f"""
WITH {_DERIVED_PROGRESS}
SELECT c.customerid AS cusid, concat_ws('', c.first_name, ' ', c.last_name) AS cusname,
       r.requirement, r.fund, p.p_name AS projectname, p.cost AS costtotal,
       coalesce(d.progress, CAST(0 AS DECIMAL(5,2))) AS progress
FROM pm_requirement r JOIN pm_project p ON r.rid = p.rid
JOIN pm_customer c ON r.customerid = c.customerid
LEFT JOIN derived d ON d.pid = p.pid
"""

CUSTOMER_DETAILS_SQL = f"""
WITH {_DERIVED_PROGRESS}
SELECT c.customerid AS cusid, concat_ws('', c.first_name, ' ', c.last_name) AS cusname,
       r.requirement, r.fund, p.p_name AS projectname, p.cost AS costtotal,
       coalesce(d.progress, CAST(0 AS DECIMAL(5,2))) AS progress
FROM pm_customer c JOIN pm_requirement r ON c.customerid = r.customerid
JOIN pm_project p ON r.rid = p.rid
LEFT JOIN derived d ON d.pid = p.pid
"""

TASK_TIMELINESS_SQL = """
SELECT t.taskno, t.t_name AS taskname,
       CASE WHEN t.finishtime <= p.end_date THEN 'In Time' ELSE 'Over Time' END AS status
FROM pm_task t JOIN pm_project p ON t.pid = p.pid
"""

EMPLOYEE_TIMELINESS_SQL = """
SELECT e.eid, t.t_name AS taskname,
       CASE WHEN t.finishtime <= p.end_date THEN 'In Time' ELSE 'Over Time' END AS status
FROM pm_task t JOIN pm_project p ON t.pid = p.pid JOIN pm_employee e ON t.eid = e.eid
"""

TIMELINESS_BY_ID_SQL = """
SELECT e.eid AS empid, e.first_name || ' ' || e.last_name AS empname, t.t_name AS taskname,
       CASE WHEN t.finishtime <= p.end_date THEN 'In Time' ELSE 'Over Time' END AS status
FROM pm_task t JOIN pm_project p ON t.pid = p.pid JOIN pm_employee e ON t.eid = e.eid
"""

TIMELINESS_BY_NAME_SQL = TIMELINESS_BY_ID_SQL + """
WHERE (e.first_name || ' ' || e.last_name) IS NOT NULL
"""

EMPLOYEE_TASKS_SQL = """
SELECT e.eid AS emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.job,
       m.first_name || ' ' || m.last_name AS manager_name, t.t_name AS task_name,
       CASE WHEN t.finishtime <= p.end_date THEN 'In Time' ELSE 'Overtime' END AS task_status
FROM pm_employee e JOIN pm_task t ON t.eid = e.eid JOIN pm_project p ON t.pid = p.pid
LEFT JOIN pm_employee m ON e.manager = m.eid
"""

CONTRIBUTOR_PROJECTS_SQL = f"""
WITH {_DERIVED_PROGRESS}
SELECT e.eid AS employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.job,
       m.first_name || ' ' || m.last_name AS manager_name, p.p_name AS project_name, p.cost,
       coalesce(d.progress, CAST(0 AS DECIMAL(5,2))) AS progress
FROM pm_employee e JOIN pm_task t ON t.eid = e.eid JOIN pm_project p ON t.pid = p.pid
LEFT JOIN pm_employee m ON e.manager = m.eid
LEFT JOIN derived d ON d.pid = p.pid
WHERE e.eid NOT IN (SELECT manager FROM pm_employee WHERE manager IS NOT NULL)
"""

MANAGER_PROJECTS_SQL = f"""
WITH {_DERIVED_PROGRESS}
SELECT m.eid AS manager_id, m.first_name || ' ' || m.last_name AS manager_name, m.job,
       p.p_name AS project_name, p.cost, coalesce(d.progress, CAST(0 AS DECIMAL(5,2))) AS progress
FROM pm_employee m JOIN pm_employee e ON e.manager = m.eid
JOIN pm_task t ON t.eid = e.eid JOIN pm_project p ON t.pid = p.pid
LEFT JOIN derived d ON d.pid = p.pid
"""

COMPANY_SUMMARY_SQL = """
SELECT c.cid AS comid, c.c_name AS comname, CAST(count(DISTINCT p.pid) AS INTEGER) AS projectcounting,
       CAST(coalesce(sum(p.cost), 0) AS DECIMAL(19,2)) AS totalcost
FROM pm_company c LEFT JOIN pm_department d ON c.cid = d.cid
LEFT JOIN pm_employee e ON d.did = e.did
LEFT JOIN pm_task t ON e.eid = t.eid
LEFT JOIN pm_project p ON t.pid = p.pid
GROUP BY c.cid, c.c_name
"""

COMPANY_SUMMARY_DISTINCT_COST_SQL = """
WITH reached AS (
  SELECT DISTINCT c.cid, p.pid
  FROM pm_company c JOIN pm_department d ON c.cid = d.cid JOIN pm_employee e ON d.did = e.did
  JOIN pm_task t ON e.eid = t.eid JOIN pm_project p ON t.pid = p.pid
),
prow AS (SELECT DISTINCT pid, p_name, cost, rid, start_date, end_date FROM pm_project),
per AS (
  SELECT r.cid, count(DISTINCT r.pid) AS n,
         sum(pr.cost) AS total
  FROM reached r JOIN prow pr ON pr.pid = r.pid GROUP BY r.cid
)
SELECT c.cid AS comid, c.c_name AS comname, CAST(coalesce(per.n, 0) AS INTEGER) AS projectcounting,
       CAST(coalesce(per.total, 0) AS DECIMAL(19,2)) AS totalcost
FROM pm_company c LEFT JOIN per ON per.cid = c.cid
"""

COMPANY_PROJECTS_SQL = """
SELECT c.cid AS comid, c.c_name AS comname, p.pid AS projectid, p.p_name AS projectname, p.cost,
       p.start_date AS startdate, p.end_date AS enddate
FROM pm_company c JOIN pm_department d ON c.cid = d.cid JOIN pm_employee e ON d.did = e.did
JOIN pm_task t ON e.eid = t.eid JOIN pm_project p ON t.pid = p.pid
"""

COMPANY_TASK_ROSTER_SQL = """
SELECT c.cid, c.c_name, c.country, c.city, c.address, c.type, d.did, d.d_name,
       e.eid, e.first_name, e.last_name, e.nationality, e.gender, e.birthday, e.age, e.job, e.salary,
       e.manager, e.phone_number, e.email,
       t.taskno, t.t_name, t.accepttime, t.finishtime, t.status, t.pid
FROM pm_company c JOIN pm_department d ON c.cid = d.cid JOIN pm_employee e ON d.did = e.did
JOIN pm_task t ON e.eid = t.eid
ORDER BY c.cid, d.did, e.eid, t.taskno
"""
