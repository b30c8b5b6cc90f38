"""Summaries over the project-delivery tables.

Each summary aggregates the big table (tasks) by its own keys before joining
dimensions, so the join chain shuffles partial aggregates rather than task
rows. Hot keys (one project or one employee holding a large share of tasks)
are absorbed by partial aggregation; the one top-k is computed in two
stages so no company's projects are ranked inside a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from projectlens.functions.expressions import deadline_label, hours_between, is_complete, IN_TIME
from projectlens.model import Tables
from projectlens.operators.reports import employee_company_weights

DEFAULT_OVERDUE_AS_OF = dt.datetime(2025, 1, 1)


def _zero_money():
    return F.lit(0).cast("decimal(19,2)")


def requirement_budget(t: Tables) -> DataFrame:
    """Per requirement row: projects, their summed cost, and whether cost exceeds the fund."""
    per_rid = t.project.groupBy("rid").agg(F.count(F.lit(1)).alias("projects"),
                                          F.sum("cost").alias("total_cost"))
    out = t.requirement.select("rid", "fund").join(per_rid, "rid", "left")
    total = F.coalesce(F.col("total_cost").cast("decimal(19,2)"), _zero_money())
    return out.select("rid", "fund", F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                      total.alias("total_cost"), (total > F.col("fund")).alias("over_budget"))


def customer_portfolio(t: Tables) -> DataFrame:
    """Per customer id: requirements filed, fund, projects started and their cost."""
    req = t.requirement
    req_agg = req.groupBy("customerid").agg(F.count(F.lit(1)).alias("requirements"),
                                           F.sum("fund").alias("total_fund"))
    per_rid = t.project.groupBy("rid").agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("c"))
    proj_agg = (req.select("customerid", "rid").distinct().join(per_rid, "rid")
                .groupBy("customerid").agg(F.sum("n").alias("projects"), F.sum("c").alias("total_cost")))
    customers = t.customer.select("customerid").distinct()
    return (customers.join(req_agg, "customerid", "left").join(proj_agg, "customerid", "left")
            .select("customerid",
                    F.coalesce("requirements", F.lit(0)).cast("long").alias("requirements"),
                    F.coalesce(F.col("total_fund").cast("decimal(19,2)"), _zero_money()).alias("total_fund"),
                    F.coalesce("projects", F.lit(0)).cast("long").alias("projects"),
                    F.coalesce(F.col("total_cost").cast("decimal(19,2)"), _zero_money()).alias("total_cost")))


def customers_without_projects(t: Tables) -> DataFrame:
    with_projects = t.requirement.select("customerid", "rid").join(t.project.select("rid"), "rid", "left_semi")
    return (t.customer.select("customerid").distinct()
            .join(with_projects.select("customerid"), "customerid", "left_anti"))


def _late_pairs(t: Tables) -> DataFrame:
    """(task row, project row) pairs on pid with an in-time flag."""
    return (t.task.select("eid", "pid", "finishtime").join(t.project.select("pid", "end_date"), "pid")
            .withColumn("in_time", deadline_label(F.col("finishtime"), F.col("end_date")) == F.lit(IN_TIME)))


def employee_workload(t: Tables) -> DataFrame:
    """Per employee id: tasks, completed, open (no finish time) and late task-project pairs."""
    counts = t.task.groupBy("eid").agg(F.count(F.lit(1)).alias("tasks"),
                                       F.count_if(is_complete(F.col("status"))).alias("completed"),
                                       F.count_if(F.col("finishtime").isNull()).alias("open"))
    late = _late_pairs(t).groupBy("eid").agg(F.count_if(~F.col("in_time")).alias("late"))
    emps = t.employee.select("eid").distinct()
    out = emps.join(counts, "eid", "left").join(late, "eid", "left")
    return out.select("eid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("tasks", "completed", "open", "late")])


def manager_span(t: Tables) -> DataFrame:
    """Per employee who manages someone: number of distinct direct reports."""
    edges = t.employee.select("eid", F.col("manager").alias("manager_id")).filter(F.col("manager_id").isNotNull())
    managers = t.employee.select(F.col("eid").alias("manager_id"))
    return (edges.join(managers, "manager_id", "left_semi")
            .groupBy("manager_id").agg(F.count_distinct("eid").alias("direct_reports")))


def department_activity(t: Tables) -> DataFrame:
    """Per department: distinct staff, their task rows and distinct existing projects."""
    staff = t.employee.select("did", "eid").filter(F.col("did").isNotNull()).distinct()
    task_n = t.task.groupBy("eid").agg(F.count(F.lit(1)).alias("n"))
    emp_pids = (t.task.select("eid", "pid").distinct()
                .join(t.project.select("pid"), "pid", "left_semi"))
    tasks = staff.join(task_n, "eid").groupBy("did").agg(F.sum("n").alias("tasks"))
    projects = (staff.join(emp_pids, "eid").groupBy("did")
                .agg(F.count_distinct("pid").alias("projects")))
    employees = staff.groupBy("did").agg(F.count(F.lit(1)).alias("employees"))
    depts = t.department.select("did").distinct()
    out = depts.join(employees, "did", "left").join(tasks, "did", "left").join(projects, "did", "left")
    return out.select("did", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("employees", "tasks", "projects")])


def late_tasks_by_company(t: Tables) -> DataFrame:
    """Per company: chains finishing in time and over time."""
    per_eid = _late_pairs(t).groupBy("eid").agg(F.count_if(F.col("in_time")).alias("i"),
                                                 F.count_if(~F.col("in_time")).alias("o"))
    companies = t.company.select("cid")
    ew = employee_company_weights(t, companies)
    per_cid = (ew.join(per_eid, "eid").groupBy("cid")
               .agg(F.sum(F.col("i") * F.col("w")).alias("in_time"),
                    F.sum(F.col("o") * F.col("w")).alias("over_time")))
    return (companies.join(per_cid, "cid", "left")
            .select("cid", F.coalesce("in_time", F.lit(0)).cast("long").alias("in_time"),
                    F.coalesce("over_time", F.lit(0)).cast("long").alias("over_time")))


def overdue_open_tasks(t: Tables, as_of=DEFAULT_OVERDUE_AS_OF) -> DataFrame:
    """Unfinished tasks whose project ended before ``as_of``, with whole days overdue."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    open_tasks = t.task.filter(F.col("finishtime").isNull()).select("taskno", "pid", "eid")
    ended = t.project.filter(F.col("end_date") < as_of_col).select("pid", "end_date")
    return open_tasks.join(ended, "pid").select(
        "taskno", "pid", "eid", "end_date",
        F.timestamp_diff("DAY", F.col("end_date"), as_of_col).cast("int").alias("days_overdue"))


def _finished(task: DataFrame) -> DataFrame:
    return (task.filter(F.col("finishtime").isNotNull() & (F.col("finishtime") >= F.col("accepttime")))
            .withColumn("hours", hours_between(F.col("accepttime"), F.col("finishtime"))))


def task_duration_stats(t: Tables) -> DataFrame:
    """Per project with finished tasks: count, mean, min and max duration in hours."""
    per_pid = (_finished(t.task).groupBy("pid")
               .agg(F.count(F.lit(1)).alias("finished"), F.avg("hours").alias("mean_hours"),
                    F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours")))
    return per_pid.join(t.project.select("pid").distinct(), "pid").select(
        "pid", "finished", "mean_hours", "min_hours", "max_hours")


def project_idle_periods(t: Tables) -> DataFrame:
    """The longest stretches of each project's planned time in which none of its tasks ran.

    A project is planned from its smallest start to its largest end. A task
    runs from acceptance to finish, without end while open. Runs that overlap
    or touch are merged per project and month of acceptance first, so that a
    project with very many tasks is not sorted in one task.
    """
    open_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    runs = (t.task.select("pid", F.col("accepttime").alias("start"), F.coalesce("finishtime", open_end).alias("stop"))
            .where("stop > start").withColumn("month", F.trunc(F.col("start").cast("date"), "month")))
    order = Window.partitionBy("pid", "month").orderBy("start", "stop")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    merged = (runs.withColumn("apart", F.col("start") > F.max("stop").over(before))
              .withColumn("spell", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("pid", "month", "spell").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    plans = (t.project.where("pid IS NOT NULL").groupBy("pid")
             .agg(F.min("start_date").alias("opens"), F.max("end_date").alias("closes")).where("opens < closes"))
    spells = merged.join(plans, "pid").where("start < closes AND stop > opens").select("pid", "opens", "start", "stop")
    ends = plans.select("pid", "opens", F.col("closes").alias("start"), F.col("closes").alias("stop"))
    before = Window.partitionBy("pid").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    return (spells.union(ends)
            .select("pid", F.greatest("opens", F.max("stop").over(before)).alias("idle_from"), F.col("start").alias("idle_to"))
            .where("idle_from < idle_to"))


def monthly_completions(t: Tables) -> DataFrame:
    """Per calendar month of finish time: tasks finished, and those with status 'Complete'."""
    return (t.task.filter(F.col("finishtime").isNotNull())
            .groupBy(F.trunc(F.col("finishtime").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("finished"),
                 F.count_if(is_complete(F.col("status"))).alias("completed")))


def project_staffing(t: Tables) -> DataFrame:
    """Per project: distinct existing employees, departments and companies working on it."""
    te = (t.task.select("pid", "eid").distinct()
          .join(t.employee.select("eid"), "eid", "left_semi"))
    ed = (t.employee.select("eid", "did").filter(F.col("did").isNotNull()).distinct()
          .join(t.department.select("did"), "did", "left_semi"))
    dc = t.department.select("did", "cid").filter(F.col("cid").isNotNull()).distinct()
    pd_ = te.join(ed, "eid").select("pid", "did").distinct()
    emp_n = te.groupBy("pid").agg(F.count(F.lit(1)).alias("employees"))
    dept_n = pd_.groupBy("pid").agg(F.count(F.lit(1)).alias("departments"))
    comp_n = pd_.join(dc, "did").groupBy("pid").agg(F.count_distinct("cid").alias("companies"))
    pids = t.project.select("pid").distinct()
    out = pids.join(emp_n, "pid", "left").join(dept_n, "pid", "left").join(comp_n, "pid", "left")
    return out.select("pid", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                               for c in ("employees", "departments", "companies")])


def company_reached_projects(t: Tables) -> DataFrame:
    """Distinct (cid, pid) pairs where a company-department-employee-task-project chain exists."""
    emp_company = (t.department.select("did", "cid").join(t.employee.select("eid", "did"), "did")
                   .select("eid", "cid").distinct())
    emp_pids = t.task.select("eid", "pid").distinct()
    return (emp_company.join(emp_pids, "eid").select("cid", "pid").distinct()
            .join(t.project.select("pid"), "pid", "left_semi")
            .join(t.company.select("cid"), "cid", "left_semi"))


def top_projects_per_company(t: Tables, k: int = 3, salt_buckets: int = 64) -> DataFrame:
    """Per company: its ``k`` most expensive reached projects (cost desc, pid asc).

    Ranked in two stages: first within (company, hash bucket of pid), then
    over the at most ``k * salt_buckets`` survivors per company, so a company
    reaching a huge number of projects is still ranked in parallel.
    """
    cost = t.project.groupBy("pid").agg(F.max("cost").alias("cost"))
    pairs = (company_reached_projects(t).join(cost, "pid")
             .withColumn("bucket", F.pmod(F.xxhash64("pid"), F.lit(salt_buckets))))
    order = [F.col("cost").desc(), F.col("pid").asc()]
    stage1 = (pairs.withColumn("r", F.row_number().over(Window.partitionBy("cid", "bucket").orderBy(*order)))
              .filter(F.col("r") <= k))
    ranked = stage1.withColumn("rank", F.row_number().over(Window.partitionBy("cid").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("cid", F.col("rank").cast("int"), "pid", "cost")


def employee_open_load(t: Tables) -> DataFrame:
    """Per employee and month: task rows still open at the end of that month.

    A task row is open at a month's end when it was accepted by then and is
    not finished by then (no finish time, or a later one; a finish before
    acceptance counts as finishing at acceptance). Each row contributes +1 in
    its acceptance month and -1 in its finish month; the open count is the
    running sum per employee over every month from the employee's first
    acceptance to the last month in the data. Months with no open task are
    left out. Employee ids missing from the employee table are kept.
    """
    month = lambda c: F.trunc(c.cast("date"), "month")
    tasks = t.task.filter(F.col("eid").isNotNull() & F.col("accepttime").isNotNull())
    finish = F.greatest(F.col("finishtime"), F.col("accepttime"))
    events = (tasks.select("eid", month(F.col("accepttime")).alias("month"), F.lit(1).alias("d"))
              .unionByName(tasks.filter(F.col("finishtime").isNotNull())
                           .select("eid", month(finish).alias("month"), F.lit(-1).alias("d"))))
    deltas = events.groupBy("eid", "month").agg(F.sum("d").alias("d"))
    last = t.task.agg(F.greatest(F.max(month(F.col("accepttime"))),
                                 F.max(month(F.col("finishtime")))).alias("last"))
    months = (deltas.groupBy("eid").agg(F.min("month").alias("first")).crossJoin(last)
              .select("eid", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    running = F.sum(F.coalesce("d", F.lit(0))).over(
        Window.partitionBy("eid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return (months.join(deltas, ["eid", "month"], "left")
            .select("eid", "month", running.cast("long").alias("open_tasks"))
            .filter(F.col("open_tasks") > 0))


# ---------------------------------------------------------------- approximate aggregates

def approx_company_project_counts(t: Tables, lg_k: int = 12) -> DataFrame:
    """Per company: estimated distinct projects its staff work on.

    Mergeable HLL sketches are built per employee, then unioned per company,
    so the task table is reduced to one sketch per employee before the join.
    """
    emp_pids = (t.task.select("eid", "pid").distinct()
                .join(t.project.select("pid").distinct(), "pid", "left_semi"))
    per_eid = emp_pids.groupBy("eid").agg(F.hll_sketch_agg("pid", lg_k).alias("sk"))
    emp_company = (t.department.select("did", "cid").join(t.employee.select("eid", "did"), "did")
                   .select("eid", "cid").distinct())
    per_cid = (emp_company.join(per_eid, "eid").groupBy("cid")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("est")))
    return (t.company.select("cid").join(per_cid, "cid", "left")
            .select("cid", F.coalesce("est", F.lit(0)).cast("long").alias("projects_approx")))


def approx_task_duration_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per company: finished chain count and approximate p50/p90/p99 duration in hours."""
    durations = _finished(t.task).select("eid", "hours")
    ew = employee_company_weights(t, t.company.select("cid"))
    chains = (ew.join(durations, "eid")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int")))))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (chains.groupBy("cid").agg(F.count(F.lit(1)).alias("finished"), q.alias("q"))
            .select("cid", "finished", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"),
                    F.col("q")[2].alias("p99_hours")))


def approx_active_employees_per_month(t: Tables, lg_k: int = 15) -> DataFrame:
    """Per month of acceptance: estimated distinct employee ids."""
    return (t.task.groupBy(F.trunc(F.col("accepttime").cast("date"), "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("eid", lg_k)).alias("employees_approx"))
            .select("month", F.col("employees_approx").cast("long")))


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

REQUIREMENT_BUDGET_SQL = """
WITH per AS (SELECT rid, count(*) AS n, sum(cost) AS c FROM pm_project GROUP BY rid)
SELECT r.rid, r.fund, CAST(coalesce(per.n, 0) AS BIGINT) AS projects,
       CAST(coalesce(per.c, 0) AS DECIMAL(19,2)) AS total_cost,
       CAST(coalesce(per.c, 0) AS DECIMAL(19,2)) > r.fund AS over_budget
FROM pm_requirement r LEFT JOIN per ON per.rid = r.rid
"""

CUSTOMER_PORTFOLIO_SQL = """
WITH ra AS (SELECT customerid, count(*) AS n, sum(fund) AS f FROM pm_requirement GROUP BY customerid),
pa AS (
  SELECT cr.customerid, count(*) AS n, sum(p.cost) AS c
  FROM (SELECT DISTINCT customerid, rid FROM pm_requirement) cr JOIN pm_project p ON p.rid = cr.rid
  GROUP BY cr.customerid
)
SELECT c.customerid, CAST(coalesce(ra.n, 0) AS BIGINT) AS requirements,
       CAST(coalesce(ra.f, 0) AS DECIMAL(19,2)) AS total_fund,
       CAST(coalesce(pa.n, 0) AS BIGINT) AS projects,
       CAST(coalesce(pa.c, 0) AS DECIMAL(19,2)) AS total_cost
FROM (SELECT DISTINCT customerid FROM pm_customer) c
LEFT JOIN ra ON ra.customerid = c.customerid LEFT JOIN pa ON pa.customerid = c.customerid
"""

CUSTOMERS_WITHOUT_PROJECTS_SQL = """
SELECT DISTINCT customerid FROM pm_customer c
WHERE NOT EXISTS (SELECT 1 FROM pm_requirement r JOIN pm_project p ON p.rid = r.rid
                  WHERE r.customerid = c.customerid)
"""

EMPLOYEE_WORKLOAD_SQL = """
WITH tc AS (
  SELECT eid, count(*) AS tasks, count(*) FILTER (WHERE status = 'Complete') AS completed,
         count(*) FILTER (WHERE finishtime IS NULL) AS open
  FROM pm_task GROUP BY eid
),
lt AS (
  SELECT t.eid, count(*) FILTER (WHERE t.finishtime IS NULL OR t.finishtime > p.end_date) AS late
  FROM pm_task t JOIN pm_project p ON t.pid = p.pid GROUP BY t.eid
)
SELECT e.eid, CAST(coalesce(tc.tasks, 0) AS BIGINT) AS tasks,
       CAST(coalesce(tc.completed, 0) AS BIGINT) AS completed,
       CAST(coalesce(tc.open, 0) AS BIGINT) AS open, CAST(coalesce(lt.late, 0) AS BIGINT) AS late
FROM (SELECT DISTINCT eid FROM pm_employee) e LEFT JOIN tc ON tc.eid = e.eid LEFT JOIN lt ON lt.eid = e.eid
"""

MANAGER_SPAN_SQL = """
SELECT manager AS manager_id, CAST(count(DISTINCT eid) AS BIGINT) AS direct_reports
FROM pm_employee
WHERE manager IN (SELECT eid FROM pm_employee)
GROUP BY manager
"""

DEPARTMENT_ACTIVITY_SQL = """
WITH staff AS (SELECT DISTINCT did, eid FROM pm_employee WHERE did IS NOT NULL)
SELECT d.did,
       CAST((SELECT count(*) FROM staff s WHERE s.did = d.did) AS BIGINT) AS employees,
       CAST((SELECT count(*) FROM staff s JOIN pm_task t ON t.eid = s.eid WHERE s.did = d.did) AS BIGINT) AS tasks,
       CAST((SELECT count(DISTINCT t.pid) FROM staff s JOIN pm_task t ON t.eid = s.eid
             WHERE s.did = d.did AND t.pid IN (SELECT pid FROM pm_project)) AS BIGINT) AS projects
FROM (SELECT DISTINCT did FROM pm_department) d
"""

LATE_TASKS_BY_COMPANY_SQL = """
WITH chains AS (
  SELECT c.cid, t.finishtime <= p.end_date AS ok
  FROM pm_company c JOIN pm_department d ON c.cid = d.cid JOIN pm_employee e ON d.did = e.did
  JOIN pm_task t ON e.eid = t.eid JOIN pm_project p ON t.pid = p.pid
)
SELECT c.cid,
       CAST((SELECT count(*) FROM chains x WHERE x.cid = c.cid AND x.ok IS TRUE) AS BIGINT) AS in_time,
       CAST((SELECT count(*) FROM chains x WHERE x.cid = c.cid AND x.ok IS NOT TRUE) AS BIGINT) AS over_time
FROM pm_company c
"""

OVERDUE_OPEN_TASKS_SQL = """
SELECT t.taskno, t.pid, t.eid, p.end_date,
       CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(p.end_date)) / 86400000000.0)
            AS INTEGER) AS days_overdue
FROM pm_task t JOIN pm_project p ON t.pid = p.pid
WHERE t.finishtime IS NULL AND p.end_date < TIMESTAMP '2025-01-01 00:00:00'
"""

TASK_DURATION_STATS_SQL = """
WITH f AS (
  SELECT pid, (epoch_us(finishtime) - epoch_us(accepttime)) / 3600000000.0 AS h
  FROM pm_task WHERE finishtime IS NOT NULL AND finishtime >= accepttime
)
SELECT pid, CAST(count(*) AS BIGINT) AS finished, avg(h) AS mean_hours, min(h) AS min_hours,
       max(h) AS max_hours
FROM f WHERE pid IN (SELECT pid FROM pm_project) GROUP BY pid
"""

MONTHLY_COMPLETIONS_SQL = """
SELECT CAST(date_trunc('month', finishtime) AS DATE) AS month, CAST(count(*) AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE status = 'Complete') AS BIGINT) AS completed
FROM pm_task WHERE finishtime IS NOT NULL GROUP BY 1
"""

PROJECT_STAFFING_SQL = """
WITH te AS (SELECT DISTINCT pid, eid FROM pm_task WHERE eid IN (SELECT eid FROM pm_employee)),
ed AS (SELECT DISTINCT eid, did FROM pm_employee WHERE did IN (SELECT did FROM pm_department)),
pd AS (SELECT DISTINCT te.pid, ed.did FROM te JOIN ed ON te.eid = ed.eid),
pc AS (SELECT DISTINCT pd.pid, d.cid FROM pd JOIN pm_department d ON d.did = pd.did WHERE d.cid IS NOT NULL)
SELECT p.pid,
       CAST((SELECT count(*) FROM te WHERE te.pid = p.pid) AS BIGINT) AS employees,
       CAST((SELECT count(*) FROM pd WHERE pd.pid = p.pid) AS BIGINT) AS departments,
       CAST((SELECT count(*) FROM pc WHERE pc.pid = p.pid) AS BIGINT) AS companies
FROM (SELECT DISTINCT pid FROM pm_project) p
"""

TOP_PROJECTS_PER_COMPANY_SQL = """
WITH reached AS (
  SELECT DISTINCT c.cid, t.pid
  FROM pm_company c JOIN pm_department d ON c.cid = d.cid JOIN pm_employee e ON d.did = e.did
  JOIN pm_task t ON e.eid = t.eid WHERE t.pid IN (SELECT pid FROM pm_project)
),
cost AS (SELECT pid, max(cost) AS cost FROM pm_project GROUP BY pid),
ranked AS (
  SELECT r.cid, r.pid, c.cost,
         row_number() OVER (PARTITION BY r.cid ORDER BY c.cost DESC, r.pid ASC) AS rank
  FROM reached r JOIN cost c ON c.pid = r.pid
)
SELECT cid, CAST(rank AS INTEGER) AS rank, pid, cost FROM ranked WHERE rank <= 3
"""

EMPLOYEE_OPEN_LOAD_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range((SELECT date_trunc('month', min(accepttime)) FROM pm_task),
             (SELECT greatest(max(date_trunc('month', accepttime)), max(date_trunc('month', finishtime)))
              FROM pm_task) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(m)
),
tasks AS (
  SELECT eid, CAST(date_trunc('month', accepttime) AS DATE) AS a,
         CAST(CASE WHEN finishtime IS NOT NULL
                   THEN date_trunc('month', greatest(finishtime, accepttime)) END AS DATE) AS f
  FROM pm_task WHERE eid IS NOT NULL AND accepttime IS NOT NULL
)
SELECT t.eid, m.month, CAST(count(*) AS BIGINT) AS open_tasks
FROM tasks t JOIN months m ON m.month >= t.a AND (t.f IS NULL OR t.f > m.month)
GROUP BY t.eid, m.month
"""

PROJECT_IDLE_PERIODS_SQL = """
WITH plans AS (
  SELECT pid, min(start_date) AS opens, max(end_date) AS closes FROM pm_project WHERE pid IS NOT NULL
  GROUP BY pid HAVING min(start_date) < max(end_date)
),
runs AS (
  SELECT DISTINCT pid, accepttime AS a, coalesce(finishtime, TIMESTAMP '9999-12-31 00:00:00') AS b
  FROM pm_task WHERE accepttime IS NOT NULL AND (finishtime IS NULL OR finishtime > accepttime)
),
starts AS (
  SELECT pid, opens AS s, closes FROM plans
  UNION
  SELECT p.pid, r.b, p.closes FROM plans p JOIN runs r ON r.pid = p.pid WHERE r.b > p.opens AND r.b < p.closes
)
SELECT s.pid, s.s AS idle_from, least(s.closes, coalesce(min(r.a) FILTER (WHERE r.a > s.s), s.closes)) AS idle_to
FROM starts s LEFT JOIN runs r ON r.pid = s.pid
GROUP BY s.pid, s.s, s.closes
HAVING count(*) FILTER (WHERE r.a <= s.s AND r.b > s.s) = 0
"""
