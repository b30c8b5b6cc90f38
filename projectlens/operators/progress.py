"""Project progress and person age, derived from current data.

Progress is one aggregation of the task table per project (two counts in one
pass, partially aggregated before the shuffle, so a project owning a large
share of tasks costs no more than any other). Age is a column expression
with an explicit as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from projectlens.functions.expressions import is_complete, percent, whole_years
from projectlens.model import Tables

DEFAULT_AS_OF = dt.date(2023, 2, 28)


def _as_of_col(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def with_age(people: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace ``age`` by completed years from birthday to ``as_of``."""
    return people.withColumn("age", whole_years(F.col("birthday"), _as_of_col(as_of)))


def customer_age(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_age(t.customer, as_of)


def employee_age(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_age(t.employee, as_of)


def task_counts(task: DataFrame) -> DataFrame:
    """Per pid of the task table: total rows and rows with status 'Complete'."""
    return (task.groupBy("pid")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(is_complete(F.col("status"))).alias("completed")))


def progress_by_pid(task: DataFrame) -> DataFrame:
    """pid -> derived progress, for pids that have tasks."""
    return task_counts(task).select("pid", percent(F.col("completed"), F.col("total")).alias("progress"))


def project_progress(t: Tables) -> DataFrame:
    """One row per distinct project id: task total, completed count, progress."""
    pids = t.project.select("pid").distinct()
    return (pids.join(task_counts(t.task), "pid", "left")
            .select("pid",
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
                    percent(F.coalesce("completed", F.lit(0)), F.coalesce("total", F.lit(0)))
                    .alias("progress")))


def with_progress(project: DataFrame, task: DataFrame) -> DataFrame:
    """``project`` with ``progress`` recomputed from ``task`` (0.00 without tasks)."""
    cols = project.columns
    derived = progress_by_pid(task).withColumnRenamed("progress", "_derived")
    return (project.join(derived, "pid", "left")
            .withColumn("progress", F.coalesce("_derived", F.lit(0).cast("decimal(5,2)")))
            .select(*cols))


def stale_progress_report(t: Tables) -> DataFrame:
    """Project rows whose stored progress differs from the derived one."""
    derived = project_progress(t).select("pid", F.col("progress").alias("derived"))
    return (t.project.join(derived, "pid", "left")
            .select("pid", F.col("progress").alias("stored"), "derived")
            .filter(~F.col("stored").eqNullSafe(F.col("derived"))))


def projects_without_tasks(t: Tables) -> DataFrame:
    return (t.project.select("pid").filter(F.col("pid").isNotNull()).distinct()
            .join(t.task.select("pid").distinct(), "pid", "left_anti"))


_PROGRESS_CTE = """
task_counts AS (
  SELECT pid, count(*) AS total, count(*) FILTER (WHERE status = 'Complete') AS completed
  FROM pm_task GROUP BY pid
),
derived AS (
  SELECT p.pid, coalesce(c.total, 0) AS total, coalesce(c.completed, 0) AS completed,
         CASE WHEN coalesce(c.total, 0) = 0 THEN CAST(0 AS DECIMAL(5,2))
              ELSE CAST(CAST((c.completed * 20000 + c.total) // (2 * c.total) AS DECIMAL(7,0)) * 0.01
                        AS DECIMAL(5,2)) END AS progress
  FROM (SELECT DISTINCT pid FROM pm_project) p LEFT JOIN task_counts c ON p.pid = c.pid
)"""

PROJECT_PROGRESS_SQL = f"""
WITH {_PROGRESS_CTE}
SELECT pid, CAST(total AS BIGINT) AS total, CAST(completed AS BIGINT) AS completed, progress
FROM derived
"""

STALE_PROGRESS_SQL = f"""
WITH {_PROGRESS_CTE}
SELECT p.pid, p.progress AS stored, d.progress AS derived
FROM pm_project p LEFT JOIN derived d ON p.pid = d.pid
WHERE p.progress IS DISTINCT FROM d.progress
"""

PROJECTS_WITHOUT_TASKS_SQL = """
SELECT DISTINCT pid FROM pm_project p
WHERE pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pm_task t WHERE t.pid = p.pid)
"""

_AGE_EXPR = """
CASE WHEN birthday <= DATE '{as_of}' THEN
       (year(DATE '{as_of}') - year(birthday))
       - CASE WHEN month(DATE '{as_of}') * 100 + day(DATE '{as_of}') <
                   CASE WHEN month(birthday) = 2 AND day(birthday) = 29
                             AND NOT (year(DATE '{as_of}') % 4 = 0 AND (year(DATE '{as_of}') % 100 <> 0
                                      OR year(DATE '{as_of}') % 400 = 0))
                        THEN 301 ELSE month(birthday) * 100 + day(birthday) END
              THEN 1 ELSE 0 END
     WHEN birthday > DATE '{as_of}' THEN
       -((year(birthday) - year(DATE '{as_of}'))
         - CASE WHEN month(birthday) * 100 + day(birthday) <
                     CASE WHEN month(DATE '{as_of}') = 2 AND day(DATE '{as_of}') = 29
                               AND NOT (year(birthday) % 4 = 0 AND (year(birthday) % 100 <> 0
                                        OR year(birthday) % 400 = 0))
                          THEN 301 ELSE month(DATE '{as_of}') * 100 + day(DATE '{as_of}') END
                THEN 1 ELSE 0 END)
END"""


def age_sql_expr(as_of: str = "2023-02-28") -> str:
    return "CAST(" + _AGE_EXPR.format(as_of=as_of) + " AS INTEGER)"


CUSTOMER_AGE_SQL = f"""
SELECT customerid, first_name, last_name, nationality, gender, birthday,
       {age_sql_expr()} AS age, job, phone_number, email
FROM pm_customer
"""

EMPLOYEE_AGE_SQL = f"""
SELECT eid, first_name, last_name, nationality, gender, birthday, {age_sql_expr()} AS age,
       job, salary, manager, phone_number, email, did
FROM pm_employee
"""
