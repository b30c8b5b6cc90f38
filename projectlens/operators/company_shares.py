"""What companies carry of the work: project costs to charge them, and how long their tasks stay open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from projectlens.model import Tables

DEFAULT_AS_OF = dt.datetime(2023, 2, 28)


def company_staff(t: Tables) -> DataFrame:
    """Distinct (cid, eid): the employee ids that belong to each company."""
    departments = t.company.select("cid").distinct().join(t.department.select("did", "cid"), "cid")
    return departments.join(t.employee.select("eid", "did"), "did").select("cid", "eid").distinct()


def project_cost_shares(t: Tables) -> DataFrame:
    """Every project's cost split among the companies whose staff work on it, in proportion to their tasks.

    Shares are whole cents and add up to the cost: they are rounded down, and
    the cents left go one each to the companies that lost the largest
    fractions, then to the smaller cid. A project without tasks of any
    company's staff gives one row with its whole cost and no company.
    """
    per_employee = t.task.where("pid IS NOT NULL").groupBy("pid", "eid").agg(F.count(F.lit(1)).alias("n"))
    tasks = per_employee.join(company_staff(t), "eid").groupBy("pid", "cid").agg(F.sum("n").alias("tasks"))
    whole = lambda c: c.cast("decimal(38,0)")
    project = Window.partitionBy("pid", "cost")
    part = whole(F.col("cost") * 100) * F.col("tasks").cast("decimal(18,0)")
    split = (t.project.select("pid", "cost").distinct().join(tasks, "pid", "left")
             .withColumn("all", F.sum("tasks").over(project).cast("decimal(18,0)"))
             .withColumn("cut", whole(F.pmod(whole(part), whole(F.col("all")))))
             .withColumn("cents", whole((whole(part) - F.col("cut")) / F.col("all")))
             .withColumn("left", whole(F.col("cost") * 100) - F.sum("cents").over(project))
             .withColumn("turn", F.row_number().over(project.orderBy(F.col("cut").desc(), "cid"))))
    cents = F.col("cents") + F.when(F.col("turn") <= F.col("left"), 1).otherwise(0)
    share = F.when(F.col("cid").isNull(), F.col("cost")).otherwise((cents / 100).cast("decimal(19,2)"))
    return split.select("pid", "cost", "cid", F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"), share.alias("share"))


def _days_between(start: Column, end: Column) -> Column:
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / 86_400_000_000).cast("int")


def task_completion_curve(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per company, the share of tasks still open so many days after acceptance (Kaplan-Meier).

    Only what was known at ``as_of`` counts: tasks unfinished by then are open,
    and tell that they took longer than their age. Tasks that finished before
    they were accepted are left out. One row per company and number of days
    after which a task finished: tasks at risk (still open until then, or seen
    no longer), tasks finished, and the share that stays open beyond.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    cases = (t.task.where(F.col("accepttime") <= now).select("eid", "taskno", "accepttime", "finishtime")
             .join(company_staff(t), "eid").select("cid", "taskno", "accepttime", "finishtime").distinct())
    done = F.coalesce(F.col("finishtime") <= now, F.lit(False))
    lengths = (cases.withColumn("done", done).where("NOT done OR finishtime >= accepttime")
               .groupBy("cid", _days_between(F.col("accepttime"), F.when(F.col("done"), F.col("finishtime")).otherwise(now))
                        .alias("days"))
               .agg(F.count(F.lit(1)).alias("cases"), F.count_if("done").alias("finished")))
    company = Window.partitionBy("cid").orderBy("days")
    at_risk = F.sum("cases").over(Window.partitionBy("cid").orderBy(F.desc("days")))
    stays = 1 - F.col("finished") / F.col("at_risk")
    return lengths.withColumn("at_risk", at_risk).where("finished > 0").select(
        "cid", "days", "at_risk", "finished", F.product(stays).over(company).alias("open_share"))


_STAFF_SQL = """staff AS (
  SELECT DISTINCT c.cid, e.eid FROM pm_company c JOIN pm_department d ON d.cid = c.cid JOIN pm_employee e ON e.did = d.did)"""

PROJECT_COST_SHARES_SQL = f"""
WITH {_STAFF_SQL},
w AS (SELECT k.pid, s.cid, count(*) AS tasks FROM pm_task k JOIN staff s ON s.eid = k.eid GROUP BY k.pid, s.cid),
p AS (SELECT DISTINCT pid, cost, CAST(cost * 100 AS HUGEINT) AS cents FROM pm_project),
x AS (SELECT p.*, w.cid, w.tasks, sum(w.tasks) OVER (PARTITION BY p.pid, p.cost) AS n FROM p JOIN w ON w.pid = p.pid),
y AS (SELECT *, (cents * tasks % n + n) % n AS cut FROM x),
z AS (SELECT *, (cents * tasks - cut) // n AS low FROM y),
r AS (SELECT *, row_number() OVER (PARTITION BY pid, cost ORDER BY cut DESC, cid) AS turn,
             cents - sum(low) OVER (PARTITION BY pid, cost) AS rest FROM z)
SELECT pid, cost, cid, CAST(tasks AS BIGINT) AS tasks,
       CAST(CAST(low + CASE WHEN turn <= rest THEN 1 ELSE 0 END AS DECIMAL(19,0)) * 0.01 AS DECIMAL(19,2)) AS share FROM r
UNION ALL
SELECT pid, cost, NULL, 0, cost FROM p WHERE pid IS NULL OR pid NOT IN (SELECT pid FROM w WHERE pid IS NOT NULL)
"""

TASK_COMPLETION_CURVE_SQL = f"""
WITH {_STAFF_SQL},
c AS (SELECT DISTINCT s.cid, k.taskno, k.accepttime, k.finishtime FROM pm_task k JOIN staff s ON s.eid = k.eid
      WHERE k.accepttime <= TIMESTAMP '2023-02-28'),
d AS (SELECT *, coalesce(finishtime <= TIMESTAMP '2023-02-28', false) AS done FROM c),
l AS (SELECT cid, done, (epoch_us(CASE WHEN done THEN finishtime ELSE TIMESTAMP '2023-02-28' END) - epoch_us(accepttime))
                        // 86400000000 AS days FROM d WHERE NOT done OR finishtime >= accepttime),
g AS (SELECT cid, days, count(*) AS cases, count(*) FILTER (WHERE done) AS finished FROM l GROUP BY cid, days),
a AS (SELECT *, sum(cases) OVER (PARTITION BY cid ORDER BY days DESC) AS at_risk FROM g)
SELECT cid, CAST(days AS INT) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(finished AS BIGINT) AS finished,
       product(1 - finished / at_risk) OVER (PARTITION BY cid ORDER BY days) AS open_share
FROM a WHERE finished > 0
"""
