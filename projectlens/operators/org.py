"""The reporting graph: who reports to whom, directly and indirectly.

Edges go from an employee id to its manager's id (when the manager names an
existing employee). The transitive closure with shortest distances is found
by semi-naive path doubling, so the number of rounds grows with the
logarithm of the longest chain and each round only composes the newest pairs. Each round's result is checkpointed to the shared checkpoint
folder, which keeps the lineage (and a lost executor's recomputation) to one
round; the driver only compares two counts per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from projectlens.model import Tables
from projectlens.session import checkpointed


def reporting_edges(employee: DataFrame) -> DataFrame:
    """Distinct (e, m): some row of e names m as manager and m is an employee id."""
    ids = employee.select(F.col("eid").alias("m")).filter(F.col("m").isNotNull()).distinct()
    return (employee.select(F.col("eid").alias("e"), F.col("manager").alias("m"))
            .filter(F.col("e").isNotNull() & F.col("m").isNotNull()).distinct()
            .join(ids, "m", "left_semi").select("e", "m"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def chain_closure(employee: DataFrame) -> DataFrame:
    """All (e, m, depth): m is reachable from e in ``depth`` >= 1 steps, shortest only.

    Semi-naive path doubling. After round k the table (the union of each
    round's checkpointed new pairs) holds every pair whose
    shortest distance is at most 2**k, and ``delta`` the pairs first found in
    round k (distance in (2**(k-1), 2**k]). A pair at distance L in
    (2**k, 2**(k+1)] splits into a ``delta`` pair of exactly 2**k steps and a
    known pair of L - 2**k steps, so composing only ``delta`` with the table
    (joined on the middle employee, minimum summed depth) finds every new pair
    with its exact distance. The walk stops when a round finds nothing new,
    after about log2 of the longest chain rounds.
    """
    delta = checkpointed(reporting_edges(employee).withColumn("depth", F.lit(1)))
    pieces = [delta]
    while True:
        pairs = _union_all(pieces)
        left = delta.select("e", F.col("m").alias("mid"), F.col("depth").alias("d1"))
        right = pairs.select(F.col("e").alias("mid"), "m", F.col("depth").alias("d2"))
        composed = (left.join(right, "mid")
                    .groupBy("e", "m").agg(F.min(F.col("d1") + F.col("d2")).alias("depth")))
        delta = checkpointed(composed.join(pairs.select("e", "m"), ["e", "m"], "left_anti"))
        if delta.isEmpty():
            break
        pieces.append(delta)
    return _union_all(pieces)


def manager_chain_closure(t: Tables) -> DataFrame:
    return chain_closure(t.employee).select(F.col("m").alias("manager_id"), F.col("e").alias("employee_id"),
                                            F.col("depth").cast("int"))


def manager_cycles(t: Tables, closure: DataFrame | None = None) -> DataFrame:
    """Employees that reach themselves, with the shortest loop length."""
    c = closure if closure is not None else chain_closure(t.employee)
    return c.filter(F.col("e") == F.col("m")).select(F.col("e").alias("eid"),
                                                     F.col("depth").cast("int").alias("cycle_length"))


def org_depth(t: Tables, closure: DataFrame | None = None) -> DataFrame:
    """Per employee id: nearest root of its management chain and the distance to it.

    A root has no outgoing edge. Among roots at the shortest distance the
    smallest id (binary order) wins. Employees that only reach loops get nulls.
    """
    c = closure if closure is not None else chain_closure(t.employee)
    ids = t.employee.select("eid").filter(F.col("eid").isNotNull()).distinct()
    edges = reporting_edges(t.employee)
    roots = ids.join(edges.select(F.col("e").alias("eid")), "eid", "left_anti")
    via = (c.join(roots.select(F.col("eid").alias("m")), "m", "left_semi")
           .groupBy(F.col("e").alias("eid"))
           .agg(F.min(F.struct("depth", "m")).alias("best"))
           .select("eid", F.col("best.m").alias("root_id"), F.col("best.depth").alias("depth")))
    self_rooted = roots.select("eid", F.col("eid").alias("root_id"), F.lit(0).alias("depth"))
    found = via.unionByName(self_rooted)
    return ids.join(found, "eid", "left").select("eid", "root_id", F.col("depth").cast("int"))


def org_rollup(t: Tables, closure: DataFrame | None = None) -> DataFrame:
    """Per manager reachable in the graph: direct reports, all reports, team tasks and projects."""
    c = closure if closure is not None else chain_closure(t.employee)
    edges = reporting_edges(t.employee)
    managers = c.select("m").distinct()
    direct = edges.groupBy("m").agg(F.count(F.lit(1)).alias("direct_reports"))
    team = c.filter(F.col("e") != F.col("m")).select("m", "e")
    all_reports = team.groupBy("m").agg(F.count(F.lit(1)).alias("all_reports"))
    tasks_per_e = t.task.groupBy(F.col("eid").alias("e")).agg(F.count(F.lit(1)).alias("n"))
    team_tasks = team.join(tasks_per_e, "e").groupBy("m").agg(F.sum("n").alias("team_tasks"))
    e_pids = (t.task.select(F.col("eid").alias("e"), "pid").distinct()
              .join(t.project.select("pid"), "pid", "left_semi"))
    team_projects = (team.join(e_pids, "e").select("m", "pid").distinct()
                     .groupBy("m").agg(F.count(F.lit(1)).alias("team_projects")))
    out = (managers.join(direct, "m", "left").join(all_reports, "m", "left")
           .join(team_tasks, "m", "left").join(team_projects, "m", "left"))
    return out.select(F.col("m").alias("manager_id"),
                      *[F.coalesce(x, F.lit(0)).cast("long").alias(x)
                        for x in ("direct_reports", "all_reports", "team_tasks", "team_projects")])


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

_CLOSURE_CTE = """
edges AS (
  SELECT DISTINCT eid AS e, manager AS m FROM pm_employee
  WHERE eid IS NOT NULL AND manager IS NOT NULL AND manager IN (SELECT eid FROM pm_employee)
),
r AS (
  WITH RECURSIVE walk(e, m, d, path) AS (
    SELECT e, m, 1, [e, m] FROM edges
    UNION ALL
    SELECT w.e, x.m, w.d + 1, list_append(w.path, x.m)
    FROM walk w JOIN edges x ON x.e = w.m
    WHERE w.m <> w.e AND (NOT list_contains(w.path, x.m) OR x.m = w.e)
  )
  SELECT e, m, min(d) AS depth FROM walk GROUP BY e, m
)"""

MANAGER_CHAIN_CLOSURE_SQL = f"""
WITH {_CLOSURE_CTE}
SELECT m AS manager_id, e AS employee_id, CAST(depth AS INTEGER) AS depth FROM r
"""

MANAGER_CYCLES_SQL = f"""
WITH {_CLOSURE_CTE}
SELECT e AS eid, CAST(depth AS INTEGER) AS cycle_length FROM r WHERE e = m
"""

ORG_DEPTH_SQL = f"""
WITH {_CLOSURE_CTE},
ids AS (SELECT DISTINCT eid FROM pm_employee WHERE eid IS NOT NULL),
roots AS (SELECT eid FROM ids WHERE eid NOT IN (SELECT e FROM edges)),
via AS (
  SELECT e AS eid, arg_min(m, (depth, m)) AS root_id, min(depth) AS depth
  FROM r WHERE m IN (SELECT eid FROM roots) GROUP BY e
  UNION ALL SELECT eid, eid, 0 FROM roots
)
SELECT i.eid, v.root_id, CAST(v.depth AS INTEGER) AS depth FROM ids i LEFT JOIN via v ON v.eid = i.eid
"""

ORG_ROLLUP_SQL = f"""
WITH {_CLOSURE_CTE},
team AS (SELECT m, e FROM r WHERE e <> m),
ep AS (SELECT DISTINCT eid, pid FROM pm_task WHERE pid IN (SELECT pid FROM pm_project))
SELECT mm.m AS manager_id,
       CAST((SELECT count(*) FROM edges x WHERE x.m = mm.m) AS BIGINT) AS direct_reports,
       CAST((SELECT count(*) FROM team WHERE team.m = mm.m) AS BIGINT) AS all_reports,
       CAST((SELECT count(*) FROM team JOIN pm_task t ON t.eid = team.e WHERE team.m = mm.m) AS BIGINT)
         AS team_tasks,
       CAST((SELECT count(DISTINCT ep.pid) FROM team JOIN ep ON ep.eid = team.e WHERE team.m = mm.m)
            AS BIGINT) AS team_projects
FROM (SELECT DISTINCT m FROM r) mm
"""
