"""Change-feed processing for the task table.

The feed carries (seq, op, changed_at, before, after) rows and is delivered
at least once: a repeated delivery is an identical row with the same seq.
Only seq orders changes; arrival order and changed_at never do.

Applying the feed is a per-key "last change wins": ``max_by`` over seq per
task number, which is commutative and idempotent, so it is insensitive to
duplicates and arrival order and runs as an ordinary partial aggregation.
Keys without changes keep their snapshot rows through an anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from projectlens.model import TASK, Tables
from projectlens.operators.progress import project_progress, task_counts
from projectlens.functions.expressions import is_complete, percent

TASK_COLUMNS = [f.name for f in TASK.fields]


def change_key() -> Column:
    """A change's task number: the after image's, or the before image's for a delete."""
    return F.when(F.col("op") == "delete", F.col("before.taskno")).otherwise(F.col("after.taskno"))


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries are identical copies)."""
    return changes.dropDuplicates(["seq"])


def change_feed_dedup(changes: DataFrame) -> DataFrame:
    """Exactly-once feed ordered by commit sequence."""
    return dedup_changes(changes).orderBy("seq")


def latest_changes(changes: DataFrame, max_seq: int | None = None) -> DataFrame:
    """Per task number, the change with the largest seq: (taskno, seq, op, after)."""
    if max_seq is not None:
        changes = changes.filter(F.col("seq") <= F.lit(max_seq))
    keyed = changes.select(change_key().alias("taskno"), "seq", "op", "after")
    return (keyed.groupBy("taskno")
            .agg(F.max_by(F.struct("seq", "op", "after"), "seq").alias("last"))
            .select("taskno", "last.seq", "last.op", "last.after"))


def apply_latest(task: DataFrame, latest: DataFrame) -> DataFrame:
    """Snapshot rows of unchanged keys plus the after image of each changed, undeleted key."""
    kept = task.join(latest.select("taskno"), "taskno", "left_anti")
    changed = latest.filter(F.col("op") != "delete").select(*[F.col(f"after.{c}").alias(c) for c in TASK_COLUMNS])
    return kept.select(*TASK_COLUMNS).unionByName(changed)


def apply_changes(task: DataFrame, changes: DataFrame, max_seq: int | None = None) -> DataFrame:
    """The task table after the feed: last change per key wins; deletes remove every row of the key."""
    return apply_latest(task, latest_changes(changes, max_seq))


def touched_pids(changes: DataFrame) -> DataFrame:
    """Distinct project ids named by any before or after image."""
    return (changes.select(F.explode(F.array(F.col("before.pid"), F.col("after.pid"))).alias("pid"))
            .filter(F.col("pid").isNotNull()).distinct())


def progress_incremental(t: Tables, changes: DataFrame) -> DataFrame:
    """The project table with progress recomputed only for projects the feed touches.

    Touched projects (old and new pid alike) get progress over the new task
    table (0.00 when no task remains); every other row keeps its stored value.
    """
    touched = touched_pids(changes)
    counts = task_counts(apply_changes(t.task, changes))
    fresh = (touched.join(counts, "pid", "left")
             .select("pid", percent(F.coalesce("completed", F.lit(0)), F.coalesce("total", F.lit(0)))
                     .alias("_fresh")))
    cols = t.project.columns
    return (t.project.join(fresh, "pid", "left")
            .withColumn("progress", F.coalesce("_fresh", "progress")).select(*cols))


def progress_as_of(t: Tables, changes: DataFrame, max_seq: int | None = None) -> DataFrame:
    """Project progress after every change with seq <= ``max_seq`` (all when None)."""
    new_task = apply_changes(t.task, changes, max_seq)
    return project_progress(t.replace(task=new_task)).select("pid", "progress")


def progress_history(t: Tables, changes: DataFrame) -> DataFrame:
    """Progress of every project on the first day of the feed and on each day it changes.

    A day's tasks are those after all changes dated up to that day; of one
    task's changes the largest seq wins, so a late delivery counts on its own
    day unless a later commit came before. Every change of a task's state adds
    and removes counts on its day; running sums per project give the totals,
    with at most one row per project and day to sort. No changes, no rows.
    """
    day = F.col("changed_at").cast("date")
    first_day = F.lit(changes.agg(F.min(day)).first()[0]).cast("date")
    daily = (changes.groupBy(change_key().alias("taskno"), day.alias("day"))
             .agg(F.max_by(F.struct("seq", "op", "after.pid", "after.status"), "seq").alias("last"))
             .select("taskno", "day", "last.*"))
    by_task = Window.partitionBy("taskno").orderBy("day")
    earlier = F.max("seq").over(by_task.rowsBetween(Window.unboundedPreceding, -1))
    states = (daily.withColumn("earlier", earlier).where("earlier IS NULL OR seq > earlier")
              .withColumn("until", F.lead("day").over(by_task)))
    present = states.where("op <> 'delete'")
    replaced = t.task.join(states.where("earlier IS NULL").select("taskno", "day"), "taskno")

    def events(rows: DataFrame, on, sign: int) -> DataFrame:
        done = F.when(is_complete(F.col("status")), sign).otherwise(0)
        return rows.where("pid IS NOT NULL").select("pid", on.alias("day"), F.lit(sign).alias("total"),
                                                    done.alias("completed"), F.lit(False).alias("known"))

    projects = t.project.select("pid", first_day.alias("day"), F.lit(0).alias("total"), F.lit(0).alias("completed"),
                                F.lit(True).alias("known"))
    moved = (projects.union(events(t.task, first_day, 1)).union(events(replaced, F.col("day"), -1))
             .union(events(present, F.col("day"), 1)).union(events(present.where("until IS NOT NULL"), F.col("until"), -1))
             .groupBy("pid", "day").agg(F.sum("total").alias("more"), F.sum("completed").alias("more_completed"),
                                        F.max("known").alias("known")))
    so_far = Window.partitionBy("pid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (moved.withColumn("total", F.sum("more").over(so_far)).withColumn("completed", F.sum("more_completed").over(so_far))
            .withColumn("project", F.max("known").over(so_far))
            .where(F.col("project") & (F.col("known") | (F.col("more") != 0) | (F.col("more_completed") != 0)))
            .where(F.col("day").isNotNull())
            .select("pid", "day", "total", "completed", percent(F.col("completed"), F.col("total")).alias("progress")))


def snapshot_diff(task: DataFrame, changes: DataFrame) -> DataFrame:
    """Task numbers whose rows differ between the snapshot and the snapshot after the feed.

    Only keys with changes can differ. Per such key the before rows (a
    multiset) are compared with the after row (one row, or none after a
    delete), nulls equal to nulls.
    """
    latest = latest_changes(changes)
    before = task.join(latest.select("taskno"), "taskno", "left_semi")
    after = latest.filter(F.col("op") != "delete").select(
        "taskno", F.struct(*[F.col(f"after.{c}").alias(c) for c in TASK_COLUMNS]).alias("a"))
    row = F.struct(*[F.col(c) for c in TASK_COLUMNS])
    before_agg = (before.join(after, "taskno", "left")
                  .groupBy("taskno")
                  .agg(F.count(F.lit(1)).alias("n_before"),
                       F.count_if(F.coalesce(row.eqNullSafe(F.col("a")), F.lit(False))).alias("n_equal")))
    per_key = (latest.select("taskno", (F.col("op") != "delete").alias("has_after"))
               .join(before_agg, "taskno", "left")
               .select("taskno", "has_after", F.coalesce("n_before", F.lit(0)).alias("n_before"),
                       F.coalesce("n_equal", F.lit(0)).alias("n_equal")))
    op = (F.when(F.col("n_before") == 0, F.lit("insert"))
          .when(~F.col("has_after"), F.lit("delete"))
          .otherwise(F.lit("update")))
    same = (((F.col("n_before") == 0) & ~F.col("has_after"))
            | ((F.col("n_before") == 1) & (F.col("n_equal") == 1) & F.col("has_after")))
    return per_key.filter(~same).select("taskno", op.alias("op"))


def task_change_history(changes: DataFrame) -> DataFrame:
    """Per task number: changes, first and last seq, last op and reassignments."""
    d = dedup_changes(changes)
    reassigned = (F.col("op") == "update") & ~F.col("before.eid").eqNullSafe(F.col("after.eid"))
    return (d.select(change_key().alias("taskno"), "seq", "op", reassigned.alias("r"))
            .groupBy("taskno")
            .agg(F.count(F.lit(1)).alias("changes"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.max_by("op", "seq").alias("last_op"),
                 F.count_if("r").alias("reassigned")))


def task_moves(changes: DataFrame) -> DataFrame:
    """Updates that moved a task to another project."""
    d = dedup_changes(changes)
    moved = (F.col("op") == "update") & ~F.col("before.pid").eqNullSafe(F.col("after.pid"))
    return d.filter(moved).select("seq", F.col("after.taskno").alias("taskno"),
                                  F.col("before.pid").alias("from_pid"), F.col("after.pid").alias("to_pid"),
                                  "changed_at")


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per calendar day of changed_at and operation."""
    return (changes.groupBy(F.col("changed_at").cast("date").alias("day"), "op")
            .agg(F.count_distinct("seq").alias("changes")))


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

_COLS = ", ".join(TASK_COLUMNS)
_AFTER_COLS = ", ".join(f"after.{c} AS {c}" for c in TASK_COLUMNS)

_LATEST_CTE = """
feed AS (SELECT DISTINCT ON (seq) * FROM pm_task_changes {where} ORDER BY seq),
keyed AS (SELECT CASE WHEN op = 'delete' THEN before.taskno ELSE after.taskno END AS k, * FROM feed),
latest AS (SELECT * FROM keyed WHERE (k, seq) IN (SELECT (k, max(seq)) FROM keyed GROUP BY k)),
new_task AS (
  SELECT {cols} FROM pm_task WHERE taskno NOT IN (SELECT k FROM latest WHERE k IS NOT NULL)
  UNION ALL
  SELECT {after} FROM latest WHERE op <> 'delete'
)"""


def _latest_cte(where: str = "") -> str:
    return _LATEST_CTE.format(where=where, cols=_COLS, after=_AFTER_COLS)


APPLY_CHANGES_SQL = f"WITH {_latest_cte()}\nSELECT * FROM new_task"

CHANGE_FEED_DEDUP_SQL = "SELECT DISTINCT ON (seq) seq, op, changed_at, before, after FROM pm_task_changes ORDER BY seq"

_PROGRESS_OVER_NEW = """
counts AS (
  SELECT pid, count(*) AS total, count(*) FILTER (WHERE status = 'Complete') AS completed
  FROM new_task GROUP BY pid
),
fresh AS (
  SELECT p.pid, coalesce(c.total, 0) AS total, coalesce(c.completed, 0) AS completed,
         CASE WHEN coalesce(c.total, 0) = 0 THEN CAST(0 AS DECIMAL(5,2))
              ELSE CAST(CAST((c.completed * 20000 + c.total) // (2 * c.total) AS DECIMAL(7,0)) * 0.01
                        AS DECIMAL(5,2)) END AS progress
  FROM (SELECT DISTINCT pid FROM pm_project) p LEFT JOIN counts c ON c.pid = p.pid
)"""

PROGRESS_AS_OF_SQL = f"WITH {_latest_cte()}, {_PROGRESS_OVER_NEW}\nSELECT pid, progress FROM fresh"

PROGRESS_INCREMENTAL_SQL = f"""
WITH {_latest_cte()},
touched AS (
  SELECT DISTINCT pid FROM (SELECT before.pid AS pid FROM pm_task_changes UNION ALL
                            SELECT after.pid FROM pm_task_changes) x WHERE pid IS NOT NULL
),
counts AS (
  SELECT pid, count(*) AS total, count(*) FILTER (WHERE status = 'Complete') AS completed
  FROM new_task GROUP BY pid
),
fresh AS (
  SELECT t.pid, CASE WHEN coalesce(c.total, 0) = 0 THEN CAST(0 AS DECIMAL(5,2))
              ELSE CAST(CAST((c.completed * 20000 + c.total) // (2 * c.total) AS DECIMAL(7,0)) * 0.01
                        AS DECIMAL(5,2)) END AS progress
  FROM touched t LEFT JOIN counts c ON c.pid = t.pid
)
SELECT p.pid, p.p_name, p.cost, p.rid, p.start_date, p.end_date, coalesce(f.progress, p.progress) AS progress
FROM pm_project p LEFT JOIN fresh f ON f.pid = p.pid
"""

TASK_CHANGE_HISTORY_SQL = """
WITH feed AS (SELECT DISTINCT ON (seq) * FROM pm_task_changes ORDER BY seq),
keyed AS (SELECT CASE WHEN op = 'delete' THEN before.taskno ELSE after.taskno END AS k, * FROM feed)
SELECT k AS taskno, CAST(count(*) AS BIGINT) AS changes, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max(op, seq) AS last_op,
       CAST(count(*) FILTER (WHERE op = 'update' AND before.eid IS DISTINCT FROM after.eid) AS BIGINT)
         AS reassigned
FROM keyed GROUP BY k
"""

TASK_MOVES_SQL = """
SELECT DISTINCT seq, after.taskno AS taskno, before.pid AS from_pid, after.pid AS to_pid, changed_at
FROM pm_task_changes WHERE op = 'update' AND before.pid IS DISTINCT FROM after.pid
"""

DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(changed_at AS DATE) AS day, op, CAST(count(DISTINCT seq) AS BIGINT) AS changes
FROM pm_task_changes GROUP BY 1, 2
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_latest_cte()},
b AS (SELECT taskno, list(struct_pack({_COLS}) ORDER BY taskno, t_name, accepttime, finishtime, status,
                          pid, eid) AS rows FROM pm_task GROUP BY taskno),
a AS (SELECT taskno, list(struct_pack({_COLS}) ORDER BY taskno, t_name, accepttime, finishtime, status,
                          pid, eid) AS rows FROM new_task GROUP BY taskno)
SELECT coalesce(a.taskno, b.taskno) AS taskno,
       CASE WHEN b.taskno IS NULL THEN 'insert' WHEN a.taskno IS NULL THEN 'delete' ELSE 'update' END AS op
FROM a FULL OUTER JOIN b ON a.taskno = b.taskno
WHERE a.rows IS DISTINCT FROM b.rows
"""

PROGRESS_STREAM_SQL = f"WITH {_latest_cte()}, {_PROGRESS_OVER_NEW}\nSELECT pid, CAST(total AS BIGINT) AS total, " \
    "CAST(completed AS BIGINT) AS completed, progress FROM fresh"

STATUS_COUNT_STREAM_SQL = f"WITH {_latest_cte()}\nSELECT status, CAST(count(*) AS BIGINT) AS tasks FROM new_task GROUP BY status"

OVERTIME_STREAM_SQL = f"""WITH {_latest_cte()}
SELECT t.taskno, t.pid, t.finishtime, p.end_date
FROM new_task t JOIN pm_project p ON t.pid = p.pid
WHERE NOT coalesce(t.finishtime <= p.end_date, false)
"""

COMPANY_SUMMARY_STREAM_SQL = f"""WITH {_latest_cte()}
SELECT c.cid AS comid, c.c_name AS comname, CAST(count(DISTINCT p.pid) AS INTEGER) AS projectcounting,
       CAST(coalesce(sum(p.cost), 0) AS DECIMAL(19,2)) AS totalcost
FROM pm_company c LEFT JOIN pm_department d ON c.cid = d.cid
LEFT JOIN pm_employee e ON d.did = e.did
LEFT JOIN new_task t ON e.eid = t.eid
LEFT JOIN pm_project p ON t.pid = p.pid
GROUP BY c.cid, c.c_name
"""


def task_versions(task: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every task with the commits between which it was valid.

    Task rows are valid from the start (``valid_from`` null) until the first
    change of their number; the row after an insert or update is valid until
    the next change; a delete only ends versions. Repeated deliveries count
    once, and changes without a task number are ignored.
    """
    deleted = F.col("op") == "delete"
    feed = changes.dropDuplicates(["seq"]).withColumn(
        "number", F.when(deleted, F.col("before.taskno")).otherwise(F.col("after.taskno"))).where("number IS NOT NULL")
    following = F.lead("seq").over(Window.partitionBy("number").orderBy("seq"))
    later = (feed.withColumn("valid_to", following).where(~deleted)
             .select("after.*", F.col("seq").alias("valid_from"), "valid_to"))
    first = feed.groupBy(F.col("number").alias("taskno")).agg(F.min("seq").alias("valid_to"))
    loaded = task.join(first, "taskno", "left").select(*task.columns, F.lit(None).cast("long").alias("valid_from"),
                                                       "valid_to")
    return loaded.unionByName(later.select(loaded.columns))

PROGRESS_HISTORY_SQL = """
WITH keyed AS (
  SELECT CASE WHEN op = 'delete' THEN before.taskno ELSE after.taskno END AS taskno, CAST(changed_at AS DATE) AS day,
         seq, op, after.pid AS pid, after.status AS status
  FROM pm_task_changes
),
days AS (SELECT DISTINCT day FROM keyed),
latest AS (
  SELECT d.day, k.taskno, arg_max({'op': k.op, 'pid': k.pid, 'status': k.status}, k.seq) AS last
  FROM days d JOIN keyed k ON k.day <= d.day GROUP BY d.day, k.taskno
),
tasks AS (
  SELECT d.day, t.pid, t.status FROM days d CROSS JOIN pm_task t
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.day = d.day AND l.taskno = t.taskno)
  UNION ALL
  SELECT day, last.pid, last.status FROM latest WHERE last.op <> 'delete'
),
counts AS (
  SELECT day, pid, count(*) AS total, count(*) FILTER (WHERE status = 'Complete') AS completed FROM tasks GROUP BY day, pid
),
filled AS (
  SELECT p.pid, d.day, coalesce(c.total, 0) AS total, coalesce(c.completed, 0) AS completed
  FROM (SELECT DISTINCT pid FROM pm_project) p CROSS JOIN days d LEFT JOIN counts c ON c.pid = p.pid AND c.day = d.day
),
compared AS (
  SELECT *, lag(total) OVER w AS total_before, lag(completed) OVER w AS completed_before
  FROM filled WINDOW w AS (PARTITION BY pid ORDER BY day)
)
SELECT pid, day, total, completed,
       CASE WHEN total = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE CAST(CAST((completed * 20000 + total) // (2 * total) AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) END AS progress
FROM compared WHERE total IS DISTINCT FROM total_before OR completed IS DISTINCT FROM completed_before
"""
