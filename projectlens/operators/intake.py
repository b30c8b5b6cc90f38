"""Loading raw task lines: typing, line rules, quarantine and all-or-nothing batches.

Raw lines arrive as text in numbered batches. ``conform_rows`` types them;
``classify_lines`` applies the per-line rules; ``quarantine_outcome`` loads
clean lines one by one; ``batch_outcome`` accepts or rejects whole batches
in batch order, where a batch fails when one of its task numbers was already
loaded by an earlier accepted batch. That order dependency is resolved in a
few set-at-a-time rounds (per task number: the earliest accepted and the
earliest still-open batch), never by pairing batches with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from projectlens.functions.bitmap import perhaps_among
from projectlens.model import Tables
from projectlens.session import checkpointed

# Accepted time layouts: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' (midnight).
_TIME_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"
# Limits for raw task values, after trailing spaces are removed.
LINE_LENGTHS = {"taskno": 10, "pid": 10, "eid": 10, "t_name": 50, "status": 20}
LINE_REQUIRED = ("taskno", "t_name", "status", "pid", "eid")
RULES = ("foreign_key", "length", "not_null", "primary_key", "uncastable")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_time(text: Column) -> Column:
    """A real calendar time from 'YYYY-MM-DD[ HH:MM:SS]', else null."""
    part = [F.regexp_extract(text, _TIME_SHAPE, i) for i in range(1, 7)]
    has_time = part[3] != F.lit("")
    hh = F.when(has_time, part[3]).otherwise(F.lit("0")).cast("int")
    mi = F.when(has_time, part[4]).otherwise(F.lit("0")).cast("int")
    ss = F.when(has_time, part[5]).otherwise(F.lit("0")).cast("int")
    ts = F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"), hh, mi, ss)
    return F.when(text.rlike(_TIME_SHAPE) & (ss < 60), ts)


def conform_rows(intake: DataFrame) -> DataFrame:
    """Typed intake rows with the names of columns that failed to convert."""
    acc = strip_ws(F.col("accepttime"))
    fin = strip_ws(F.col("finishtime"))
    acc_ts, fin_ts = parse_time(acc), parse_time(fin)
    fin_given = fin.isNotNull() & (fin != F.lit(""))
    bad = F.array_compact(F.array(F.when(acc_ts.isNull(), F.lit("accepttime")),
                                  F.when(fin_given & fin_ts.isNull(), F.lit("finishtime"))))
    return intake.select(
        "batch_id", "line_no", strip_ws(F.col("taskno")).alias("taskno"), "t_name",
        acc_ts.alias("accepttime_ts"), F.when(fin_given, fin_ts).alias("finishtime_ts"),
        "status", "pid", "eid", bad.alias("bad_columns"))


def batch_number(batch_id: Column) -> Column:
    """Numeric part of a batch id ('B12' -> 12), for ordering batches."""
    return F.regexp_extract(batch_id, r"(\d+)$", 1).cast("long")


def distinct_lines(intake: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): resent lines are identical copies."""
    return intake.dropDuplicates(["batch_id", "line_no"])


def _flag_known(lines: DataFrame, line_col: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: the line's ``line_col`` is a key of ``parent`` (exact match)."""
    known = (parent.select(F.col(key).alias(line_col)).filter(F.col(line_col).isNotNull()).distinct()
             .withColumn(flag, F.lit(True)))
    return (lines.join(known, line_col, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def classify_lines(t: Tables, intake: DataFrame) -> DataFrame:
    """Typed distinct lines with the rule flags that do not depend on other lines.

    Adds batch_no, uncastable, not_null, length, foreign_key and in_task
    (task number already in the task table).
    """
    lines = conform_rows(distinct_lines(intake)).withColumn("batch_no", batch_number(F.col("batch_id")))
    # the task table is by far the largest here: only rows that may match are shuffled
    taken = perhaps_among(t.task.select("taskno"), "taskno", lines.select("taskno"))
    lines = _flag_known(lines, "taskno", taken, "taskno", "in_task")
    lines = _flag_known(lines, "pid", t.project, "pid", "pid_ok")
    lines = _flag_known(lines, "eid", t.employee, "eid", "eid_ok")
    too_long = None
    for c, n in LINE_LENGTHS.items():
        cond = F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False))
        too_long = cond if too_long is None else (too_long | cond)
    missing = None
    for c in LINE_REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    orphan = ((F.col("pid").isNotNull() & ~F.col("pid_ok")) | (F.col("eid").isNotNull() & ~F.col("eid_ok")))
    return (lines.withColumn("uncastable", F.size("bad_columns") > 0)
            .withColumn("not_null", missing).withColumn("length", too_long)
            .withColumn("foreign_key", orphan).drop("pid_ok", "eid_ok"))


def _reasons(pk: Column) -> Column:
    flags = {"foreign_key": F.col("foreign_key"), "length": F.col("length"), "not_null": F.col("not_null"),
             "primary_key": pk, "uncastable": F.col("uncastable")}
    return F.array_compact(F.array(*[F.when(flags[r], F.lit(r)) for r in RULES]))


def quarantine_outcome(t: Tables, intake: DataFrame) -> DataFrame:
    """Per distinct line: whether it loads, and the sorted rule names it breaks.

    Among lines sharing a task number only the first by (batch number, line
    number) may load; the first line per task number is found with an
    aggregation joined back, so a repeated task number never lands in one
    window partition.
    """
    lines = classify_lines(t, intake)
    first = (lines.filter(F.col("taskno").isNotNull()).groupBy("taskno")
             .agg(F.min(F.struct("batch_no", "line_no")).alias("_first")))
    lines = lines.join(first, "taskno", "left")
    later = F.coalesce(F.struct("batch_no", "line_no") != F.col("_first"), F.lit(False))
    reasons = _reasons(F.col("in_task") | later)
    return (lines.withColumn("reasons", reasons)
            .withColumn("loaded", F.size("reasons") == 0).drop("_first"))


QUARANTINE_COLUMNS = ["batch_id", "line_no", "taskno", "loaded", "reasons"]


def typed_task_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines in the task table's shape (typed times, trimmed task number)."""
    return lines.select("taskno", "t_name", F.col("accepttime_ts").alias("accepttime"),
                        F.col("finishtime_ts").alias("finishtime"), "status", "pid", "eid", *keep)


def _batch_state(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Per task number: earliest accepted batch and earliest not-rejected batch."""
    per = lines.select("taskno", "batch_no").filter(F.col("taskno").isNotNull()).distinct()
    per = per.join(status, "batch_no")
    return per.groupBy("taskno").agg(
        F.min(F.when(F.col("state") == "accepted", F.col("batch_no"))).alias("first_accepted"),
        F.min(F.when(F.col("state") != "rejected", F.col("batch_no"))).alias("first_open"))


def batch_outcome(t: Tables, intake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept or reject each batch as a whole, in ascending batch number.

    Returns (lines, batches). A line fails on its own rules, on a task number
    already in the task table or repeated within its batch, or on a task
    number loaded by an earlier accepted batch; a batch is accepted when no
    line fails. Each round decides every batch whose earlier competitors are
    decided, so the number of rounds is the length of the longest chain of
    batches competing for task numbers.
    """
    lines = classify_lines(t, intake)
    dup_in_batch = (lines.filter(F.col("taskno").isNotNull()).groupBy("batch_no", "taskno")
                    .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("batch_no", "taskno")
                    .withColumn("dup_in_batch", F.lit(True)))
    lines = (lines.join(dup_in_batch, ["batch_no", "taskno"], "left")
             .withColumn("dup_in_batch", F.coalesce("dup_in_batch", F.lit(False))))
    own_fail = (F.col("uncastable") | F.col("not_null") | F.col("length") | F.col("foreign_key")
                | F.col("in_task") | F.col("dup_in_batch"))
    lines = checkpointed(lines.withColumn("own_fail", own_fail))
    status = checkpointed(lines.groupBy("batch_no").agg(F.max(F.col("own_fail").cast("int")).alias("_f"))
                  .select("batch_no", F.when(F.col("_f") == 1, F.lit("rejected"))
                          .otherwise(F.lit("open")).alias("state")))
    while not status.filter(F.col("state") == "open").isEmpty():
        state = _batch_state(lines, status)
        verdict = (lines.select("batch_no", "taskno").join(state, "taskno", "left")
                   .select("batch_no",
                           F.coalesce(F.col("first_accepted") < F.col("batch_no"), F.lit(False)).alias("hit"),
                           F.coalesce(F.col("first_open") < F.col("batch_no"), F.lit(False)).alias("wait"))
                   .groupBy("batch_no").agg(F.max(F.col("hit").cast("int")).alias("hit"),
                                            F.max(F.col("wait").cast("int")).alias("wait")))
        status = checkpointed(status.join(verdict, "batch_no", "left").select(
            "batch_no",
            F.when(F.col("state") != "open", F.col("state"))
            .when(F.col("hit") == 1, F.lit("rejected"))
            .when(F.col("wait") == 1, F.lit("open"))
            .otherwise(F.lit("accepted")).alias("state")))
    state = _batch_state(lines, status)
    lines = (lines.join(status, "batch_no").join(state.select("taskno", "first_accepted"), "taskno", "left")
             .withColumn("earlier_loaded", F.coalesce(F.col("first_accepted") < F.col("batch_no"), F.lit(False)))
             .withColumn("fails", F.col("own_fail") | F.col("earlier_loaded"))
             .withColumn("reasons", _reasons(F.col("in_task") | F.col("dup_in_batch") | F.col("earlier_loaded")))
             .drop("first_accepted"))
    batches = (lines.groupBy("batch_id", "batch_no")
               .agg(F.count(F.lit(1)).alias("lines"), F.count_if("fails").alias("violations"),
                    F.max(F.col("state") == "accepted").alias("accepted"))
               .select("batch_id", "lines", "violations", "accepted"))
    return lines, batches


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

_CONFORM_CTE = r"""
raw AS (
  SELECT *, regexp_replace(taskno, '^\s+|\s+$', '', 'g') AS taskno_t,
         regexp_replace(accepttime, '^\s+|\s+$', '', 'g') AS acc,
         regexp_replace(finishtime, '^\s+|\s+$', '', 'g') AS fin
  FROM {source}
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(acc, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
              THEN try_strptime(acc, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(acc, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(acc, '%Y-%m-%d') END AS acc_ts,
    CASE WHEN regexp_full_match(fin, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
              THEN try_strptime(fin, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(fin, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(fin, '%Y-%m-%d') END AS fin_ts
  FROM raw
)"""

CONFORM_ROWS_SQL = "WITH " + _CONFORM_CTE.format(source="pm_task_intake") + """
SELECT batch_id, line_no, taskno_t AS taskno, t_name, CAST(acc_ts AS TIMESTAMP) AS accepttime_ts,
       CAST(CASE WHEN fin IS NOT NULL AND fin <> '' THEN fin_ts END AS TIMESTAMP) AS finishtime_ts,
       status, pid, eid,
       list_filter([CASE WHEN acc_ts IS NULL THEN 'accepttime' END,
                    CASE WHEN fin IS NOT NULL AND fin <> '' AND fin_ts IS NULL THEN 'finishtime' END],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM typed
"""

QUARANTINE_LOAD_SQL = "WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM pm_task_intake), " + \
    _CONFORM_CTE.format(source="lines") + """,
flags AS (
  SELECT batch_id, line_no, taskno_t AS taskno,
         CAST(regexp_extract(batch_id, '(\\d+)$', 1) AS BIGINT) AS bno,
         acc_ts IS NULL OR (fin IS NOT NULL AND fin <> '' AND fin_ts IS NULL) AS uncastable,
         taskno_t IS NULL OR t_name IS NULL OR status IS NULL OR pid IS NULL OR eid IS NULL AS not_null,
         coalesce(length(rtrim(taskno_t)) > 10, false) OR coalesce(length(rtrim(pid)) > 10, false)
           OR coalesce(length(rtrim(eid)) > 10, false) OR coalesce(length(rtrim(t_name)) > 50, false)
           OR coalesce(length(rtrim(status)) > 20, false) AS length,
         (pid IS NOT NULL AND pid NOT IN (SELECT pid FROM pm_project WHERE pid IS NOT NULL))
           OR (eid IS NOT NULL AND eid NOT IN (SELECT eid FROM pm_employee WHERE eid IS NOT NULL)) AS foreign_key,
         coalesce(taskno_t IN (SELECT taskno FROM pm_task WHERE taskno IS NOT NULL), false) AS in_task
  FROM typed
),
firsts AS (SELECT taskno, min((bno, line_no)) AS f FROM flags WHERE taskno IS NOT NULL GROUP BY taskno),
judged AS (
  SELECT fl.*, fl.in_task OR coalesce((fl.bno, fl.line_no) <> fi.f, false) AS pk
  FROM flags fl LEFT JOIN firsts fi ON fi.taskno = fl.taskno
)
SELECT batch_id, line_no, taskno,
       len(r) = 0 AS loaded, r AS reasons
FROM (
  SELECT *, list_filter([CASE WHEN foreign_key THEN 'foreign_key' END, CASE WHEN length THEN 'length' END,
                         CASE WHEN not_null THEN 'not_null' END, CASE WHEN pk THEN 'primary_key' END,
                         CASE WHEN uncastable THEN 'uncastable' END], lambda x: x IS NOT NULL) AS r
  FROM judged
)
"""
