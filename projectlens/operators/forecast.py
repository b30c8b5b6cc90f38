"""Forecasting which open tasks will finish after their project's deadline.

Finished tasks are the training set: the label is whether the task finished
after its project's end date. Features use only what is known when a task
is accepted: slack between acceptance and the deadline, the project's span and
cost, whether the task was accepted before the project started, and how many
tasks the project and the employee had been given in the months before. A
Spark ML pipeline (assembler, scaler, logistic regression) is fitted on the
distributed training rows and scores every open task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from projectlens.functions.ranking import with_place
from projectlens.model import Tables
from projectlens.session import checkpointed

FEATURES = ("slack_days", "span_days", "log_cost", "early_accept", "project_tasks_log", "employee_tasks_log",
            "accept_month")
SPLIT_AT = dt.datetime(2023, 2, 28)
KEPT = ("taskno", "pid", "eid", "slack_days", "late")
_DAY_US = 86_400_000_000.0


def _given_before(task: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``key`` and month: how many tasks were accepted in earlier months."""
    monthly = task.groupBy(key, F.trunc("accepttime", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(key, "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(name))


def task_features(t: Tables, deadlines: tuple[str, ...] = ()) -> DataFrame:
    """One row per task row whose project exists: features plus ``late`` (null while open).

    A project that is listed with several end dates counts with the last one,
    or with each of them if ``deadlines`` is ("end_date",).
    """
    last = [] if deadlines else [F.max("end_date").alias("end_date")]
    proj = t.project.groupBy("pid", *deadlines).agg(F.min("start_date").alias("start_date"), *last, F.max("cost").alias("cost"))
    rows = (t.task.select("taskno", "pid", "eid", "accepttime", "finishtime", F.trunc("accepttime", "month").alias("month"))
            .join(proj, "pid").join(_given_before(t.task, "pid", "project_tasks"), ["pid", "month"], "left")
            .join(_given_before(t.task, "eid", "employee_tasks"), ["eid", "month"], "left"))
    days = lambda a, b: F.timestamp_diff("MICROSECOND", a, b).cast("double") / F.lit(_DAY_US)
    return rows.select(
        "taskno", "pid", "eid", "accepttime", "finishtime", "end_date",
        days(F.col("accepttime"), F.col("end_date")).alias("slack_days"),
        days(F.col("start_date"), F.col("end_date")).alias("span_days"),
        F.log1p(F.greatest(F.col("cost").cast("double"), F.lit(0.0))).alias("log_cost"),
        (F.col("accepttime") < F.col("start_date")).cast("double").alias("early_accept"),
        F.log1p(F.coalesce(F.col("project_tasks"), F.lit(0)).cast("double")).alias("project_tasks_log"),
        F.log1p(F.coalesce(F.col("employee_tasks"), F.lit(0)).cast("double")).alias("employee_tasks_log"),
        F.month("accepttime").cast("double").alias("accept_month"),
        F.when(F.col("finishtime").isNotNull(),
               (F.col("finishtime") > F.col("end_date")).cast("double")).alias("late"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="error"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=30, regParam=0.01),
    ])


def fit(training: DataFrame) -> PipelineModel:
    """Fit the overrun model on feature rows with a known ``late`` label."""
    return _pipeline().fit(training.filter(F.col("late").isNotNull()))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Risk of finishing late (probability of the late class) for each row."""
    return (model.transform(rows)
            .withColumn("risk", vector_to_array("probability")[1])
            .select(*[c for c in rows.columns if c in KEPT], "risk"))


def task_overrun_forecast(t: Tables) -> DataFrame:
    """Open tasks (no finish time) with their risk of finishing after the deadline.

    A missing feature counts as 0, so every open task is scored. Without
    finished tasks of both kinds there is nothing to learn and risks are null.
    The feature table is checkpointed once, so fitting the scaler, fitting
    the model and scoring all read it instead of recomputing its joins.
    """
    feats = checkpointed(task_features(t).fillna(0.0, list(FEATURES)))
    unfinished = feats.filter(F.col("late").isNull())
    if feats.select("late").dropna().distinct().count() < 2:
        return unfinished.select("taskno", "pid", "eid", "slack_days", F.lit(None).cast("double").alias("risk"))
    return score(fit(feats), unfinished).drop("late")


def forecast_quality(t: Tables, split_at=SPLIT_AT) -> DataFrame:
    """How well the forecast ranks finished tasks that it didn't learn from.

    Tasks accepted at or after ``split_at`` are held out; the model learns
    from others that were finished before. Held-out tasks form ten groups of
    like size by falling risk. Returns per group: decile (1 has the highest
    risks), tasks, late and late_share, and on every row auc, the share of
    pairs of a late task and one in time that the risk puts in the right
    order. Repeated task rows count once; without two kinds of tasks to learn
    from all risks are alike.
    """
    split = F.lit(split_at).cast("timestamp_ntz")
    case = ["taskno", "accepttime", "finishtime", "end_date"]
    cases = task_features(t, ("end_date",)).where("finishtime IS NOT NULL").groupBy(*case).agg(
        *[F.min(c).alias(c) for c in (*FEATURES, "late", "pid", "eid")])
    cases = checkpointed(cases.fillna(0.0, list(FEATURES)))
    learned = cases.where((F.col("accepttime") < split) & (F.col("finishtime") < split))
    held_out = cases.where(F.col("accepttime") >= split)
    if learned.select("late").distinct().count() < 2:
        risks = held_out.select("taskno", "late", F.lit(0.0).alias("risk"))
    else:
        risks = score(fit(learned), held_out).select("taskno", "late", "risk")
    ranked = with_place(risks, F.col("risk").desc(), F.col("taskno"), F.col("late"))
    total = ranked.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("late"), F.lit(0.0)).alias("late")).first()
    pairs = total.late * (total.n - total.late)
    ties = ranked.groupBy("risk").agg(F.sum("late").alias("late"), F.avg("place").alias("place"))
    places = ties.agg(F.sum(F.col("late") * (total.n + 1 - F.col("place")))).first()[0]
    auc = (places - total.late * (total.late + 1) / 2) / pairs if pairs else None
    size, larger = divmod(total.n, min(10, total.n) or 1)
    in_larger = F.col("place") <= larger * (size + 1)
    decile = F.when(in_larger, F.ceil(F.col("place") / (size + 1))).otherwise(F.ceil((F.col("place") - larger) / max(size, 1)))
    return ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("late").cast("long").alias("late")).select(
        "decile", "tasks", "late", (F.col("late") / F.col("tasks")).alias("late_share"), F.lit(auc).cast("double").alias("auc"))
