"""Approximate aggregates within their stated error, and the forecast's held-out accuracy."""

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from builders import project, tables, task
from projectlens.functions.ranking import with_place
from projectlens.operators import analytics as an
from projectlens.operators import forecast as fc
from projectlens.operators.reports import company_summary
from projectlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


def test_company_project_counts_within_five_percent(t):
    exact = {r.comid: r.projectcounting for r in company_summary(t).collect()}
    approx = {r.cid: r.projects_approx for r in an.approx_company_project_counts(t).collect()}
    assert set(approx) == set(exact)
    nonzero = [c for c in exact if exact[c] > 0]
    good = sum(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in nonzero)
    assert good >= 0.95 * len(nonzero)
    assert all(approx[c] == 0 for c in exact if exact[c] == 0)


def test_active_employees_within_two_percent(t):
    exact = {r.month: r.n for r in t.task.groupBy(F.trunc(F.col("accepttime").cast("date"), "month").alias("month"))
             .agg(F.count_distinct("eid").alias("n")).collect()}
    approx = {r.month: r.employees_approx for r in an.approx_active_employees_per_month(t).collect()}
    assert set(approx) == set(exact)
    assert all(approx[m] == exact[m] for m in exact if exact[m] <= 100)
    good = sum(abs(approx[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
    assert good >= 0.95 * len(exact)


def test_duration_quantiles_rank_error(t):
    from projectlens.operators.reports import employee_company_weights
    ew = employee_company_weights(t, t.company.select("cid"))
    durations = (an._finished(t.task).select("eid", "hours").join(ew, "eid")
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w").cast("int")))))
    exact = {r.cid: sorted(r.h) for r in durations.groupBy("cid").agg(F.collect_list("hours").alias("h")).collect()}
    for r in an.approx_task_duration_quantiles(t).collect():
        values = exact[r.cid]
        assert r.finished == len(values)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            assert v in values
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_forecast_beats_chance_on_held_out_tasks(t):
    feats = fc.task_features(t).filter(F.col("late").isNotNull())
    fold = F.pmod(F.xxhash64("taskno"), F.lit(5))
    model = fc.fit(feats.filter(fold != 0))
    auc = BinaryClassificationEvaluator(labelCol="late").evaluate(model.transform(feats.filter(fold == 0)))
    assert auc > 0.7


def test_forecast_scores_every_open_task(t):
    scored = fc.task_overrun_forecast(t)
    open_rows = t.task.filter(F.col("finishtime").isNull()).join(t.project.select("pid").distinct(), "pid",
                                                                 "left_semi").count()
    assert scored.count() == open_rows
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_forecast_quality_on_held_out_tasks(t):
    rows = fc.forecast_quality(t).orderBy("decile").collect()
    cases = (t.task.join(t.project.select("pid", "end_date"), "pid").where(F.col("finishtime").isNotNull())
             .where(F.col("accepttime") >= F.lit(fc.SPLIT_AT).cast("timestamp_ntz"))
             .select("taskno", "accepttime", "finishtime", "end_date").distinct().collect())
    late = [c.finishtime > c.end_date for c in cases]
    assert [r.decile for r in rows] == list(range(1, 11)) and sum(r.tasks for r in rows) == len(cases)
    assert sorted((r.tasks for r in rows), reverse=True) == [r.tasks for r in rows] and rows[0].tasks - rows[-1].tasks <= 1
    assert sum(r.late for r in rows) == sum(late) and rows[0].late_share > rows[-1].late_share
    slack = [(c.end_date - c.accepttime).total_seconds() for c in cases]
    order = sorted(range(len(cases)), key=lambda i: -slack[i])
    ranks = {i: place + 1 for place, i in enumerate(order)}
    positives = sum(late)
    by_slack = (sum(ranks[i] for i in ranks if late[i]) - positives * (positives + 1) / 2) / (positives * (len(late) - positives))
    assert len({r.auc for r in rows}) == 1 and rows[0].auc >= by_slack - 0.05


def test_places_follow_the_order(t):
    placed = with_place(t.task.select("taskno", "eid"), F.col("eid").desc(), F.col("taskno")).collect()
    expected = sorted(((r.eid, r.taskno) for r in t.task.collect()), key=lambda p: p[1])
    expected.sort(key=lambda p: p[0], reverse=True)
    assert [(r.eid, r.taskno) for r in sorted(placed, key=lambda r: r.place)] == expected
    assert sorted(r.place for r in placed) == list(range(1, len(expected) + 1))


def test_quality_without_anything_to_learn_from(spark):
    held = [task(f"T{i}", "P1", "E1", finish=dt.datetime(2024, 2 + 6 * (i % 2), 1)) for i in range(3)]
    rows = fc.forecast_quality(tables(spark, project=[project("P1")], task=held)).orderBy("decile").collect()
    assert [(r.decile, r.tasks, r.auc) for r in rows] == [(1, 1, 0.5), (2, 1, 0.5), (3, 1, 0.5)]
    assert fc.forecast_quality(tables(spark)).count() == 0
