"""Load jobs (snapshots, refreshes, schema checks) and the shape of physical plans."""

import pytest
from pyspark.sql import functions as F

from projectlens.model import SPECS
from projectlens.operators import analytics as an
from projectlens.operators import reports as rep
from projectlens.operators.progress import project_progress
from projectlens.plans import loads
from projectlens.sources.tables import SchemaMismatch, check_schema, load_tables, table_scan


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_scan_counts_rows_and_null_keys(spark, sf001):
    got = {r.table_name: (r.row_count, r.null_keys) for r in table_scan(spark, sf001).collect()}
    t = load_tables(spark, sf001)
    for name in SPECS:
        assert got[name] == (t.get(name).count(), t.get(name).filter(F.col(SPECS[name].key).isNull()).count())


def test_schema_mismatch_fails(spark):
    wrong = spark.createDataFrame([], "cid string, c_name string, country string, city string, address int, "
                                      "type string").schema
    with pytest.raises(SchemaMismatch):
        check_schema(wrong, SPECS["company"].schema, "company")


def test_keyed_update_and_refresh(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    snap = loads.keyed_update(t, f"{scratch}/project")
    derived = {r.pid: r.progress for r in project_progress(t).collect()}
    with_tasks = {r.pid for r in t.task.select("pid").distinct().collect()}
    for r in snap.collect():
        if r.pid in with_tasks:
            assert r.progress == derived[r.pid]
    assert snap.count() == t.project.count()
    out = {r.table_name: (r.rows_written, r.changed) for r in loads.refresh_derived_columns(t, f"{scratch}/r").collect()}
    assert out["customer"][0] == t.customer.count()
    assert out["project"][0] == t.project.count()
    stale = t.project.join(project_progress(t).select("pid", F.col("progress").alias("d")), "pid", "left")
    assert out["project"][1] == stale.filter(~F.col("progress").eqNullSafe(F.col("d"))).count()


@pytest.mark.parametrize("make", [rep.company_summary, rep.company_projects, rep.employee_tasks,
                                  rep.contributor_projects, rep.manager_projects, an.top_projects_per_company,
                                  an.late_tasks_by_company, project_progress])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, make):
    plan = plan_of(make(load_tables(spark, sf001)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_reach_the_scan(spark, sf001):
    t = load_tables(spark, sf001)
    plan = plan_of(an.overdue_open_tasks(t))
    assert "PushedFilters: [IsNull(finishtime)" in plan
    assert "LessThan(end_date" in plan


def test_task_table_is_aggregated_before_the_company_chain(spark, sf001):
    plan = rep.company_summary(load_tables(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    # the task scan feeds an aggregate on (eid, pid) before any join
    assert "Aggregate [eid" in plan
