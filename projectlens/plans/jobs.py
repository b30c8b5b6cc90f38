"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each one reads the tables it
needs with their declared schemas and returns the result as a lazy
DataFrame; jobs that also write (snapshots, loads, streams) write under the
session's shared checkpoint folder and return a summary or the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from projectlens.model import TASK
from projectlens.operators import analytics as an
from projectlens.operators import changes as ch
from projectlens.operators import company_shares, forecast, merging
from projectlens.operators import intake as intake_ops
from projectlens.operators import progress as prog
from projectlens.operators import org
from projectlens.operators import quality as qa
from projectlens.operators import reports as rep
from projectlens.operators import search
from projectlens.plans import loads, sql_functions
from projectlens.session import new_run_dir, stored
from projectlens.streaming import change_counts
from projectlens.streaming import task_stream as stream
from projectlens.streaming import intake_stream as intake_streaming
from projectlens.streaming import signed_views as views
from projectlens.streaming.live_projects import LiveProjects
from projectlens.sources import tables as src
from projectlens.sources.buckets import BucketedTable
from projectlens.sources.tables import load_tables


# Reports with an argument each, one call per report and some searches by a fragment.
EXAMPLE_CALLS = (
    ("requirement_details", "R2"), ("customer_details", "Alex"), ("task_timeliness", "T1"), ("employee_timeliness", "E13"),
    ("timeliness_by_name", "Emma"), ("employee_tasks", "E13"), ("contributor_projects", "E1"), ("manager_projects", "E10"),
    ("company_summary", "CO1"), ("company_projects", "CO11"), ("timeliness_by_id", "E13"), ("customer_details", "mo"),
    ("timeliness_by_name", "mo"), ("contributor_projects", "mo"),
)


def _tables(spark: SparkSession, base_dir: str):
    return load_tables(spark, base_dir)


# ---- reports

def requirement_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.requirement_details(_tables(spark, base_dir))


def customer_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.customer_details(_tables(spark, base_dir))


def task_timeliness(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.task_timeliness(_tables(spark, base_dir))


def employee_timeliness(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.employee_timeliness(_tables(spark, base_dir))


def timeliness_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.timeliness_by_id(_tables(spark, base_dir))


def timeliness_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.timeliness_by_name(_tables(spark, base_dir))


def employee_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.employee_tasks(_tables(spark, base_dir))


def contributor_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.contributor_projects(_tables(spark, base_dir))


def manager_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.manager_projects(_tables(spark, base_dir))


def company_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.company_summary(_tables(spark, base_dir))


def company_summary_distinct_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.company_summary_distinct_cost(_tables(spark, base_dir))


def company_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.company_projects(_tables(spark, base_dir))


def company_task_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return rep.company_task_roster(_tables(spark, base_dir))


# ---- derived columns

def customer_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return prog.customer_age(_tables(spark, base_dir))


def employee_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return prog.employee_age(_tables(spark, base_dir))


def project_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return prog.project_progress(_tables(spark, base_dir))


def stale_progress_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return prog.stale_progress_report(_tables(spark, base_dir))


def projects_without_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return prog.projects_without_tasks(_tables(spark, base_dir))


# ---- summaries

def requirement_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.requirement_budget(_tables(spark, base_dir))


def customer_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.customer_portfolio(_tables(spark, base_dir))


def customers_without_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.customers_without_projects(_tables(spark, base_dir))


def employee_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.employee_workload(_tables(spark, base_dir))


def manager_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.manager_span(_tables(spark, base_dir))


def department_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.department_activity(_tables(spark, base_dir))


def late_tasks_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.late_tasks_by_company(_tables(spark, base_dir))


def overdue_open_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.overdue_open_tasks(_tables(spark, base_dir))


def task_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.task_duration_stats(_tables(spark, base_dir))


def monthly_completions(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.monthly_completions(_tables(spark, base_dir))


def project_staffing(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.project_staffing(_tables(spark, base_dir))


def project_idle_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.project_idle_periods(_tables(spark, base_dir))


def employee_open_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.employee_open_load(_tables(spark, base_dir))


def top_projects_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_projects_per_company(_tables(spark, base_dir))


def approx_company_project_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.approx_company_project_counts(_tables(spark, base_dir))


def approx_task_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.approx_task_duration_quantiles(_tables(spark, base_dir))


def approx_active_employees_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.approx_active_employees_per_month(_tables(spark, base_dir))


# ---- integrity rules

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_not_null(_tables(spark, base_dir))


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_primary_key(_tables(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_unique(_tables(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_foreign_keys(_tables(spark, base_dir))


def check_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_domain(_tables(spark, base_dir))


def check_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_length(_tables(spark, base_dir))


def check_delete_restrict(spark: SparkSession, base_dir: str) -> DataFrame:
    return qa.check_delete_restrict(_tables(spark, base_dir))


def validate_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.validate_all_tables(_tables(spark, base_dir), new_run_dir(spark, "violations"))


# ---- scans and loads

def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.table_scan(spark, base_dir)


def rebuild_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.rebuild_tables(_tables(spark, base_dir), new_run_dir(spark, "rebuild"))


def refresh_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.refresh_derived_columns(_tables(spark, base_dir), new_run_dir(spark, "refresh"))


def keyed_update(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.keyed_update(_tables(spark, base_dir), new_run_dir(spark, "project"))


# ---- change feed

def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_task_changes(spark, base_dir)


def apply_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.apply_changes_snapshot(_tables(spark, base_dir), _changes(spark, base_dir),
                                        new_run_dir(spark, "task"))


def bucketed_task_changes(spark: SparkSession, base_dir: str, buckets: int = 16, parts: int = 2) -> DataFrame:
    """Put the task table into buckets, then apply the feed in ``parts``, rewriting only the buckets each touches."""
    tasks, changes = _tables(spark, base_dir).task, _changes(spark, base_dir)
    table = BucketedTable(spark, new_run_dir(spark, "task-buckets"), TASK, "taskno", buckets)
    table.append(tasks)
    last = changes.agg(F.max("seq")).first()[0] or 0
    for part in range(parts):
        loads.apply_changes_to_buckets(table, changes.where(
            (F.col("seq") > last * part // parts - (part == 0)) & (F.col("seq") <= last * (part + 1) // parts)))
    return table.read()


def progress_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.progress_incremental_snapshot(_tables(spark, base_dir), _changes(spark, base_dir),
                                               new_run_dir(spark, "project"))


def progress_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.progress_as_of(_tables(spark, base_dir), _changes(spark, base_dir))


def progress_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.progress_history(_tables(spark, base_dir), _changes(spark, base_dir))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.snapshot_diff(_tables(spark, base_dir).task, _changes(spark, base_dir))


def change_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.change_feed_dedup(_changes(spark, base_dir))


def task_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.task_change_history(_changes(spark, base_dir))


def task_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.task_moves(_changes(spark, base_dir))


def daily_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.daily_change_counts(_changes(spark, base_dir))


# ---- reporting graph

def manager_chain_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    return org.manager_chain_closure(_tables(spark, base_dir))


def manager_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return org.manager_cycles(_tables(spark, base_dir))


def org_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return org.org_depth(_tables(spark, base_dir))


def org_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return org.org_rollup(_tables(spark, base_dir))


# ---- loads of all tables

def entity_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.entity_load(_tables(spark, base_dir), new_run_dir(spark, "entity-load"))


# ---- raw task intake

def _intake(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.read_task_intake(spark, base_dir)


def conform_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return intake_ops.conform_rows(_intake(spark, base_dir))


def quarantine_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.quarantine_load(_tables(spark, base_dir), _intake(spark, base_dir),
                                 new_run_dir(spark, "quarantine-load"))


def validated_append(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.validated_append(_tables(spark, base_dir), _intake(spark, base_dir),
                                  new_run_dir(spark, "validated-append"))


# ---- streams over the change feed

def _change_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream.read_change_stream(spark, src.table_path(base_dir, "pm_task_changes"))


def _consume(spark: SparkSession, base_dir: str, name: str, state_dir: str | None, make_view=None) -> DataFrame:
    """Read the feed to its end; a job given the ``state_dir`` of an earlier run goes on where that stopped."""
    t = _tables(spark, base_dir)
    return stream.consume(spark, t.task, _change_stream(spark, base_dir), state_dir or new_run_dir(spark, name),
                          make_view and make_view(t))


def apply_changes_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _consume(spark, base_dir, "task-stream", state_dir)


def progress_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _consume(spark, base_dir, "progress-stream", state_dir, views.progress_view)


def status_count_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _consume(spark, base_dir, "status-stream", state_dir, lambda t: views.status_count_view())


def overtime_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _consume(spark, base_dir, "overtime-stream", state_dir, views.overtime_view)


def company_summary_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    return _consume(spark, base_dir, "company-stream", state_dir, views.company_summary_view)


def live_project_table(spark: SparkSession, base_dir: str, state_dir: str | None = None, calls: int = 2) -> DataFrame:
    """Load the task intake in ``calls`` parts, in the order of its batches, then follow the change feed."""
    live = LiveProjects(_tables(spark, base_dir), state_dir or new_run_dir(spark, "live-projects"))
    intake, number = _intake(spark, base_dir), intake_ops.batch_number(F.col("batch_id"))
    last = intake.agg(F.max(number)).first()[0] or 0
    for call in range(calls):
        live.load(intake.where((number > last * call // calls - (call == 0)) & (number <= last * (call + 1) // calls)))
    live.follow(_change_stream(spark, base_dir))
    return live.read()


def daily_change_counts_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    folder = state_dir or new_run_dir(spark, "change-counts")
    change_counts.run_daily_change_counts(spark, _change_stream(spark, base_dir), folder).awaitTermination()
    return change_counts.current_counts(spark, folder)


def intake_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    lines = intake_streaming.read_intake_stream(spark, src.table_path(base_dir, "pm_task_intake"))
    return intake_streaming.consume_intake(spark, t, lines, new_run_dir(spark, "intake-stream"))


# ---- search

def entity_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.entity_search(_tables(spark, base_dir), src.read_lookup_requests(spark, base_dir))


def batch_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.batch_lookup(_tables(spark, base_dir), src.read_lookup_requests(spark, base_dir))


def batch_lookup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.batch_lookup_rows(_tables(spark, base_dir), src.read_lookup_requests(spark, base_dir))


def sql_table_functions_calls(spark: SparkSession, base_dir: str, calls=EXAMPLE_CALLS) -> DataFrame:
    return sql_functions.call_functions(spark, _tables(spark, base_dir), calls)


def sql_table_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_functions.function_row_counts(spark, _tables(spark, base_dir))


# ---- what companies carry

def project_cost_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_shares.project_cost_shares(_tables(spark, base_dir))


def task_completion_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_shares.task_completion_curve(_tables(spark, base_dir))


# ---- forecasting

def task_overrun_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.task_overrun_forecast(_tables(spark, base_dir))


def task_overrun_forecast_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_quality(_tables(spark, base_dir))


# ---- merging and history

def customer_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all requirements under their surviving customers, then report per customer."""
    t = _tables(spark, base_dir)
    survivors = stored(merging.customer_survivors(t), "customer-survivors")
    requirements = stored(merging.merged_requirements(t, survivors), "merged-requirements")
    return merging.merge_summary(survivors, requirements)


def task_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ch.task_versions(_tables(spark, base_dir).task, src.read_task_changes(spark, base_dir))
