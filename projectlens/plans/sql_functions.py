"""The reports as SQL table functions.

Each report is registered once, unfiltered, as a temporary view carrying the
columns its search matches on; each SQL function is a filter over one view,
so the SQL surface and the DataFrame functions share one definition. The
functions are replaceable (``CREATE OR REPLACE``) and callable as
``SELECT * FROM company_summary('CO1')``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from projectlens.functions.expressions import full_name
from projectlens.model import Tables
from projectlens.operators import reports as rep
from projectlens.operators.search import as_fields

# The contains-pattern of a search text: wrapped in %, escaped ordinary characters unescaped.
_PATTERN = r"regexp_replace(concat('%', q, '%'), '(\\\\[\\\\%_])|\\\\(.)', '$1$2')"


def _match(id_col: str | None, name_col: str | None) -> str:
    parts = []
    if id_col:
        parts.append(f"{id_col} = q")
    if name_col:
        parts.append(f"{name_col} ILIKE {_PATTERN}")
    return " OR ".join(parts)


def _views(t: Tables) -> dict[str, DataFrame]:
    emp_name = full_name(F.col("first_name"), F.col("last_name")).alias("_name")
    matched_emp = t.employee.withColumn("_name", emp_name)
    return {
        "requirement_details": rep.requirement_details(t, matched=t.requirement.withColumn("_id", F.col("rid")),
                                                       carry=("_id",)),
        "customer_details": rep.customer_details(t),
        "task_timeliness": rep.task_timeliness(t),
        "employee_timeliness": rep.employee_timeliness(t),
        "timeliness_by_id": rep.timeliness_by_id(t),
        "timeliness_by_name": rep.timeliness_by_id(t),
        "employee_tasks": rep.employee_tasks(t, matched=matched_emp, carry=("_name",)),
        "contributor_projects": rep.contributor_projects(t, matched=matched_emp, carry=("_name",)),
        "manager_projects": rep.manager_projects(t, matched=matched_emp, carry=("_name",)),
        "company_summary": rep.company_summary(t),
        "company_projects": rep.company_projects(t),
    }


# name -> (argument list, columns returned, filter over the view)
_FUNCTIONS = {
    "requirement_details": ("rid", "cusid STRING, cusname STRING, requirement STRING, fund DECIMAL(19,2), "
                            "projectname STRING, costtotal DECIMAL(19,2), progress DECIMAL(5,2)", "_id = rid"),
    "customer_details": ("q", "cusid STRING, cusname STRING, requirement STRING, fund DECIMAL(19,2), "
                         "projectname STRING, costtotal DECIMAL(19,2), progress DECIMAL(5,2)",
                         _match("cusid", "cusname")),
    "task_timeliness": ("taskno_arg", "taskno STRING, taskname STRING, status STRING", "taskno = taskno_arg"),
    "employee_timeliness": ("eid_arg", "eid STRING, taskname STRING, status STRING", "eid = eid_arg"),
    "timeliness_by_id": ("eid_arg", "empid STRING, empname STRING, taskname STRING, status STRING", "empid = eid_arg"),
    "timeliness_by_name": ("q", "empid STRING, empname STRING, taskname STRING, status STRING", _match(None, "empname")),
    "employee_tasks": ("q", "emp_id STRING, emp_name STRING, job STRING, manager_name STRING, "
                       "task_name STRING, task_status STRING", _match("emp_id", "_name")),
    "contributor_projects": ("q", "employee_id STRING, employee_name STRING, job STRING, manager_name STRING, "
                             "project_name STRING, cost DECIMAL(19,2), progress DECIMAL(5,2)",
                             _match("employee_id", "_name")),
    "manager_projects": ("q", "manager_id STRING, manager_name STRING, job STRING, project_name STRING, "
                         "cost DECIMAL(19,2), progress DECIMAL(5,2)", _match("manager_id", "_name")),
    "company_summary": ("q", "comid STRING, comname STRING, projectcounting INT, totalcost DECIMAL(19,2)",
                        _match("comid", "comname")),
    "company_projects": ("q", "comid STRING, comname STRING, projectid STRING, projectname STRING, "
                         "cost DECIMAL(19,2), startdate TIMESTAMP_NTZ, enddate TIMESTAMP_NTZ",
                         _match("comid", "comname")),
}


def register(spark: SparkSession, t: Tables, prefix: str = "pm_") -> list[str]:
    """Register the report views and SQL table functions; returns the function names."""
    views = _views(t)
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}_all")
    names = []
    for name, (arg, cols, cond) in _FUNCTIONS.items():
        select = ", ".join(c.split(" ")[0] for c in cols.split(", "))
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arg} STRING) RETURNS TABLE ({cols}) "
                  f"RETURN SELECT {select} FROM {prefix}{name}_all WHERE {cond}")
        names.append(name)
    by_id = "empid STRING, empname STRING, taskname STRING, status STRING"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION task_overtime_select(mode STRING, value STRING) "
              f"RETURNS TABLE ({by_id}) RETURN "
              f"SELECT empid, empname, taskname, status FROM {prefix}timeliness_by_id_all "
              f"WHERE CASE WHEN mode = 'ID' THEN empid = value "
              f"WHEN mode = 'Name' THEN empname ILIKE regexp_replace(concat('%', value, '%'), "
              f"'(\\\\\\\\[\\\\\\\\%_])|\\\\\\\\(.)', '$1$2') "
              f"ELSE raise_error(concat('search mode must be ID or Name, got ', coalesce(mode, 'NULL'))) END")
    names.append("task_overtime_select")
    return names


def unregister(spark: SparkSession, prefix: str = "pm_") -> None:
    """Drop the functions and their views as a set; those that don't exist are passed over."""
    for name in [*_FUNCTIONS, "task_overtime_select"]:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    for name in _FUNCTIONS:
        spark.catalog.dropTempView(f"{prefix}{name}_all")


def call_functions(spark: SparkSession, t: Tables, calls: Sequence[tuple[str, str]]) -> DataFrame:
    """The rows that SQL calls of the reports give: call_no (from 1), report, argument and fields (as text)."""
    register(spark, t)
    try:
        answers = []
        for number, (report, argument) in enumerate(calls, 1):
            if report not in _FUNCTIONS:
                raise ValueError(f"no report {report!r}; known are {', '.join(_FUNCTIONS)}")
            rows = spark.sql(f"SELECT * FROM {report}(:argument)", {"argument": argument})
            answers.append(rows.select(F.lit(number).alias("call_no"), F.lit(report).alias("report"),
                                       F.lit(argument).alias("argument"), as_fields(rows.columns)))
        return reduce(DataFrame.unionByName, answers)
    finally:
        unregister(spark)


def function_row_counts(spark: SparkSession, t: Tables) -> DataFrame:
    """Register the functions and count the rows each returns, as one DataFrame.

    Searches are called with an empty text, which matches every entity, and
    functions that take an exact id with the smallest id there is.
    """
    register(spark, t)
    parts = []
    for name, (arg, _, cond) in _FUNCTIONS.items():
        call = f"{name}('')"
        if arg != "q":
            key = cond.split(" = ")[0]
            call = f"(SELECT min({key}) AS first FROM pm_{name}_all), LATERAL {name}(first)"
        parts.append(spark.sql(f"SELECT '{name}' AS function_name, count(*) AS row_count FROM {call}"))
    parts.append(spark.sql("SELECT 'task_overtime_select' AS function_name, count(*) AS row_count "
                           "FROM task_overtime_select('Name', '')"))
    return reduce(DataFrame.unionByName, parts)
