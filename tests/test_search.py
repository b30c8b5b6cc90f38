"""Batch search against a plain evaluation of the matching rule, on made-up names."""

import re

import pytest

from builders import company, customer, department, employee, project, requirement, tables, task
from projectlens.operators import reports as rep
from projectlens.plans import sql_functions
from projectlens.sources.tables import load_tables, read_lookup_requests

NAMES = [("E1", "Ann", "Lee"), ("E2", "anna", "Diaz"), ("E3", "Bo", None), ("E4", "Zoë", "Ünal"),
         ("E5", "50%", "Off"), ("E6", "a_b", "c\\d"), ("E7", "Ann", "Lee")]
TEXTS = ["ann", "a_n", "", "%", "_", "__________________", "\\", "a\\nn", "ö", "Ü", "50\\%", "a\\_b", "c\\\\d",
         "E1", "e1", " lee", "ann lee", "zz", None]


def like_contains(name, q):
    """LIKE '%q%' ignoring case, with % and _ wildcards and backslash escapes."""
    pat, i, text = [], 0, f"%{q}%"
    while i < len(text):
        ch = text[i]
        if ch == "\\" and i + 1 < len(text):
            pat.append(re.escape(text[i + 1]))
            i += 2
            continue
        pat.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(pat).lower(), name.lower(), flags=re.S) is not None


def bag(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def expected():
    out = []
    for rid, q in enumerate(TEXTS):
        if q is None:
            continue
        for eid, first, last in NAMES:
            name = f"{first or ''} {last or ''}"
            if eid == q or like_contains(name, q):
                out.append((rid, "employee", eid))
    return sorted(out)


@pytest.fixture(scope="module")
def sf_tables(spark, sf001):
    return load_tables(spark, sf001), read_lookup_requests(spark, sf001)


def test_sql_functions_equal_dataframe_api(spark, sf_tables):
    t, _ = sf_tables
    sql_functions.register(spark, t)
    pairs = [("company_summary('CO1')", rep.company_summary(t, "CO1")),
             ("customer_details('ad')", rep.customer_details(t, "ad")),
             ("manager_projects('E1')", rep.manager_projects(t, "E1")),
             ("employee_tasks('x')", rep.employee_tasks(t, "x")),
             ("task_overtime_select('Name', 'an')", rep.timeliness(t, "Name", "an")),
             ("task_overtime_select('ID', 'E7')", rep.timeliness(t, "ID", "E7"))]
    for call, df in pairs:
        assert bag(spark.sql(f"SELECT * FROM {call}").collect()) == bag(df.collect()), call
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM task_overtime_select('id', 'E7')").collect()


def test_row_counts_call_exact_functions_with_an_id(spark, sf_tables):
    counts = {r.function_name: r.row_count for r in sql_functions.function_row_counts(spark, sf_tables[0]).collect()}
    assert counts["task_timeliness"] >= 1 and counts["requirement_details"] >= 1 and len(counts) == 12


def steps_after_repeating(df):
    """Names of the plan's steps that rows go through once they have been repeated per request."""
    above, found, repeats = [], set(), 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        step = line.lstrip(" :+-")
        depth = len(line) - len(step)
        above = [(d, s) for d, s in above if d < depth]
        if "Generate explode(_requests" in step:
            repeats += 1
            found |= {s for _, s in above}
        above.append((depth, step))
    return repeats, found


def made_up_tables(spark):
    """Two equal rows of one employee, a manager, and tasks, all made up."""
    return tables(spark, company=[company("CO1"), company("CO2", "Ann & Co")], department=[department("D1", "CO1")],
                  customer=[customer("C1")], requirement=[requirement("R1", "C1")],
                  project=[project("P1"), project("P2", cost="7.50")],
                  employee=[employee("E1", manager="E2"), employee("E1", manager="E2"), employee("E2", "Bo", "Ann"),
                            employee("E3", None, "Ann")],
                  task=[task("T1", "P1", "E1"), task("T2", "P2", "E1", "Open", None), task("T3", "P2", "E3")])
