"""Integrity rules: clean rows give nothing, each planted fault is found, bad loads write nothing."""

import datetime as dt
import os

import pytest

from builders import company, customer, department, employee, project, requirement, tables, task
from projectlens.model import LOAD_ORDER
from projectlens.operators import quality as qa
from projectlens.plans import loads
from projectlens.sources.published import Releases


def clean(spark):
    return tables(spark, company=[company("CO1")], department=[department("D1", "CO1")],
                  employee=[employee("E1", did="D1"), employee("E2", manager="E3", did="D1"),
                            employee("E3", manager="E3", did="D1")],
                  customer=[customer("C1")], requirement=[requirement("R1", "C1")],
                  project=[project("P1", "R1")], task=[task("T1", "P1", "E1")])


def fix_phones(t):
    from pyspark.sql import functions as F
    emp = t.employee.withColumn("phone_number", F.concat(F.lit("01234567"), F.substring("eid", 2, 2)))
    emp = emp.withColumn("phone_number", F.substring(F.concat("phone_number", F.lit("00")), 1, 10))
    return t.replace(employee=emp)


def test_clean_tables_have_no_violations(spark):
    t = fix_phones(clean(spark))
    assert qa.all_violations(t).count() == 0


def test_each_planted_fault_is_found(spark):
    t = fix_phones(clean(spark))
    bad_emp = employee("E7", first=None, manager="E99", did="D1")
    bad_emp = bad_emp[:4] + ("male",) + bad_emp[5:]
    t = t.replace(
        employee=t.employee.unionByName(spark.createDataFrame([bad_emp], t.employee.schema)),
        task=t.task.unionByName(spark.createDataFrame([task("T1", "P1", "E1"), task("T2" * 6, "P404", "E1")],
                                                      t.task.schema)),
        customer=t.customer.unionByName(spark.createDataFrame(
            [customer("C2")[:9] + ("C1@c.test",)], t.customer.schema)))
    got = {(r.table_name, r.rule, r.column_name, r.row_key) for r in qa.all_violations(t).collect()}
    assert ("employee", "not_null", "first_name", "E7") in got
    assert ("employee", "domain", "gender", "E7") in got
    assert ("employee", "foreign_key", "manager", "E7") in got
    assert ("task", "primary_key", "taskno", "T1") in got
    assert ("task", "length", "taskno", "T2" * 6) in got
    assert ("task", "foreign_key", "pid", "T2" * 6) in got
    assert ("customer", "unique", "email", "C1") in got and ("customer", "unique", "email", "C2") in got


def test_length_trims_trailing_spaces_only(spark):
    t = tables(spark, company=[company("CO1")[:4] + ("x" * 20 + "   ", "Inc"), company("CO2")[:4] + (" " + "x" * 20, "Inc")])
    got = {(r.row_key, r.rule) for r in qa.check_length(t).collect()}
    assert got == {("CO2", "length")}


def test_delete_restrict(spark):
    t = tables(spark, project=[project("P1", end=dt.datetime(2019, 5, 1)), project("P2", end=dt.datetime(2019, 5, 1)),
                               project("P2", end=dt.datetime(2021, 1, 1))],
               task=[task("T1", "P1", "E1"), task("T2", "P2", "E1")])
    assert [tuple(r) for r in qa.check_delete_restrict(t).collect()] == [("task", "restrict", "pid", "T1", "P1")]


def test_rebuild_writes_nothing_when_dirty_and_everything_when_clean(spark, scratch):
    dirty = clean(spark)  # employees share a phone number
    out = loads.rebuild_tables(dirty, f"{scratch}/dirty").collect()
    assert not any(r.written for r in out) and sum(r.violations for r in out) > 0
    assert not os.path.exists(f"{scratch}/dirty")
    ok = loads.rebuild_tables(fix_phones(clean(spark)), f"{scratch}/clean").collect()
    assert all(r.written for r in ok) and all(r.violations == 0 for r in ok)
    released = Releases(spark, f"{scratch}/clean")
    assert {r.table_name: released.read(r.table_name).count() for r in ok} == {r.table_name: r.rows_in for r in ok}
    ages = {r.eid: r.age for r in released.read("employee").collect()}
    assert ages["E1"] == 33


class Stopping(dict):
    """Tables whose writing breaks off after three of them."""

    def items(self):
        yield from list(super().items())[:3]
        raise InterruptedError("stopped")


def test_readers_keep_the_old_tables_when_a_load_breaks_off(spark, scratch):
    released = Releases(spark, scratch)
    with pytest.raises(LookupError):
        released.read("company")
    first = {n: fix_phones(clean(spark)).get(n) for n in LOAD_ORDER}
    assert released.publish(first, "first") == 1
    emptied = {n: table.limit(0) for n, table in first.items()}
    with pytest.raises(InterruptedError):
        released.publish(Stopping(emptied))
    assert released.versions() == [1]
    assert all(released.read(n).count() == first[n].count() for n in LOAD_ORDER)
    released.publish(emptied)
    assert [released.read("company", version).count() for version in (1, 2, None)] == [first["company"].count(), 0, 0]


def test_references_without_parent_are_found_without_sorting(spark):
    references = spark.createDataFrame([("a",), ("a",), ("b",), ("B",), (None,)], "did string")
    keys = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "key string")
    missing = qa._without_parent(references, keys)
    plan = missing._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and plan.count("Exchange") == 1
    assert sorted(r[0] for r in missing.collect()) == ["B", "a"]
