"""Row-by-row loads of all tables: the largest set of rows that breaks no rule."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from builders import company, customer, department, employee, project, requirement, tables, task
from helpers import duck, duck_rows, same_bag, spark_rows
from projectlens.model import LOAD_ORDER, SPECS
from projectlens.operators import entity_load
from projectlens.operators.entity_load import ENTITY_LOAD_SQL, _delivered
from projectlens.operators.quality import all_violations
from projectlens.plans import loads
from projectlens.sources.published import Releases
from projectlens.sources.tables import load_tables


def largest_sound_set(departments, employees):
    """Union of all subsets in which each row's references are members and no row clashes with another."""
    rows = [("department", *d) for d in departments] + [("employee", *e) for e in employees]

    def sound(i, members):
        row = rows[i]
        if row[0] == "department":
            return row[3] == "CO1" and sum(r[:2] == row[:2] for r in rows) == 1
        keys = {(r[0], r[1]) for r in members}
        others = [r for j, r in enumerate(rows) if j != i and r[0] == "employee"]
        return (all(r[1] != row[1] and r[11] != row[11] and r[12] != row[12] for r in others)
                and ("department", row[13]) in keys and (row[10] is None or ("employee", row[10]) in keys))

    found = set()
    for chosen in itertools.product([False, True], repeat=len(rows)):
        members = [r for r, c in zip(rows, chosen) if c]
        if all(sound(i, members) for i, c in enumerate(chosen) if c):
            found.update(i for i, c in enumerate(chosen) if c)
    return sorted((rows[i][0], rows[i][1]) for i in found)


@pytest.mark.parametrize("seed", range(4))
def test_loaded_rows_are_the_largest_sound_set(spark, scratch, seed):
    rng = random.Random(seed)
    departments = [department("D1", "CO1"), department("D2", "CO1"), department("D3", "CO9")]
    keys = [f"E{i}" for i in range(8)]
    employees = []
    for i, key in enumerate(keys):
        row = list(employee(rng.choice(keys) if rng.random() < 0.1 else key, manager=rng.choice([None, *keys]),
                            did=rng.choice(["D1", "D1", "D2", "D1", "D3"])))
        row[10] = str(1000 + (0 if rng.random() < 0.15 else i))
        row[11] = f"{i}@x.test"
        employees.append(tuple(row))
    t = tables(spark, company=[company("CO1")], department=departments, employee=employees)
    got = loads.entity_load(t, scratch).where("loaded AND table_name IN ('department', 'employee')").collect()
    assert sorted((r.table_name, r.row_key) for r in got) == largest_sound_set(departments, employees)


def test_reasons_and_published_tables(spark, scratch):
    base = dict(company=[company("CO1")], department=[department("D1", "CO1")], requirement=[requirement("R1", "C1")],
                customer=[customer("C1"), customer("C1")], project=[project("P1")],
                employee=[employee("E1", manager="E2"), employee("E3", manager="E9")[:10] + ("1", None, "D1")])
    second = list(employee("E2", manager="E1"))
    second[10] = "55"
    base["employee"].append(tuple(second))
    base["task"] = [task("T1", "P1", "E1"), task("T2", "P1", "E2", "Open"), task("T3", "P1", "E3"), task("T3", "P1", "E1")]
    rows = {(r.table_name, r.row_key, tuple(r.reasons)) for r in loads.entity_load(tables(spark, **base), scratch).collect()}
    assert {r for r in rows if r[2]} == {("employee", "E3", ("foreign_key", "not_null")),
                                         ("task", "T3", ("foreign_key", "primary_key")), ("task", "T3", ("primary_key",))}
    released = Releases(spark, scratch)
    assert [str(r.progress) for r in released.read("project").collect()] == ["50.00"]
    assert {r.age for r in released.read("employee").collect()} == {33}
    assert released.read("task_rejected").count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, scratch, folder):
    path = f"{data_root}/{folder}"
    same_bag(spark_rows(loads.entity_load(load_tables(spark, path), scratch)), duck_rows(duck(path), ENTITY_LOAD_SQL))
    released = Releases(spark, scratch)
    loaded = tables(spark).replace(**{n: released.read(n) for n in LOAD_ORDER})
    assert all_violations(loaded).count() == 0
    assert all(loaded.get(n).schema.names == SPECS[n].columns for n in LOAD_ORDER)
    assert loaded.project.where(F.col("progress").isNull()).count() == 0


def test_one_shuffle_finds_equal_rows_and_repeated_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1), (None, 1), (None, 2)], "key string, n int")
    found = _delivered(rows, "key")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", 1, False), ("b", 1, True), ("b", 2, True), (None, 1, False), (None, 2, False)]


def test_only_rows_in_doubt_are_set_aside_for_comparison(spark, monkeypatch):
    aside, stored = {}, entity_load.stored

    def counted(df, name):
        out = stored(df, name)
        aside[name] = aside.get(name, 0) + out.count()
        return out

    monkeypatch.setattr(entity_load, "stored", counted)
    tasks = [task(f"T{i}", "P1", "E1") for i in range(1000)]
    tasks += [tasks[5], task("T6", "P1", "E1", "Open"), task("T2000", "P9", "E1"), task(None, "P1", "E1")]
    t = tables(spark, company=[company("CO1")], department=[department("D1", "CO1")], customer=[customer("C1")],
               requirement=[requirement("R1", "C1")], project=[project("P1")], employee=[employee("E1")], task=tasks)
    judged = entity_load.judge_entities(t)["task"]
    failing = sorted((str(r.taskno), r.reasons) for r in judged.where("size(reasons) > 0").collect())
    assert failing == [("None", ["not_null"]), ("T2000", ["foreign_key"]), ("T6", ["primary_key"]), ("T6", ["primary_key"])]
    assert judged.count() == 1003
    assert sum(n for name, n in aside.items() if name.endswith("-task") and name != "judged-task") < 20
