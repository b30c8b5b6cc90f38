"""Typing text deliveries: every form that counts as a value, and every one that doesn't."""

import datetime as dt
from decimal import Decimal

from projectlens.operators.delivery import type_delivery
from projectlens.plans import loads
from projectlens.sources.published import Releases


def test_only_whole_values_are_typed(spark):
    good = {"cost": {"1,234.50": "1234.50", " 7 ": "7.00", "-1234567.8": "-1234567.80", "+0.05": "0.05"},
            "start_date": {"2024-02-29": dt.datetime(2024, 2, 29), " 2024-01-02 03:04:05.000006": dt.datetime(2024, 1, 2, 3, 4, 5, 6)}}
    bad = {"cost": ["", " ", "1,23.0", "12,345,6", "1.234", "1e3", "NaN", "99999999999999999999", "7?", "1 2"],
           "start_date": ["2023-02-29", "2024-1-2", "2024-01-01 24:00:00", "2024-01-01T00:00:00", "yesterday", "2024-01-01?"]}
    rows = [(c, v) for c in good for v in [*good[c], *bad[c], None]]
    frame = spark.createDataFrame([(f" P{i} ", v if c == "cost" else None, v if c == "start_date" else None, "x")
                                   for i, (c, v) in enumerate(rows)], "pid string, cost string, start_date string, other string")
    for (column, text), row in zip(rows, type_delivery("project", frame).collect()):
        expected = good[column].get(text)
        assert row[column] == (Decimal(expected) if isinstance(expected, str) else expected), text
        assert [(b.column_name, b.value) for b in row.bad_values] == ([(column, text)] if text in bad[column] else [])
        assert row.pid.startswith(" P") and row.p_name is None and "progress" not in row


def test_delivery_is_published_with_its_bad_values(spark, scratch):
    people = spark.createDataFrame([("C1", " 1990-01-01 ", "5"), ("C2", "soon", None)], "customerid string, birthday string, age string")
    rows = loads.typed_delivery(spark, {"customer": people}, scratch).collect()
    assert {(r.row_key, r.fields[5], tuple(r.bad_columns)) for r in rows} == {("C1", "1990-01-01", ()), ("C2", None, ("birthday",))}
    released = Releases(spark, scratch)
    assert {(r.customerid, r.age) for r in released.read("customer").collect()} == {("C1", 33), ("C2", None)}
    assert [tuple(r) for r in released.read("bad_values").collect()] == [("customer", "C2", "birthday", "soon")]
