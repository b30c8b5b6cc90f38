"""Column expressions on small rows built here, including awkward values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from projectlens.functions.bitmap import perhaps_among
from projectlens.functions.expressions import (ALL, contains_pattern, deadline_label, id_or_name, OVERTIME,
                                               percent, whole_years)


def test_whole_years_leap_day_and_future(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2023, 2, 28), 22),
            (dt.date(2000, 2, 29), dt.date(2023, 3, 1), 23),
            (dt.date(2000, 2, 29), dt.date(2024, 2, 29), 24),
            (dt.date(2030, 6, 1), dt.date(2024, 7, 1), -5),
            (dt.date(2030, 7, 1), dt.date(2024, 7, 1), -6),
            (dt.date(1990, 12, 31), dt.date(2023, 1, 1), 32),
            (dt.date(2024, 2, 29), dt.date(2024, 2, 28), 0),
            (dt.date(2023, 3, 1), dt.date(2020, 2, 29), -3),
            (None, dt.date(2023, 2, 28), None)]
    df = spark.createDataFrame(rows, "b date, a date, want int")
    got = df.select(whole_years(F.col("b"), F.col("a")).alias("age"), "want").collect()
    assert [r.age for r in got] == [r.want for r in got]


def test_percent_rounds_half_up_exactly(spark):
    rows = [(1, 3), (2, 3), (1, 32), (23, 160), (5, 5), (0, 0), (0, 7), (1, 8)]
    df = spark.createDataFrame(rows, "c long, n long")
    got = [r.p for r in df.select(percent(F.col("c"), F.col("n")).alias("p")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("3.13"), Decimal("14.38"), Decimal("100.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("12.50")]


def test_contains_pattern_backslashes():
    assert contains_pattern("a_n") == "%a_n%"
    assert contains_pattern(r"a\nn") == "%ann%"
    assert contains_pattern("\\") == "%\\%"
    assert contains_pattern(r"50\%") == r"%50\%%"


def test_name_search_semantics(spark):
    # made-up names for the test
    df = spark.createDataFrame([("E1", "Ann Lee"), ("E2", "Bo 50% Off"), ("E3", None)], "id string, name string")

    def hits(q):
        return sorted(r.id for r in df.filter(id_or_name(F.col("id"), F.col("name"), q)).collect())

    assert hits("aNN") == ["E1"]
    assert hits("a_n") == ["E1"]
    assert hits(r"a\nn") == ["E1"]
    assert hits("") == ["E1", "E2"]
    assert hits("%") == ["E1", "E2"]
    assert hits(None) == []
    assert hits("e1") == []
    assert hits("E3") == ["E3"]
    assert hits(r"50\%") == ["E2"]
    assert hits(ALL) == ["E1", "E2", "E3"]


def test_deadline_label_boundaries(spark):
    end = dt.datetime(2024, 1, 31, 23, 59, 59)
    rows = [(end, end), (end + dt.timedelta(microseconds=1), end), (None, end)]
    df = spark.createDataFrame(rows, "f timestamp_ntz, e timestamp_ntz")
    got = [r.x for r in df.select(deadline_label(F.col("f"), F.col("e")).alias("x")).collect()]
    assert got == ["In Time", "Over Time", "Over Time"]
    got = [r.x for r in df.select(deadline_label(F.col("f"), F.col("e"), OVERTIME).alias("x")).collect()]
    assert got == ["In Time", "Overtime", "Overtime"]


def test_bitmap_keeps_all_matches_and_few_others(spark):
    rows = spark.range(200_000).selectExpr("concat('T', id) AS taskno", "id AS other").unionByName(
        spark.createDataFrame([(None, 1)], "taskno string, other long"))
    named = rows.where("other % 1000 = 7 OR other = 1")
    kept = perhaps_among(rows, "taskno", named)
    assert kept.columns == rows.columns
    assert kept.join(named.dropna(), ["taskno", "other"], "left_semi").count() == named.dropna().count() == 201
    assert kept.count() < 250
    assert perhaps_among(rows, "taskno", named.limit(0)).count() == 0
