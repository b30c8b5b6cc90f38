"""Column expressions shared by the reports, checks and loads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from projectlens.model import COMPLETE


class _All:
    """Sentinel for an omitted search argument: the report covers every row."""

    def __repr__(self) -> str:
        return "ALL"


ALL = _All()

# Backslash handling in search text: a backslash makes the next character
# literal. Spark's LIKE only accepts an escape before '\', '%' or '_', so an
# escaped ordinary character is replaced by the character itself.
_ESCAPE_FIX = r"(\\[\\%_])|\\(.)"


def contains_pattern(q: str) -> str:
    """LIKE pattern for "contains q", keeping % and _ in q as wildcards."""
    return re.sub(_ESCAPE_FIX, lambda m: m.group(1) or m.group(2), f"%{q}%", flags=re.S)


def contains_pattern_col(q: Column) -> Column:
    """Column form of :func:`contains_pattern` for a column of search texts."""
    return F.regexp_replace(F.concat(F.lit("%"), q, F.lit("%")), _ESCAPE_FIX, "$1$2")


def name_contains(name: Column, q) -> Column:
    """Case-insensitive "name contains q"; None matches nothing."""
    if q is None:
        return F.lit(False)
    return name.ilike(contains_pattern(q))


def id_or_name(id_col: Column, name: Column, q) -> Column:
    """The entity matcher: exact (case-sensitive) id, or name containing q."""
    if q is ALL:
        return F.lit(True)
    if q is None:
        return F.lit(False)
    return (id_col == F.lit(q)) | name_contains(name, q)


def exact(col: Column, value) -> Column:
    """Exact key match; ALL keeps every row and None none."""
    if value is ALL:
        return F.lit(True)
    if value is None:
        return F.lit(False)
    return col == F.lit(value)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; a missing part counts as empty."""
    return F.concat_ws("", first, F.lit(" "), last)


def full_name_strict(first: Column, last: Column) -> Column:
    """First and last name joined by a space; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


IN_TIME = "In Time"
OVER_TIME = "Over Time"
OVERTIME = "Overtime"


def deadline_label(finish: Column, deadline: Column, late: str = OVER_TIME) -> Column:
    """'In Time' when the task finished at or before the deadline, else ``late``.

    An unfinished task (null finish time) is late.
    """
    return F.when(finish <= deadline, F.lit(IN_TIME)).otherwise(F.lit(late))


def is_complete(status: Column) -> Column:
    """True only for the exact status text 'Complete'."""
    return F.coalesce(status == F.lit(COMPLETE), F.lit(False))


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def _anniversary_md(origin: Column, in_year: Column) -> Column:
    """Month-day of the anniversary of ``origin`` in ``in_year``; 29 February
    moves to 1 March in common years."""
    md = _month_day(origin)
    return F.when((md == 229) & ~_is_leap(in_year), F.lit(301)).otherwise(md)


def whole_years(birthday: Column, as_of: Column) -> Column:
    """Completed years from ``birthday`` to ``as_of`` (negative for future dates).

    For a birthday on or before ``as_of``: the largest n with birthday + n
    years <= as_of. For a later birthday: minus the largest n with as_of + n
    years <= birthday. A 29 February date has its anniversary on 1 March in
    common years. Null when either date is null.
    """
    yb, ya = F.year(birthday), F.year(as_of)
    past = (ya - yb) - F.when(_month_day(as_of) < _anniversary_md(birthday, ya), 1).otherwise(0)
    future = (yb - ya) - F.when(_month_day(birthday) < _anniversary_md(as_of, yb), 1).otherwise(0)
    return F.when(birthday <= as_of, past).when(birthday > as_of, -future).cast("int")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two decimals; 0.00 when whole is 0.

    Computed on integers ((20000 * part + whole) div (2 * whole) hundredths),
    so the rounding is exact for any count.
    """
    p, w = part.cast("long"), whole.cast("long")
    scaled = p * 20000 + w
    # scaled - (scaled mod 2w) is 2w * hundredths, so dividing by 200w is exact.
    numerator = (scaled - F.pmod(scaled, w * 2)).cast("decimal(20,0)")
    value = numerator / (w * 200).cast("decimal(20,0)")
    return F.when(w > 0, value).otherwise(F.lit(0)).cast("decimal(5,2)")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, from microsecond differences."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)
