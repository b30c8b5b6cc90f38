"""Typing text deliveries of the seven tables.

Every value gets the type its column is declared with. Surrounding spaces and
the commas between thousands don't matter; text that is no value of the type
becomes null and is reported as a bad value. Text columns are taken as they
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.model import SPECS

_DATE = r"\d{4}-\d{2}-\d{2}"
_WHOLE = r"[+-]?(\d+|\d{1,3}(,\d{3})+)"


def _shape(dt: T.DataType) -> str:
    """What text of a type looks like."""
    if isinstance(dt, T.DateType):
        return _DATE
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return _DATE + r"( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?"
    if isinstance(dt, T.DecimalType):
        return _WHOLE + rf"(\.\d{{1,{dt.scale}}})?"
    if isinstance(dt, T.IntegralType):
        return _WHOLE
    raise TypeError(f"no text form for {dt.simpleString()}")


def typed_value(text: Column, dt: T.DataType) -> Column:
    """``text`` as a value of the type, null where it isn't wholly one."""
    if isinstance(dt, T.StringType):
        return text
    bare = F.regexp_replace(text, r"^\s+|\s+$", "")
    number = isinstance(dt, (T.DecimalType, T.IntegralType))
    return F.when(bare.rlike(f"^(?:{_shape(dt)})$"), (F.replace(bare, F.lit(","), F.lit("")) if number else bare).try_cast(dt))


def type_delivery(name: str, delivered: DataFrame) -> DataFrame:
    """Rows of table ``name`` delivered as text, typed, with their ``bad_values`` (column_name, value).

    Columns are found by name. Derived columns are left out; others that were
    not delivered are null, and columns the table doesn't have are ignored.
    """
    fields = [f for f in SPECS[name].schema.fields if f.name not in SPECS[name].derived]
    raw = {f.name: F.col(f.name) if f.name in delivered.columns else F.lit(None).cast("string") for f in fields}
    values = {f.name: typed_value(raw[f.name], f.dataType) for f in fields}
    bad = [F.when(raw[c].isNotNull() & values[c].isNull(), F.struct(F.lit(c).alias("column_name"), raw[c].alias("value")))
           for c in raw]
    return delivered.select(*[values[c].alias(c) for c in values], F.array_compact(F.array(*bad)).alias("bad_values"))
