"""The data model: the seven entity tables, their schemas and their rules.

Everything the integrity checks need (keys, required columns, length limits,
references, allowed values) is stated here once as data, so checks, loads
and reports agree on one definition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S = T.StringType()
MONEY = T.DecimalType(19, 2)
PERCENT = T.DecimalType(5, 2)
NTZ = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


COMPANY = _struct(("cid", S), ("c_name", S), ("country", S), ("city", S), ("address", S), ("type", S))
DEPARTMENT = _struct(("did", S), ("d_name", S), ("cid", S))
CUSTOMER = _struct(("customerid", S), ("first_name", S), ("last_name", S), ("nationality", S),
                   ("gender", S), ("birthday", T.DateType()), ("age", T.IntegerType()), ("job", S),
                   ("phone_number", S), ("email", S))
REQUIREMENT = _struct(("rid", S), ("requirement", S), ("fund", MONEY), ("customerid", S))
PROJECT = _struct(("pid", S), ("p_name", S), ("cost", MONEY), ("rid", S), ("start_date", NTZ),
                  ("end_date", NTZ), ("progress", PERCENT))
EMPLOYEE = _struct(("eid", S), ("first_name", S), ("last_name", S), ("nationality", S), ("gender", S),
                   ("birthday", T.DateType()), ("age", T.IntegerType()), ("job", S), ("salary", MONEY),
                   ("manager", S), ("phone_number", S), ("email", S), ("did", S))
TASK = _struct(("taskno", S), ("t_name", S), ("accepttime", NTZ), ("finishtime", NTZ), ("status", S),
               ("pid", S), ("eid", S))

# Change feed of task rows: commit sequence, operation and row images.
TASK_CHANGES = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("op", S, True),
    T.StructField("changed_at", NTZ, True),
    T.StructField("before", TASK, True),
    T.StructField("after", TASK, True),
])

# Raw task lines as loads deliver them: all text, in numbered batches.
TASK_INTAKE = _struct(("batch_id", S), ("line_no", T.LongType()), ("taskno", S), ("t_name", S),
                      ("accepttime", S), ("finishtime", S), ("status", S), ("pid", S), ("eid", S))

LOOKUP_REQUESTS = _struct(("request_id", T.LongType()), ("report", S), ("identifier", S))

# Violations of integrity rules, one row per offending (row, column).
VIOLATION = _struct(("table_name", S), ("rule", S), ("column_name", S), ("row_key", S), ("value", S))

# Allowed gender values for people (customers and employees).
GENDERS = ("Male", "Female", "Trans")
# The status text that counts a task as done; compared exactly.
COMPLETE = "Complete"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    file: str
    schema: T.StructType
    key: str
    nullable: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[str, ...] = ()
    person: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable and c not in self.derived]


# Length limits in characters (after trailing spaces are removed).
_PERSON_LENGTHS = {"first_name": 50, "last_name": 50, "nationality": 50, "gender": 50, "job": 50,
                   "phone_number": 10, "email": 50}

SPECS: dict[str, TableSpec] = {
    "company": TableSpec(
        "company", "pm_company", COMPANY, "cid",
        lengths={"cid": 10, "c_name": 50, "country": 50, "city": 50, "address": 20, "type": 30}),
    "department": TableSpec(
        "department", "pm_department", DEPARTMENT, "did",
        lengths={"did": 10, "d_name": 50, "cid": 10},
        foreign_keys=(ForeignKey("cid", "company", "cid"),)),
    "customer": TableSpec(
        "customer", "pm_customer", CUSTOMER, "customerid", derived=("age",),
        lengths={"customerid": 10, **_PERSON_LENGTHS},
        unique=("phone_number", "email"), person=True),
    "requirement": TableSpec(
        "requirement", "pm_requirement", REQUIREMENT, "rid",
        lengths={"rid": 10, "customerid": 10},
        foreign_keys=(ForeignKey("customerid", "customer", "customerid"),)),
    "project": TableSpec(
        "project", "pm_project", PROJECT, "pid", derived=("progress",),
        lengths={"pid": 10, "p_name": 50, "rid": 10},
        foreign_keys=(ForeignKey("rid", "requirement", "rid"),)),
    "employee": TableSpec(
        "employee", "pm_employee", EMPLOYEE, "eid", nullable=("manager",), derived=("age",),
        lengths={"eid": 10, **_PERSON_LENGTHS, "manager": 10, "did": 10},
        foreign_keys=(ForeignKey("did", "department", "did"), ForeignKey("manager", "employee", "eid")),
        unique=("phone_number", "email"), person=True),
    "task": TableSpec(
        "task", "pm_task", TASK, "taskno", nullable=("finishtime",),
        lengths={"taskno": 10, "t_name": 50, "status": 20, "pid": 10, "eid": 10},
        foreign_keys=(ForeignKey("pid", "project", "pid"), ForeignKey("eid", "employee", "eid"))),
}

# Parents before children: the order loads must write in.
LOAD_ORDER = ("company", "department", "customer", "requirement", "project", "employee", "task")


class Tables:
    """The seven entity tables as DataFrames.

    Tables can be given directly or produced on first use by ``loader`` (a
    function of the table name), so a job only reads the tables it touches.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(LOAD_ORDER)
        if unknown:
            raise TypeError(f"unknown tables {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)
        self._shared: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in LOAD_ORDER:
            raise KeyError(name)
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.get(name)
        except KeyError as exc:
            raise AttributeError(name) from exc

    def shared(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """What ``make`` works out from these tables; made once and used by all that ask for ``name``."""
        if name not in self._shared:
            self._shared[name] = make()
        return self._shared[name]

    def known(self, name: str) -> DataFrame | None:
        """What ``shared`` made under ``name``, if it has been made."""
        return self._shared.get(name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced; the others are shared (and still lazy)."""
        out = Tables(self._loader, **self._frames)
        out._frames.update(frames)
        return out
