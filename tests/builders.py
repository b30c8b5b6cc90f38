"""Small entity tables built row by row for tests (made-up data)."""

import datetime as dt
from decimal import Decimal

from projectlens.model import SPECS, Tables

D = Decimal
T0 = dt.datetime(2024, 1, 1)


def tables(spark, **rows):
    frames = {}
    for name, spec in SPECS.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), spec.schema)
    return Tables(**frames)


def company(cid, name="Acme"):
    return (cid, name, "Land", "Town", "1 Road", "Inc")


def department(did, cid):
    return (did, f"Dept {did}", cid)


def employee(eid, first="Ann", last="Lee", manager=None, did="D1", job="Dev"):
    return (eid, first, last, "X", "Female", dt.date(1990, 1, 1), None, job, D("1000.00"), manager,
            "0123456789", f"{eid}@x.test", did)


def customer(cid, first="Cy", last="Cruz"):
    return (cid, first, last, "X", "Male", dt.date(1980, 5, 5), None, "Buyer", "0000000000", f"{cid}@c.test")


def requirement(rid, cust, fund="1000.00"):
    return (rid, "Need things", D(fund) if fund is not None else None, cust)


def project(pid, rid="R1", cost="100.00", end=dt.datetime(2024, 6, 30), progress="0.00"):
    return (pid, f"Project {pid}", D(cost), rid, dt.datetime(2024, 1, 1), end, D(progress))


def task(no, pid, eid, status="Complete", finish=dt.datetime(2024, 2, 1)):
    return (no, f"Task {no}", T0, finish, status, pid, eid)
