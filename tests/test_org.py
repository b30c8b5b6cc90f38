"""Reporting graph on a small graph built here, against a plain breadth-first walk."""

from collections import deque

from builders import employee, project, tables, task
from projectlens.operators import org

# made-up reporting lines: a chain, a self-managed employee, a 3-loop with a tail,
# a missing manager and a duplicated key with two managers
EDGES = [("E1", None), ("E2", "E1"), ("E3", "E2"), ("E4", "E3"), ("E9", "E9"),
         ("L1", "L2"), ("L2", "L3"), ("L3", "L1"), ("T1", "L1"), ("X1", "E404"),
         ("D1", "E1"), ("D1", "E3")]


def brute_closure():
    ids = {e for e, _ in EDGES}
    out = {}
    for e, m in EDGES:
        if m in ids:
            out.setdefault(e, set()).add(m)
    pairs = {}
    for start in ids:
        seen = {}
        todo = deque((m, 1) for m in out.get(start, ()))
        while todo:
            node, d = todo.popleft()
            if node in seen:
                continue
            seen[node] = d
            todo.extend((n, d + 1) for n in out.get(node, ()))
        for node, d in seen.items():
            pairs[(node, start)] = d
    return pairs


def graph(spark):
    return tables(spark, employee=[employee(e, manager=m) for e, m in EDGES], project=[project("P1"), project("P2")],
                  task=[task("T1", "P1", "E4"), task("T2", "P2", "E3"), task("T3", "P1", "E3")])


def test_closure_matches_walk(spark):
    t = graph(spark)
    got = {(r.manager_id, r.employee_id): r.depth for r in org.manager_chain_closure(t).collect()}
    assert got == brute_closure()


def test_cycles(spark):
    got = {r.eid: r.cycle_length for r in org.manager_cycles(graph(spark)).collect()}
    assert got == {"E9": 1, "L1": 3, "L2": 3, "L3": 3}


def test_depth_and_roots(spark):
    got = {r.eid: (r.root_id, r.depth) for r in org.org_depth(graph(spark)).collect()}
    assert got["E1"] == ("E1", 0)
    assert got["E4"] == ("E1", 3)
    assert got["X1"] == ("X1", 0)       # its manager names no employee
    assert got["D1"] == ("E1", 1)       # shortest of its two chains
    assert got["T1"] == (None, None)    # only a loop ahead
    assert got["E9"] == (None, None)


def test_rollup(spark):
    got = {r.manager_id: tuple(r)[1:] for r in org.org_rollup(graph(spark)).collect()}
    assert got["E1"] == (2, 4, 3, 2)    # direct E2, D1; all E2, E3, E4, D1; tasks of E3, E4
    assert got["E9"] == (1, 0, 0, 0)
    assert got["L1"] == (2, 3, 0, 0)
