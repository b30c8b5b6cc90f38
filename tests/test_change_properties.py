"""Random small snapshots and change feeds against a plain evaluation of the rules."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from projectlens.model import TASK, TASK_CHANGES
from projectlens.operators import changes as ch

KEYS = ["T1", "T2", "T3", "T4"]
PIDS = ["P1", "P2", None]
STATUS = ["Complete", "complete", "Pending", None]
T0 = dt.datetime(2024, 1, 1)


def task_row(key, pid, status):
    return (key, f"Task {key}", T0, None, status, pid, "E1")


rows = st.tuples(st.sampled_from(KEYS), st.sampled_from(PIDS), st.sampled_from(STATUS))
changes = st.lists(st.tuples(st.integers(1, 30), st.sampled_from(["insert", "update", "delete"]),
                             st.sampled_from(KEYS + ["T9"]), st.sampled_from(PIDS), st.sampled_from(STATUS)),
                   max_size=10)


def expected(base, feed):
    """Last change per key (by seq, duplicates ignored) replaces all rows of the key."""
    latest = {}
    for seq, op, key, pid, status in sorted(set(feed)):
        latest[key] = (op, task_row(key, pid, status))
    out = [r for r in base if r[0] not in latest]
    out += [row for op, row in latest.values() if op != "delete"]
    return out


def make_feed(feed):
    out, seen = [], set()
    for seq, op, key, pid, status in feed:
        if seq in seen:
            continue
        seen.add(seq)
        row = task_row(key, pid, status)
        before = None if op == "insert" else task_row(key, "P1", "Pending")
        after = None if op == "delete" else row
        out.append((seq, op, T0, before, after))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=st.lists(rows, max_size=8), feed=changes)
def test_apply_changes_and_diff_match_plain_rules(spark, base, feed):
    base_rows = [task_row(*r) for r in base]
    feed_rows = make_feed(feed)
    # deliver every change twice, in reverse order
    delivered = feed_rows[::-1] + feed_rows
    task = spark.createDataFrame(base_rows, TASK)
    stream = spark.createDataFrame(delivered, TASK_CHANGES)
    plain_feed = [(s, op, (a or b)[0], (a or b)[5], (a or b)[4]) for s, op, _, b, a in feed_rows]
    want = expected(base_rows, plain_feed)
    got = [tuple(r) for r in ch.apply_changes(task, stream).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    before = collections.defaultdict(collections.Counter)
    after = collections.defaultdict(collections.Counter)
    for r in base_rows:
        before[r[0]][r] += 1
    for r in want:
        after[r[0]][r] += 1
    diff = {}
    for key in set(before) | set(after):
        if before[key] != after[key]:
            diff[key] = "insert" if not before[key] else "delete" if not after[key] else "update"
    assert {r.taskno: r.op for r in ch.snapshot_diff(task, stream).collect()} == diff
