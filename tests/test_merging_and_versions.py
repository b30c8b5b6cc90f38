"""Customer merging and task history on small made-up tables."""

from builders import customer, requirement, tables, task
from projectlens.model import TASK_CHANGES
from projectlens.operators.changes import apply_changes, task_versions
from projectlens.operators.merging import customer_survivors, merge_summary, merged_requirements


def person(cid, phone, email):
    return (*customer(cid)[:8], phone, email)


def test_customers_merge_through_chains_of_contacts(spark):
    t = tables(spark, customer=[person("C2", "1", "a"), person("C10", "2", "a"), person("C3", "2", None),
                                person("C4", " ", "1"), person("C5", " ", ""), person("C4", " ", "1")],
               requirement=[requirement("R1", "C2"), requirement("R2", "C3"), requirement("R2", "C3"),
                            requirement("R3", "C9"), requirement("R4", "C5")])
    survivors = customer_survivors(t)
    moved = merged_requirements(t, survivors)
    assert sorted((r.rid, r.customerid) for r in moved.collect()) == [
        ("R1", "C10"), ("R2", "C10"), ("R2", "C10"), ("R3", "C9"), ("R4", "C5")]
    assert sorted(map(tuple, merge_summary(survivors, moved).collect())) == [
        ("C10", "C10", 3), ("C2", "C10", 3), ("C3", "C10", 3), ("C4", "C4", 0), ("C5", "C5", 1)]


def test_versions_give_the_table_of_every_commit(spark):
    old, new = task("T1", "P1", "E1", "Pending"), task("T1", "P1", "E1", "Complete")
    other = task("T2", "P1", "E1")
    at = old[2]
    feed = [(3, "update", at, old, new), (3, "update", at, old, new), (5, "insert", at, None, other),
            (8, "delete", at, new, None), (9, "insert", at, None, old)]
    changes = spark.createDataFrame(feed, TASK_CHANGES)
    t = tables(spark, task=[old, old, task("T3", "P2", "E2")])
    versions = task_versions(t.task, changes)
    assert versions.count() == 6
    for seq in (1, 3, 5, 8, 9):
        valid = versions.where(f"(valid_from IS NULL OR valid_from <= {seq}) AND (valid_to IS NULL OR valid_to > {seq})")
        want = apply_changes(t.task, changes.where(f"seq <= {seq}"))
        assert sorted(map(str, valid.select(t.task.columns).collect())) == sorted(map(str, want.select(t.task.columns).collect()))
