"""Integrity rules as validation jobs.

Parquet tables enforce no keys, references or value rules, so each rule is a
job that returns its violations as (table_name, rule, column_name, row_key,
value), all text. Row-level rules (required values, lengths, allowed
values) are evaluated together in one pass per table by exploding an array
of candidate violations; keys and uniqueness are aggregations; references
are values that occur in the child and not in the parent, found by grouping
both together.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from projectlens.functions.bitmap import perhaps_among
from projectlens.model import GENDERS, LOAD_ORDER, SPECS, VIOLATION, Tables
from projectlens.session import stored

DEFAULT_CUTOFF = dt.datetime(2020, 1, 1)
ROW_RULES = ("not_null", "length", "domain")


def _violation(rule: str, column: str, value: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                    value.cast("string").alias("value"))


def _row_rule_candidates(name: str, rules: tuple[str, ...]) -> list[Column]:
    """One nullable struct per (rule, column) that is set only when violated."""
    spec = SPECS[name]
    out: list[Column] = []
    for c in spec.columns:
        col = F.col(c)
        if "not_null" in rules and c in spec.required:
            out.append(F.when(col.isNull(), _violation("not_null", c, F.lit(None))))
        if "length" in rules and c in spec.lengths:
            out.append(F.when(F.length(F.rtrim(col)) > spec.lengths[c], _violation("length", c, col)))
        if "domain" in rules and spec.person and c == "gender":
            out.append(F.when(~col.isin(*GENDERS), _violation("domain", c, col)))
        if "domain" in rules and spec.person and c == "birthday":
            out.append(F.when(col < F.lit("0001-01-01").cast("date"),
                              _violation("domain", c, F.date_format(col, "yyyy-MM-dd"))))
    return out


def broken_row_rules(name: str) -> dict[str, Column]:
    """For each row-level rule of table ``name``, whether a row breaks it."""
    candidates = {rule: _row_rule_candidates(name, (rule,)) for rule in ROW_RULES}
    return {rule: F.coalesce(*found).isNotNull() for rule, found in candidates.items() if found}


def row_rule_violations(df: DataFrame, name: str, rules: tuple[str, ...] = ROW_RULES) -> DataFrame:
    """Violations of the row-level rules of table ``name``, in one pass over ``df``."""
    spec = SPECS[name]
    candidates = _row_rule_candidates(name, rules)
    if not candidates:
        return df.sparkSession.createDataFrame([], VIOLATION)
    found = F.filter(F.array(*candidates), lambda v: v.isNotNull())
    # Sound rows leave before an array is built for each.
    return (df.where(F.coalesce(*candidates).isNotNull())
            .select(F.col(spec.key).cast("string").alias("row_key"), found.alias("v"))
            .select(F.explode("v").alias("v"), "row_key")
            .select(F.lit(name).alias("table_name"), "v.rule", "v.column_name", "row_key", "v.value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(t: Tables) -> DataFrame:
    return _union([row_rule_violations(t.get(n), n, ("not_null",)) for n in LOAD_ORDER])


def check_length(t: Tables) -> DataFrame:
    return _union([row_rule_violations(t.get(n), n, ("length",)) for n in LOAD_ORDER])


def check_domain(t: Tables) -> DataFrame:
    return _union([row_rule_violations(t.get(n), n, ("domain",)) for n in ("customer", "employee")])


def primary_key_violations(df: DataFrame, name: str) -> DataFrame:
    """Key values held by two or more rows (with the count), and rows without a key."""
    key = SPECS[name].key
    repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .select(F.col(key).alias("row_key"), F.col("n").cast("string").alias("value")))
    missing = df.filter(F.col(key).isNull()).select(F.lit(None).cast("string").alias("row_key"),
                                                    F.lit(None).cast("string").alias("value"))
    return (repeated.unionByName(missing)
            .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.lit(key).alias("column_name"), "row_key", "value"))


def check_primary_key(t: Tables) -> DataFrame:
    return _union([primary_key_violations(t.get(n), n) for n in LOAD_ORDER])


def unique_violations(df: DataFrame, name: str) -> DataFrame:
    """Rows whose value of a unique column is held by two or more rows of the table."""
    spec = SPECS[name]
    parts = []
    for c in spec.unique:
        repeated = (df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") > 1).select(c))
        parts.append(df.select(spec.key, c).join(repeated, c)
                     .select(F.lit(name).alias("table_name"), F.lit("unique").alias("rule"),
                             F.lit(c).alias("column_name"), F.col(spec.key).alias("row_key"),
                             F.col(c).alias("value")))
    return _union(parts)


def check_unique(t: Tables) -> DataFrame:
    return _union([unique_violations(t.get(n), n) for n in ("customer", "employee")])


def _without_parent(references: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct values of the one column of ``references`` that ``keys`` does not hold, nulls left out.

    One aggregation of both sides together: a task holds each value once and
    sorts nothing.
    """
    held = references.toDF("_ref").withColumn("_held", F.lit(False)).union(keys.withColumn("_held", F.lit(True)))
    return (held.where(F.col("_ref").isNotNull()).groupBy("_ref").agg(F.max("_held").alias("_held"))
            .where("NOT _held").select("_ref"))


def foreign_key_violations(t: Tables, name: str) -> list[DataFrame]:
    spec = SPECS[name]
    child = t.get(name)
    parts = []
    for fk in spec.foreign_keys:
        # Missing values are found among the distinct references first. A bitmap
        # of them leaves out nearly all sound child rows while they are scanned,
        # so only the few others are shuffled by reference. (A semi-join would be
        # moved in front of the bitmap.)
        missing = stored(_without_parent(child.select(fk.column), t.get(fk.parent).select(fk.parent_column)),
                         f"orphans-{name}")
        rows = child.select(F.col(spec.key).alias("row_key"), F.col(fk.column).alias("_ref"))
        orphans = perhaps_among(rows, "_ref", missing).join(missing.hint("merge"), "_ref")
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                    F.lit(fk.column).alias("column_name"), "row_key",
                                    F.col("_ref").alias("value")))
    return parts


def check_foreign_keys(t: Tables) -> DataFrame:
    return _union([p for n in LOAD_ORDER for p in foreign_key_violations(t, n)])


def check_delete_restrict(t: Tables, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Task rows that would point at a project removed by archiving projects ended before ``cutoff``.

    A project id is removed only when every one of its rows ends before the
    cutoff; there is no cascade, so each such task blocks the deletion.
    """
    removed = (t.project.groupBy("pid").agg(F.max("end_date").alias("last_end"))
               .filter(F.col("last_end") < F.lit(cutoff).cast("timestamp_ntz")).select("pid"))
    return (t.task.select("taskno", "pid").join(removed, "pid", "left_semi")
            .select(F.lit("task").alias("table_name"), F.lit("restrict").alias("rule"),
                    F.lit("pid").alias("column_name"), F.col("taskno").alias("row_key"),
                    F.col("pid").alias("value")))


def all_violations(t: Tables, keyed: Tables | None = None) -> DataFrame:
    """Every rule over every table (row rules in one pass per table).

    ``keyed`` can give the same rows before columns were derived: no key,
    reference or unique value is derived, so these rules can do without.
    """
    keyed = keyed or t
    parts = []
    for n in LOAD_ORDER:
        parts.append(row_rule_violations(t.get(n), n))
        parts.append(primary_key_violations(keyed.get(n), n))
        if SPECS[n].unique:
            parts.append(unique_violations(keyed.get(n), n))
        parts.extend(foreign_key_violations(keyed, n))
    return _union(parts)


def persisted(t: Tables) -> Tables:
    """The tables cached once, so that several rules share a single read of each."""
    return Tables(**{n: t.get(n).persist(StorageLevel.MEMORY_AND_DISK) for n in LOAD_ORDER})


def unpersist(t: Tables) -> None:
    for n in LOAD_ORDER:
        t.get(n).unpersist()


def violation_counts(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))


# ---------------------------------------------------------------- SQL stating each result (checked in DuckDB by the tests)

def sql_row_rules(name: str) -> list[tuple[str, str]]:
    """(rule, condition that a row breaks it) for every row-level rule of a table."""
    spec = SPECS[name]
    out = [("not_null", f"{c} IS NULL") for c in spec.required]
    out += [("length", f"length(rtrim({c})) > {n}") for c, n in spec.lengths.items()]
    if spec.person:
        out += [("domain", "gender NOT IN ('Male', 'Female', 'Trans')"), ("domain", "birthday < DATE '0001-01-01'")]
    return out


def _sql_row_rules(name: str, rules: tuple[str, ...]) -> list[str]:
    spec = SPECS[name]
    table = f"pm_{name}"
    key = spec.key
    out = []
    for c in spec.columns:
        if "not_null" in rules and c in spec.required:
            out.append(f"SELECT '{name}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                       f"CAST({key} AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value "
                       f"FROM {table} WHERE {c} IS NULL")
        if "length" in rules and c in spec.lengths:
            out.append(f"SELECT '{name}', 'length', '{c}', CAST({key} AS VARCHAR), {c} "
                       f"FROM {table} WHERE length(rtrim({c})) > {spec.lengths[c]}")
        if "domain" in rules and spec.person and c == "gender":
            out.append(f"SELECT '{name}', 'domain', 'gender', {key}, gender FROM {table} "
                       f"WHERE gender NOT IN ('Male', 'Female', 'Trans')")
        if "domain" in rules and spec.person and c == "birthday":
            out.append(f"SELECT '{name}', 'domain', 'birthday', {key}, strftime(birthday, '%Y-%m-%d') "
                       f"FROM {table} WHERE birthday < DATE '0001-01-01'")
    return out


def _sql_primary_key(name: str) -> list[str]:
    key = SPECS[name].key
    table = f"pm_{name}"
    return [f"SELECT '{name}', 'primary_key', '{key}', {key}, CAST(count(*) AS VARCHAR) FROM {table} "
            f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1",
            f"SELECT '{name}', 'primary_key', '{key}', NULL, NULL FROM {table} WHERE {key} IS NULL"]


def _sql_unique(name: str) -> list[str]:
    spec = SPECS[name]
    table = f"pm_{name}"
    return [f"SELECT '{name}', 'unique', '{c}', {spec.key}, {c} FROM {table} WHERE {c} IN "
            f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
            for c in spec.unique]


def _sql_foreign_keys(name: str) -> list[str]:
    spec = SPECS[name]
    return [f"SELECT '{name}', 'foreign_key', '{fk.column}', {spec.key}, {fk.column} FROM pm_{name} c "
            f"WHERE {fk.column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM pm_{fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
            for fk in spec.foreign_keys]


def _first_named(parts: list[str]) -> str:
    """UNION ALL of the parts, the first one naming the five output columns."""
    head = ("SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule, "
            "CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS row_key, "
            "CAST(NULL AS VARCHAR) AS value WHERE false")
    return "\nUNION ALL\n".join([head, *parts])


CHECK_NOT_NULL_SQL = _first_named([p for n in LOAD_ORDER for p in _sql_row_rules(n, ("not_null",))])
CHECK_LENGTH_SQL = _first_named([p for n in LOAD_ORDER for p in _sql_row_rules(n, ("length",))])
CHECK_DOMAIN_SQL = _first_named([p for n in ("customer", "employee") for p in _sql_row_rules(n, ("domain",))])
CHECK_PRIMARY_KEY_SQL = _first_named([p for n in LOAD_ORDER for p in _sql_primary_key(n)])
CHECK_UNIQUE_SQL = _first_named([p for n in ("customer", "employee") for p in _sql_unique(n)])
CHECK_FOREIGN_KEYS_SQL = _first_named([p for n in LOAD_ORDER for p in _sql_foreign_keys(n)])
VALIDATE_ALL_TABLES_SQL = "\nUNION ALL\n".join([CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_UNIQUE_SQL,
                                                CHECK_FOREIGN_KEYS_SQL, CHECK_DOMAIN_SQL, CHECK_LENGTH_SQL])
CHECK_DELETE_RESTRICT_SQL = """
SELECT 'task' AS table_name, 'restrict' AS rule, 'pid' AS column_name, t.taskno AS row_key, t.pid AS value
FROM pm_task t
WHERE t.pid IN (SELECT pid FROM pm_project GROUP BY pid
                HAVING max(end_date) < TIMESTAMP '2020-01-01 00:00:00')
"""
