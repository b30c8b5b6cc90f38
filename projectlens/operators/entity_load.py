"""Loading deliveries of the seven tables row by row into empty tables.

A row loads if it breaks no rule and everything it refers to loads. Parents
are judged before their children. Only managers refer to their own table: a
row there fails as soon as anyone up its chain of managers does, while a loop
of sound managers supports itself. Chains are followed by doubling: each
round, everyone takes over the verdict and the manager of the one they point
to, so a chain of n managers takes about log2(n) rounds.

Most rows share their key with no other and refer to a row that is clearly
there or clearly missing. Bitmaps settle these while they are scanned; only
the rest is shuffled, to be compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from projectlens.functions.bitmap import flag_perhaps
from projectlens.model import LOAD_ORDER, SPECS, Tables
from projectlens.operators.quality import broken_row_rules, sql_row_rules
from projectlens.session import stored


def _flag(rows: DataFrame, values: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: the row's ``column`` is among the distinct ``values``."""
    found = values.select(F.col(column).alias("_value"), F.lit(True).alias(flag))
    return rows.join(found, F.col(column) == F.col("_value"), "left").drop("_value").withColumn(
        flag, F.coalesce(flag, F.lit(False)))


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    return rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)


def _delivered(rows: DataFrame, key: str) -> DataFrame:
    """The distinct ``rows`` with ``_key``: another one has the same key.

    Equal rows have equal keys, so one shuffle by key serves both. Rows
    without a key are spread by all their values.
    """
    apart = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns))
    rows = rows.withColumn("_apart", apart).repartition(key, "_apart").distinct()
    same = F.count(F.lit(1)).over(Window.partitionBy(key, "_apart"))
    return rows.withColumn("_key", F.col(key).isNotNull() & (same > 1)).drop("_apart")


def _missing(rows: DataFrame, column: str, loaded: DataFrame) -> DataFrame:
    """Values of ``column`` that are no loaded key."""
    keys = loaded.toDF(column)
    return rows.where(F.col(column).isNotNull()).select(column).distinct().join(keys, column, "left_anti")


def supported(rows: DataFrame, key: str, reference: str) -> DataFrame:
    """Keys of the largest set of ``rows`` in which every non-null ``reference`` names a member.

    ``rows`` has unique keys.
    """
    broken = _missing(rows, reference, rows.select(key))
    state = stored(_flag(rows.select(key, reference), broken, reference, "fails"), "support")
    failing = state.where("fails").count()
    while failing:
        above = state.select(F.col(key).alias("_key"), F.col(reference).alias("_next"), F.col("fails").alias("_fails"))
        state = stored(state.join(above, F.col(reference) == F.col("_key"), "left").select(
            key, F.when(~F.col("fails"), F.col("_next")).alias(reference),
            (F.col("fails") | F.coalesce("_fails", F.lit(False))).alias("fails")), "support")
        before, failing = failing, state.where("fails").count()
        if failing == before:
            break
    return state.where("NOT fails").select(key)


def _marked(rows: DataFrame, name: str, loaded: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, list[str]]]:
    """The distinct ``rows`` with a column per clash and per reference to another table, and these columns by rule.

    A row is settled if no other can have its key or unique values and each
    reference is surely among the loaded keys or surely not.
    """
    spec = SPECS[name]
    missing = {r.column: (stored(_missing(rows, r.column, loaded[r.parent]), f"missing-{name}"), loaded[r.parent])
               for r in spec.foreign_keys if r.parent != name}
    seen, doubtful = rows, F.col(spec.key).isNull()
    for column in (spec.key, *spec.unique):
        seen = flag_perhaps(seen, column, stored(_repeated(rows, column), f"repeated-{name}"), f"_{column}_repeats")
        doubtful |= F.col(f"_{column}_repeats")
    for column, (values, keys) in missing.items():
        seen = flag_perhaps(seen, column, values, f"_{column}_missing")
        seen = flag_perhaps(seen, column, keys.toDF(column), f"_{column}_loaded")
        doubtful |= F.col(f"_{column}_missing") & F.col(f"_{column}_loaded")
    flags = {"primary_key": ["_key"], "unique": [f"_{c}_repeats" for c in spec.unique],
             "foreign_key": [f"_{c}_missing" for c in missing]}
    settled = seen.where(~doubtful).withColumn("_key", F.lit(False))
    rest = stored(_delivered(seen.where(doubtful).select(*rows.columns), spec.key), f"compared-{name}")
    compared = rest
    for column in spec.unique:
        compared = _flag(compared, _repeated(rest, column), column, f"_{column}_repeats")
    for column, (values, _) in missing.items():
        compared = _flag(compared, values, column, f"_{column}_missing")
    return settled.select(*compared.columns).unionByName(compared), flags


def judge_entities(t: Tables) -> dict[str, DataFrame]:
    """Each table's distinct rows, without derived columns, and the ``reasons`` why a row does not load.

    Every row of a clash of keys, phones or emails fails, whatever else is
    wrong with the others. Null keys and values clash with nothing.
    """
    judged: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        spec = SPECS[name]
        rows = t.get(name).select(*[c for c in spec.columns if c not in spec.derived])
        marked, flags = _marked(rows, name, loaded)
        for reference in spec.foreign_keys:
            if reference.parent == name:
                marked = stored(marked, f"marked-{name}")
                sound = marked.where(F.size(_reasons(name, flags)) == 0)
                keys = supported(sound, spec.key, reference.column)
                marked = _flag(marked, _missing(rows, reference.column, keys), reference.column,
                               f"_{reference.column}_missing")
                flags["foreign_key"].append(f"_{reference.column}_missing")
        judged[name] = stored(marked.select(*rows.columns, _reasons(name, flags).alias("reasons")), f"judged-{name}")
        loaded[name] = judged[name].where(F.size("reasons") == 0).select(spec.key)
    return judged


def _reasons(name: str, flags: dict[str, list[str]]) -> Column:
    """Sorted names of the rules a row breaks, from its values and the ``flags`` columns of each rule."""
    broken = broken_row_rules(name) | {
        rule: F.greatest(*columns, F.lit(False)) for rule, columns in flags.items() if columns}
    names = [F.when(broken[rule], F.lit(rule)).otherwise(F.lit("")) for rule in sorted(broken)]
    return F.array_remove(F.array(*names), "")


def _entity_load_sql() -> str:
    """Rows of each table in turn, judged against the loaded keys of the tables before."""
    parts, answers = [], []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        columns = ", ".join(c for c in spec.columns if c not in spec.derived)
        own = [f"CASE WHEN {condition} THEN '{rule}' END" for rule, condition in sql_row_rules(name)]
        own.append(f"CASE WHEN count({spec.key}) OVER (PARTITION BY {spec.key}) > 1 THEN 'primary_key' END")
        own += [f"CASE WHEN count({c}) OVER (PARTITION BY {c}) > 1 THEN 'unique' END" for c in spec.unique]
        others = [r for r in spec.foreign_keys if r.parent != name]
        own += [f"CASE WHEN {r.column} IS NOT NULL AND {r.column} NOT IN (SELECT {r.parent_column} FROM {r.parent}_loaded) "
                "THEN 'foreign_key' END" for r in others]
        parts.append(f"{name}_rows AS (SELECT DISTINCT {columns} FROM pm_{name})")
        parts.append(f"{name}_own AS (SELECT *, list_filter([{', '.join(own)}], lambda x: x IS NOT NULL) AS own FROM {name}_rows)")
        known = f"{name}_own"
        for r in spec.foreign_keys:
            if r.parent == name:
                parts.append(f"{name}_sound AS (SELECT {spec.key}, {r.column} FROM {name}_own WHERE len(own) = 0)")
                parts.append(
                    f"{name}_failing AS (SELECT {spec.key} FROM {name}_sound WHERE {r.column} IS NOT NULL "
                    f"AND {r.column} NOT IN (SELECT {spec.key} FROM {name}_sound) "
                    f"UNION SELECT s.{spec.key} FROM {name}_sound s JOIN {name}_failing f ON s.{r.column} = f.{spec.key})")
                parts.append(
                    f"{name}_linked AS (SELECT * REPLACE (CASE WHEN {r.column} IS NOT NULL AND {r.column} NOT IN "
                    f"(SELECT {spec.key} FROM {name}_sound WHERE {spec.key} NOT IN (SELECT {spec.key} FROM {name}_failing)) "
                    f"THEN list_append(own, 'foreign_key') ELSE own END AS own) FROM {name}_own)")
                known = f"{name}_linked"
        parts.append(f"{name}_loaded AS (SELECT {spec.key} FROM {known} WHERE len(own) = 0)")
        answers.append(f"SELECT '{name}' AS table_name, {spec.key} AS row_key, len(own) = 0 AS loaded, "
                       f"list_sort(list_distinct(own)) AS reasons FROM {known}")
    return "WITH RECURSIVE " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(answers)


ENTITY_LOAD_SQL = _entity_load_sql()
