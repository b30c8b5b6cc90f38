"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to password-like names, access keys and long hex
runs. Further long strings are judged by two character Markov models, one of
random strings and one of ordinary identifiers, trained from labelled samples:
a string is reported when its mean log-likelihood ratio exceeds ``LEAST_RATIO``.

Built from SQL functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from projectlens.llm.columns import let

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
STRING = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_VALUE = 6
LEAST_RATIO = 0.5
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "array<struct<start: int, kind: int, name: string, end: int, value: string>>"


def spans(text: Column, pattern: str, kind: int, name: str) -> Column:
    """Leftmost matches that do not overlap, with their place in characters."""
    def place(between: Column) -> Column:
        def step(done: Column, value: Column) -> Column:
            start = done["at"] + F.length(F.get(between, F.size(done["found"])))
            end = start + F.length(value)
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), F.lit(name).alias("name"),
                            end.alias("end"), value.alias("value"))
            return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
        return F.aggregate(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), begin, step, lambda done: done["found"])

    return F.when(text.rlike(pattern), let(F.split(text, pattern), place)).otherwise(F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms: kind 0 ``assign``, 1 ``access``, 2 ``hex``."""
    assigned = F.filter(spans(text, ASSIGN, 0, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= LEAST_VALUE)
    return F.concat(assigned, spans(text, ACCESS, 1, "access"), spans(text, HEX, 2, "hex"))


def labelled_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", most_rows: int = 4000) -> DataFrame:
    """Samples (value, random) from at most ``most_rows`` documents, picked by a
    hash of their key: values of known secrets, and words of letters only."""
    picked = docs.select(F.col(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(most_rows).distinct()
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).join(picked, "key")
    found = texts.select(F.explode(known_secrets(F.col("text"))).alias("s"))
    value = F.when(F.col("s.kind") == 0, F.regexp_extract("s.value", ASSIGN, 1)).otherwise(F.col("s.value"))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{6,}"), F.lit(0))).alias("value"))
    return found.select(value.alias("value"), F.lit(True).alias("random")).union(
        words.select("value", F.lit(False).alias("random")))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of signs, row by row."""
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
    counts = {r.pair: (r.random, r.ordinary) for r in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
              .groupBy("pair").agg(F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary"))
              .collect()}
    ratios = []
    for first in SIGNS:
        row = [counts.get(first + second, (0, 0)) for second in SIGNS]
        random, ordinary = (sum(c[i] for c in row) + 0.5 * len(SIGNS) for i in (0, 1))
        ratios += [math.log((r + 0.5) / random) - math.log((o + 0.5) / ordinary) for r, o in row]
    return ratios


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Every row of ``docs`` (all columns but the text in ``others``) with its
    ``secrets``: spans sorted by start, then kind; kind 3 ``random`` holds the
    strings only the Markov models found, which never overlap a known form.
    Places count characters from 0, the end exclusive. Null texts are empty.
    """
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    signs = F.lit(SIGNS)

    def looks_random(value: Column) -> Column:
        at = lambda i: F.instr(signs, F.substring(value, i, F.lit(1))) - 1
        total = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                            lambda done, i: done + F.get(F.col("ratios"), at(i) * len(SIGNS) + at(i + 1)))
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (total / (F.length(value) - 1) > LEAST_RATIO)

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("others"), F.coalesce(text, F.lit("")).alias("text"), table.alias("ratios"))

    def with_random(known: Column) -> Column:
        apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        more = F.filter(spans(F.col("text"), STRING, 3, "random"), lambda s: apart(s) & looks_random(s["value"]))
        return F.array_sort(F.concat(known, more))

    return rows.select("others", let(known_secrets(F.col("text")), with_random).alias("secrets"))
