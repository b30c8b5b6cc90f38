"""Benchmark passages in a corpus, found by winnowing.

A shared span of ``SPAN`` words must contain the same minimum among the hashes
of its ``GRAM``-word runs, so it is enough to keep, for every window of a text,
the position of that minimum. Kept fingerprints of documents and benchmark
items are joined, and each match is extended word by word: no shared span of
``SPAN`` words is missed, and none is reported that the words do not confirm.
An item shorter than that is looked for as a whole.

Built from SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from projectlens.llm.columns import let
from projectlens.session import stored

SPAN, GRAM = 10, 5
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and characters outside ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def fingerprints(words: Column, span: int) -> Column:
    """Distinct minima of all ``span``-word windows, as hash * 2^32 + position."""
    gram = min(GRAM, span)
    window = span - gram + 1

    def minima(ws: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(ws) - gram), lambda i: F.shiftleft(
            F.xxhash64(F.slice(ws, i + 1, gram)).bitwiseAND(F.lit(0x7FFFFFFF)), 32) + i)
        if window == 1:
            return runs
        return let(runs, lambda hs: F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.size(hs) - window + 1), lambda i: F.array_min(F.slice(hs, i, window)))))

    lowered = F.transform(words, F.lower)
    return let(lowered, lambda ws: F.when(F.size(ws) >= span, minima(ws)))


def _exploded(table: DataFrame, key: str, words: Column, spans: list[int]) -> DataFrame:
    def labelled(span: int) -> Column:
        marks = F.coalesce(fingerprints(words, span), F.array().cast("array<bigint>"))
        return F.transform(marks, lambda mark: F.struct(F.lit(span).alias("span"), mark.alias("mark")))

    marks = table.select(key, F.explode(F.flatten(F.array(*map(labelled, spans)))).alias("at"))
    return marks.select(key, F.col("at.span").alias("span"), F.shiftright("at.mark", 32).alias("gram"),
                        F.col("at.mark").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("place"))


def _hits(words: Column, shared: Column) -> Column:
    """Per benchmark match: the item and the document's word positions in confirmed windows."""
    def confirmed(ws: Column, match: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(match["words"]) - match["span"]), lambda j: (
            (j + match["shift"] >= 0) & (j + match["shift"] + match["span"] <= F.size(ws))
            & (F.slice(ws, F.greatest(j + match["shift"], F.lit(0)) + 1, match["span"])
               == F.slice(match["words"], j + 1, match["span"]))))
        places = F.flatten(F.transform(starts, lambda j: F.sequence(j + match["shift"],
                                                                     j + match["shift"] + match["span"] - 1)))
        return F.struct(match["item"].alias("item"), F.array_distinct(places).alias("places"))

    return let(words, lambda ws: F.filter(F.transform(shared, lambda match: confirmed(ws, match)),
                                          lambda hit: F.size(hit["places"]) > 0))


def _judged(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
            item: str = "item_id") -> DataFrame:
    """Each row of ``docs`` as ``row`` with its ``hits``."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             words_of(F.translate(text, UPPER, LOWER)).alias("words")).where(F.size("words") > 0)
    items = stored(items.select("item", "words", F.least(F.size("words"), F.lit(SPAN)).alias("span"))
                   .distinct().withColumn("entry", F.monotonically_increasing_id()), "benchmark-items")
    spans = sorted(r.span for r in items.select("span").distinct().collect())
    if not spans:
        none = F.struct(F.size(words_of(F.col(f"row.`{text}`"))).alias("n_words"),
                        F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("items"))
        return row.withColumn("hits", none)
    marks = [_exploded(items.where(F.col("span") == s), "entry", F.col("words"), [s]) for s in spans]
    for other in marks[1:]:
        marks[0] = marks[0].union(other)
    marks = stored(marks[0].withColumnRenamed("place", "item_place"), "benchmark-marks")
    grams = stored(marks.select("span", "gram").distinct(), "benchmark-grams")

    keyed = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    met = stored(_exploded(keyed, "doc", words_of(F.col("text")), spans).join(grams, ["span", "gram"]), "benchmark-met")
    shared = (met.join(marks, ["span", "gram"])
              .select("doc", "entry", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
              .join(items, "entry").groupBy("doc")
              .agg(F.collect_list(F.struct("item", "words", "span", "shift")).alias("shared")))
    judged = (row.join(shared, F.col(f"row.`{key}`").eqNullSafe(F.col("doc")), "left")
              .select("row", F.size(words_of(F.col(f"row.`{text}`"))).alias("n_words"),
                      F.when(F.col("shared").isNotNull(), _hits(
                          words_of(F.translate(F.col(f"row.`{text}`"), UPPER, LOWER)), F.col("shared"))).alias("hits")))
    places = F.coalesce(F.array_distinct(F.flatten("hits.places")), F.array().cast("array<int>"))
    found = F.coalesce(F.array_sort(F.array_distinct("hits.item")), F.array().cast("array<string>"))
    return judged.select("row", F.struct("n_words", places.alias("places"), found.alias("items")).alias("hits"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """``docs`` with the benchmark text each row contains.

    Adds a struct column ``benchmark_hits``, in place of a column of that name:
    ``n_words``, ``places`` (positions of words inside a confirmed window) and
    ``items`` (ids of those items as text, sorted). Letters A-Z match in either
    case. Null and empty texts have no words and match nothing, on either side.
    Repeated rows and keys are judged one by one on their own text; a null item
    id counts as ''. An empty benchmark is contained in nothing.

    ``names`` can give the columns ``key`` (doc_id) and ``text`` of ``docs``
    and ``item`` (item_id) of ``benchmark``.
    """
    return _judged(docs, benchmark, **names).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "benchmark_hits"],
        F.col("hits").alias("benchmark_hits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """``docs`` without the rows that contain benchmark text, columns unchanged."""
    clean = _judged(docs, benchmark, **names).where(F.size("hits.items") == 0)
    return clean.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
