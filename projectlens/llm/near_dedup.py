"""Near duplicates by an inverted join of MinHash signature coordinates.

A text's word shingles are summarised by ``COORDINATES`` minima. Two texts
with Jaccard similarity 0.8 agree in about 0.8 of them, so pairs that agree in
fewer than ``MATCHES`` can be left out (a linked pair does so about once in
200,000). Texts are posted under each (coordinate, value):

* Prefix: a pair with ``MATCHES`` agreements shares one of the rarest
  ``COORDINATES - MATCHES + 1`` values of either text, so only those are
  posted, and a text whose values are nearly all its own is not posted at all.
* Skip: in a posting list, every text meets the ``PIVOTS`` texts whose values
  are the most widely shared. Short lists are thereby compared completely. In
  a long one, such as a template with thousands of variants, variants differ
  from the template less than from each other, so they link through it. What
  stays apart from its list's pivots goes through the same join again, among
  itself, until a pass finds no further link.

Candidates agreeing in ``MATCHES`` coordinates are confirmed on the full
shingle sets. Texts with equal sets are one class from the start, so exact
copies are never paired.

Tables that grow with the corpus are joined by sorting both sides: as
compressed files of numbers they look small enough to broadcast long before
the driver could hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from projectlens.llm.words import blocks, mix
from projectlens.operators.components import connected_components
from projectlens.session import stored

COORDINATES, MATCHES, PIVOTS = 32, 14, 8
BLOCK_TEXTS, BITMAPS = 2048, 1024
LAST = (1 << 63) - 1
_ODD = np.random.default_rng(7).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i: len(words) - size + 1 + i]
    return np.unique(mix(runs))


def _signer(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, bounds = block.word_hashes()
            counts, digests, signatures = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                runs = shingle_hashes(words[start:end], size)
                counts.append(len(runs))
                digests.append(np.array([runs.sum(), mix(runs).sum()], np.uint64).tobytes())
                minima = np.full(COORDINATES, ~np.uint64(0))
                for at in range(0, len(runs), 4096):
                    part = runs[at: at + 4096, None] * _ODD
                    minima = np.minimum(minima, part.min(axis=0))
                signatures.append((minima >> np.uint64(32)).astype(np.uint32).view(np.int32))
            flat = pa.array(np.concatenate(signatures))
            offsets = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [*block.rows.columns, pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(offsets, flat)],
                names=[*block.rows.schema.names, "n_shingles", "digest", "signature"])
    return sign


def _lister(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, bounds = block.word_hashes()
            runs = [shingle_hashes(words[s:e], size).astype(np.uint32).view(np.int32)
                    for s, e in zip(bounds[:-1], bounds[1:])]
            offsets = pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("row"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(runs)))],
                names=["row", "runs"])
    return shingles


def _perhaps_among(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``texts`` (by ``row``) without most rows that ``named`` does not hold, and with all that it does.

    The rows named are marked in a bitmap of ``BITMAPS`` pieces of 32768 bits
    (4 MB, whatever the input), which is small enough to broadcast. The fuller
    it gets, the fewer rows it saves from the shuffle of the join that follows.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(BITMAPS << 15)) + 1
    marked = (named.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    bit = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("place", place).withColumn("piece", F.bitmap_bucket_number("place"))
            .join(F.broadcast(marked), "piece")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns))


def _posting_lists(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts under their rarest shared signature values (key, row, spread), and
    the pivots of each list with their rank, 1 for the most widely shared."""
    posted = classes.select("row", F.posexplode("signature").alias("place", "value")).select(
        "row", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value")).alias("key"))
    shared = posted.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = Window.partitionBy("row")
    lists = (
        posted.join(shared.hint("merge"), "key")
        .withColumn("values", F.count(F.lit(1)).over(own)).withColumn("spread", F.sum("texts").over(own))
        .withColumn("rarity", F.row_number().over(own.orderBy("texts", "key")))
        .where(F.col("rarity") <= F.col("values") - MATCHES + 1).select("key", "row", "spread"))
    lists = stored(lists, "near-postings")
    widest = [F.desc("spread"), F.asc("row")]
    part = Window.partitionBy("key", F.pmod(F.xxhash64("row"), F.lit(64))).orderBy(*widest)
    pivots = (lists.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= PIVOTS)
              .withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*widest)))
              .where(F.col("rank") <= PIVOTS))
    return lists, stored(pivots, "near-pivots")


def _candidates(lists: DataFrame, pivots: DataFrame, classes: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (row, pivot) that share a posting list and agree in ``MATCHES`` coordinates."""
    pivots = pivots.select("key", F.col("row").alias("pivot"), F.col("spread").alias("width"))
    pairs = stored(lists.join(pivots.hint("merge"), "key").where("width > spread OR (width = spread AND pivot < row)")
                   .select("row", "pivot").distinct(), "near-met")
    classes = _perhaps_among(classes, pairs.select("row").union(pairs.select("pivot")))
    mine = classes.select("row", F.col("signature").alias("mine"), F.col("n_shingles").alias("n"))
    theirs = classes.select(F.col("row").alias("pivot"), F.col("signature").alias("theirs"), F.col("n_shingles").alias("m"))
    agreeing = F.size(F.filter(F.zip_with("mine", "theirs", lambda a, b: a == b), lambda same: same))
    return (pairs.join(mine.hint("merge"), "row").join(theirs.hint("merge"), "pivot")
            .where(100 * F.least("n", "m") >= least_percent * F.greatest("n", "m"))
            .withColumn("matches", agreeing).where(F.col("matches") >= MATCHES)
            .select("row", "pivot", "n", "m"))


def _confirmed(pairs: DataFrame, runs: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    both = (pairs.join(runs.withColumnRenamed("runs", "mine").hint("merge"), "row")
            .join(runs.select(F.col("row").alias("pivot"), F.col("runs").alias("theirs")).hint("merge"), "pivot")
            .withColumn("common", F.size(F.array_intersect("mine", "theirs"))))
    return both.where(100 * F.col("common") >= least_percent * (F.col("n") + F.col("m") - F.col("common"))).select(
        "row", "pivot")


def _block_links(least_percent: int) -> Callable[[pa.Table], pa.Table]:
    def links(block: pa.Table) -> pa.Table:
        """Each apart text with one similar text of every other component."""
        rows, components = block.column("row").to_numpy(), block.column("component").to_numpy()
        runs = block.column("runs").combine_chunks()
        starts = runs.offsets.to_numpy()[:-1] - runs.offsets[0].as_py()
        _, values = np.unique(runs.flatten().to_numpy(), return_inverse=True)
        sizes = np.diff(np.append(starts, len(values)))
        marked, found = np.zeros(values.max() + 1, np.int64), set()
        for i in np.flatnonzero(block.column("apart").to_numpy(zero_copy_only=False)):
            own = values[starts[i]: starts[i] + sizes[i]]
            marked[own] = 1
            common = np.add.reduceat(marked[values], starts)
            marked[own] = 0
            similar = 100 * common >= least_percent * (sizes + sizes[i] - common)
            others, first = np.unique(components[similar], return_index=True)
            found.update((rows[i], rows[similar][at]) for c, at in zip(others, first) if c != components[i])
        pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pa.table({"row": pairs[:, 0], "pivot": pairs[:, 1]})
    return links


def _links_within_long_lists(members: DataFrame, pivots: DataFrame, components: DataFrame, runs: DataFrame,
                             least_percent: int) -> DataFrame:
    """Links between texts of one long list that are in different components."""
    component = components.select(F.col("node").alias("row"), "component").hint("merge")
    placed = (members.join(component, "row", "left")
              .select("key", "row", F.coalesce("component", "row").alias("component")))
    main = (pivots.where("rank = 1").select("key", "row").join(component, "row", "left")
            .select("key", F.coalesce("component", "row").alias("main")))
    placed = stored(placed.join(main.hint("merge"), "key").select("key", "row", "component",
                                                                  (F.col("component") != F.col("main")).alias("apart")), "near-long")
    counts = placed.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("parts"),
        F.ceil(F.count_if("apart") / BLOCK_TEXTS).alias("apart_parts")).where("apart_parts > 0")
    dealt = placed.join(counts.hint("merge"), "key")
    part, apart_part = (F.pmod(F.xxhash64("row"), F.col(c)) for c in ("parts", "apart_parts"))
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    columns = ["key", "row", "component"]
    whole = (dealt.select(*columns, part.alias("part"), every("apart_parts").alias("apart_part"))
             .withColumn("apart", F.lit(False)))
    apart = (dealt.where("apart").select(*columns, apart_part.alias("apart_part"), every("parts").alias("part"))
             .withColumn("apart", F.lit(True)))
    return (whole.unionByName(apart).join(runs.hint("merge"), "row").groupBy("key", "part", "apart_part")
            .applyInArrow(_block_links(least_percent), "row long, pivot long"))


def near_groups(docs: DataFrame, keep_text: bool = True, text: str = "text", order: str = "doc_id",
                words: int = 5, least_percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with the group of near duplicates it belongs to.

    Two texts are linked when their sets of distinct ``words``-word shingles
    share at least ``least_percent`` percent of their union; groups are what
    links connect. Returns ``others`` (a struct of all columns but the text),
    ``text`` unless ``keep_text`` is off, ``n_shingles``, ``group`` (the
    smallest ``order`` value of the group) and ``kept``, true for exactly one
    row per group. A text of fewer words is one shingle; null and empty texts
    link with nothing and stay. A null order counts as largest, and is
    returned as null.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("others"), F.col(text).alias("text"),
                       F.coalesce(F.col(order).cast("long"), F.lit(LAST)).alias("order"),
                       F.monotonically_increasing_id().alias("id"))
    schema = T.StructType([*rows.schema.fields, T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()),
                           T.StructField("signature", T.ArrayType(T.IntegerType()))])
    signed = stored(rows.mapInArrow(_signer(words), schema), "near-signed")
    sets = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("order").alias("lowest"), F.min_by("id", "order").alias("first"), F.min("id").alias("row"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature")), "near-classes")
    texts = signed.withColumnRenamed("id", "row")
    classes = sets.select("row", "n_shingles", "signature")
    sets = sets.drop("n_shingles", "signature")
    lists, pivots = _posting_lists(classes)
    pairs = stored(_candidates(lists, pivots, classes, least_percent), "near-candidates")
    long_keys = lists.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > PIVOTS + 1)
    members = stored(lists.join(long_keys.hint("merge"), "key").select("key", "row"), "near-long")
    named = stored(pairs.select("row").union(pairs.select("pivot")).union(members.select("row")).distinct(), "near-named")
    runs = stored(_perhaps_among(texts.select("row", "text"), named).join(named.hint("merge"), "row").mapInArrow(
        _lister(words), "row long, runs array<int>"), "near-shingles")
    links = stored(_confirmed(pairs, runs, least_percent), "near-links")
    components = connected_components(links, "row", "pivot")
    more = stored(_links_within_long_lists(members, pivots, components, runs, least_percent), "near-links")
    if not more.isEmpty():
        components = connected_components(links.union(more), "row", "pivot")
    grouped = sets.join(components.withColumnRenamed("node", "row").hint("merge"), "row", "left").withColumn(
        "component", F.coalesce("component", "row"))
    firsts = grouped.groupBy("component").agg(F.min("lowest").alias("group"), F.min_by("first", "lowest").alias("keep"))
    found = grouped.join(firsts.hint("merge"), "component").select("digest", "group", "keep")
    answer = signed.drop("signature").join(found.hint("merge"), "digest", "left")
    group = F.coalesce("group", "order")
    return answer.select("others", *["text"] * keep_text, "n_shingles",
                         F.when(group != LAST, group).alias("group"),
                         F.coalesce(F.col("id") == F.col("keep"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged."""
    kept = near_groups(docs, text=text, **options).where("kept")
    return kept.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`").alias(c)
                         for c in docs.columns])
