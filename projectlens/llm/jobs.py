"""Ready jobs over a folder of tables; each takes (session, folder)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from projectlens.llm import chat, decontamination
from projectlens.llm import exact_dedup as exact
from projectlens.llm import language, language_model, licenses, mixing
from projectlens.llm import near_dedup as near
from projectlens.llm import prefix_tree, quality, resampling, secrets, toxicity
from projectlens.session import stored
from projectlens.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of those with an equal text."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return exact.exact_groups(docs).select("others.doc_id", F.col("keep_order").alias("keep_id"), "group_size",
                                           "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of sources at 5:2:1 takes of it."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, keep_text=False).select(
        "others.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source",
        "copies")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share 80 % of their four-word shingles."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return near.near_groups(docs, keep_text=False, words=4).select(
        "others.doc_id", "n_shingles", F.col("group").alias("component_id"), "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items it contains and how many of its words they cover."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read(spark, folder, "benchmark"))
    places, items = F.size("benchmark_hits.places"), F.col("benchmark_hits.items")
    return hits.select("doc_id", F.col("benchmark_hits.n_words").cast("long").alias("n_words"),
                       places.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                       F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (places > 0).alias("contaminated"))


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Graded labels: 0 poor, 1 readable but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return read(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected quality grade and whether it is probably not poor."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, quality_ratings(spark, folder))
    scores = quality.quality_scores(docs, model, keep_text=False)
    return scores.select("others.doc_id", F.col("expected").alias("expected_grade"),
                         F.col("reaches").alias("readable_probability"), (F.col("reaches") >= 0.5).alias("kept"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its key."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the language its text reads like."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "text")
    model = language.train_languages(docs.where(~held_out(4, 2)))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return (found.select("others.doc_id", F.col("language").alias("lang_pred"), "score")
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their rendered training text."""
    events = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("event"), "role", "text")
    told = chat.read_back(chat.render(chat.fold_events(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the probability that readers label it toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    learned = docs.where(~held_out(3, 1))
    scores = toxicity.toxicity_scores(docs, toxicity.train_toxicity(learned, read(spark, folder, "labels")))
    return (scores.select("others.doc_id", "score")
            .select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log-probability under a model with word contexts and a plain word model of the corpus."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, ~held_out(5, 1))
    return scored.select("others.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").select(
        "doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets it holds, counted by form and by place."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train_ratios(secrets.labelled_samples(docs)))
    label = lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))
    told = lambda spans: F.array_join(F.transform(spans, label), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("others.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(told(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        told("secrets").alias("spans"), count(3).alias("n_random"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its importance for the benchmark's distribution, and its rank if it is drawn."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, read(spark, folder, "benchmark"), keep_text=False)
    return drawn.select("others.doc_id", "n_features", "weight", "score", "rank")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the places of plain licence names, and the labels of all licences it names or quotes."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, keep_text=False)
    names = F.filter("licenses", lambda place: place["template"] < len(licenses.SHORT_NAMES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return (found.select("others.doc_id", "n_words", "licenses", names.alias("names"))
            .select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
                    F.array_min("names.start").cast("long").alias("first_word"),
                    F.array_max("names.start").cast("long").alias("last_word"),
                    labels(F.col("names")).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                    F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("score")))


def _joined_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's blocks of ids, which arrive in order, joined by commas."""
    at, digest = None, sha256()
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node != at:
                done += [(at, digest.hexdigest())] * (at is not None)
                at, digest = node, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "ends_sha256": [d for _, d in done]},
                                         pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
    if at is not None:
        yield pa.RecordBatch.from_pydict({"node": [at], "ends_sha256": [digest.hexdigest()]})


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of shared openings, with a digest of the conversations that end at each node."""
    ends = stored(prefix_tree.conversation_ends(turns, conversations), "conversation-ends")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("node", F.shiftright("conv_id", 16).alias("block")).agg(ids.alias("ids"))
    digests = blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(
        _joined_digests, "node string, ends_sha256 string")
    return prefix_tree.prefix_tree(ends).join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_size").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
