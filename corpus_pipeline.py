"""The corpus pipeline: documents in, a deduplicated and mixed training set out.

Each stage takes (session, documents, folder of tables) and returns the
documents it keeps, with their columns unchanged; the last one repeats
documents as often as the mix takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from projectlens.llm import decontamination, exact_dedup, jobs, mixing, near_dedup, quality
from projectlens.session import stored


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that an ordinal model of the rated documents finds poor."""
    return quality.drop_poor(docs, quality.train_quality(docs, jobs.quality_ratings(spark, sf_dir)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight in the mix asks for."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over the stored result of the one before."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
