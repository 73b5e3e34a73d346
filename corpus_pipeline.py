"""From raw documents to packed training sequences: filter, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm import exact_dedup, mixing, packing, simhash, text_rules
from cardwatch.session import new_run_dir
from cardwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or compress unlike those labelled good."""
    return text_rules.keep_good(docs, text_rules.learn_bands(docs, read_table(spark, base_dir, "labels")))


def exact_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 3-word shingles, at most 3 differing bits."""
    return simhash.drop_near_copies(docs, width=3, max_distance=3)


def source_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and thin documents so that each source has its target share."""
    return mixing.mix(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    return packing.pack(docs)


#: Each stage takes the stored result of the one before it.
STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source weights", source_weights),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result below the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
