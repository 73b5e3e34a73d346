"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import read_table

from . import (exact_dedup, lexical_search, licences, mixing, ngram_join, packing, resampling, rule_ensemble, sharding, simhash,
               text_rules, toxicity, warc)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records and report what reading them back gives."""
    return warc.archive_round_trip(read_table(spark, base_dir, "pages"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one that stays."""
    return exact_dedup.copy_groups(read_table(spark, base_dir, "documents"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources at their target weights takes."""
    return mixing.mixture(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return simhash.near_copy_groups(read_table(spark, base_dir, "documents"))


def text_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text figures and the verdict on each document, by compression bands learnt from those labelled good."""
    docs = read_table(spark, base_dir, "documents")
    return text_rules.judge(docs, text_rules.learn_bands(docs, read_table(spark, base_dir, "labels")))


def corpus_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in 40 shards of near-equal size."""
    return sharding.byte_shards(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability of good quality, learnt from the labelled ones."""
    return rule_ensemble.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.find_licences(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learnt from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of 3-word shingles, and its group of documents alike in at least 90% of them."""
    return ngram_join.similar_documents(read_table(spark, base_dir, "documents"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and the 5% drawn by that weight."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def ranked_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
