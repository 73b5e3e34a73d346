"""Readers for the three raw tables of the fraud workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def card_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transaction deliveries, one row per delivery of a transaction."""
    return read_table(spark, base_dir, "card_txns")


def txn_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged model scores, one row per score written by a model run."""
    return read_table(spark, base_dir, "txn_scores")


def txn_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV export lines, one row per physical line of an export file."""
    return read_table(spark, base_dir, "txn_csv_lines")
