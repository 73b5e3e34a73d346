"""Exact, reproducible, stratified train / validation / test split.

For a class of n rows, train takes round-half-up(n * train_percent / 100)
rows, validation half of the rest rounded down, and test the remainder.
Rows are ranked within their class by a seeded hash of the transaction id
(then the id), so the assignment depends only on the ids and the seed, never
on row order or partitioning.

A window partitioned by the label alone would put almost every row into one
task (the legitimate class). Instead the hash's top bits cut each class into
``2^bucket_bits`` ordered buckets: their sizes form a small table whose
running sums give each bucket's starting rank, and the rank inside a bucket
comes from a window partitioned by (label, bucket). One shuffle of narrow
rows, balanced by the hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


def split_hash(key: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(key))


def assign_splits(
    df: DataFrame,
    label: str = "Class",
    key: str = "txn_id",
    seed: int = 42,
    train_percent: int = 60,
    bucket_bits: int = 12,
) -> DataFrame:
    """Add a ``split`` column to every row of ``df`` (keys must be unique)."""
    h = split_hash(key, seed)
    ranked_input = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))

    sizes = ranked_input.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    by_class = Window.partitionBy(label)
    running = by_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most 2 * 2^bucket_bits rows: the per-bucket starting ranks.
    offsets = sizes.select(
        label, "_b",
        (F.sum("_bn").over(running) - F.col("_bn")).alias("_start"),
        F.sum("_bn").over(by_class).alias("_n"),
    )

    inner = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = (
        ranked_input.join(F.broadcast(offsets), [label, "_b"])
        .withColumn("_rank", F.col("_start") + F.row_number().over(inner))
    )
    n = F.col("_n")
    n_train = (n * F.lit(2 * train_percent) + F.lit(100)) / F.lit(200)
    n_train = F.floor(n_train)
    n_val = F.floor((n - n_train) / F.lit(2))
    split = (
        F.when(F.col("_rank") <= n_train, F.lit("train"))
        .when(F.col("_rank") <= n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_h", "_b", "_start", "_n", "_rank")


def stratified_split(valid: DataFrame, seed: int = 42, train_percent: int = 60) -> DataFrame:
    """(txn_id, Class, split) for every labelled transaction."""
    return assign_splits(valid.select("txn_id", "Class"), seed=seed, train_percent=train_percent) \
        .select("txn_id", "Class", "split")


def split_profile(split_df: DataFrame) -> DataFrame:
    """Rows, frauds and fraud rate of each split present."""
    return split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("Class") == 1).alias("frauds"),
    ).withColumn("fraud_rate", F.try_divide(F.col("frauds").cast("double"), F.col("transactions")))


def dataset_profile(valid: DataFrame) -> DataFrame:
    """Size and fraud rate of the usable labelled data, one row."""
    return valid.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("Class") == 1).alias("frauds"),
    ).withColumn("fraud_rate", F.try_divide(F.col("frauds").cast("double"), F.col("transactions")))
