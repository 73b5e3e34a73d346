"""Charges of a payment gateway that repeat each other: double bookings, and splits that keep near copies together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.components import components
from cardwatch.operators.near import Band, near_pairs
from cardwatch.operators.split import split_hash

SIGNALS = 28
#: Two charges are alike if their amounts differ by less, and each signal by at most this.
AMOUNT_REACH = 0.055
SIGNAL_REACH = 0.05
#: A charge booked again follows within so many seconds.
REPEAT_SECONDS = 600.0
#: Signals that span the search grid: those that vary most.
GRID_SIGNALS = 6


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def _comparable(charges: DataFrame) -> DataFrame:
    """Charges with a finite amount and 28 finite signals, the first of them as columns of their own."""
    whole = (F.size("v") == SIGNALS) & F.forall("v", lambda x: F.coalesce(_finite(x), F.lit(False)))
    firsts = {f"s{i}": F.get("v", F.lit(i)) for i in range(GRID_SIGNALS)}
    return charges.filter(_finite(F.col("Amount")) & whole).withColumns(firsts)


def _alike() -> list[Band]:
    return [Band("Amount", AMOUNT_REACH, AMOUNT_REACH, strict=True),
            *[Band(f"s{i}", SIGNAL_REACH, SIGNAL_REACH) for i in range(GRID_SIGNALS)]]


def _all_signals_near() -> Column:
    return F.forall(F.zip_with("v", "near_v", lambda a, b: F.abs(a - b) <= F.lit(SIGNAL_REACH)), lambda near: near)


def repeated_charges(charges: DataFrame) -> DataFrame:
    """Charges that repeat an earlier one: its id, the seconds since, and how many earlier ones they repeat.

    A repeat follows within ten minutes, with nearly the same amount and
    signals; of charges at the same second the smaller id came first. Charges
    with a missing or infinite value take no part.
    """
    rows = _comparable(charges.select("txn_id", "Time", "v", "Amount")).filter(_finite(F.col("Time")))
    pairs = near_pairs(rows, "txn_id", [Band("Time", REPEAT_SECONDS, 0.0), *_alike()], partner_first=("Time", "txn_id"))
    first = F.min(F.struct("near_Time", "near_txn_id"))
    return pairs.filter(_all_signals_near()).groupBy("txn_id", "Time", "Amount") \
        .agg(first.alias("first"), F.count(F.lit(1)).alias("earlier_charges")) \
        .select("txn_id", "Amount", F.col("first.near_txn_id").alias("original_txn_id"),
                (F.col("Time") - F.col("first.near_Time")).alias("seconds_after"), "earlier_charges")


def copy_groups(charges: DataFrame) -> DataFrame:
    """``txn_id``, ``Class`` and ``group_id``, the smallest id that chains of near copies reach."""
    rows = _comparable(charges.select("txn_id", "v", "Amount"))
    links = near_pairs(rows, "txn_id", _alike()).filter(_all_signals_near()).select("txn_id", "near_txn_id")
    roots = components(links).select(F.col("node").alias("txn_id"), "root")
    return charges.select("txn_id", "Class").join(roots, "txn_id", "left") \
        .select("txn_id", "Class", F.coalesce("root", "txn_id").alias("group_id"))


def split_groups(grouped: DataFrame, seed: int = 42, train: float = 0.6, validation: float = 0.2, bucket_bits: int = 12) -> DataFrame:
    """Add ``split`` to rows with ``Class`` and ``group_id``, the same for all rows of a group.

    Groups of frauds, of legitimate rows and mixed ones are each laid end to end
    in the order of a seeded hash and cut where the shares end, so each class is
    off by about one group a cut. The order is summed up in buckets of the hash first:
    no task sees all groups.
    """
    groups = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("rows"), (F.min("Class") + 2 * F.max("Class")).alias("kind")) \
        .withColumn("order", split_hash("group_id", seed)).withColumn("bucket", F.shiftright("order", 64 - bucket_bits))
    earlier = Window.partitionBy("kind").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most three kinds times 2 ** bucket_bits rows.
    buckets = groups.groupBy("kind", "bucket").agg(F.sum("rows").alias("held")).select(
        "kind", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"),
        F.sum("held").over(Window.partitionBy("kind")).alias("total"))
    inside = Window.partitionBy("kind", "bucket").orderBy("order", "group_id")
    middle = F.col("start") + F.sum("rows").over(inside) - F.col("rows") / 2
    share = groups.join(F.broadcast(buckets), ["kind", "bucket"]).withColumn("share", middle / F.col("total"))
    split = F.when(F.col("share") <= train, "train").when(F.col("share") <= train + validation, "validation").otherwise("test")
    return grouped.join(share.select("group_id", split.alias("split")), "group_id").select(*grouped.columns, "split")


def leak_free_split(charges: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled charges split 60/20/20, near copies always together: ``txn_id``, ``Class``, ``group_id``, ``split``."""
    return split_groups(copy_groups(charges.filter(F.col("Class").isin(0, 1))), seed)
