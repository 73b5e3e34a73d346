"""Current versions of re-delivered rows: transactions and logged scores.

The feed delivers a transaction again when it is re-sent or corrected, and a
model run may re-score a transaction. The current version of a key is its row
with the latest load (or score) time; rows equal in key and time are exact
copies. The reduction is one hash aggregation keyed by the business key, with
``max_by`` per column so the aggregation buffer stays fixed-width (partial
aggregation on the map side collapses copies before the shuffle, and no sort
is needed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cardwatch.functions.columns import nan_to_null

VALID_LABELS = (0, 1)


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Ties on (key, order_col) must be exact copies, which holds for the feed and
    the score log; then the result does not depend on row order or partitioning.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [F.max_by(F.col(c), F.col(order_col)).alias(c) for c in others]
    aggs.append(F.max(order_col).alias(order_col))
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every NaN in a floating-point column becomes NULL."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def label_is_valid(label: str = "Class"):
    return F.col(label).isNotNull() & F.col(label).isin(*VALID_LABELS)


def current_transactions(card_txns: DataFrame) -> DataFrame:
    """The current version of every transaction, valid label or not, NaN as NULL."""
    return nan_as_null(latest_version(card_txns, ["txn_id"], "ingested_at"))


def valid_txns(card_txns: DataFrame) -> DataFrame:
    """One current, validly labelled row per transaction: the base of every later job.

    A transaction whose current version has a NULL label or a label other than
    0/1 is dropped (an older valid version never takes its place).
    """
    return current_transactions(card_txns).where(label_is_valid())


def txn_quarantine(card_txns: DataFrame) -> DataFrame:
    """Transactions whose current version carries a missing or invalid label."""
    cur = latest_version(
        card_txns.select("txn_id", "batch_id", "ingested_at", "Class"), ["txn_id"], "ingested_at"
    )
    return cur.where(~label_is_valid()).select("txn_id", "batch_id", "ingested_at", "Class")


def current_scores(txn_scores: DataFrame) -> DataFrame:
    """The latest logged score per (transaction, model run); NaN becomes NULL.

    A NULL latest score stays NULL and never falls back to an older score.
    """
    cur = latest_version(txn_scores, ["txn_id", "model_run"], "scored_at")
    return nan_as_null(cur).select("txn_id", "model_run", "fraud_probability", "scored_at")


def run_scores(txn_scores: DataFrame, model_run: str) -> DataFrame:
    """Non-NULL current scores of one model run: (txn_id, fraud_probability)."""
    return (
        current_scores(txn_scores.where(F.col("model_run") == model_run))
        .where(F.col("fraud_probability").isNotNull())
        .select("txn_id", "fraud_probability")
    )
