"""Scored table, investigator triage and the prioritised alert queue."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config as C
from cardwatch.functions import columns as fn

SCORED_COLUMNS: tuple[str, ...] = (
    "txn_id", "Time", "v", "Amount", "log_amount", "is_high_amount", "is_very_high_amount",
    "is_micro_amount", "hour_proxy", "is_night_proxy", "v_extreme", "extreme_v_count",
    "pca_anomaly_score", "actual_fraud", "fraud_probability", "alert_flag", "risk_band",
    "alert_reason", "review_priority", "recommended_action",
)


def score_columns(p: Column, threshold: float) -> list[Column]:
    """alert_flag, risk_band, review_priority and recommended_action: what the score alone decides."""
    band = fn.risk_band(p)
    return [
        fn.alert_flag(p, threshold).alias("alert_flag"),
        band.alias("risk_band"),
        fn.review_priority(band).alias("review_priority"),
        fn.recommended_action(band).alias("recommended_action"),
    ]


def triage_columns(columns, p: Column, threshold: float, gate: float = 0.70) -> list[Column]:
    """alert_flag, risk_band, alert_reason, review_priority, recommended_action for a score."""
    alert, band, *routing = score_columns(p, threshold)
    return [alert, band, fn.alert_reason(columns, p, gate).alias("alert_reason"), *routing]


def triage(df: DataFrame, threshold: float = 0.50, gate: float = 0.70,
           score: str = "fraud_probability") -> DataFrame:
    """Append the five triage columns to a frame holding features and a score."""
    return df.select("*", *triage_columns(df.columns, F.col(score), threshold, gate))


def scored_transactions(features: DataFrame, scores: DataFrame, threshold: float = 0.50,
                        gate: float = 0.70) -> DataFrame:
    """Features joined to non-NULL scores (txn_id, fraud_probability), then triaged.

    ``features`` carries the label as ``Class``; it becomes ``actual_fraud``.
    Transactions without a score are left out.
    """
    joined = features.join(scores, "txn_id").withColumnRenamed("Class", "actual_fraud")
    return triage(joined, threshold, gate).select(*SCORED_COLUMNS)


def queue_order(amount: str = "Amount") -> list[Column]:
    """Queue order: highest score, then largest amount (NULL last), then id as the tie-break."""
    return [F.col("fraud_probability").desc(), F.col(amount).desc_nulls_last(), F.col("txn_id").asc()]


def investigator_order(columns) -> list[str]:
    """Investigator columns first (those present), then the rest in table order, the id last."""
    front = [c for c in C.QUEUE_FRONT_COLUMNS if c in columns]
    rest = [c for c in columns if c not in front and c != "txn_id"]
    return front + rest + (["txn_id"] if "txn_id" in columns else [])


def global_rank(df: DataFrame, order: list[Column], name: str = "queue_rank", kind: str = "int") -> DataFrame:
    """Number rows 1..n in a total order without a single-partition window.

    The frame is range-partitioned and sorted once and checkpointed to the
    shared folder when the session has one (the order must be total, so a
    recomputed partition would hold the same rows in the same places anyway);
    each partition's row count gives its starting offset, and a row's rank is
    that offset plus its index inside the partition.
    """
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    if df.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        ordered = ordered.checkpoint(eager=True)
    else:
        # The order is total, so a recomputed partition holds the same rows in
        # the same places; keeping it avoids sorting twice.
        ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = counts.select("_pid", (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + within + F.lit(1)).cast(kind))
        .drop("_pid", "_mid", "_off")
    )


def alert_queue(scored: DataFrame) -> DataFrame:
    """All alerted rows in investigator column order, numbered by queue_rank."""
    alerts = scored.where(F.col("alert_flag") == 1)
    ranked = global_rank(alerts, queue_order())
    return ranked.select("queue_rank", *investigator_order(alerts.columns))


def top_alerts(scored: DataFrame, k: int = 100) -> DataFrame:
    """The first k alerts of the queue: a top-k (no global sort), then numbered."""
    alerts = scored.where(F.col("alert_flag") == 1)
    top = alerts.orderBy(*queue_order()).limit(k)
    # At most k rows: numbering them in one window is bounded.
    w = Window.orderBy(*queue_order())
    return top.select(F.row_number().over(w).cast("int").alias("queue_rank"),
                      *investigator_order(alerts.columns))
