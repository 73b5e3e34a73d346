"""Monitoring summaries and load-validation reports.

Every summary is a hash aggregate with partial aggregation on the map side,
so few-valued keys (bands, priorities, hours, a hot load batch) never pull a
large group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cardwatch import config as C
from cardwatch.functions.columns import rounded_ratio
from cardwatch.operators.current import current_scores, label_is_valid


def _mean_int(c: str):
    return F.avg(F.col(c).cast("double"))


def risk_band_summary(scored: DataFrame) -> DataFrame:
    """Per risk band present: transactions, mean score, frauds, fraud rate, mean amount."""
    return scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("fraud_probability").alias("avg_probability"),
        F.sum("actual_fraud").cast("long").alias("actual_frauds"),
        _mean_int("actual_fraud").alias("fraud_rate"),
        F.avg("Amount").alias("avg_amount"),
    ).orderBy("risk_band")


def queue_summary(scored: DataFrame) -> DataFrame:
    """Alerted workload per (review priority, risk band)."""
    return scored.where(F.col("alert_flag") == 1).groupBy("review_priority", "risk_band").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("actual_fraud").cast("long").alias("actual_frauds"),
        F.avg("Amount").alias("avg_amount"),
        F.avg("fraud_probability").alias("avg_probability"),
    ).orderBy("review_priority", "risk_band")


def reason_summary(scored: DataFrame) -> DataFrame:
    """Per whole alert-reason string among alerts: count, frauds, fraud rate, mean score."""
    return scored.where(F.col("alert_flag") == 1).groupBy("alert_reason").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum("actual_fraud").cast("long").alias("actual_frauds"),
        _mean_int("actual_fraud").alias("fraud_rate"),
        F.avg("fraud_probability").alias("avg_probability"),
    ).orderBy(F.col("alerts").desc(), "alert_reason")


def hourly_summary(scored: DataFrame) -> DataFrame:
    """Per known hour of day: transactions, alerts, frauds and fraud rate."""
    return scored.where(F.col("hour_proxy").isNotNull()).groupBy("hour_proxy").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("alert_flag").cast("long").alias("alerts"),
        F.sum("actual_fraud").cast("long").alias("actual_frauds"),
        _mean_int("actual_fraud").alias("fraud_rate"),
    ).orderBy("hour_proxy")


def operations_overview(scored: DataFrame, threshold: float = 0.50) -> DataFrame:
    """One line for operations: alert counts and rates at the threshold, High/Critical fraud rates."""
    p, y = F.col("fraud_probability"), F.col("actual_fraud")
    alert = p >= F.lit(threshold)
    band = F.col("risk_band")
    c = scored.agg(
        F.count_if(alert).alias("alerts"),
        F.count_if(alert & (y == 1)).alias("frauds_caught"),
        F.count_if(y == 1).alias("_pos"),
        F.avg(F.when(band == "High", y.cast("double"))).alias("high_fraud_rate"),
        F.avg(F.when(band == "Critical", y.cast("double"))).alias("critical_fraud_rate"),
    )
    mode = "Aggressive" if threshold <= 0.30 else ("Balanced" if threshold <= 0.50 else C.MODE_OTHERWISE)
    return c.select(
        F.lit(float(threshold)).alias("threshold"),
        F.lit(mode).alias("monitoring_mode"),
        F.col("alerts"), F.col("frauds_caught"),
        (F.col("alerts") - F.col("frauds_caught")).alias("false_positives"),
        (F.col("_pos") - F.col("frauds_caught")).alias("false_negatives"),
        rounded_ratio(F.col("frauds_caught"), F.col("alerts")).alias("precision"),
        rounded_ratio(F.col("frauds_caught"), F.col("_pos")).alias("recall"),
        "high_fraud_rate", "critical_fraud_rate",
    )


def threshold_tradeoff(sweep_by_split: DataFrame) -> DataFrame:
    """(split, threshold, metric, value) for precision, recall and f1: a chartable series."""
    return sweep_by_split.select("split", "threshold", "precision", "recall", "f1").unpivot(
        ["split", "threshold"], ["precision", "recall", "f1"], "metric", "value")


def column_null_profile(card_txns: DataFrame) -> DataFrame:
    """Per column of the raw feed: rows, NULLs and NaNs (NaN is not counted as NULL)."""
    fields = card_txns.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_x{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_x{i}"))
    wide = card_txns.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"_n{i}").alias("nulls"), F.col(f"_x{i}").alias("nans"))
        for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(items))


def batch_load_audit(card_txns: DataFrame) -> DataFrame:
    """Per load batch: size, distinct ids, exact copies, re-deliveries, bad labels, time range.

    Three aggregations, each partially aggregated before its shuffle, so the
    backfill batch (a tenth of all rows) and large groups of copies stay cheap:
    per batch directly; per (batch, txn) joined to each txn's first load time;
    and per distinct delivery, as rows equal in transaction and load time are copies.
    """
    t = F.col("Time")
    clean_time = F.when(~F.isnan(t), t)
    direct = card_txns.groupBy("batch_id").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~label_is_valid()).alias("invalid_labels"),
        F.min(clean_time).alias("min_time"),
        F.max(clean_time).alias("max_time"),
    )
    pairs = card_txns.groupBy("batch_id", "txn_id").agg(F.max("ingested_at").alias("_at"))
    first_load = card_txns.groupBy("txn_id").agg(F.min("ingested_at").alias("_first"))
    per_txn = pairs.join(first_load, "txn_id").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("distinct_txns"),
        F.count_if(F.col("_at") > F.col("_first")).alias("redelivered"),
    )
    distinct_rows = card_txns.select("batch_id", "txn_id", "ingested_at").distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    return (
        direct.join(per_txn, "batch_id").join(distinct_rows, "batch_id")
        .select("batch_id", "ingested_at", "rows", "distinct_txns",
                (F.col("rows") - F.col("_distinct_rows")).alias("exact_copies"),
                "redelivered", "invalid_labels", "min_time", "max_time")
    )


def score_coverage(txn_scores: DataFrame, valid: DataFrame, card_txns: DataFrame) -> DataFrame:
    """Per model run: scored and NULL-scored ids, coverage of valid transactions, orphans."""
    cur = current_scores(txn_scores)
    valid_ids = valid.select("txn_id", F.lit(True).alias("_valid"))
    known_ids = card_txns.select("txn_id").distinct().select("txn_id", F.lit(True).alias("_known"))
    per_run = cur.join(valid_ids, "txn_id", "left").join(known_ids, "txn_id", "left").groupBy("model_run").agg(
        F.count_if(F.col("fraud_probability").isNotNull()).alias("scored"),
        F.count_if(F.col("fraud_probability").isNull()).alias("null_scores"),
        F.count_if(F.col("fraud_probability").isNotNull() & F.col("_valid").isNotNull()).alias("valid_scored"),
        F.count_if(F.col("_known").isNull()).alias("orphans"),
    )
    n_valid = valid.agg(F.count(F.lit(1)).alias("_nv"))
    return per_run.crossJoin(n_valid).select(
        "model_run", "scored", "null_scores", "valid_scored",
        (F.col("_nv") - F.col("valid_scored")).alias("valid_unscored"), "orphans")
