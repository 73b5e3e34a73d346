"""Detection quality: threshold sweeps, detector scorecards, curves and AUCs.

Counting metrics are one aggregate of conditional counts over the scored
rows (partial aggregation, no shuffle of rows). Ratios of counts are rounded
half up to 6 places from the exact ratio; a zero denominator gives 0.

Ranking metrics (ROC AUC, average precision, the precision-recall curve)
need running sums over distinct scores. Distinct scores can approach the row
count, so they are cut into score-quantile buckets: bucket totals give each
bucket's starting sums (a small table) and a window partitioned by bucket
accumulates inside it. No window ever runs over all rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config as C
from cardwatch.functions.columns import monitoring_mode, rounded_ratio, safe_ratio

SWEEP_COLUMNS = ("threshold", "alerts_generated", "alert_rate", "frauds_caught",
                 "fraud_capture_rate", "false_positives", "false_negatives", "precision",
                 "recall", "f1")
SCORECARD_COLUMNS = ("method", "alerts_generated", "frauds_caught", "false_positives",
                     "false_negatives", "precision", "recall", "f1", "alert_rate")


def _count_metrics(rows: Column, alerts: Column, tp: Column, positives: Column) -> dict[str, Column]:
    fp = alerts - tp
    fn = positives - tp
    return {
        "alerts_generated": alerts.cast("long"),
        "frauds_caught": tp.cast("long"),
        "false_positives": fp.cast("long"),
        "false_negatives": fn.cast("long"),
        "alert_rate": rounded_ratio(alerts, rows),
        "fraud_capture_rate": rounded_ratio(tp, positives),
        "precision": rounded_ratio(tp, alerts),
        "recall": rounded_ratio(tp, positives),
        "f1": rounded_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
    }


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] = C.SWEEP_THRESHOLDS,
                    score: str = "fraud_probability", label: str = "actual_fraud",
                    by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, threshold): alerts at p >= t and their precision, recall, F1."""
    p, y = F.col(score), F.col(label)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(y == 1).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(p >= F.lit(float(t))).alias(f"_a{i}"),
                 F.count_if((p >= F.lit(float(t))) & (y == 1)).alias(f"_t{i}")]
    counts = scored.groupBy(*by).agg(*aggs)
    per_t = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_a{i}").alias("a"), F.col(f"_t{i}").alias("tp"))
        for i, t in enumerate(thresholds)
    ])
    long = counts.select(*by, "_rows", "_pos", F.inline(per_t))
    m = _count_metrics(F.col("_rows"), F.col("a"), F.col("tp"), F.col("_pos"))
    return long.select(*by, F.col("threshold"), *[m[c].alias(c) for c in SWEEP_COLUMNS[1:]])


def select_threshold(sweep: DataFrame, floor: float = 0.40) -> DataFrame:
    """Best F1 among rows with precision >= floor, then best precision, then lowest threshold.

    With no row at the floor: best F1, then lowest threshold. Compares the
    rounded sweep values. One row with the chosen metrics, mode and fallback flag.
    """
    ok = F.col("precision") >= F.lit(floor)
    marked = sweep.withColumn("_ok", ok)
    any_ok = marked.agg(F.max(F.col("_ok").cast("int")).alias("_any"))
    best = marked.orderBy(
        F.col("_ok").desc(), F.col("f1").desc(),
        F.when(F.col("_ok"), F.col("precision")).desc_nulls_last(), F.col("threshold").asc(),
    ).limit(1)
    return best.crossJoin(any_ok).select(
        "threshold", "precision", "recall", "f1",
        monitoring_mode(F.col("threshold")).alias("monitoring_mode"),
        (F.coalesce(F.col("_any"), F.lit(0)) == 0).alias("fallback"),
    )


def detector_scorecard(df: DataFrame, detectors: dict[str, Column], label: str = "actual_fraud") -> DataFrame:
    """One row per 0/1 detector (method = its name): alerts, catches, misses and rates."""
    y = F.col(label)
    names = list(detectors)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(y == 1).alias("_pos")]
    for i, n in enumerate(names):
        d = detectors[n]
        aggs += [F.count_if(d == 1).alias(f"_a{i}"), F.count_if((d == 1) & (y == 1)).alias(f"_t{i}")]
    counts = df.agg(*aggs)
    per = F.array(*[
        F.struct(F.lit(n).alias("method"), F.col(f"_a{i}").alias("a"), F.col(f"_t{i}").alias("tp"))
        for i, n in enumerate(names)
    ])
    long = counts.select("_rows", "_pos", F.inline(per))
    m = _count_metrics(F.col("_rows"), F.col("a"), F.col("tp"), F.col("_pos"))
    return long.select("method", *[m[c].alias(c) for c in SCORECARD_COLUMNS[1:]])


def confusion_matrix(df: DataFrame, label: str = "actual_fraud", pred: str = "alert_flag") -> DataFrame:
    """Exactly four rows (actual, predicted, n), zero counts included."""
    y, yhat = F.col(label), F.col(pred)
    counts = df.agg(*[
        F.count_if((y == a) & (yhat == b)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)
    ])
    cells = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"n{a}{b}").alias("n"))
        for a in (0, 1) for b in (0, 1)
    ])
    return counts.select(F.inline(cells))


def classification_report(confusion: DataFrame, digits: int = 4) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    wide = confusion.agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == b), F.col("n")).otherwise(0))
        .cast("long").alias(f"n{a}{b}")
        for a in (0, 1) for b in (0, 1)
    ])
    tn, fp, fn, tp = F.col("n00"), F.col("n01"), F.col("n10"), F.col("n11")
    rows = tn + fp + fn + tp

    def cls(pos_hit, pred_pos, actual_pos):
        prec = safe_ratio(pos_hit, pred_pos)
        rec = safe_ratio(pos_hit, actual_pos)
        f1 = safe_ratio(F.lit(2) * pos_hit, pred_pos + actual_pos)
        return prec, rec, f1

    p0, r0, f0 = cls(tn, tn + fn, tn + fp)
    p1, r1, f1 = cls(tp, tp + fp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    acc = safe_ratio(tn + tp, rows)

    def wmean(a, b):
        return safe_ratio(a * s0 + b * s1, rows)

    def r(c):
        return F.round(c, digits)

    null = F.lit(None).cast("double")

    def item(label, prec, rec, f, support):
        return F.struct(F.lit(label).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f.alias("f1"), support.cast("long").alias("support"))

    items = F.array(
        item("0", r(p0), r(r0), r(f0), s0),
        item("1", r(p1), r(r1), r(f1), s1),
        item("accuracy", null, null, r(acc), rows),
        item("macro avg", r((p0 + p1) / 2), r((r0 + r1) / 2), r((f0 + f1) / 2), rows),
        item("weighted avg", r(wmean(p0, p1)), r(wmean(r0, r1)), r(wmean(f0, f1)), rows),
    )
    return wide.select(F.inline(items))


# ---------------------------------------------------------------- ranking metrics

def _score_edges(df: DataFrame, score: str, buckets: int) -> list[float]:
    """Approximate score quantiles that cut the rows into similar numbers, whatever the distribution."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.select(F.percentile_approx(score, probs, 10 * buckets).alias("e")).collect()[0]["e"] or []
    return sorted(set(float(e) for e in edges)) or [0.0]  # no scores still need one inner edge


def _score_buckets(df: DataFrame, score: str, edges: list[float]) -> DataFrame:
    """Add ``_b``: a bucket index that never decreases with the score."""
    splits = [float("-inf"), *edges, float("inf")]
    return Bucketizer(splits=splits, inputCol=score, outputCol="_b", handleInvalid="keep").transform(df)


def score_table(df: DataFrame, score: str = "fraud_probability", label: str = "actual_fraud",
                by: Sequence[str] = (), buckets: int = 256) -> DataFrame:
    """Per (group, distinct score): pos, neg and the running sums from the top.

    tp and fp count positives and negatives scored at or above the score.
    Rows with a NULL score or label are ignored.
    """
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()) \
        .select(*by, F.col(score).alias("s"), F.col(label).alias("y"))
    base = _score_buckets(base, "s", _score_edges(base, "s", buckets))
    g = base.groupBy(*by, "_b", "s").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))
    totals = g.groupBy(*by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per (group, bucket): a bounded table.
    starts = totals.select(
        *by, "_b",
        (F.sum("_bp").over(above) - F.col("_bp")).alias("_sp"),
        (F.sum("_bn").over(above) - F.col("_bn")).alias("_sn"),
        F.sum("_bp").over(Window.partitionBy(*by)).alias("P"),
        F.sum("_bn").over(Window.partitionBy(*by)).alias("N"),
    )
    inner = Window.partitionBy(*by, "_b").orderBy(F.col("s").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        g.join(F.broadcast(starts), [*by, "_b"])
        .select(*by, "s", "pos", "neg", "P", "N",
                (F.col("_sp") + F.sum("pos").over(inner)).alias("tp"),
                (F.col("_sn") + F.sum("neg").over(inner)).alias("fp"))
    )


def ranking_metrics(df: DataFrame, score: str = "fraud_probability", label: str = "actual_fraud",
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC (ties count one half) and step-wise average precision per group."""
    t = score_table(df, score, label, by)

    def d(c):
        return F.col(c).cast("double")

    auc_part = d("neg") * (F.lit(2.0) * d("tp") - d("pos"))
    ap_part = d("pos") * d("tp") / (d("tp") + d("fp"))
    agg = t.groupBy(*by).agg(
        F.sum(auc_part).alias("_auc"), F.sum(ap_part).alias("_ap"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_auc") / (F.lit(2.0) * d("P") * d("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / d("P")).alias("average_precision"),
    )


def roc_auc(df: DataFrame, score: str = "fraud_probability", label: str = "actual_fraud") -> DataFrame:
    """One row: exact ROC AUC, NULL when a class is absent."""
    return ranking_metrics(df, score, label).select("roc_auc")


def average_precision(df: DataFrame, score: str = "fraud_probability", label: str = "actual_fraud") -> DataFrame:
    """One row: step-wise average precision, NULL when there is no fraud."""
    return ranking_metrics(df, score, label).select("average_precision")


def pr_curve(df: DataFrame, score: str = "fraud_probability", label: str = "actual_fraud") -> DataFrame:
    """One point per distinct score (alerting p >= s), plus the (NULL, 1.0, 0.0) end point."""
    t = score_table(df, score, label)
    points = t.select(
        F.col("s").alias("threshold"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("P")).alias("recall"),
    )
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return points.unionByName(end)


def approx_roc_auc(df: DataFrame, score: str = "fraud_probability", label: str = "actual_fraud",
                   bins: int = 4096) -> DataFrame:
    """ROC AUC from a histogram over score quantiles (ties within a bin count one half).

    Each quantile has a bin to itself, so a score that many rows share is exact;
    the other bins hold about 1 / bins of the rows each. The histogram has at
    most 2 * bins rows whatever the input size; its error is at most
    sum(pos_b * neg_b) / (2 P N) over the bins.
    """
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()) \
        .select(F.col(score).alias("s"), F.col(label).alias("y"))
    edges = {x for e in _score_edges(base, "s", bins) for x in (e, math.nextafter(e, math.inf))}
    hist = _score_buckets(base, "s", sorted(edges)).groupBy(F.col("_b").alias("b")).agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") != 1).alias("neg"))
    # At most 2 * bins rows: one ordered window over the histogram is bounded.
    w = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("pos", "neg", F.sum("pos").over(w).alias("tp"))
    agg = cum.agg(
        F.sum(F.col("neg").cast("double") * (F.lit(2.0) * F.col("tp") - F.col("pos"))).alias("_a"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_a") / (F.lit(2.0) * F.col("P").cast("double") * F.col("N")))
                      .alias("roc_auc"))
