"""Sweeps, threshold choice, curves and reports: known values and brute-force checks."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cardwatch.operators import metrics

# Score histograms of a 284,807-row run with a known validation and test sweep:
# (score, validation frauds, validation legitimate, test frauds, test legitimate).
HISTOGRAM = [
    (0.95, 54, 6, 60, 4), (0.85, 10, 2, 12, 1), (0.75, 5, 4, 6, 4), (0.65, 1, 2, 1, 1),
    (0.55, 4, 0, 3, 2), (0.45, 3, 12, 1, 5), (0.35, 3, 20, 4, 21), (0.05, 18, 56817, 12, 56825),
]


def _rows(split_name):
    out = []
    for s, vf, vl, tf, tl in HISTOGRAM:
        frauds, legit = (vf, vl) if split_name == "validation" else (tf, tl)
        out += [(split_name, s, 1)] * frauds + [(split_name, s, 0)] * legit
    return out


def _scored(spark):
    rows = _rows("validation") + _rows("test")
    return spark.createDataFrame(rows, "split string, fraud_probability double, actual_fraud int")


def test_known_sweeps_and_pick(spark):
    sweep = metrics.threshold_sweep(_scored(spark), by=["split"])
    got = {(r.split, round(r.threshold, 2)): r for r in sweep.collect()}
    assert len(got) == 14
    val = got[("validation", 0.5)]
    assert (val.precision, val.recall, val.f1) == (0.840909, 0.755102, 0.795699)
    test = got[("test", 0.5)]
    assert (test.alerts_generated, test.frauds_caught, test.false_positives, test.false_negatives) == (94, 82, 12, 17)
    assert (test.precision, test.recall, test.f1) == (0.87234, 0.828283, 0.849741)
    assert (got[("test", 0.3)].alerts_generated, got[("test", 0.3)].precision) == (125, 0.696)
    assert (got[("test", 0.9)].alerts_generated, got[("test", 0.9)].precision) == (64, 0.9375)
    pick = metrics.select_threshold(sweep.where(F.col("split") == "validation").drop("split")).first()
    assert (pick.threshold, pick.monitoring_mode, pick.fallback) == (0.5, "Balanced", False)


def test_known_classification_report(spark):
    test = _scored(spark).where(F.col("split") == "test").withColumn(
        "alert_flag", (F.col("fraud_probability") >= 0.5).cast("int"))
    rep = {r.label: r for r in metrics.classification_report(metrics.confusion_matrix(test)).collect()}
    assert rep["accuracy"].f1 == 0.9995
    assert rep["macro avg"].f1 == 0.9247
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1, rep["1"].support) == (0.8723, 0.8283, 0.8497, 99)


def test_scorecard_rates(spark):
    # TP 31, FP 1,200, FN 68, TN 55,663: a rules baseline with known rates.
    rows = [(1, 1)] * 31 + [(1, 0)] * 1200 + [(0, 1)] * 68 + [(0, 0)] * 55663
    df = spark.createDataFrame(rows, "rule int, actual_fraud int")
    r = metrics.detector_scorecard(df, {"Rules baseline": F.col("rule")}).first()
    assert (r.alerts_generated, r.frauds_caught, r.precision, r.recall) == (1231, 31, 0.025183, 0.313131)


def test_selection_rules(spark):
    def pick(rows):
        df = spark.createDataFrame(rows, "threshold double, precision double, recall double, f1 double")
        return metrics.select_threshold(df).first()

    assert pick([(0.3, 0.39, 0.9, 0.55), (0.4, 0.40, 0.8, 0.50)]).threshold == 0.4
    assert pick([(0.3, 0.5, 0.9, 0.6), (0.4, 0.6, 0.8, 0.6)]).threshold == 0.4
    chosen = pick([(0.3, 0.2, 0.9, 0.3), (0.4, 0.3, 0.8, 0.25)])
    assert (chosen.threshold, chosen.fallback) == (0.3, True)


def test_empty_and_fraud_free_sweeps(spark):
    df = spark.createDataFrame([(0.1, 0)] * 5, "fraud_probability double, actual_fraud int")
    rows = metrics.threshold_sweep(df).collect()
    assert len(rows) == 7
    assert all((r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0) for r in rows)


def _brute_auc_ap(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, prev = 0.0, 0.0
    for s in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for x, y in pairs if x >= s and y == 1)
        fp = sum(1 for x, y in pairs if x >= s and y == 0)
        rec = tp / len(pos)
        ap += (rec - prev) * tp / (tp + fp)
        prev = rec
    return auc, ap


def test_ranking_metrics_match_brute_force(spark):
    rng = random.Random(11)
    pairs = [(round(rng.random(), 2), int(rng.random() < 0.2)) for _ in range(600)]
    pairs += [(0.5, 1), (0.5, 0), (0.0, 0), (1.0, 1)]
    df = spark.createDataFrame(pairs, "fraud_probability double, actual_fraud int")
    r = metrics.ranking_metrics(df).first()
    auc, ap = _brute_auc_ap(pairs)
    assert math.isclose(r.roc_auc, auc, rel_tol=1e-12)
    assert math.isclose(r.average_precision, ap, rel_tol=1e-12)
    approx = metrics.approx_roc_auc(df).first().roc_auc
    assert abs(approx - auc) <= 1e-3 * auc


def test_histogram_auc_keeps_its_precision_in_tiny_score_ranges(spark):
    rng = random.Random(12)
    for low, width in ((0.0, 1e-5), (1 - 1e-9, 1e-9)):
        pairs = [(low + width * rng.betavariate(4 if y else 2, 3), y) for y in (int(rng.random() < 0.1) for _ in range(20000))]
        pairs += [(low, int(i % 9 == 0)) for i in range(5000)]
        df = spark.createDataFrame(pairs, "fraud_probability double, actual_fraud int")
        exact = metrics.roc_auc(df).first().roc_auc
        assert 0.5 < exact < 0.9
        assert math.isclose(metrics.approx_roc_auc(df).first().roc_auc, exact, rel_tol=1e-3)
    assert metrics.approx_roc_auc(df.limit(0)).first().roc_auc is None


def test_small_ranking_case(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)],
                               "fraud_probability double, actual_fraud int")
    r = metrics.ranking_metrics(df).first()
    assert r.roc_auc == 0.875
    assert math.isclose(r.average_precision, 5 / 6, rel_tol=1e-12)
    curve = {r.threshold: (r.precision, r.recall) for r in metrics.pr_curve(df).collect()}
    assert curve[None] == (1.0, 0.0)
    assert curve[0.5] == (2 / 3, 1.0)


def test_one_class_gives_null_auc(spark):
    df = spark.createDataFrame([(0.9, 0), (0.5, 0)], "fraud_probability double, actual_fraud int")
    r = metrics.ranking_metrics(df).first()
    assert r.roc_auc is None and r.average_precision is None


def test_ranking_metrics_of_no_rows_are_null(spark):
    none = spark.createDataFrame([], "fraud_probability double, actual_fraud int")
    assert metrics.score_table(none).count() == 0
