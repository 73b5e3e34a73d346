"""Row-level rules at their boundaries: features, bands, reasons, routing, rules, modes."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardwatch.functions import columns as fn
from cardwatch.operators import features as feat
from cardwatch.operators import triage


def test_amount_flags_are_strict(spark):
    cut = feat.Cutoffs(amount_micro=1.0, amount_high=100.0, amount_very_high=1000.0, signals={})
    amounts = [0.99, 1.0, 100.0, 1000.0, 1000.01, None, float("nan")]
    df = spark.createDataFrame([(a,) for a in amounts], "Amount double") \
        .select(fn.nan_to_null(F.col("Amount")).alias("Amount"))
    cols = feat.amount_features(F.col("Amount"), cut)
    got = [tuple(r) for r in df.select(cols["is_micro_amount"], cols["is_high_amount"],
                                       cols["is_very_high_amount"]).collect()]
    assert got == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0)]


def test_log_amount_is_null_at_or_below_minus_one(spark):
    cut = feat.Cutoffs(None, None, None, {})
    df = spark.createDataFrame([(-1.0,), (-2.0,), (0.0,), (None,)], "Amount double")
    got = [r[0] for r in df.select(feat.amount_features(F.col("Amount"), cut)["log_amount"]).collect()]
    assert got == [None, None, 0.0, None]


def test_hour_and_night(spark):
    times = [-1.0, 3599.0, 17999.0, 18000.0, 82799.0, 82800.0, 86400.0, None]
    df = spark.createDataFrame([(t,) for t in times], "Time double")
    cols = feat.time_features(df.columns)
    got = [tuple(r) for r in df.select(cols["hour_proxy"], cols["is_night_proxy"]).collect()]
    assert got == [(23.0, 1), (0.0, 1), (4.0, 1), (5.0, 0), (22.0, 0), (23.0, 1), (0.0, 1), (None, 0)]


def test_no_time_column_gives_hour_zero_and_no_night(spark):
    df = spark.createDataFrame([(1.0,)], "Amount double")
    cols = feat.time_features(df.columns)
    assert tuple(df.select(cols["hour_proxy"], cols["is_night_proxy"]).first()) == (0.0, 0)


def test_extreme_flags_and_anomaly_score(spark):
    cut = feat.Cutoffs(None, None, None, {"V1": 2.0, "V2": 2.0, "V3": 2.0})
    df = spark.createDataFrame([(2.0, -4.0, None)], "V1 double, V2 double, V3 double")
    flags = dict(feat.extreme_flags(df.columns, cut))
    anomaly = feat.anomaly_features(df.columns, cut)
    row = df.select(*[c.alias(n) for n, c in flags.items()],
                    anomaly["extreme_v_count"].alias("k"), anomaly["pca_anomaly_score"].alias("s")).first()
    assert (row.V1_extreme, row.V2_extreme, row.V3_extreme, row.k) == (0, 1, 0, 1)
    assert row.s == 3.0


def test_all_signals_null_gives_null_score(spark):
    cut = feat.Cutoffs(None, None, None, {"V1": 1.0})
    df = spark.createDataFrame([(None,)], "V1 double")
    s = df.select(feat.anomaly_features(df.columns, cut)["pca_anomaly_score"]).first()[0]
    assert s is None


def test_risk_band_edges_and_missing_scores(spark):
    scores = [0.29, 0.30, 0.70, 0.90, None]
    df = spark.createDataFrame([(p,) for p in scores], "p double")
    got = [r[0] for r in df.select(fn.risk_band(F.col("p"))).collect()]
    assert got == ["Low", "Medium", "High", "Critical", "Low"]


def test_routing_per_band(spark):
    df = spark.createDataFrame([(b,) for b in ["Critical", "High", "Medium", "Low"]], "b string")
    got = [tuple(r) for r in df.select(fn.review_priority(F.col("b")), fn.recommended_action(F.col("b"))).collect()]
    assert got == [
        ("Immediate", "Escalate for immediate manual review"),
        ("Same Day", "Review account activity and transaction context"),
        ("Queue", "Queue for analyst review if capacity allows"),
        ("Monitor", "No immediate action; keep monitoring"),
    ]


def _reason(spark, p, very_high=0, high=0, micro=0, night=0, k=0):
    df = spark.createDataFrame(
        [(p, very_high, high, micro, night, k)],
        "p double, is_very_high_amount int, is_high_amount int, is_micro_amount int, "
        "is_night_proxy int, extreme_v_count int")
    return df.select(fn.alert_reason(df.columns, F.col("p"))).first()[0]


def test_alert_reasons(spark):
    assert _reason(spark, 0.69, micro=1, night=1, k=2) == "Routine flag"
    assert _reason(spark, 0.70, micro=1, night=1, k=1) == (
        "Above high-risk threshold | Micro-transaction anomaly | Off-hours activity | PCA anomaly present")
    assert _reason(spark, 0.10, very_high=1, high=1, k=3) == (
        "Very high transaction amount | Multiple PCA anomaly signals")
    assert _reason(spark, 0.95, high=1) == "Critical model score | High transaction amount"


def test_missing_feature_columns_count_as_zero(spark):
    df = spark.createDataFrame([(0.95,)], "p double")
    assert df.select(fn.alert_reason(df.columns, F.col("p"))).first()[0] == "Critical model score"


def test_monitoring_mode_edges(spark):
    df = spark.createDataFrame([(t,) for t in (0.30, 0.31, 0.50, 0.51)], "t double")
    got = [r[0] for r in df.select(fn.monitoring_mode(F.col("t"))).collect()]
    assert got == ["Aggressive", "Balanced", "Balanced", "High Precision"]


def test_alert_flag_is_inclusive(spark):
    df = spark.createDataFrame([(0.4999,), (0.5,), (0.51,)], "p double")
    assert [r[0] for r in df.select(fn.alert_flag(F.col("p"), 0.5)).collect()] == [0, 1, 1]


def test_rounded_ratio_is_half_up_from_the_exact_ratio(spark):
    df = spark.createDataFrame([(1, 128), (1, 640), (2, 3), (0, 0), (5, 5)], "a long, b long")
    got = [r[0] for r in df.select(fn.rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.007813, 0.001563, 0.666667, 0.0, 1.0]


def test_queue_order_puts_null_amounts_last(spark):
    rows = [(1, 0.9, 5.0), (2, 0.9, 50.0), (3, 0.9, None), (4, 0.95, 1.0)]
    df = spark.createDataFrame(rows, "txn_id long, fraud_probability double, Amount double") \
        .withColumn("alert_flag", F.lit(1))
    q = triage.alert_queue(df).orderBy("queue_rank").collect()
    assert [r.txn_id for r in q] == [4, 2, 1, 3]
    assert [r.queue_rank for r in q] == [1, 2, 3, 4]
    top = triage.top_alerts(df, 2).orderBy("queue_rank").collect()
    assert [r.txn_id for r in top] == [4, 2]
    assert not math.isnan(q[0].fraud_probability)


def test_global_rank_spans_many_partitions(spark):
    # Made-up alerts with many tied scores and amounts, spread over several partitions.
    rows = [(i, (i % 37) / 37.0, float(i % 11) if i % 13 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "txn_id long, fraud_probability double, Amount double") \
        .repartition(9)
    # Keep the sort's partitions apart, as on a cluster.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = triage.global_rank(df, triage.queue_order()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_rank = sorted(ranked, key=lambda r: r.queue_rank)
    assert [r.queue_rank for r in by_rank] == list(range(1, 6001))
    expected = sorted(rows, key=lambda r: (-r[1], r[2] is None, -(r[2] or 0.0), r[0]))
    assert [r.txn_id for r in by_rank] == [r[0] for r in expected]
