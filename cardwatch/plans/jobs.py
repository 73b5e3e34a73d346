"""Named jobs over a folder of raw tables: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds ``card_txns.parquet``, ``txn_scores.parquet`` and
``txn_csv_lines.parquet``. These are the entry points a scheduler calls; the
logic lives in ``cardwatch.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config as C
from cardwatch.config import FraudConfig
from cardwatch.functions import columns as fn
from cardwatch.operators import current, features, metrics, reports, rules, split, triage
from cardwatch.plans import monitoring
from cardwatch.plans.scoring import ProductionData, split_rows
from cardwatch.session import new_run_dir
from cardwatch.sources import csv_lines, exports, tables

CFG = FraudConfig()


def _data(spark: SparkSession, base_dir: str) -> ProductionData:
    return ProductionData.load(spark, base_dir, CFG)


# ------------------------------------------------------------------ feed hygiene

def valid_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current, validly labelled row per transaction (NaN as NULL)."""
    return _data(spark, base_dir).valid


def txn_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose current version has a missing or invalid label."""
    return current.txn_quarantine(tables.card_txns(spark, base_dir))


def current_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest logged score per (transaction, model run)."""
    return current.current_scores(tables.txn_scores(spark, base_dir))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and NaN counts per column of the raw feed."""
    return reports.column_null_profile(tables.card_txns(spark, base_dir))


def batch_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load batch: size, repeats, re-deliveries, invalid labels and time range."""
    return reports.batch_load_audit(tables.card_txns(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and fraud rate of the usable labelled data."""
    return split.dataset_profile(_data(spark, base_dir).valid)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible stratified 60/20/20 split of the labelled transactions."""
    return _data(spark, base_dir).split()


def split_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, frauds and fraud rate per split."""
    return split.split_profile(_data(spark, base_dir).split())


def score_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How completely each model run scored the usable transactions; orphan scores."""
    d = _data(spark, base_dir)
    return reports.score_coverage(d.scores_log, d.valid, d.card)


# ------------------------------------------------------------------ cutoffs and features

def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def amount_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three amount cutoffs fitted exactly on all valid transactions."""
    cut = features.fit_cutoffs(_data(spark, base_dir).valid.select("Amount"))
    return _one_row(spark, "amount_micro double, amount_high double, amount_very_high double",
                    (cut.amount_micro, cut.amount_high, cut.amount_very_high))


def approx_amount_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three amount cutoffs in bounded memory (within 0.001 of the quantile level)."""
    cut = features.fit_cutoffs(_data(spark, base_dir).valid.select("Amount"), approximate=True)
    return _one_row(spark, "amount_micro double, amount_high double, amount_very_high double",
                    (cut.amount_micro, cut.amount_high, cut.amount_very_high))


def _signal_rows(spark: SparkSession, cut: features.Cutoffs) -> DataFrame:
    return spark.createDataFrame(list(cut.signals.items()), "signal string, cutoff double")


def tail_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signal: 0.99 quantile of its absolute value over all valid transactions."""
    return _signal_rows(spark, features.fit_cutoffs(_data(spark, base_dir).valid))


def approx_tail_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signal tail cutoffs in bounded memory."""
    return _signal_rows(spark, features.fit_cutoffs(_data(spark, base_dir).valid, approximate=True))


def train_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and signal cutoffs fitted on the training split only."""
    d = _data(spark, base_dir)
    cut = features.fit_cutoffs(split_rows(d.rows_with_split(), "train"))
    return spark.createDataFrame(cut.rows(), "cutoff_name string, cutoff double")


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 66-feature table (signals and flags as arrays) with the label."""
    return _data(spark, base_dir).features()


def amount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """log amount and the micro, high and very-high amount flags."""
    amounts = _data(spark, base_dir).valid.select("txn_id", "Amount")
    flags = features.amount_features(F.col("Amount"), features.fit_cutoffs(amounts))
    return amounts.select("txn_id", "Amount", *[c.alias(n) for n, c in flags.items()])


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day and the off-hours flag."""
    valid = _data(spark, base_dir).valid
    return valid.select("txn_id", "Time", *[c.alias(n) for n, c in features.time_features(valid.columns).items()])


def extreme_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction, one extreme flag per signal column."""
    f = _data(spark, base_dir).features()
    return f.select("txn_id", *[F.col("v_extreme")[j].alias(f"{s}_extreme")
                                for j, s in enumerate(C.SIGNAL_COLUMNS)])


def anomaly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extreme-signal count and mean absolute signal size."""
    return _data(spark, base_dir).features().select("txn_id", "extreme_v_count", "pca_anomaly_score")


def rule_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four screening rules and their combined alert."""
    return rules.rule_flags(_data(spark, base_dir).features())


# ------------------------------------------------------------------ scoring and triage

def scored_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Featured transactions with the production score and triage columns."""
    return _data(spark, base_dir).scored()


def alert_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert at the operating threshold, inclusive."""
    return _data(spark, base_dir).graded().select("txn_id", "fraud_probability", "alert_flag")


def risk_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed risk band of every score."""
    return _data(spark, base_dir).graded().select("txn_id", "fraud_probability", "risk_band")


def alert_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-language reasons for every score."""
    return _data(spark, base_dir).scored().select("txn_id", "fraud_probability", "alert_reason")


def review_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review priority and recommended action per band."""
    return _data(spark, base_dir).graded().select("txn_id", "risk_band", "review_priority",
                                                  "recommended_action")


def alert_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the prioritised investigator queue of all alerts and return it."""
    return exports.write_table(triage.alert_queue(_data(spark, base_dir).scored()),
                               f"{new_run_dir(spark, 'alert-queue')}/alert_queue")


def top_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 100 alerts of the queue."""
    return triage.top_alerts(_data(spark, base_dir).scored(), CFG.queue_size)


# ------------------------------------------------------------------ evaluation

def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert volume and quality at each candidate threshold."""
    return metrics.threshold_sweep(_data(spark, base_dir).graded(), CFG.thresholds)


def _holdout_sweep(d: ProductionData) -> DataFrame:
    scored = d.graded_with_split().where(F.col("split").isin("validation", "test"))
    return metrics.threshold_sweep(scored, CFG.thresholds, by=["split"])


def threshold_sweep_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sweep on the validation and on the test split."""
    return _holdout_sweep(_data(spark, base_dir))


def _selection(d: ProductionData) -> DataFrame:
    val = split_rows(d.graded_with_split(), "validation")
    return metrics.select_threshold(metrics.threshold_sweep(val, CFG.thresholds), CFG.precision_floor)


def threshold_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating threshold chosen on validation."""
    return _selection(_data(spark, base_dir))


def monitoring_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring posture of each candidate threshold."""
    sweep = metrics.threshold_sweep(_data(spark, base_dir).graded(), CFG.thresholds)
    return sweep.select("threshold", fn.monitoring_mode(F.col("threshold")).alias("monitoring_mode"))


def detector_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule, the combined rule alert and the model alert scored as detectors."""
    scored = rules.with_rules(_data(spark, base_dir).scored())
    names = list(rules.RULE_COLUMNS) + ["rules_alert", "alert_flag"]
    return metrics.detector_scorecard(scored, {n: F.col(n) for n in names})


def rules_vs_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules baseline against the model at its operating threshold."""
    return rules.rules_vs_model(_data(spark, base_dir).scored(), CFG.alert_threshold)


def threshold_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 by threshold for each holdout split."""
    return reports.threshold_tradeoff(_holdout_sweep(_data(spark, base_dir)))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the production score."""
    return metrics.roc_auc(_data(spark, base_dir).graded())


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise average precision of the production score."""
    return metrics.average_precision(_data(spark, base_dir).graded())


def _auc_by_split(d: ProductionData) -> DataFrame:
    scored = d.graded_with_split().where(F.col("split").isin("validation", "test"))
    sizes = scored.groupBy("split").agg(F.count(F.lit(1)).alias("transactions"),
                                        F.count_if(F.col("actual_fraud") == 1).alias("frauds"))
    return sizes.join(metrics.ranking_metrics(scored, by=["split"]), "split") \
        .select("split", "transactions", "frauds", "roc_auc", "average_precision")


def auc_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC and average precision on validation and test."""
    return _auc_by_split(_data(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall curve, one point per distinct score."""
    return metrics.pr_curve(_data(spark, base_dir).graded())


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual label by model alert, four cells."""
    return metrics.confusion_matrix(_data(spark, base_dir).graded())


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the model alerts."""
    return metrics.classification_report(metrics.confusion_matrix(_data(spark, base_dir).graded()))


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC from a bounded score histogram."""
    return metrics.approx_roc_auc(_data(spark, base_dir).graded())


def run_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production against challenger on the valid transactions both scored."""
    runs = [CFG.production_run, CFG.challenger_run]
    common = _paired_scores(_data(spark, base_dir))
    rows = common.select("txn_id", "actual_fraud", F.inline(F.array(*[
        F.struct(F.lit(r).alias("model_run"), F.col(f"_p{i}").alias("fraud_probability"))
        for i, r in enumerate(runs)])))
    p, y = F.col("fraud_probability"), F.col("actual_fraud")
    counts = rows.groupBy("model_run").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(y == 1).alias("frauds"),
        F.count_if(p >= F.lit(CFG.alert_threshold)).alias("alerts"),
        F.count_if((p >= F.lit(CFG.alert_threshold)) & (y == 1)).alias("frauds_caught"),
    )
    return counts.join(metrics.ranking_metrics(rows, by=["model_run"]), "model_run").select(
        "model_run", "transactions", "frauds", "roc_auc", "average_precision", "alerts",
        "frauds_caught",
        fn.rounded_ratio(F.col("frauds_caught"), F.col("alerts")).alias("precision"),
        fn.rounded_ratio(F.col("frauds_caught"), F.col("frauds")).alias("recall"),
    )


def _paired_scores(d: ProductionData) -> DataFrame:
    """Valid transactions with a non-NULL current score from both runs: txn_id, label, _p0, _p1."""
    runs = [CFG.production_run, CFG.challenger_run]
    cur = current.current_scores(d.scores_log.where(F.col("model_run").isin(*runs)))
    both = cur.groupBy("txn_id").agg(*[
        F.max(F.when(F.col("model_run") == r, F.col("fraud_probability"))).alias(f"_p{i}")
        for i, r in enumerate(runs)])
    both = both.where(F.col("_p0").isNotNull() & F.col("_p1").isNotNull())
    return both.join(d.valid.select("txn_id", F.col("Class").alias("actual_fraud")), "txn_id")


def run_alert_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where production and challenger disagree at the operating threshold, and how often it is fraud.

    Four rows over the valid transactions both runs scored: each pair of
    (production alert, challenger alert) with its transactions and frauds.
    """
    paired = _paired_scores(_data(spark, base_dir))
    t = F.lit(CFG.alert_threshold)
    a0, a1 = F.col("_p0") >= t, F.col("_p1") >= t
    y = F.col("actual_fraud") == 1
    counts = paired.agg(*[
        agg for x in (0, 1) for z in (0, 1) for agg in (
            F.count_if((a0 == bool(x)) & (a1 == bool(z))).alias(f"n{x}{z}"),
            F.count_if((a0 == bool(x)) & (a1 == bool(z)) & y).alias(f"f{x}{z}"))])
    cells = F.array(*[
        F.struct(F.lit(x).alias("production_alert"), F.lit(z).alias("challenger_alert"),
                 F.col(f"n{x}{z}").alias("transactions"), F.col(f"f{x}{z}").alias("frauds"))
        for x in (0, 1) for z in (0, 1)])
    return counts.select(F.inline(cells))


def score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily profile of the scores each model run wrote: volume, missing scores, mean, alert share.

    Every logged score counts once (exact copies collapse); re-scores count on
    the day they were written. Watching these per day shows a run drifting
    between retrainings.
    """
    log = tables.txn_scores(spark, base_dir).dropDuplicates(["txn_id", "model_run", "scored_at"])
    p = fn.nan_to_null(F.col("fraud_probability"))
    return log.groupBy("model_run", F.to_date("scored_at").alias("score_date")).agg(
        F.count(p).alias("scores"),
        F.count_if(p.isNull()).alias("null_scores"),
        F.avg(p).alias("mean_score"),
        F.try_divide(F.count_if(p >= F.lit(CFG.alert_threshold)).cast("double"), F.count(p))
        .alias("alert_share"),
        F.try_divide(F.count_if(p >= F.lit(CFG.reason_gate)).cast("double"), F.count(p))
        .alias("high_risk_share"),
    )


# Review order of the priorities when analyst capacity is short.
PRIORITY_ORDER = ("Immediate", "Same Day", "Queue", "Monitor")
DAILY_REVIEW_CAPACITY = 20


def queue_capacity(spark: SparkSession, base_dir: str, capacity: int = DAILY_REVIEW_CAPACITY) -> DataFrame:
    """Alerts per scoring day and review priority against a daily analyst capacity.

    Alerts are dated by when their production score was written. Each day the
    capacity goes to the priorities in review order; ``unreviewed`` is what a
    team of that capacity would leave for later.
    """
    d = _data(spark, base_dir)
    dates = current.current_scores(d.scores_log.where(F.col("model_run") == CFG.production_run)) \
        .select("txn_id", F.to_date("scored_at").alias("score_date"))
    alerts = d.graded().where(F.col("alert_flag") == 1).join(dates, "txn_id")
    rank = F.coalesce(*[F.when(F.col("review_priority") == p, F.lit(i)) for i, p in enumerate(PRIORITY_ORDER)],
                      F.lit(len(PRIORITY_ORDER)))
    per = alerts.groupBy("score_date", "review_priority").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("actual_fraud").cast("long").alias("actual_frauds"))
    # At most four rows per day: the window runs over a bounded group.
    ahead = Window.partitionBy("score_date").orderBy(rank.asc(), F.col("review_priority").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("alerts").over(ahead), F.lit(0))
    left = F.greatest(F.lit(capacity) - before, F.lit(0))
    reviewed = F.least(F.col("alerts"), left)
    return per.select("score_date", "review_priority", "alerts", "actual_frauds",
                      reviewed.cast("long").alias("reviewed"),
                      (F.col("alerts") - reviewed).cast("long").alias("unreviewed"))


# ------------------------------------------------------------------ monitoring reports

def risk_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per risk band: volume, mean score, frauds, fraud rate, mean amount."""
    return reports.risk_band_summary(_data(spark, base_dir).graded())


def queue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert workload per priority and band."""
    return reports.queue_summary(_data(spark, base_dir).graded())


def reason_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert reason combinations and how often they are fraud."""
    return reports.reason_summary(_data(spark, base_dir).scored())


def hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, alerts and fraud per known hour of day."""
    return reports.hourly_summary(_data(spark, base_dir).graded())


def operations_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One operations line at the operating threshold."""
    return reports.operations_overview(_data(spark, base_dir).graded(), CFG.alert_threshold)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data size, split sizes, chosen threshold and mode, test AUCs: one row."""
    d = _data(spark, base_dir)
    prof = split.dataset_profile(d.valid).select("transactions", "fraud_rate")
    sp = split.split_profile(d.split())
    wide = sp.agg(*[
        agg for s in ("train", "validation", "test") for agg in (
            F.max(F.when(F.col("split") == s, F.col("transactions"))).alias(f"{s}_rows"),
            F.max(F.when(F.col("split") == s, F.col("fraud_rate"))).alias(f"{s}_fraud_rate"))
    ])
    sel = _selection(d).select("threshold", "monitoring_mode")
    test = _auc_by_split(d).where(F.col("split") == "test").select(
        F.col("roc_auc").alias("test_roc_auc"), F.col("average_precision").alias("test_average_precision"))
    return prof.crossJoin(wide).crossJoin(sel).crossJoin(test)


def methodology_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split sizes, train amount cutoffs, chosen threshold, and AUCs on validation and test."""
    d = _data(spark, base_dir)
    sp = split.split_profile(d.split())
    wide = sp.agg(*[
        agg for s in ("train", "validation", "test") for agg in (
            F.max(F.when(F.col("split") == s, F.col("transactions"))).alias(f"{s}_rows"),
            F.max(F.when(F.col("split") == s, F.col("frauds"))).alias(f"{s}_frauds"))
    ])
    cut = features.fit_cutoffs(split_rows(d.rows_with_split(), "train"))
    cuts = _one_row(spark, "amount_high double, amount_very_high double, amount_micro double",
                    (cut.amount_high, cut.amount_very_high, cut.amount_micro))
    sel = _selection(d).select("threshold")
    aucs = _auc_by_split(d).agg(*[
        F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}")
        for s in ("validation", "test") for m in ("roc_auc", "average_precision")
    ])
    return wide.crossJoin(cuts).crossJoin(sel).crossJoin(aucs)


def _sql(spark: SparkSession, base_dir: str, title: str) -> DataFrame:
    return monitoring.monitoring_on(_data(spark, base_dir).graded(), title)


def sql_band_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring SQL: fraud rate by risk band."""
    return _sql(spark, base_dir, "Fraud rate by risk band")


def sql_priority_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring SQL: alerts by review priority."""
    return _sql(spark, base_dir, "Alerts by review priority")


def sql_top_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring SQL: top alert reasons."""
    return monitoring.monitoring_on(_data(spark, base_dir).scored(), "Top alert reasons")


def sql_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring SQL: hourly breakdown."""
    return _sql(spark, base_dir, "Hourly breakdown")


def sql_amount_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitoring SQL: amount by alert status."""
    return _sql(spark, base_dir, "Amount by alert status")


# ------------------------------------------------------------------ CSV exports

def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the valid lines of the raw CSV exports; the invalid ones are set aside."""
    return csv_load(spark, base_dir)[0]


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid CSV export lines with a reason, read from the quarantine table of a load."""
    return csv_load(spark, base_dir)[1]


def csv_load(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse each export line once, write the quarantine table, and return typed rows and quarantined lines."""
    lines = csv_lines.classified(tables.txn_csv_lines(spark, base_dir))
    out = exports.write_table(lines, f"{new_run_dir(spark, 'csv-load')}/lines")
    quarantine = exports.write_table(csv_lines.rejected(out.where("not valid")), f"{new_run_dir(spark, 'csv-quarantine')}/lines")
    return csv_lines.typed_rows(out.where("valid")), quarantine
