"""End-to-end runs and model jobs: train, tune, triage, publish and export.

Every run writes its tables below a fresh folder of the shared folder
(``spark.checkpoint.dir``) and returns the re-read tables, so later steps
start from files instead of recomputing the lineage, and a lost executor
costs only the step it was running.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cardwatch.config import FraudConfig
from cardwatch.functions import columns as fn
from cardwatch.operators import current, features, metrics, model, reports, rules, split, triage
from cardwatch.plans import incremental, jobs, monitoring
from cardwatch.plans.scoring import ProductionData, split_rows
from cardwatch.session import new_run_dir, shared_dir
from cardwatch.sources import exports, tables

CFG = FraudConfig()


# ------------------------------------------------------------------ the trained model

def _fingerprint(spark: SparkSession, path: str) -> str:
    """Length and modification time of a table's files: changes when the table does."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = []
    for st in fs.listStatus(p) if fs.getFileStatus(p).isDirectory() else [fs.getFileStatus(p)]:
        parts.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return ";".join(sorted(parts))


def model_dir(spark: SparkSession, base_dir: str, cfg: FraudConfig = CFG) -> str:
    """Where the model trained on ``base_dir``'s feed is saved in the shared folder."""
    feed = base_dir.rstrip("/") + "/card_txns.parquet"
    key = f"{base_dir}|{_fingerprint(spark, feed)}|{cfg!r}"
    return f"{shared_dir(spark)}/cardwatch-models/{hashlib.sha256(key.encode()).hexdigest()[:20]}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def live_model(spark: SparkSession, base_dir: str, cfg: FraudConfig = CFG) -> str | None:
    """Folder of the model that scores new transactions: the one promoted last, else the feed's first one, if any."""
    first = model_dir(spark, base_dir, cfg)
    if _exists(spark, f"{first}-promoted"):
        log = spark.read.schema("promoted_at timestamp, path string").parquet(f"{first}-promoted")
        if last := log.orderBy(F.desc("promoted_at"), "path").first():
            return last["path"]
    return first if _exists(spark, f"{first}/params") else None


def promote_model(spark: SparkSession, base_dir: str, path: str, cfg: FraudConfig = CFG) -> None:
    """Let the model saved at ``path`` score new transactions from now on. Earlier promotions stay on record."""
    entry = spark.range(1).select(F.current_timestamp().alias("promoted_at"), F.lit(path).alias("path"))
    entry.write.mode("append").parquet(f"{model_dir(spark, base_dir, cfg)}-promoted")


@dataclass
class Training:
    """Valid rows with their split, and the model fitted on the train rows."""

    rows: DataFrame
    model: model.FraudModel
    path: str


def train(spark: SparkSession, base_dir: str, cfg: FraudConfig = CFG) -> Training:
    """Fit the model on the train split of the feed below ``base_dir`` and save it.

    The first model of a feed scores new transactions at once; later ones go to
    folders of their own, named in the result, and do so when promoted.
    """
    path = model_dir(spark, base_dir, cfg)
    if _exists(spark, path):
        path = new_run_dir(spark, "model")
    return train_on(spark, current.valid_txns(tables.card_txns(spark, base_dir)), cfg, path)


def train_on(spark: SparkSession, valid: DataFrame, cfg: FraudConfig = CFG, path: str | None = None) -> Training:
    """Split labelled transactions (``txn_id``, signals, Time, Amount, Class), fit on train, save at ``path``."""
    path = path or new_run_dir(spark, "model")
    rows = split.assign_splits(valid, seed=cfg.seed, train_percent=cfg.train_percent)
    fitted = model.fit_forest(split_rows(rows, "train").drop("split"), cfg)
    fitted.save(spark, path)
    return Training(rows, fitted, path)


def _scored_all(t: Training) -> DataFrame:
    """Every valid row with split, label, features (train cutoffs) and the forest's score."""
    featured = t.model.featurize(t.rows, keep=("Class", "split"))
    return t.model.score_features(featured, featured.columns).withColumnRenamed("Class", "actual_fraud")


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest probability for every valid transaction, with its split and label."""
    t = train(spark, base_dir)
    featured = t.model.featurize(t.rows, keep=("Class", "split"))
    return t.model.score_features(featured, ["txn_id", "split", "Class"]) \
        .select("txn_id", "split", F.col("Class").alias("actual_fraud"), "fraud_probability")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of the 66 features, ranked (ties by feature order)."""
    imp = train(spark, base_dir).model.importances()
    order = sorted(range(len(imp)), key=lambda i: (-imp[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(n, v, rank[i]) for i, (n, v) in enumerate(imp)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def forest_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted forest, one row per tree: nodes, depth and weight."""
    forest = train(spark, base_dir).model.forest
    weights = forest.treeWeights
    rows = [(i, t.numNodes, t.depth, float(weights[i])) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, num_nodes int, depth int, weight double")


def model_save_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores from the fitted model and from its saved copy loaded in a new session."""
    t = train(spark, base_dir)
    other = spark.newSession()
    reloaded = model.FraudModel.load(other, t.path)
    featured = t.model.featurize(t.rows, keep=())
    first = t.model.score_features(featured, featured.columns).withColumnRenamed("fraud_probability", "first")
    both = reloaded.score_features(first, ["txn_id", "first"])
    return both.select("txn_id", F.col("first").alias("fraud_probability"),
                       F.col("fraud_probability").alias("reloaded_probability"))


def score_new_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and triage every transaction's current version, labelled or not, with the live model; write it."""
    saved = model.FraudModel.load(spark, live_model(spark, base_dir) or train(spark, base_dir).path)
    return exports.write_table(score_with(saved, tables.card_txns(spark, base_dir)),
                               f"{new_run_dir(spark, 'batch-scores')}/scored")


def score_with(saved: model.FraudModel, card_txns: DataFrame, threshold: float = CFG.alert_threshold
               ) -> DataFrame:
    """Score and triage the current versions of a feed with a saved model; never reads Class."""
    cur = current.current_transactions(card_txns.drop("Class"))
    featured = saved.featurize(cur, keep=())
    scored = saved.score_features(featured, featured.columns)
    return triage.triage(scored, threshold, CFG.reason_gate).select(
        "txn_id", "fraud_probability", "alert_flag", "risk_band", "alert_reason",
        "review_priority", "recommended_action")


# ------------------------------------------------------------------ preparation statistics

def _feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ProductionData.load(spark, base_dir, CFG).features()


def median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and NULL count of every model feature."""
    medians, nulls = model.fit_medians(_feature_rows(spark, base_dir))
    return spark.createDataFrame([(n, medians[n], nulls[n]) for n in medians],
                                 "feature string, median double, nulls_filled bigint")


def approx_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature medians in bounded memory (between the 0.495 and 0.505 quantiles)."""
    medians, nulls = model.fit_medians(_feature_rows(spark, base_dir), approximate=True)
    return spark.createDataFrame([(n, medians[n], nulls[n]) for n in medians],
                                 "feature string, median double, nulls_filled bigint")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population deviation and divisor of every median-filled feature."""
    feats = _feature_rows(spark, base_dir)
    medians, _ = model.fit_medians(feats)
    scaling = model.fit_scaling(feats, medians)
    rows = [(n, *scaling.get(n, (None, None, None))) for n in features.MODEL_FEATURES]
    return spark.createDataFrame(rows, "feature string, mean double, std double, divisor double")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the valid transactions."""
    return model.class_weights(ProductionData.load(spark, base_dir, CFG).valid)


# ------------------------------------------------------------------ tuning

def _tune(t: Training, out: str, cfg: FraudConfig = CFG) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all scored rows, holdout sweeps, selection row); the first two are written below ``out``."""
    scored = exports.write_table(_scored_all(t), f"{out}/scored_all", partition_by=("split",))
    sweeps = exports.write_table(metrics.threshold_sweep(
        scored.where(F.col("split").isin("validation", "test")), cfg.thresholds, by=["split"]), f"{out}/threshold_sweeps")
    selection = metrics.select_threshold(split_rows(sweeps, "validation").drop("split"), cfg.precision_floor)
    return scored, sweeps, selection


def model_training_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the train split and choose the operating threshold on validation."""
    out = new_run_dir(spark, "model-training")
    t = train(spark, base_dir)
    _, sweeps, selection = _tune(t, out)
    exports.write_table(split_rows(sweeps, "validation").drop("split"), f"{out}/threshold_analysis_validation")
    return selection


# ------------------------------------------------------------------ full runs

def _queue_tables(scored: DataFrame, out: str, cfg: FraudConfig = CFG) -> dict[str, DataFrame]:
    """Write the scored table, queue, top 100, summaries, sweep and comparison; return them re-read."""
    written = {"scored_transactions": exports.write_table(scored, f"{out}/scored_transactions")}
    s = written["scored_transactions"]
    written["alert_queue"] = exports.write_table(triage.alert_queue(s), f"{out}/alert_queue")
    written["top_alerts"] = exports.write_table(
        triage.top_alerts(s, cfg.queue_size), f"{out}/top_alerts")
    for name, frame in (
        ("risk_band_summary", reports.risk_band_summary(s)),
        ("queue_summary", reports.queue_summary(s)),
        ("reason_summary", reports.reason_summary(s)),
        ("hourly_summary", reports.hourly_summary(s)),
    ):
        written[name] = exports.write_table(frame, f"{out}/{name}")
    return written


def alert_triage_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged production scores to the investigator queue and monitoring tables, no retraining."""
    out = new_run_dir(spark, "alert-triage")
    data = ProductionData.load(spark, base_dir, CFG)
    written = _queue_tables(data.scored(), out)
    s = written["scored_transactions"]
    exports.write_table(metrics.threshold_sweep(s, CFG.thresholds), f"{out}/threshold_sweep")
    exports.write_table(rules.rules_vs_model(s, CFG.alert_threshold), f"{out}/rules_vs_model")
    return written["alert_queue"]


@dataclass
class AlertRun:
    """Tables written by a full run, re-read from the run folder."""

    out: str
    threshold: float
    mode: str
    tables: dict[str, DataFrame]


def run_fraud_alerts(spark: SparkSession, base_dir: str, cfg: FraudConfig = CFG) -> AlertRun:
    """Validate, split, fit, tune on validation, triage the test split, write every output."""
    out = new_run_dir(spark, "fraud-alert")
    exports.write_table(current.txn_quarantine(tables.card_txns(spark, base_dir)), f"{out}/txn_quarantine")
    return alerts_of(spark, train(spark, base_dir, cfg), out, cfg)


def alerts_of(spark: SparkSession, t: Training, out: str, cfg: FraudConfig = CFG) -> AlertRun:
    """Tune a trained model, triage its test split, and write every table and the model's evaluation."""
    exports.write_table(t.rows.select("txn_id", "Class", "split"), f"{out}/split_assignment")
    scored_all, sweeps, selection = _tune(t, out, cfg)
    chosen = selection.collect()[0]
    threshold, mode = float(chosen["threshold"]), chosen["monitoring_mode"]
    test = split_rows(scored_all, "test").drop("split")
    scored_test = triage.triage(test, threshold, cfg.reason_gate).select(*triage.SCORED_COLUMNS)
    written = _queue_tables(scored_test, out, cfg)
    s = written["scored_transactions"]
    validation_sweep = split_rows(sweeps, "validation").drop("split")
    written["threshold_analysis_validation"] = validation_sweep
    written["dashboard_threshold_val"] = validation_sweep.withColumn(
        "monitoring_mode", fn.monitoring_mode(F.col("threshold")))
    written["threshold_analysis_test"] = split_rows(sweeps, "test").drop("split")
    written["rules_vs_model"] = exports.write_table(rules.rules_vs_model(s, threshold), f"{out}/rules_vs_model")
    imp = t.model.importances()
    written["feature_importance"] = exports.write_table(
        spark.createDataFrame(sorted(imp, key=lambda x: -x[1]), "feature string, importance double"),
        f"{out}/feature_importance")
    written |= evaluate(scored_all, threshold, out)
    publish_scored(spark, s, f"{out}/published")
    return AlertRun(out, threshold, mode, written)


def evaluate(scored_all: DataFrame, threshold: float, out: str) -> dict[str, DataFrame]:
    """Write how a model does on its own test split: curve, confusion matrix, report and a run summary."""
    test = split_rows(scored_all, "test").withColumn("alert_flag", fn.alert_flag(F.col("fraud_probability"), threshold))
    matrix = exports.write_table(metrics.confusion_matrix(test), f"{out}/test_confusion_matrix")
    labels = scored_all.select("split", F.col("actual_fraud").alias("Class"))
    sizes = split.dataset_profile(labels).select("transactions", "fraud_rate")
    per_split = split.split_profile(labels).agg(*[
        F.coalesce(F.max(F.when(F.col("split") == n, F.col(c))), F.lit(none)).alias(f"{n}_{name}")
        for n in split.SPLITS for c, name, none in (("transactions", "rows", 0), ("fraud_rate", "fraud_rate", None))])
    cell = {name: F.coalesce(F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))),
                             F.lit(0)) for name, a, p in (("true_positives", 1, 1), ("false_positives", 0, 1),
                                                          ("false_negatives", 1, 0), ("true_negatives", 0, 0))}
    tp, fp, fn_ = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    counts = matrix.agg(*[c.alias(n) for n, c in cell.items()]).select(
        "*", fn.rounded_ratio(tp, tp + fp, 4).alias("precision"), fn.rounded_ratio(tp, tp + fn_, 4).alias("recall"),
        fn.rounded_ratio(2 * tp, 2 * tp + fp + fn_, 4).alias("f1"))
    ranking = metrics.ranking_metrics(test).agg(F.max("roc_auc").alias("test_roc_auc"),
                                                F.max("average_precision").alias("test_average_precision"))
    chosen = F.lit(threshold)
    # Every side has one row.
    summary = sizes.crossJoin(per_split).withColumn("threshold", chosen) \
        .withColumn("monitoring_mode", fn.monitoring_mode(chosen)).crossJoin(ranking).crossJoin(counts)
    return {
        "test_confusion_matrix": matrix,
        "test_classification_report": exports.write_table(
            metrics.classification_report(matrix), f"{out}/test_classification_report"),
        "test_pr_curve": exports.write_table(metrics.pr_curve(test), f"{out}/test_pr_curve"),
        "run_summary": exports.write_table(summary, f"{out}/run_summary"),
    }


def model_evaluation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, choose the threshold on validation, and report that very model on the test split: one row."""
    out = new_run_dir(spark, "model-evaluation")
    scored, _, selection = _tune(train(spark, base_dir), out)
    return evaluate(scored, float(selection.first()["threshold"]), out)["run_summary"]


def model_promotion_run(spark: SparkSession, base_dir: str, cfg: FraudConfig = CFG) -> DataFrame:
    """Train a model, and promote it if it ranks validation frauds no worse than the live one: one row."""
    live = live_model(spark, base_dir, cfg)
    t = train(spark, base_dir, cfg)
    validation = split_rows(t.rows, "validation").drop("split")

    def average_precision(m: model.FraudModel) -> float | None:
        scored = m.score_features(m.featurize(validation, keep=("Class",)), ["Class"]).withColumnRenamed("Class", "actual_fraud")
        return metrics.ranking_metrics(scored).agg(F.max("average_precision")).first()[0]

    new = average_precision(t.model)
    old = average_precision(model.FraudModel.load(spark, live)) if live else None
    promoted = old is None or (new is not None and new >= old)
    if promoted:
        promote_model(spark, base_dir, t.path, cfg)
    return spark.createDataFrame([(new, old, promoted)],
                                 "new_average_precision double, live_average_precision double, promoted boolean")


def csv_alert_run(spark: SparkSession, base_dir: str, cfg: FraudConfig = CFG) -> DataFrame:
    """The whole job from raw CSV exports, which need no ids and no logged scores; the test split's queue.

    A line is known by its file and number; their order gives it a ``txn_id``
    for the run, so that the result does not depend on the order of the table.
    """
    out = new_run_dir(spark, "csv-alert")
    order = [F.col("file_name"), F.col("line_no")]
    rows = triage.global_rank(jobs.csv_load(spark, base_dir)[0], order, "txn_id", "long")
    rows = exports.write_table(rows, f"{out}/transactions")
    run = alerts_of(spark, train_on(spark, rows.drop("file_name", "line_no"), cfg), out, cfg)
    return run.tables["alert_queue"].join(rows.select("txn_id", "file_name", "line_no"), "txn_id").drop("txn_id")


def other_signals_run(spark: SparkSession, valid: DataFrame, cfg: FraudConfig = CFG) -> DataFrame:
    """Train and score on a feed with signals of any number; every one is offered to the model."""
    t = train_on(spark, valid, cfg)
    exports.write_table(spark.createDataFrame(t.model.importances(), "feature string, importance double"),
                        f"{t.path}/importances")
    return _scored_all(t).select("txn_id", "split", "actual_fraud", "v", "extreme_v_count", "pca_anomaly_score",
                                 "fraud_probability")


def fraud_alert_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job; returns the test split's alert queue."""
    return run_fraud_alerts(spark, base_dir).tables["alert_queue"]


# ------------------------------------------------------------------ publishing and exports

def publish_scored(spark: SparkSession, scored: DataFrame, location: str,
                   name: str = monitoring.SCORED_TABLE) -> DataFrame:
    """Write ``scored`` as the catalog table ``name`` at ``location``, replacing the earlier one."""
    spark.catalog.dropTempView(name)
    scored.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name)


def scored_table_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish scored_transactions for SQL users and return the table read back."""
    scored = ProductionData.load(spark, base_dir, CFG).scored()
    return publish_scored(spark, scored, f"{new_run_dir(spark, 'published')}/scored_transactions")


def _slug(title: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in title.lower())


def sql_monitoring_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the scored table, run the five titled queries, write each result; rows per title."""
    out = new_run_dir(spark, "sql-monitoring")
    publish_scored(spark, ProductionData.load(spark, base_dir, CFG).scored(), f"{out}/scored_transactions")
    counts = []
    for title, result in monitoring.run_monitoring_queries(spark).items():
        written = exports.write_table(result, f"{out}/results/{_slug(title)}")
        counts.append((title, written.count()))
    return spark.createDataFrame(counts, "title string, result_rows bigint")


EXPORTS: tuple[tuple[str, str], ...] = (
    ("feature_importance", "feature_importance"),
    ("threshold_analysis_validation", "threshold_analysis_validation"),
    ("dashboard_threshold_val", "dashboard_threshold_val"),
    ("threshold_analysis_test", "threshold_analysis_test"),
    ("dashboard_threshold_test", "threshold_analysis_test"),
    ("risk_band_summary", "risk_band_summary"),
    ("rules_vs_model", "rules_vs_model"),
    ("scored_test_transactions", "scored_transactions"),
    ("high_risk_alert_queue", "alert_queue"),
    ("top_100_alerts", "top_alerts"),
    ("dashboard_queue_summary", "queue_summary"),
    ("dashboard_alert_reasons", "reason_summary"),
    ("dashboard_hourly", "hourly_summary"),
)

# Report tables small enough to write as one part file.
_SMALL_EXPORTS = {"feature_importance", "threshold_analysis_validation", "dashboard_threshold_val",
                  "threshold_analysis_test", "dashboard_threshold_test", "risk_band_summary",
                  "rules_vs_model", "top_100_alerts", "dashboard_queue_summary",
                  "dashboard_alert_reasons", "dashboard_hourly"}


def write_exports(spark: SparkSession, run: AlertRun, folder: str) -> DataFrame:
    """Write the 13 CSV exports of a run; (export_name, rows re-read, header columns).

    Readers find each export as the catalog table ``report_<export_name>``,
    which shows the newest run's rows only.
    """
    out = []
    for export, table in EXPORTS:
        path = f"{folder}/{export}"
        exports.write_csv(run.tables[table], path, single_file=export in _SMALL_EXPORTS)
        back = exports.publish_csv(spark, path, f"report_{export}")
        out.append((export, back.count(), len(back.columns)))
    return spark.createDataFrame(out, "export_name string, rows bigint, columns int")


def report_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole job and write its 13 exports as header CSV folders, in place of an earlier run's."""
    run = run_fraud_alerts(spark, base_dir)
    return write_exports(spark, run, f"{run.out}/exports")


# ------------------------------------------------------------------ dashboard feeds

def _fields(pairs) -> StructType:
    kinds = {"long": LongType(), "double": DoubleType(), "string": StringType(), "int": IntegerType()}
    return StructType([StructField(n, kinds[k], True) for n, k in pairs])


SWEEP_FEED = _fields([("threshold", "double"), ("alerts_generated", "long"), ("alert_rate", "double"),
                      ("frauds_caught", "long"), ("fraud_capture_rate", "double"),
                      ("false_positives", "long"), ("false_negatives", "long"),
                      ("precision", "double"), ("recall", "double"), ("f1", "double")])
VALIDATION_FEED = StructType(SWEEP_FEED.fields + [StructField("monitoring_mode", StringType(), True)])
COMPARISON_FEED = _fields([("method", "string"), ("alerts_generated", "long"), ("frauds_caught", "long"),
                           ("false_positives", "long"), ("false_negatives", "long"),
                           ("precision", "double"), ("recall", "double"), ("f1", "double"),
                           ("alert_rate", "double")])
_QUEUE_KINDS = {
    "queue_rank": "long", "fraud_probability": "double", "risk_band": "string",
    "review_priority": "string", "alert_reason": "string", "recommended_action": "string",
    "actual_fraud": "long", "Amount": "double", "log_amount": "double", "is_high_amount": "long",
    "is_very_high_amount": "long", "is_micro_amount": "long", "is_night_proxy": "long",
    "extreme_v_count": "long", "pca_anomaly_score": "double", "Time": "double",
    "hour_proxy": "double", "alert_flag": "long", "txn_id": "long",
}


def queue_feed_schema(columns: list[str]) -> StructType:
    """Declared types of the queue feed: counts and flags bigint, scores double, labels string."""
    kinds = []
    for c in columns:
        if c in _QUEUE_KINDS:
            kinds.append((c, _QUEUE_KINDS[c]))
        elif c.endswith("_extreme"):
            kinds.append((c, "long"))
        else:
            kinds.append((c, "double"))
    return _fields(kinds)


def dashboard_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four typed dashboard feeds, read each back under its schema; the validation feed."""
    out = new_run_dir(spark, "dashboard")
    data = ProductionData.load(spark, base_dir, CFG)
    scored = exports.write_table(data.scored(), f"{out}/scored_transactions")
    sweeps = metrics.threshold_sweep(data.graded_with_split().where(F.col("split").isin("validation", "test")),
                                     CFG.thresholds, by=["split"])
    sweeps = exports.write_table(sweeps, f"{out}/sweeps")
    feeds = {
        "threshold_validation": (split_rows(sweeps, "validation").drop("split").withColumn(
            "monitoring_mode", fn.monitoring_mode(F.col("threshold"))), VALIDATION_FEED),
        "threshold_test": (split_rows(sweeps, "test").drop("split"), SWEEP_FEED),
        "rules_vs_model": (rules.rules_vs_model(scored, CFG.alert_threshold), COMPARISON_FEED),
    }
    queue = triage.alert_queue(scored)
    queue_cols = exports.flat_for_csv(queue).columns
    feeds["alert_queue"] = (queue, queue_feed_schema(queue_cols))
    back = {}
    for name, (frame, schema) in feeds.items():
        path = f"{out}/feeds/{name}"
        exports.write_csv(frame, path, single_file=name != "alert_queue")
        back[name] = exports.read_csv(spark, path, schema)
        back[name].write.format("noop").mode("overwrite").save()  # reads every column, so types are checked
    return back["threshold_validation"]


# ------------------------------------------------------------------ incremental load

def incremental_txn_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feed batch by batch (a day of hourly batches per commit); the final target table."""
    root = new_run_dir(spark, "txn-load")
    table = incremental.load_feed(spark, tables.card_txns(spark, base_dir), root, batches_per_commit=24)
    return table.target()
