"""Whole runs with a small forest: every written table, its laws, and what a second run replaces."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.config import FraudConfig
from cardwatch.plans import jobs, runs
from cardwatch.sources import exports

# So few trees give few high scores: low thresholds keep the queue from being empty.
SMALL = FraudConfig(num_trees=8, max_depth=5, thresholds=(0.001, 0.002, 0.005, 0.01, 0.02, 0.03, 0.05))


@pytest.fixture(scope="module")
def run(spark, sf001):
    return runs.run_fraud_alerts(spark, sf001, SMALL)


def test_the_run_writes_tables_that_agree(spark, run):
    scored, queue = run.tables["scored_transactions"], run.tables["alert_queue"].collect()
    size = {r.split: r["count"] for r in spark.read.parquet(f"{run.out}/split_assignment").groupBy("split").count().collect()}
    alerts = scored.filter(F.col("fraud_probability") >= run.threshold)
    assert scored.count() == size["test"] and len(queue) == alerts.count() > 0
    assert all(r.fraud_probability >= run.threshold for r in queue)
    by_rank = [r.fraud_probability for r in sorted(queue, key=lambda r: r.queue_rank)]
    assert by_rank == sorted(by_rank, reverse=True)
    assert run.tables["top_alerts"].count() == min(100, len(queue))
    assert run.tables["feature_importance"].count() == 66
    assert run.tables["threshold_analysis_validation"].count() == run.tables["threshold_analysis_test"].count() == 7
    assert run.threshold in SMALL.thresholds
    summary = run.tables["run_summary"].collect()
    assert len(summary) == 1 and summary[0].threshold == run.threshold and summary[0].test_rows == size["test"]
    cells = run.tables["test_confusion_matrix"].agg(F.sum("n")).first()[0]
    assert cells == size["test"] and summary[0].true_positives + summary[0].false_positives == len(queue)


def test_second_exports_replace_the_first(spark, run, tmp_path):
    first = {r.export_name: r for r in runs.write_exports(spark, run, f"{tmp_path}/first").collect()}
    assert len(first) == 13 and first["scored_test_transactions"].rows == run.tables["scored_transactions"].count()
    half = run.tables | {"scored_transactions": run.tables["scored_transactions"].filter("txn_id % 2 = 0")}
    runs.write_exports(spark, runs.AlertRun(run.out, run.threshold, run.mode, half), f"{tmp_path}/second")
    for export, table in runs.EXPORTS:
        want = exports.flat_for_csv(half[table])
        back = spark.table(f"report_{export}")
        assert back.columns == want.columns
        typed = back.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in want.schema])
        assert typed.exceptAll(want).isEmpty() and want.exceptAll(typed).isEmpty(), export


def test_a_table_with_files_of_its_own_is_not_replaced(spark, tmp_path):
    exports.write_csv(spark.range(3), f"{tmp_path}/x")
    spark.range(5).write.mode("overwrite").saveAsTable("owned_rows")
    try:
        with pytest.raises(ValueError, match="owned_rows"):
            exports.publish_csv(spark, f"{tmp_path}/x", "owned_rows")
        assert spark.table("owned_rows").count() == 5
    finally:
        spark.sql("DROP TABLE owned_rows")


def test_scoring_uses_the_promoted_model(spark, sf001, run):
    first = runs.live_model(spark, sf001, SMALL)
    assert first == runs.model_dir(spark, sf001, SMALL)
    row = runs.model_promotion_run(spark, sf001, SMALL).first()
    assert row.promoted and row.new_average_precision == row.live_average_precision  # the same fit
    second = runs.live_model(spark, sf001, SMALL)
    assert second != first
    runs.promote_model(spark, sf001, first, SMALL)  # back to the earlier one
    assert runs.live_model(spark, sf001, SMALL) == first


def test_logged_scores_give_the_same_queue_as_the_report(spark, sf0001):
    written = runs.alert_triage_run(spark, sf0001)
    want = {r.txn_id: r.fraud_probability for r in jobs.alert_queue(spark, sf0001).collect()}
    assert {r.txn_id: r.fraud_probability for r in written.collect()} == want


def test_dashboard_feed_is_typed(spark, sf0001, tmp_path):
    feed = runs.dashboard_feed(spark, sf0001)
    assert feed.schema == runs.VALIDATION_FEED and feed.count() == 7
    exports.write_csv(feed.withColumn("alerts_generated", F.lit("many")), f"{tmp_path}/bad")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|many"):
        exports.read_csv(spark, f"{tmp_path}/bad", runs.VALIDATION_FEED).collect()
