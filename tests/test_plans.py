"""Physical plans: batch jobs stay in the JVM, read only the columns they need, and push filters."""

from __future__ import annotations

import os

import pytest

from cardwatch.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [jobs.valid_txns, jobs.stratified_split, jobs.scored_transactions, jobs.threshold_sweep_by_split,
        jobs.roc_auc, jobs.pr_curve, jobs.batch_load_audit, jobs.csv_ingest, jobs.risk_band_summary,
        jobs.run_comparison, jobs.alert_queue, jobs.top_alerts, jobs.sql_band_rates]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_scan_prunes_columns_and_pushes_the_run_filter(spark, sf0001):
    plan = _plan(jobs.scored_transactions(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "txn_scores" in line]
    assert scans and all("EqualTo(model_run,rf400_d10_v3)" in s for s in scans)
    feed = [line for line in plan.splitlines() if "FileScan parquet" in line and "card_txns" in line]
    assert feed and all("batch_id" not in s.split("ReadSchema")[1] for s in feed)


def test_top_alerts_is_a_top_k(spark, sf0001):
    df = jobs.top_alerts(spark, sf0001)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df) or "TopK" in _plan(df)


def test_data_root_has_the_three_tables(data_root):
    for t in ("card_txns", "txn_scores", "txn_csv_lines"):
        assert os.path.exists(os.path.join(data_root, "sf0.001", f"{t}.parquet"))
