"""Laws the reports must keep on real tables: monotone alerts, totals that add up, agreeing views."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.plans import jobs
from cardwatch.sources import tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def test_alerts_never_rise_with_the_threshold(spark, base):
    rows = sorted(jobs.threshold_sweep(spark, base).collect(), key=lambda r: r.threshold)
    alerts = [r.alerts_generated for r in rows]
    assert alerts == sorted(alerts, reverse=True)
    assert len({r.frauds_caught + r.false_negatives for r in rows}) == 1


def test_band_and_hour_totals_equal_the_row_count(spark, base):
    scored = jobs.scored_transactions(spark, base)
    n = scored.count()
    bands = jobs.risk_band_summary(spark, base).agg(F.sum("transactions")).first()[0]
    hours = jobs.sql_hourly(spark, base).agg(F.sum("transactions")).first()[0]
    known = jobs.hourly_summary(spark, base).agg(F.sum("transactions")).first()[0]
    nulls = scored.where(F.col("hour_proxy").isNull()).count()
    assert bands == hours == n
    assert known == n - nulls


def test_confusion_matrix_sums_to_the_rows(spark, base):
    cells = jobs.confusion_matrix(spark, base).collect()
    assert len(cells) == 4
    assert sum(c.n for c in cells) == jobs.scored_transactions(spark, base).count()


def test_every_transaction_is_valid_or_quarantined(spark, base):
    valid = {r.txn_id for r in jobs.valid_txns(spark, base).select("txn_id").collect()}
    bad = {r.txn_id for r in jobs.txn_quarantine(spark, base).select("txn_id").collect()}
    every = {r.txn_id for r in tables.card_txns(spark, base).select("txn_id").distinct().collect()}
    assert not valid & bad and valid | bad == every


def test_very_high_amounts_are_high(spark, base):
    f = jobs.amount_features(spark, base)
    assert f.where((F.col("is_very_high_amount") == 1) & (F.col("is_high_amount") == 0)).count() == 0
