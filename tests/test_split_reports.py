"""Split-dependent reports against SQL over the same split assignment, and approximate fits
against their exact counterparts."""

from __future__ import annotations

import math
import os

import pytest

from cardwatch.plans import jobs
from cardwatch.plans import reference_sql as R
from tests.frames import duckdb_on


@pytest.fixture(scope="module")
def setup(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    con = duckdb_on(base)
    split = jobs.stratified_split(spark, base).toPandas()
    con.register("split_df", split)
    con.execute("CREATE TABLE split_assignment AS SELECT * FROM split_df")
    return base, con


def _scored_with_split_sql():
    return R.SCORED_BASE + ", s AS (SELECT scored.*, a.split FROM scored JOIN split_assignment a USING (txn_id))\n"


def test_train_cutoffs_use_train_rows_only(spark, setup):
    base, con = setup
    got = {r.cutoff_name: r.cutoff for r in jobs.train_cutoffs(spark, base).collect()}
    sql = R.with_ctes(R.LATEST_TXNS, R.VALID) + """
        SELECT quantile_cont(Amount, 0.05), quantile_cont(Amount, 0.95), quantile_cont(Amount, 0.99),
               """ + ", ".join(f"quantile_cont(abs({s}), 0.99)" for s in R.SIGNALS) + """
        FROM valid JOIN split_assignment USING (txn_id) WHERE split = 'train'"""
    want = con.sql(sql).fetchall()[0]
    names = ["amount_micro", "amount_high", "amount_very_high"] + R.SIGNALS
    for n, w in zip(names, want):
        assert math.isclose(got[n], w, rel_tol=1e-12), n


def test_sweep_by_split_and_selection(spark, setup):
    base, con = setup
    got = {(r.split, round(r.threshold, 2)): r for r in jobs.threshold_sweep_by_split(spark, base).collect()}
    sql = _scored_with_split_sql() + R._sweep("(SELECT * FROM s WHERE split IN ('validation', 'test'))", by="split")
    want = con.sql(sql).fetchall()
    assert len(got) == len(want) == 14
    for row in want:
        g = got[(row[0], round(row[1], 2))]
        assert tuple(g)[1:] == pytest.approx(tuple(row)[1:], rel=1e-12)
    pick = jobs.threshold_selection(spark, base).first()
    val = [got[k] for k in got if k[0] == "validation"]
    ok = [r for r in val if r.precision >= 0.40]
    best = (sorted(ok, key=lambda r: (-r.f1, -r.precision, r.threshold)) or
            sorted(val, key=lambda r: (-r.f1, r.threshold)))[0]
    assert (pick.threshold, pick.fallback) == (best.threshold, not ok)
    trade = jobs.threshold_tradeoff(spark, base).collect()
    assert len(trade) == 42
    for r in trade:
        assert r.value == getattr(got[(r.split, round(r.threshold, 2))], r.metric)


def test_auc_by_split(spark, setup):
    base, con = setup
    got = {r.split: r for r in jobs.auc_by_split(spark, base).collect()}
    for name in ("validation", "test"):
        src = f"(SELECT * FROM s WHERE split = '{name}')"
        auc = con.sql(_scored_with_split_sql() + "," + R._RANK_STATS.format(source=src) + """
            SELECT CASE WHEN max(P) > 0 AND max(N) > 0
                        THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(P) * max(N)) END,
                   CASE WHEN max(P) > 0 THEN sum(CAST(pos AS DOUBLE) * tp / (tp + fp)) / max(P) END,
                   sum(pos + neg), sum(pos)
            FROM cum""").fetchall()[0]
        g = got[name]
        assert (g.transactions, g.frauds) == (auc[2], auc[3])
        assert g.roc_auc == pytest.approx(auc[0], rel=1e-9)
        assert g.average_precision == pytest.approx(auc[1], rel=1e-9)


def test_summaries_agree_with_their_parts(spark, setup):
    base, _ = setup
    run = jobs.run_summary(spark, base).first()
    prof = {r.split: r for r in jobs.split_profile(spark, base).collect()}
    aucs = {r.split: r for r in jobs.auc_by_split(spark, base).collect()}
    pick = jobs.threshold_selection(spark, base).first()
    assert run.train_rows == prof["train"].transactions
    assert run.test_fraud_rate == prof["test"].fraud_rate
    assert (run.threshold, run.monitoring_mode) == (pick.threshold, pick.monitoring_mode)
    assert run.test_roc_auc == aucs["test"].roc_auc
    meth = jobs.methodology_summary(spark, base).first()
    cut = {r.cutoff_name: r.cutoff for r in jobs.train_cutoffs(spark, base).collect()}
    assert meth.amount_high == cut["amount_high"]
    assert meth.validation_average_precision == aucs["validation"].average_precision


def test_approximate_fits_stay_near_exact_ones(spark, setup):
    base, con = setup
    tail = {r.signal: r.cutoff for r in jobs.approx_tail_cutoffs(spark, base).collect()}
    sql = R.with_ctes(R.LATEST_TXNS, R.VALID) + "SELECT " + ", ".join(
        f"quantile_cont(abs({s}), 0.989), quantile_cont(abs({s}), 0.991)" for s in R.SIGNALS) + " FROM valid"
    bounds = con.sql(sql).fetchall()[0]
    for i, s in enumerate(R.SIGNALS):
        assert bounds[2 * i] <= tail[s] <= bounds[2 * i + 1], s
    exact = jobs.roc_auc(spark, base).first().roc_auc
    approx = jobs.approx_roc_auc(spark, base).first().roc_auc
    assert abs(approx - exact) <= 1e-3 * exact
