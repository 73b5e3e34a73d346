"""Forest invariants: valid scores, importances, leakage-free fits and save/reload."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from cardwatch.config import FraudConfig
from cardwatch.operators import current, model, split
from cardwatch.session import new_run_dir
from cardwatch.sources import tables

# A small forest keeps the test quick; the job's default is 400 trees.
SMALL = FraudConfig(num_trees=20, max_depth=6)


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    valid = current.valid_txns(tables.card_txns(spark, os.path.join(data_root, "sf0.01")))
    rows = valid.join(split.stratified_split(valid).select("txn_id", "split"), "txn_id")
    fit = model.fit_forest(rows.where(F.col("split") == "train").drop("split"), SMALL)
    return valid, rows, fit


def test_scores_are_probabilities(spark, fitted):
    valid, rows, fit = fitted
    scored = fit.score_features(fit.featurize(rows, keep=("Class", "split")), ["txn_id", "split", "Class"])
    stats = scored.agg(F.min("fraud_probability"), F.max("fraud_probability"), F.count("*")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == valid.count()


def test_importances_sum_to_one_and_favour_shifted_signals(fitted):
    _, _, fit = fitted
    imp = fit.importances()
    assert len(imp) == 66 and all(v >= 0 for _, v in imp)
    assert math.isclose(sum(v for _, v in imp), 1.0, abs_tol=1e-9)
    top5 = {n for n, _ in sorted(imp, key=lambda x: -x[1])[:5]}
    strong = {"V14", "V12", "V10", "V17", "V4", "V11", "V3", "V7", "pca_anomaly_score"}
    strong |= {f"{v}_extreme" for v in list(strong)}
    assert top5 & strong


def test_save_and_reload_score_identically(spark, fitted):
    valid, _, fit = fitted
    path = new_run_dir(spark, "model")
    fit.save(spark, path)
    again = model.FraudModel.load(spark.newSession(), path)
    feats = fit.featurize(valid, keep=())
    a = {r.txn_id: r.fraud_probability for r in fit.score_features(feats, ["txn_id"]).collect()}
    b = {r.txn_id: r.fraud_probability for r in again.score_features(feats, ["txn_id"]).collect()}
    assert a == b


def test_holdout_rows_do_not_change_the_fit(spark, fitted):
    valid, rows, fit = fitted
    # Perturb every validation and test row: train-fitted numbers must not move.
    shifted = rows.withColumn("Amount", F.when(F.col("split") != "train", F.col("Amount") * 100)
                              .otherwise(F.col("Amount")))
    refit = model.fit_forest(shifted.where(F.col("split") == "train").drop("split"), SMALL)
    assert refit.cutoffs == fit.cutoffs
    assert refit.medians == fit.medians
    assert refit.scaling == fit.scaling


def test_class_weights_balance_the_classes(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "Class int")
    w = {r.Class: (r.transactions, r.weight) for r in model.class_weights(df).collect()}
    assert w[1] == (1, 2.0)
    assert math.isclose(w[0][1], 2 / 3)


def test_one_class_training_is_rejected(spark, data_root):
    valid = current.valid_txns(tables.card_txns(spark, os.path.join(data_root, "sf0.001")))
    with pytest.raises(ValueError):
        model.fit_forest(valid.where(F.col("Class") == 0), SMALL)


def test_the_same_rows_and_seed_give_the_same_scores(spark, sf0001):
    rows = current.valid_txns(tables.card_txns(spark, sf0001))
    cfg = FraudConfig(num_trees=5, max_depth=4)
    found = []
    for parts in (3, 7):
        fitted = model.fit_forest(rows.repartition(parts), cfg)
        scored = fitted.score_features(fitted.featurize(rows, keep=()), ["txn_id"])
        found.append({r.txn_id: round(r.fraud_probability, 9) for r in scored.collect()})
    assert found[0] == found[1]


def test_a_training_task_reads_a_bounded_part():
    # A forest of 400 trees keeps up to 6 KB for each row.
    for rows in (10_000, 180_000, 1_799_000, 10_800_000, 10**9):
        assert rows / model.training_parts(rows) * 6_000 < 400e6


def test_scores_are_those_of_the_forest_itself(spark, fitted):
    valid, _, fit = fitted
    feats = fit.featurize(valid, keep=())
    own = fit.forest.transform(fit.model_inputs(feats, ["txn_id"]))
    want = {r.txn_id: r.p for r in own.select("txn_id", vector_to_array("probability")[1].alias("p")).collect()}
    assert {r.txn_id: r.fraud_probability for r in fit.score_features(feats, ["txn_id"]).collect()} == want
