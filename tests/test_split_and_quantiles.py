"""Split sizes and reproducibility; exact and approximate quantiles against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from cardwatch.operators import split
from cardwatch.operators.quantiles import approx_quantiles, exact_quantiles


def _brute(values, q):
    xs = sorted(x for x in values if x is not None)
    if not xs:
        return None
    h = (len(xs) - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_split_sizes_match_the_rule(spark):
    rows = [(i, 1 if i % 97 == 0 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "txn_id long, Class int")
    got = split.stratified_split(df).groupBy("split", "Class").count().collect()
    counts = {(r["split"], r["Class"]): r["count"] for r in got}
    for cls in (0, 1):
        n = sum(1 for _, c in rows if c == cls)
        train = (6 * n + 5) // 10
        val = (n - train) // 2
        assert counts.get(("train", cls), 0) == train
        assert counts.get(("validation", cls), 0) == val
        assert counts.get(("test", cls), 0) == n - train - val


def test_class_sizes_of_a_full_run(spark):
    # The sizes of a 284,807-row run: 492 frauds, 284,315 legitimate.
    rows = [(i, 1 if i < 492 else 0) for i in range(284_807)]
    df = spark.createDataFrame(rows, "txn_id long, Class int")
    prof = {r["split"]: (r["transactions"], r["frauds"])
            for r in split.split_profile(split.stratified_split(df)).collect()}
    assert prof == {"train": (170_884, 295), "validation": (56_961, 98), "test": (56_962, 99)}


def test_split_ignores_row_order_and_partitioning(spark):
    rows = [(i * 7919 % 100_003, i % 3 == 0 and 1 or 0) for i in range(3000)]
    a = spark.createDataFrame(rows, "txn_id long, Class int")
    b = spark.createDataFrame(list(reversed(rows)), "txn_id long, Class int").repartition(7)
    sa = {r.txn_id: r.split for r in split.stratified_split(a).collect()}
    sb = {r.txn_id: r.split for r in split.stratified_split(b).collect()}
    assert sa == sb and len(sa) == 3000


def test_split_plan_has_no_single_partition_window(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(100)], "txn_id long, Class int")
    plan = split.stratified_split(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    for n in (0, 1, 2, 7, 500, 2_500, 50_000):
        # Heavy ties (0, 1, 9.99) and NULLs, as in real amounts.
        a = [rng.choice([None, 0.0, 1.0, 9.99, rng.expovariate(0.01)]) for _ in range(n)]
        b = [rng.gauss(0, 1) for _ in range(n)]
        df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
        specs = [("a", 0.05), ("a", 0.95), ("a", 0.99), ("b", 0.5), ("b", 0.99)]
        got = exact_quantiles(df, {"a": F.col("a"), "b": F.abs(F.col("b"))}, specs)
        for c, q in specs:
            expected = _brute(a if c == "a" else [abs(x) for x in b], q)
            if expected is None:
                assert got[(c, q)] is None
            else:
                assert math.isclose(got[(c, q)], expected, rel_tol=1e-12, abs_tol=1e-12), (n, c, q)


def test_median_of_even_count_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert exact_quantiles(df, {"x": F.col("x")}, [("x", 0.5)])[("x", 0.5)] == 2.5


def test_approx_quantiles_stay_within_a_thousandth_of_the_level(spark):
    rng = random.Random(3)
    for n in (0, 1, 40, 3000, 50_000):
        xs = [rng.lognormvariate(3, 1.5) for _ in range(n)]
        df = spark.createDataFrame([(x,) for x in xs], "x double")
        levels = [0.05, 0.5, 0.95, 0.99]
        got = approx_quantiles(df, {"x": F.col("x")}, [("x", q) for q in levels])
        if not n:
            assert set(got.values()) == {None}
            continue
        for q in levels:
            assert _brute(xs, q - 0.001) <= got[("x", q)] <= _brute(xs, q + 0.001), (n, q)


def test_quantiles_between_large_groups_of_equal_values(spark):
    # Almost all values are one of two; the middle ranks fall on, between and beside them.
    for left, right in ((20_000, 20_000), (20_001, 19_999), (19_998, 20_000)):
        xs = [1.0] * left + [2.0] * right + [1.5, 1.25]
        df = spark.createDataFrame([(x,) for x in xs], "x double")
        specs = [("x", q) for q in (0.0, 0.4999, 0.5, 0.50001, 1.0)]
        got = exact_quantiles(df, {"x": F.col("x")}, specs)
        assert [got[s] for s in specs] == [_brute(xs, q) for _, q in specs]


def test_exact_quantiles_of_any_range_without_sketches(spark, monkeypatch):
    rng = random.Random(5)
    xs = [rng.choice((-1, 1)) * 10.0 ** rng.uniform(-320, 308) for _ in range(3000)] + [0.0, -0.0, 5e-324, -5e-324, 1.7e308]
    df = spark.createDataFrame([(x,) for x in xs] + [(float("inf"),), (None,)], "x double")
    monkeypatch.delattr(F, "percentile_approx")
    specs = [("x", k / 3005) for k in (0, 1, 700, 1500, 1501, 1502, 1503, 1504, 1505, 2900, 3004, 3005)]
    got = exact_quantiles(df, {"x": F.col("x")}, specs)
    ordered = sorted([*xs, math.inf])
    for _, q in specs:
        h = 3005 * q
        assert ordered[math.floor(h)] <= got[("x", q)] <= ordered[math.ceil(h)], q
