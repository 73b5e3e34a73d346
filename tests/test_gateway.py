"""Repeated charges and leak-free splits against nested loops. All charges are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import gateway
from cardwatch.operators.components import components
from cardwatch.sources.tables import read_table

SCHEMA = "txn_id long, Time double, v array<double>, Amount double, Class int"


@pytest.fixture(scope="module")
def charges():
    """Bursts of near-equal charges around the limits, a drifting series, edge values and damaged rows."""
    draw, rows = random.Random(11), []
    for _ in range(40):
        v, amount, time = [draw.gauss(0, 1) for _ in range(28)], draw.choice([9.99, 0.0, -5.0, 120.5]), draw.randrange(0, 5000)
        for _ in range(draw.randint(1, 6)):
            rows.append([[x + draw.choice([0.0, 0.0, 0.03, -0.03, 0.05]) for x in v], amount + draw.choice([0, 0.05, 0.06]), time])
            time += draw.choice([0, 100, 600, 601])
    v = [0.0] * 28
    for step in range(60):  # each charge is near the few before it, but not near the first
        v = [x + 0.012 for x in v]
        rows.append([v, 50.0, 9000.0 + 90 * step])
    rows += [[[0.1] * 27, 1.0, 5.0], [[0.1] * 27 + [None], 1.0, 5.0], [[0.1] * 27 + [math.inf], 1.0, 5.0], [None, 1.0, 5.0],
             [[0.1] * 28, None, 5.0], [[0.1] * 28, math.nan, 5.0], [[0.1] * 28, 1.0, None], [[0.1] * 28, 1.0, 5.0], [[1e300] * 28, 1.0, 5.0]]
    draw.shuffle(rows)
    return [(i, None if t is None else float(t), v, a, draw.choice([0, 0, 0, 1, None, 2])) for i, (v, a, t) in enumerate(rows)]


def whole(row):
    return row[3] is not None and row[2] is not None and len(row[2]) == 28 and all(x is not None and math.isfinite(x) for x in [*row[2], row[3]])


def alike(a, b):
    return abs(a[3] - b[3]) < 0.055 and all(abs(x - y) <= 0.05 for x, y in zip(a[2], b[2], strict=True))


def repeats_by_loop(rows):
    rows, out = [r for r in rows if whole(r) and r[1] is not None], []
    for r in rows:
        earlier = [x for x in rows if (x[1], x[0]) < (r[1], r[0]) and r[1] - x[1] <= 600 and alike(r, x)]
        if earlier:
            first = min(earlier, key=lambda x: (x[1], x[0]))
            out.append((r[0], r[3], first[0], r[1] - first[1], len(earlier)))
    return sorted(out)


def test_repeats_match_a_nested_loop(spark, charges):
    found = gateway.repeated_charges(spark.createDataFrame(charges, SCHEMA))
    assert sorted(map(tuple, found.collect())) == repeats_by_loop(charges) != []


def test_shifted_times_give_the_same_repeats(spark, charges):
    df = spark.createDataFrame(charges, SCHEMA)
    moved = gateway.repeated_charges(df.withColumn("Time", F.col("Time") - 12_345))
    assert sorted(map(tuple, moved.collect())) == repeats_by_loop(charges)


def test_groups_match_chains_of_pairs(spark, charges):
    labelled = [r for r in charges if r[4] in (0, 1)]
    group = {r[0]: r[0] for r in labelled}
    changed = True
    while changed:
        changed = False
        for a in labelled:
            for b in labelled:
                if group[b[0]] < group[a[0]] and whole(a) and whole(b) and alike(a, b):
                    group[a[0]], changed = group[b[0]], True
    found = gateway.leak_free_split(spark.createDataFrame(charges, SCHEMA).repartition(5)).collect()
    assert {r.txn_id: r.group_id for r in found} == group and len(found) == len(group)
    assert max(Counter(group.values()).values()) > 10


def shares_hold(rows):
    by_group, by_class = defaultdict(set), Counter()
    for r in rows:
        by_group[r.group_id].add(r.split)
        by_class[r.Class, r.split] += 1
    assert all(len(s) == 1 for s in by_group.values())
    largest = max(Counter(r.group_id for r in rows).values())
    for label in (0, 1):
        size = sum(n for (c, _), n in by_class.items() if c == label)
        for name, share in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
            assert abs(by_class[label, name] - share * size) <= 0.01 * size + 2 * largest


def test_split_keeps_groups_and_shares(spark, data_root):
    charges = read_table(spark, f"{data_root}/sf0.1", "gateway_txns")
    found = gateway.leak_free_split(charges).collect()
    shares_hold(found)
    again = gateway.leak_free_split(charges.orderBy(F.desc("Amount"))).collect()
    assert sorted(found) == sorted(again)


def test_no_charges(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert gateway.repeated_charges(none).count() == 0 and gateway.leak_free_split(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.root for r in components(links).collect()} == {0}
