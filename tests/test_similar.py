"""Similar past cases against a comparison with every earlier transaction. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from cardwatch.operators import similar

SCHEMA = "txn_id long, Time double, v array<double>, Class int"


@pytest.fixture(scope="module")
def rows():
    """Signals of falling spread in a few clumps, with copies and equal times."""
    rng = np.random.default_rng(8)
    middle = rng.normal(0, 3, (6, 28))
    v = middle[rng.integers(0, 6, 6000)] + rng.normal(0, 1, (6000, 28)) * np.linspace(2, 0.2, 28)
    v[50:90] = v[50]
    times = rng.integers(0, 3000, 6000).astype(float)
    return times, v, rng.integers(0, 2, 6000)


def truth(rows, i, k=10):
    times, v, _ = rows
    able = np.flatnonzero(times < times[i])
    distance = np.sqrt(((v[able] - v[i]) ** 2).sum(1))
    best = np.lexsort((able, distance))[:k]
    return able[best], distance[best]


@pytest.mark.parametrize(("cell", "part"), [(150, 100), (10_000, 20_000)])
def test_neighbours_are_found_and_never_wrong(spark, rows, monkeypatch, cell, part):
    monkeypatch.setattr(similar, "CELL_CASES", cell)
    monkeypatch.setattr(similar, "PART_ROWS", part)
    times, v, fraud = rows
    asked = [*range(40, 160), *np.argsort(times)[:15].tolist()]  # with the first ones, which have few cases before them
    table = [(i, float(times[i]), v[i].tolist(), int(fraud[i])) for i in range(len(times))]
    cases = spark.createDataFrame(table, SCHEMA)
    alerts = spark.createDataFrame([table[i] for i in dict.fromkeys(asked)], SCHEMA)
    found = {}
    for r in similar.similar_cases(alerts, cases).collect():
        found.setdefault(r.txn_id, []).append(r)
    hits = total = 0
    for i in dict.fromkeys(asked):
        ids, distances = truth(rows, i)
        own = sorted(found.get(i, []), key=lambda r: r.case_rank)
        assert [r.case_rank for r in own] == list(range(1, len(ids) + 1))
        assert [(r.distance, r.case_txn_id) for r in own] == sorted((r.distance, r.case_txn_id) for r in own)
        for r in own:
            assert times[r.case_txn_id] < times[i] and r.case_fraud == fraud[r.case_txn_id]
            assert r.distance == pytest.approx(np.sqrt(((v[r.case_txn_id] - v[i]) ** 2).sum()), abs=1e-12)
        hits += len({r.case_txn_id for r in own} & set(ids.tolist()))
        total += len(ids)
    assert hits >= (0.9 if cell < 6000 else 1) * total


def test_no_alerts_or_no_cases(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 5.0, [0.0] * 28, 0)], SCHEMA)
    assert similar.similar_cases(none, one).count() == similar.similar_cases(one, none).count() == similar.similar_cases(one, one).count() == 0
