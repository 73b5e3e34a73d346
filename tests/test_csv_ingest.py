"""CSV export ingest and quarantine against a plain-Python statement of the rules."""

from __future__ import annotations

import os

import pytest

from cardwatch.sources import csv_lines, tables
from tests.csv_reference import TARGETS, classify

HEADER = '"Time",' + ",".join(f'"V{j}"' for j in range(1, 29)) + ',"Amount","Class"'
NO_TIME = '"Amount",' + ",".join(f'"V{j}"' for j in range(1, 29)) + ',"Class"'


def _row(time="1", amount="2.5", label='"0"', sig="0.5"):
    return ",".join([time] + [sig] * 28 + [amount, label])


# Made-up export lines covering each rule, including dirty ones.
EDGE_LINES = [
    ("a.csv", 1, "﻿" + HEADER + "\r"),
    ("a.csv", 2, _row() + "\r"),
    ("a.csv", 3, ""),
    ("a.csv", 4, HEADER),
    ("a.csv", 5, _row(amount='"1,234.50"')),
    ("a.csv", 6, _row(amount="n/a")),
    ("a.csv", 7, _row(label='"yes"')),
    ("a.csv", 8, _row(label='""')),
    ("a.csv", 9, _row(label='"1.0"')),
    ("a.csv", 10, _row(label="  1")),
    ("a.csv", 11, _row() + ","),
    ("a.csv", 12, ",".join(_row().split(",")[:-2])),
    ("a.csv", 13, _row(time="", sig="NaN")),
    ("a.csv", 14, _row(time="-1.5e3", amount=".5")),
    ("a.csv", 15, _row()),
    ("a.csv", 16, "ERROR " + "x," * 500 + '"unbalanced'),
    ("b.csv", 1, NO_TIME),
    ("b.csv", 2, ",".join(["9.99"] + ["1"] * 28 + ['"1"'])),
    ("b.csv", 3, ",".join(["1E2"] + ["+1."] * 28 + ["1"])),
    ("c.csv", 2, _row()),
]


def _check(spark, lines):
    good = csv_lines.csv_ingest(lines).collect()
    bad = csv_lines.csv_quarantine(lines).collect()
    expected_good, expected_bad = classify([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    assert sorted((r.file_name, r.line_no) for r in bad) == sorted(expected_bad)
    got = {(r.file_name, r.line_no): r for r in good}
    assert len(got) == len(good) == len(expected_good)
    for e in expected_good:
        g = got[(e["file_name"], e["line_no"])]
        assert all(g[t] == e[t] for t in TARGETS), (g, e)
    return good, bad


def test_edge_lines(spark):
    lines = spark.createDataFrame(EDGE_LINES, "file_name string, line_no bigint, line string")
    good, bad = _check(spark, lines)
    assert {(r.file_name, r.line_no) for r in good} == {
        ("a.csv", 2), ("a.csv", 13), ("a.csv", 14), ("a.csv", 15), ("b.csv", 2), ("b.csv", 3)}
    reasons = {(r.file_name, r.line_no): r.reason for r in bad}
    assert reasons[("a.csv", 11)] == csv_lines.REASON_FIELD_COUNT
    assert reasons[("a.csv", 6)] == csv_lines.REASON_BAD_NUMBER
    assert reasons[("a.csv", 7)] == csv_lines.REASON_BAD_LABEL
    assert reasons[("c.csv", 2)] == csv_lines.REASON_NO_HEADER
    b2 = [r for r in good if (r.file_name, r.line_no) == ("b.csv", 2)][0]
    assert b2.Time is None and b2.Amount == 9.99 and b2.Class == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    _check(spark, tables.txn_csv_lines(spark, base))


def test_read_whole_csv_files(spark):
    from cardwatch.session import new_run_dir
    from cardwatch.sources.csv_files import read_transactions_csv

    folder = new_run_dir(spark, "csv-files")
    # Made-up export rows: one with NaN signals.
    header = "Time," + ",".join(f"V{j}" for j in range(1, 29)) + ",Amount,Class"
    rows = [",".join(["10"] + ["0.1"] * 28 + ["5.5", "0"]), ",".join(["20"] + ["NaN"] * 28 + ["1e2", "1"])]
    spark.createDataFrame([(header,)] + [(r,) for r in rows], "value string").coalesce(1) \
        .write.mode("overwrite").text(folder)
    got = read_transactions_csv(spark, folder).orderBy("Time").collect()
    assert [(r.Time, r.Amount, r.Class) for r in got] == [(10.0, 5.5, 0), (20.0, 100.0, 1)]
    assert got[1].V1 is None and got[0].V28 == 0.1
    assert len({r.txn_id for r in got}) == 2
