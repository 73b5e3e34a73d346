"""Batch-by-batch loading: equal to the one-shot reduction, resumable and idempotent."""

from __future__ import annotations

import os

from cardwatch.operators import current
from cardwatch.plans import incremental
from cardwatch.session import new_run_dir
from cardwatch.sources import tables
from tests.frames import rows_of_spark


def _sorted_rows(df):
    return sorted(rows_of_spark(df.select(*sorted(df.columns))), key=lambda r: repr(r))


def test_load_equals_valid_txns_and_resumes(spark, data_root):
    base = os.path.join(data_root, "odd")
    if not os.path.isdir(base):
        base = os.path.join(data_root, "sf0.01")
    feed = tables.card_txns(spark, base)
    expected_valid = _sorted_rows(current.valid_txns(feed))
    expected_quarantine = _sorted_rows(current.txn_quarantine(feed))

    root = new_run_dir(spark, "load")
    first = incremental.load_feed(spark, feed, root, batches_per_commit=50, max_commits=2)
    assert first.state().commit == 2
    # A restart picks up from the commit log and finishes the rest.
    resumed = incremental.load_feed(spark, feed, root, batches_per_commit=50)
    assert _sorted_rows(resumed.target()) == expected_valid
    assert _sorted_rows(resumed.quarantine()) == expected_quarantine

    # Re-running loaded batches changes nothing.
    done = resumed.state()
    again = incremental.load_feed(spark, feed, root, batches_per_commit=50)
    assert again.state().commit == done.commit

    # Loading everything at once gives the same table.
    once = incremental.load_feed(spark, feed, root + "-once", batches_per_commit=10_000)
    assert once.state().commit == 1
    assert _sorted_rows(once.target()) == expected_valid
