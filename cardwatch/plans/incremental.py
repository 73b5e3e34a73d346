"""Batch-by-batch load of the transaction feed into a current-state table keyed by txn_id.

Layout of a load folder (any Hadoop file system, normally below the shared
checkpoint folder):

``changes/epoch=<n>``          latest version per txn_id among the batches of commit n
``commits``                    one row per loaded batch: (commit, batch_id, ingested_at)
``target/upto=<n>``            current valid version of every transaction, as of commit n
``quarantine/upto=<n>``        current versions with a missing or invalid label, as of commit n

A commit reduces its group of pending batches (in load-time order) to the
latest version per txn_id and writes only those rows, so its cost follows the
batches, not the table. The commit rows are appended after the change rows
are written: the commit log is the point of no return, a stop anywhere leaves
either the old state or the new one, and a restart continues with the
batches the log does not hold (re-writing an unlogged commit's folder, which
is idempotent). Re-running a logged batch is skipped; merging it again would
change nothing anyway, because the current version of a key is the one with
the latest load time, whatever order the versions are merged in.

``compact`` (run at the end of every ``load_feed``) folds the newest target
and quarantine with the later change folders into new target and quarantine
tables, split by label validity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.current import label_is_valid, latest_version, nan_as_null
from cardwatch.streaming.changelog import committed_folders


@dataclass
class LoadState:
    """What a load folder holds: the last commit number and the batches it has loaded."""

    commit: int
    loaded: set[int]


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class CurrentStateTable:
    """A current-state table of the feed, its quarantine, change folders and commit log."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def state(self) -> LoadState:
        log = f"{self.root}/commits"
        if not _exists(self.spark, f"{log}/_SUCCESS"):
            return LoadState(0, set())
        # One row per loaded batch: a small table.
        rows = self.spark.read.parquet(log).agg(
            F.max("commit").alias("c"), F.collect_set("batch_id").alias("b")).collect()[0]
        return LoadState(int(rows["c"] or 0), set(int(b) for b in rows["b"]))

    def _compacted(self) -> int:
        done = committed_folders(self.spark, f"{self.root}/target", "upto=")
        return done[-1] if done else 0

    def _current_versions(self, upto: int) -> tuple[DataFrame, int]:
        """Every current version (valid or not) as of commit ``upto``, and the compaction it starts from."""
        base = self._compacted()
        parts = [] if base == 0 else [
            self.spark.read.parquet(f"{self.root}/target/upto={base}"),
            self.spark.read.parquet(f"{self.root}/quarantine/upto={base}"),
        ]
        for n in range(base + 1, upto + 1):
            parts.append(self.spark.read.parquet(f"{self.root}/changes/epoch={n}"))
        if not parts:
            return self.spark.createDataFrame([], self.schema), base
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        if len(parts) == 1:
            return merged, base
        return latest_version(merged, ["txn_id"], "ingested_at"), base

    def target(self) -> DataFrame:
        """The current valid version of every loaded transaction (NaN as NULL)."""
        st = self.state()
        if self._compacted() == st.commit and st.commit > 0:
            return nan_as_null(self.spark.read.parquet(f"{self.root}/target/upto={st.commit}"))
        cur, _ = self._current_versions(st.commit)
        return nan_as_null(cur.where(label_is_valid()))

    def quarantine(self) -> DataFrame:
        """Loaded transactions whose current version has a missing or invalid label."""
        st = self.state()
        if self._compacted() == st.commit and st.commit > 0:
            q = self.spark.read.parquet(f"{self.root}/quarantine/upto={st.commit}")
        else:
            q = self._current_versions(st.commit)[0].where(~label_is_valid())
        return q.select("txn_id", "batch_id", "ingested_at", "Class")

    def commit(self, feed: DataFrame, batches: list[tuple[int, object]],
               known: LoadState | None = None) -> LoadState:
        """Load the given (batch_id, ingested_at) batches of ``feed`` as one commit.

        ``known`` is the state as of the caller's last commit (read from the log
        when not given); the new state is returned.
        """
        st = known if known is not None else self.state()
        pending = [(b, at) for b, at in batches if b not in st.loaded]
        if not pending:
            return st
        n = st.commit + 1
        new = feed.where(F.col("batch_id").isin([b for b, _ in pending])).select(*self.schema.names)
        latest_version(new, ["txn_id"], "ingested_at").write.mode("overwrite") \
            .parquet(f"{self.root}/changes/epoch={n}")
        log = self.spark.createDataFrame(
            [(n, b, at) for b, at in pending], "commit int, batch_id bigint, ingested_at timestamp_ntz")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return LoadState(n, st.loaded | {b for b, _ in pending})

    def compact(self) -> int:
        """Write target and quarantine tables as of the last commit; that commit's number."""
        st = self.state()
        if st.commit == 0 or self._compacted() == st.commit:
            return st.commit
        cur, _ = self._current_versions(st.commit)
        cur = cur.persist()
        try:
            # Quarantine first: the target folder marks the compaction as complete.
            cur.where(~label_is_valid()).write.mode("overwrite").parquet(
                f"{self.root}/quarantine/upto={st.commit}")
            cur.where(label_is_valid()).write.mode("overwrite").parquet(
                f"{self.root}/target/upto={st.commit}")
        finally:
            cur.unpersist()
        return st.commit


def pending_batches(feed: DataFrame, loaded: set[int]) -> list[tuple[int, object]]:
    """Batches of the feed not yet loaded, in load-time order (one small row per batch)."""
    rows = feed.groupBy("batch_id").agg(F.max("ingested_at").alias("at")).collect()
    return sorted(((int(r["batch_id"]), r["at"]) for r in rows if int(r["batch_id"]) not in loaded),
                  key=lambda x: (x[1], x[0]))


def load_feed(spark: SparkSession, feed: DataFrame, root: str, batches_per_commit: int = 24,
              max_commits: int | None = None) -> CurrentStateTable:
    """Load every pending batch of ``feed`` into the table at ``root``, oldest first, then compact.

    ``max_commits`` stops early (the next call resumes where this one stopped).
    """
    table = CurrentStateTable(spark, root, feed.schema)
    st = table.state()
    pending = pending_batches(feed, st.loaded)
    groups = [pending[i:i + batches_per_commit] for i in range(0, len(pending), batches_per_commit)]
    for k, group in enumerate(groups):
        if max_commits is not None and k >= max_commits:
            break
        st = table.commit(feed, group, st)
    table.compact()
    return table
