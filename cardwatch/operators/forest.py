"""Scores of a saved forest, with whole blocks of rows going down each tree together.

Walking 400 trees row by row costs half a millisecond for each transaction. Here
the nodes are arrays, and a block of rows takes each level of a tree in a few
array operations. The scores are those of the forest's own ``transform``, to the last bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Rows that go down a tree together: their features stay in the processor's cache.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Nodes:
    """All nodes of a forest's trees. A leaf is its own child on both sides."""

    roots: np.ndarray
    levels: np.ndarray  # of each tree below its root
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray  # node n goes to child[2 n] up to its threshold, else to child[2 n + 1]
    votes: np.ndarray  # (2, nodes): what a leaf adds for class 0 and class 1

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """P(class 1) of every row; columns are the model's inputs."""
        return np.concatenate([self._block(rows[at:at + BLOCK_ROWS]) for at in range(0, len(rows), BLOCK_ROWS)] or [np.zeros(0)])

    def _block(self, rows: np.ndarray) -> np.ndarray:
        n = len(rows)
        values, first = np.ascontiguousarray(rows).ravel(), np.arange(n) * rows.shape[1]
        total, place, value, limit, beyond = np.zeros((2, n)), np.empty(n, np.int64), np.empty(n), np.empty(n), np.empty(n, bool)
        for root, levels in zip(self.roots, self.levels, strict=True):
            at = np.full(n, root)
            for _ in range(levels):  # in place: "clip" lets take write to its result directly
                self.feature.take(at, out=place, mode="clip")
                values.take(np.add(place, first, out=place), out=value, mode="clip")
                self.threshold.take(at, out=limit, mode="clip")
                np.logical_not(np.less_equal(value, limit, out=beyond), out=beyond)
                np.add(at, at, out=at)
                self.child.take(np.add(at, beyond, out=at), out=place, mode="clip")
                at, place = place, at
            total += self.votes.take(at, axis=1)
        return total[1] / (total[0] + total[1])


def _levels(roots: np.ndarray, child: np.ndarray) -> np.ndarray:
    """How many levels each tree has below its root."""
    levels, tree, at = np.zeros(len(roots), np.int64), np.arange(len(roots)), roots
    while at.size:
        inner = child[2 * at] != at
        tree, at = np.tile(tree[inner], 2), np.concatenate([child[2 * at[inner]], child[2 * at[inner] + 1]])
        levels[np.unique(tree)] += 1
    return levels


def saved_nodes(spark: SparkSession, path: str) -> Nodes:
    """The nodes of the forest saved at ``path``. They are bounded by the number of trees and their depth."""
    stored = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    table = stored.select(
        "treeID", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        F.col("impurityStats")[0].alias("class_0"), F.col("impurityStats")[1].alias("class_1")).toArrow()
    found = {c: table.column(c).to_numpy() for c in table.column_names}
    order = np.lexsort((found["id"], found["treeID"]))
    found = {c: v[order] for c, v in found.items()}
    # Ids count the nodes of each tree from its root, 0.
    roots = np.flatnonzero(found["id"] == 0)
    start, own = np.repeat(roots, np.diff(np.r_[roots, order.size])), np.arange(order.size)
    inner = found["leftChild"] >= 0
    sides = [np.where(inner, start + found[side], own) for side in ("leftChild", "rightChild")]
    child = np.stack(sides, axis=1).ravel()
    counts = np.stack([found["class_0"], found["class_1"]])
    weight = counts.sum(0)
    return Nodes(roots, _levels(roots, child), np.where(inner, found["feature"], 0).astype(np.int64),
                 np.where(inner, found["threshold"], np.inf).astype(float), child,
                 np.divide(counts, weight, out=np.zeros_like(counts), where=weight != 0))
