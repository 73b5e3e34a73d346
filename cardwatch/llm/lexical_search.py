"""Ranked lexical search: the best documents for every query, by exact inner-product search in ball trees.

A document is a sparse vector over the terms of the queries, each entry the
term's weight times its damped frequency; its score for a query is their inner
product. Tasks put the vectors in trees of balls. A ball's centre and radius
bound the score of all documents below it, so a query visits balls best first
and stops when no bound reaches its k-th best score so far. Bounds are floating
point and widened for rounding; scores at the leaves are exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

from .common import per_batch, plain_words, text_bytes

#: Queries answered in one pass over the document vectors. More are taken in turns.
QUERY_BLOCK = 2000
#: Documents in one tree, and in one leaf.
TREE_DOCS = 4096
LEAF_DOCS = 32
#: Share by which a bound is raised, well above the rounding of its sums.
SLACK = 1e-9


@dataclass
class Vectors:
    """Sparse vectors, one after another: ``value`` at ``term``, the i-th from ``start[i]`` to ``start[i + 1]``."""

    start: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.start[rows + 1] - self.start[rows]
        start = np.r_[0, np.cumsum(sizes)]
        at = np.arange(start[-1]) + np.repeat(self.start[rows] - start[:-1], sizes)
        return Vectors(start, self.term[at], self.value[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each vector, none of them empty, with a dense one."""
        return np.add.reduceat(self.value * dense[self.term], self.start[:-1])


@dataclass
class Ball:
    """A centre and a radius around some documents, with two smaller balls or a leaf's vectors."""

    centre: np.ndarray
    radius: float
    parts: list[Ball] = field(default_factory=list)
    docs: np.ndarray | None = None
    vectors: Vectors | None = None

    def bound(self, terms: np.ndarray, counts: np.ndarray, length: float) -> float:
        """No document in the ball scores higher for a query of these term counts and that vector length."""
        return (float(self.centre[terms] @ counts) + self.radius * length) * (1 + SLACK)


def ball_tree(docs: np.ndarray, vectors: Vectors, terms: int) -> Ball:
    """Build the tree: halve by how much nearer one of two far-apart documents is, until a leaf is small.

    Halves of equal size keep the tree shallow, also where some documents lie far from all others.
    """
    floats = Vectors(vectors.start, vectors.term, vectors.value.astype(float))
    squares = np.add.reduceat(floats.value ** 2, floats.start[:-1])
    centre = np.bincount(floats.term, floats.value, terms) / docs.size
    away = np.maximum(squares - 2 * floats.dot(centre) + centre @ centre, 0)
    # Squared distances lose digits where they are small beside the squares they come from.
    ball = Ball(centre, math.sqrt(away.max() + SLACK * (squares.max() + centre @ centre)))
    if docs.size > LEAF_DOCS:
        def distances(i: int) -> np.ndarray:
            own = slice(floats.start[i], floats.start[i + 1])
            pivot = np.bincount(floats.term[own], floats.value[own], terms)
            return squares - 2 * floats.dot(pivot)
        first = distances(int(away.argmax()))
        order = np.argsort(first - distances(int(first.argmax())), kind="stable")
        for side in np.array_split(order, 2):
            ball.parts.append(ball_tree(docs[side], vectors.take(side), terms))
    else:
        ball.docs, ball.vectors = docs, vectors
    return ball


@dataclass
class Query:
    """Term counts of one query, and the best documents found for it so far."""

    terms: np.ndarray
    counts: np.ndarray
    top: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    docs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def search(self, tree: Ball, terms: int) -> None:
        """Take in the documents of one tree: balls by falling bound, until none can hold a better one."""
        dense = np.zeros(terms, np.int64)
        dense[self.terms] = self.counts
        length = math.sqrt(float(self.counts @ self.counts))
        heap = [(-tree.bound(self.terms, self.counts, length), 0, tree)]
        pushed = 0
        while heap:
            bound, _, ball = heappop(heap)
            if -bound < self.floor():
                return
            for part in ball.parts:
                pushed += 1
                heappush(heap, (-part.bound(self.terms, self.counts, length), pushed, part))
            if ball.vectors is not None:
                self.add(ball.vectors.dot(dense), ball.docs)

    def floor(self) -> int:
        """The least score that can still enter the best: an equal score may win by its id."""
        return int(self.scores[-1]) if self.scores.size == self.top else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        able = scores >= self.floor()
        if able.any():
            scores, docs = np.r_[self.scores, scores[able]], np.r_[self.docs, docs[able]]
            best = np.lexsort((docs, -scores))[:self.top]
            self.scores, self.docs = scores[best], docs[best]


def term_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` terms in all, and the ``term`` numbers and counts ``tf`` of those in ``terms``."""
    number = {t: i for i, t in enumerate(terms)}

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, found = [], []
        for text in text_bytes(batch.column("text")):
            words = plain_words(text)
            counts = Counter(map(number.get, words))
            counts.pop(None, None)
            sizes.append(len(words))
            found.append(counts)
        lists = pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], lists),
             pa.array([list(c.values()) for c in found], lists)], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        per_batch(step), "doc_id long, n long, term array<int>, tf array<int>")


def impacts(n: np.ndarray, tf: np.ndarray, sizes: np.ndarray, weight: np.ndarray, documents: int, length: int) -> np.ndarray:
    """Weight times damped frequency of every entry, in whole numbers: long documents are damped more."""
    damping = np.array([75 + 25 * size * documents // length for size in n.tolist()], np.int64)
    return weight * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(damping, sizes)))


def search_block(docs: DataFrame, queries: list[tuple[int, bytes]], top: int) -> DataFrame:
    """``query``, ``doc_id``, ``score`` and ``place`` from 1 of the best documents of a block of queries."""
    spark = docs.sparkSession
    words = [(number, Counter(plain_words(text))) for number, text in queries]
    terms = sorted(set().union(*[c for _, c in words]))
    number = {t: i for i, t in enumerate(terms)}
    wanted = [(q, [number[t] for t in c], list(c.values())) for q, c in words if c]
    path = new_run_dir(spark, "term-vectors")
    term_vectors(docs, terms).write.parquet(path)
    vectors = spark.read.parquet(path)
    documents, length = vectors.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    # One row for each term of the block's queries.
    for term, df in vectors.select(F.explode("term").alias("term")).groupBy("term").agg(F.count(F.lit(1))).collect():
        holding[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(q, Query(np.array(t), np.array(c, np.int64), top)) for q, t, c in wanted]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(at, TREE_DOCS)
                sizes = np.diff(part.column("term").offsets.to_numpy())
                term, tf = part.column("term").flatten().to_numpy(), part.column("tf").flatten().to_numpy().astype(np.int64)
                if term.size:
                    value = impacts(part.column("n").to_numpy(), tf, sizes, weight[term], documents, length)
                    tree = ball_tree(part.column("doc_id").to_numpy(), Vectors(np.r_[0, np.cumsum(sizes)], term, value), len(terms))
                    for _, query in asked:
                        query.search(tree, len(terms))
        for q, query in asked:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(query.docs.size, q)), pa.array(query.docs), pa.array(query.scores)], ["query", "doc_id", "score"])

    found = vectors.filter("size(term) > 0 and doc_id is not null").select("doc_id", "n", "term", "tf") \
        .mapInArrow(search, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("place", place).filter(F.col("place") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` best documents with a score above 0.

    Equal scores rank by ascending id. A document's repeated rows count and rank
    each on its own, as do repeated items. Null and termless texts are never
    found and find nothing. Rows without ``doc_id`` count in the weights but are
    not returned. Empty tables give no rows. Items are taken ``QUERY_BLOCK`` at a
    time, each block against all documents.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "queries")
    items.select("item_id", F.col("text").cast("binary").alias("text")).withColumn("query", F.monotonically_increasing_id()) \
        .write.parquet(path)
    stored = spark.read.parquet(path)
    found, last = None, -1
    while block := stored.filter(F.col("query") > last).orderBy("query").limit(QUERY_BLOCK).collect():
        last = block[-1]["query"]
        part = search_block(docs, [(r["query"], bytes(r["text"] or b"")) for r in block], top)
        found = part if found is None else found.union(part)
    if found is None:
        return stored.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return found.join(stored.select("query", "item_id"), "query").select("item_id", F.col("place").alias("rank"), "doc_id", "score")
