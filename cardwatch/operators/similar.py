"""The most similar earlier transactions of each alert, from a partitioned nearest-neighbour index.

Cases lie in the cells of the nearest of some centres. An alert is compared with
the cases of the cells whose centres are nearest to it. How many cells that
takes is measured: for a sample of alerts the true neighbours among all cases
are found by brute force, and enough cells are searched to hold nearly all of
them. Alerts that find too few earlier cases, as the first ones of the data
do, go on to further cells until they have enough or have seen all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

#: Cases that a cell holds on average, until there are MAX_CELLS cells.
CELL_CASES = 2000
MAX_CELLS = 16_384
#: Cases or alerts of a cell that one task takes at once.
PART_ROWS = 20_000
#: Alerts whose true neighbours are found by brute force, and the share of these that the search must reach.
SAMPLE = 64
RECALL = 0.97

FOUND = "txn_id long, case_txn_id long, distance double, case_fraud int"


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long number lists as rows of a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def rough_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``, up to rounding."""
    return (a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1)


def nearest(v: np.ndarray, time: float, ids: np.ndarray, times: np.ndarray, cases: np.ndarray, rough: np.ndarray, k: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact distances of the ``k`` nearest cases before ``time``, equal ones by lower id."""
    able = np.flatnonzero(times < time)
    if able.size > k:
        reach = np.partition(rough[able], k - 1)[k - 1]
        able = able[rough[able] <= reach + 1e-9 * (abs(reach) + (v ** 2).sum() + 1)]
    distance = np.sqrt(((cases[able] - v) ** 2).sum(1))
    best = np.lexsort((ids[able], distance))[:k]
    return able[best], distance[best]


def in_cells(rows: DataFrame, centres: np.ndarray, first: int, last: int) -> DataFrame:
    """Add ``cell``: one row for each of a row's nearest centres, from the ``first`` up to the ``last``."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                order = np.argsort(rough_distances(matrix(part.column("v")), centres), axis=1, kind="stable")[:, first:last]
                taken = part.take(pa.array(np.repeat(np.arange(part.num_rows), order.shape[1])))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(order.ravel())], [*taken.schema.names, "cell"])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(step, f"{fields}, cell long")


def true_neighbours(alerts: list, cases: DataFrame, k: int) -> list[tuple[int, int]]:
    """Place of the alert and cell of the case for the ``k`` nearest cases of a few alerts, compared with all."""
    asked = np.array([a["v"] for a in alerts])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times, v = batch.column("txn_id").to_numpy(), batch.column("Time").to_numpy(), matrix(batch.column("v"))
            rough = rough_distances(asked, v)
            found = [nearest(asked[i], a["Time"], ids, times, v, rough[i], k) for i, a in enumerate(alerts)]
            at = np.concatenate([f[0] for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(alerts)), [f[0].size for f in found])), batch.column("txn_id").take(pa.array(at)),
                 batch.column("cell").take(pa.array(at)), pa.array(np.concatenate([f[1] for f in found]))],
                ["alert", "txn_id", "cell", "distance"])

    place = F.row_number().over(Window.partitionBy("alert").orderBy("distance", "txn_id"))
    rows = cases.select("txn_id", "Time", "v", "cell").mapInArrow(step, "alert long, txn_id long, cell long, distance double")
    return [(r["alert"], r["cell"]) for r in rows.withColumn("place", place).filter(F.col("place") <= k).collect()]


def cells_needed(alerts: DataFrame, cases: DataFrame, centres: np.ndarray, k: int) -> int:
    """How many of its nearest cells an alert must search so that ``RECALL`` of the true neighbours lie in them."""
    sample = alerts.orderBy(F.xxhash64("txn_id"), "txn_id").limit(SAMPLE).collect()
    found = true_neighbours(sample, cases, k) if sample else []
    if not found:
        return 1
    rank = np.argsort(np.argsort(rough_distances(np.array([a["v"] for a in sample]), centres), axis=1, kind="stable"), axis=1)
    return int(np.quantile([rank[a, c] for a, c in found], RECALL, method="higher")) + 1


def search_cells(alerts: DataFrame, cases: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest earlier cases of each alert in each cell that it looks in.

    Full cells and cells with many alerts are dealt to several tasks.
    """
    def many(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(PART_ROWS)).cast("int").alias(name))
    # One row for each cell: at most MAX_CELLS.
    sizes = F.broadcast(many(cases, "case_parts").join(many(alerts, "alert_parts"), "cell"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "cell").withColumn(f"{own}_part", F.pmod(F.xxhash64("txn_id"), F.col(f"{own}_parts")).cast("int")) \
            .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))) \
            .drop("case_parts", "alert_parts")

    def run(asking: pa.Table, held: pa.Table) -> pa.Table:
        out = [], [], [], []
        if asking.num_rows and held.num_rows:
            ids, times, v = held.column("txn_id").to_numpy(), held.column("Time").to_numpy(), matrix(held.column("v"))
            fraud, alert, when, own = (held.column("Class").to_numpy(), asking.column("txn_id").to_numpy(),
                                       asking.column("Time").to_numpy(), matrix(asking.column("v")))
            for at in range(0, len(own), 100):
                rough = rough_distances(own[at:at + 100], v)
                for i, row in enumerate(rough, at):
                    places, distance = nearest(own[i], when[i], ids, times, v, row, k)
                    for column, values in zip(out, (np.full(places.size, alert[i]), ids[places], distance, fraud[places]), strict=True):
                        column.append(values)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
        return pa.table([pa.array(np.concatenate(c) if c else [], t) for c, t in zip(out, kinds, strict=True)],
                        ["txn_id", "case_txn_id", "distance", "case_fraud"])

    key = ["cell", "case_part", "alert_part"]
    return dealt(alerts, "alert", "case").groupBy(*key).cogroup(dealt(cases, "case", "alert").groupBy(*key)).applyInArrow(run, FOUND)


def similar_cases(alerts: DataFrame, cases: DataFrame, k: int = 10) -> DataFrame:
    """Each alert's ``k`` nearest cases of lower ``Time``: ``txn_id``, ``case_rank``, ``case_txn_id``, ``distance``, ``case_fraud``.

    Both tables have ``txn_id``, ``Time`` and the signals ``v``, finite numbers
    without nulls; cases also have ``Class``, which does not steer the search.
    Distances are exact; a few neighbours may be missed and replaced by the next
    ones. An alert has fewer rows only if fewer cases came before it.
    """
    spark, folder = cases.sparkSession, new_run_dir(cases.sparkSession, "similar-cases")
    cells = min(max(cases.count() // CELL_CASES, 1), MAX_CELLS)
    drawn = cases.select("txn_id", "v").orderBy(F.xxhash64("txn_id"), "txn_id").limit(cells).collect()
    if not drawn:
        return spark.createDataFrame([], "txn_id long, case_rank int, case_txn_id long, distance double, case_fraud int")
    centres = np.array([r["v"] for r in drawn])
    in_cells(cases.select("txn_id", "Time", "v", F.col("Class").cast("int").alias("Class")), centres, 0, 1) \
        .write.parquet(f"{folder}/cases")
    held = spark.read.parquet(f"{folder}/cases")
    waiting, first, last = alerts.select("txn_id", "Time", "v"), 0, cells_needed(alerts, held, centres, k)
    paths: list[str] = []
    while True:
        paths.append(f"{folder}/found-{first}")
        search_cells(in_cells(waiting, centres, first, last), held, k).write.parquet(paths[-1])
        found = spark.read.parquet(*paths)
        if last >= cells:
            break
        enough = found.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
        waiting = waiting.join(enough, "txn_id", "left_anti").checkpoint()
        latest = waiting.agg(F.max("Time")).first()[0]
        if latest is None:
            break
        held = held.filter(F.col("Time") < latest)
        first, last = last, 2 * last
    rank = F.row_number().over(Window.partitionBy("txn_id").orderBy("distance", "case_txn_id"))
    return found.withColumn("case_rank", rank).filter(F.col("case_rank") <= k) \
        .select("txn_id", "case_rank", "case_txn_id", "distance", "case_fraud")
