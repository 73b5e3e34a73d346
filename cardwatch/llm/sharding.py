"""Cut a corpus into shards of near-equal bytes, keeping equal texts together.

The leading bits of a text's hash name its cell. Equal texts share a cell, so a
cell is an atomic group. Cells are ordered by size, the largest first. The
smallest feasible shard capacity over that order is found by binary search with
a greedy check, and the order is cut there: every shard is a run of neighbouring
cells. The number of cells is fixed: more data makes cells fuller, never the
plan larger.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import whole_text

#: Leading hash bits that name a cell: at most 65,536 sizes reach the driver.
CELL_BITS = 16
#: Bytes that a row takes beside its text.
ROW_BYTES = 16
#: Parts in which the rows of a shard are numbered.
PARTS = 1024


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least capacity at which ``sizes``, in order, fit into ``shards`` contiguous shards."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        place = 0
        for _ in range(shards):
            place = bisect_right(ends, ends[place] + capacity) - 1
        return place == len(sizes)

    low, high = max([0, *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first starts, for the smallest feasible capacity.

    Among the cuts that keep every shard within that capacity, each is the one
    that comes nearest to an equal share of what is left.
    """
    capacity, n, ends = smallest_capacity(sizes, shards), len(sizes), [0, *accumulate(sizes)]
    needed = [0] * (n + 1)  # shards that the groups from here on take
    for i in range(n - 1, -1, -1):
        needed[i] = 1 + needed[bisect_right(ends, ends[i] + capacity) - 1]
    starts, place = [], 0
    for left in range(shards - 1, 0, -1):
        share = ends[place] + (ends[-1] - ends[place]) / (left + 1)
        last = bisect_right(ends, ends[place] + capacity) - 1
        near = min(bisect_right(ends, share) - 1, last)
        if near < last and ends[near + 1] - share < share - ends[near]:
            near += 1
        near = max(near, min(place + 1, n))  # no shard stays empty while groups are left
        while needed[near] > left:
            near += 1
        place = near
        starts.append(place)
    return starts


def shard_of(cells: list[tuple[int, int]], shards: int, cell: Column, size: Column) -> Column:
    """The shard of a cell of a given size, as one expression planned over all (cell, size) pairs.

    The order runs from the largest cell to the smallest, equal ones by number.
    Cells too large to share a shard so come first, and smaller ones fill up the rest evenly.
    """
    ordered = sorted((-size, number) for number, size in cells)
    shard = F.lit(shards - 1)
    for i, start in reversed(list(enumerate(cut([-size for size, _ in ordered], shards)))):
        if start < len(ordered):
            less, number = ordered[start]
            shard = F.when((size > -less) | ((size == -less) & (cell < number)), i).otherwise(shard)
        else:
            shard = F.lit(i)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document: ``doc_id``, ``text``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Size is the text's UTF-8 bytes plus a fixed row cost; null counts as empty.
    Equal texts share a shard. Slots number the rows of a shard from 0 without
    gaps, by parts of the shard, in order of id; identical rows take
    neighbouring slots in any order. An empty table gives no rows.
    """
    text = whole_text()
    rows = docs.select(
        "doc_id", "text", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).alias("cell"))
    cells = rows.groupBy("cell").agg(F.sum("size").alias("cell_size")).checkpoint()
    shard = shard_of([tuple(x) for x in cells.collect()], shards, F.col("cell"), F.col("cell_size"))
    # At most 2**CELL_BITS rows.
    placed = rows.join(F.broadcast(cells.select("cell", shard.alias("shard"))), "cell").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PARTS)).cast("int"))
    up_to = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(up_to), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    # At most shards * PARTS rows.
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(firsts), ["shard", "part"])
            .select("doc_id", "text", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))


def byte_shards(docs: DataFrame) -> DataFrame:
    """Every document in one of 40 shards of near-equal bytes, with the law that holds."""
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
