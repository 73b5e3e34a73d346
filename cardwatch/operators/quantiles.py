"""Linearly interpolated quantiles, exact or approximate, of many columns at once.

Definition: for the m sorted non-NULL values x_0..x_{m-1} and level q, with
h = (m - 1) q, the quantile is x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)),
and NULL when m = 0.

``exact_quantiles`` turns the columns into rows of (column, value) and counts them in
ordered bins: first by sign and size, then ever finer inside the one bin that holds a
wanted rank, until that rank is a bin's least or greatest value. Each pass is one hash
aggregation with a few thousand small groups, nothing is sorted or copied, and every
pass splits the bin it reads, whatever the ties (three passes for millions of rows).

``approx_quantiles`` counts the values and then reads one fine sketch at the two
ranks. The sketch is off by at most one in ten thousand ranks.

Only counts, the ends of the bins that hold a rank, and sketch readings reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins for each doubling of a value in the first pass, and for each span that a later pass reads.
BINS_PER_DOUBLING = 16
BINS_PER_SPAN = 4096
APPROX_ACCURACY = 10_000

Spec = tuple[str, float]


def _ranks(count: int, level: float) -> tuple[int, int, float]:
    h = (count - 1) * level
    return math.floor(h), math.ceil(h), h - math.floor(h)


def _between(x_lo: float, x_hi: float, share: float) -> float:
    return float(x_lo) if share == 0 or x_lo == x_hi else float(x_lo + share * (x_hi - x_lo))


def long_form(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """One row (``place``, ``x``) for every value of the given columns, NULLs included."""
    return df.select(F.posexplode(F.array(*columns)).alias("place", "x"))


def _size_bin(x: Column) -> Column:
    """A number that never decreases with ``x``: zero, or the sign with the size on a logarithmic scale."""
    size = F.floor(F.least(F.log2(F.abs(x)), F.lit(2000.0)) * BINS_PER_DOUBLING) + F.lit(2000 * BINS_PER_DOUBLING)
    return F.when(x == 0, F.lit(0.0)).otherwise(F.signum(x) * size)


def _bins_at(binned: DataFrame, ranks: Sequence[tuple[int, int]]) -> dict[tuple[int, int], tuple]:
    """Of rows (``span``, ``bin``, ``x``): for each (span, rank), the rows before its bin, the bin's size and its ends."""
    bins = binned.groupBy("span", "bin").agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    earlier = Window.partitionBy("span").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    # A span has a bounded number of bins.
    placed = bins.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    wanted = binned.sparkSession.createDataFrame(pa.Table.from_pylist(
        [{"span": span, "rank": rank} for span, rank in ranks], pa.schema({"span": pa.int32(), "rank": pa.int64()})))
    hit = (F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("n"))
    found = placed.join(F.broadcast(wanted), "span").where(hit).select("span", "rank", "before", "n", "lo", "hi")
    return {(r["span"], r["rank"]): tuple(r)[2:] for r in found.collect()}


def _values_at(values: DataFrame, ranks: Sequence[tuple[int, int]]) -> dict[tuple[int, int], float]:
    """The value at each (place, rank) of the rows (``place``, ``x``), ranks from 0 in ascending order."""
    found: dict[tuple[int, int], float] = {}
    open_ = {key: key for key in ranks}  # what is sought -> (span, rank within it)
    binned = values.select(F.col("place").alias("span"), _size_bin(F.col("x")).alias("bin"), "x")
    while open_:
        bins = _bins_at(binned, sorted(set(open_.values())))
        spans: dict[tuple[int, float, float], int] = {}
        still = {}
        for key, at in open_.items():
            before, n, lo, hi = bins[at]
            rank = at[1] - before
            if rank == 0 or lo == hi or lo != lo:  # the last: the bin of NaN
                found[key] = lo
            elif rank == n - 1:
                found[key] = hi
            else:
                still[key] = (spans.setdefault((key[0], lo, hi), len(spans)), rank)
        open_ = still
        if open_:
            ends = values.sparkSession.createDataFrame(pa.Table.from_pylist(
                [{"span": i, "place": place, "lo": lo, "hi": hi} for (place, lo, hi), i in spans.items()],
                pa.schema({"span": pa.int32(), "place": pa.int32(), "lo": pa.float64(), "hi": pa.float64()})))
            part = F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * BINS_PER_SPAN)
            binned = values.join(F.broadcast(ends), "place").where(F.col("x").between(F.col("lo"), F.col("hi"))) \
                .select("span", part.cast("double").alias("bin"), "x")
    return found


def exact_quantiles(df: DataFrame, columns: Mapping[str, Column], specs: Sequence[Spec]
                    ) -> dict[Spec, float | None]:
    """Exact interpolated quantiles for every (column name, level) in ``specs``."""
    place = {n: i for i, n in enumerate(dict.fromkeys(n for n, _ in specs))}
    # The passes read only these narrow columns: keep them for the fit
    # (a lost block is recomputed from lineage) and release them afterwards.
    kept = df.select(F.array(*[columns[n].cast("double") for n in place]).alias("xs")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = kept.select(F.posexplode("xs").alias("place", "x")).where(F.col("x").isNotNull())
        counts = {r["place"]: r["count"] for r in values.groupBy("place").count().collect()}
        ranks = {s: _ranks(counts[place[s[0]]], s[1]) for s in specs if place[s[0]] in counts}
        at = _values_at(values, list(dict.fromkeys((place[s[0]], r) for s, rs in ranks.items() for r in rs[:2])))
    finally:
        kept.unpersist()
    return {s: _between(*[at[place[s[0]], r] for r in ranks[s][:2]], ranks[s][2]) if s in ranks else None for s in specs}


def _narrow(df: DataFrame, columns: Mapping[str, Column], specs: Sequence[Spec]) -> tuple[DataFrame, dict[str, str]]:
    """Only the columns that ``specs`` name, as doubles, and what each is called."""
    names = {n: f"c{i}" for i, n in enumerate(dict.fromkeys(n for n, _ in specs))}
    return df.select(*[columns[n].cast("double").alias(c) for n, c in names.items()]), names


def approx_quantiles(df: DataFrame, columns: Mapping[str, Column], specs: Sequence[Spec],
                     accuracy: int = APPROX_ACCURACY) -> dict[Spec, float | None]:
    """Quantiles within about m / accuracy ranks of the exact ones, in bounded memory and two scans."""
    values, names = _narrow(df, columns, specs)
    counts = values.agg(*[F.count(c).alias(c) for c in names.values()]).first()
    ranks = {s: _ranks(counts[names[s[0]]], s[1]) for s in specs if counts[names[s[0]]]}
    if not ranks:
        return dict.fromkeys(specs)
    # A level half a rank above r / m is read as the value at rank r.
    row = values.agg(*[
        F.percentile_approx(names[n], [(r + 0.5) / counts[names[n]] for r in ranks[n, q][:2]], accuracy).alias(f"q{i}")
        for i, (n, q) in enumerate(ranks)]).first()
    found = {s: _between(*row[f"q{i}"], ranks[s][2]) for i, s in enumerate(ranks)}
    return {s: found.get(s) for s in specs}
