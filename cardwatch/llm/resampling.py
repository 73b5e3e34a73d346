"""Draw the documents that look most like a target corpus, by importance resampling.

Features are runs of one to three words, hashed into buckets. A bucket's gain is
the log ratio of its shares in the target and in the corpus; a document's weight
is the sum over its features, looked up in an array. Gumbel noise that follows
from the document's id turns the highest scores into a weighted draw without
replacement. The draw is ranked by a distributed radix sort, least significant
digit first: each pass counts digits per block of rows, prefix sums over digits
and blocks give every row its new place, and the next pass starts from there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

from .common import plain_words, text_bytes

BUCKETS = 10_000
MAX_WORDS = 3
#: Bits of a sort key that one pass orders, and rows that one group of a pass holds.
DIGIT_BITS = 11
BLOCK_BITS = 14


def feature_buckets(words: list[bytes], longest: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words: the CRC-32 of the run, words joined by one space."""
    spaced = [b" " + w for w in words]
    sums = list(map(crc32, words))
    found = [sums]
    for n in range(1, longest):
        sums = list(map(crc32, spaced[n:], sums))  # carries each run's checksum on to one more word
        found.append(sums)
    return np.concatenate([np.array(s, np.int64) for s in found]) % buckets


def bucket_counts(docs: DataFrame, longest: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket; only sums by bucket leave the tasks."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in text_bytes(batch.column("text")):
                total += np.bincount(feature_buckets(plain_words(text), longest, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(step, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, from a hash of seed and id; a missing id counts as an empty one."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = MAX_WORDS, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for doc_id, text in zip(ids, text_bytes(batch.column("text")), strict=True):
                words = plain_words(text)
                found = feature_buckets(words, longest, len(gain))
                weight = int(gain[found].sum())
                rows.append((len(words), found.size, weight, weight + noise(doc_id, seed)))
            figures = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, figures.T)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        step, "doc_id long, n_words long, n_features long, weight long, score long")


def counting_pass(rows: DataFrame, key: str, shift: int) -> DataFrame:
    """Order ``rows`` by one digit of ``key``, rows of equal digit as before; ``place`` is each row's place.

    Within a block of places the rows of each digit are counted; sums over all
    smaller digits, and over the same digit in earlier blocks, give where they go.
    """
    dealt = rows.withColumn("block", F.shiftright("place", BLOCK_BITS)) \
        .withColumn("digit", F.shiftright(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int"))
    cells = dealt.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    digits = cells.groupBy("digit").agg(F.sum("n").alias("total"))
    # One row for each digit: at most 2 ** DIGIT_BITS.
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = digits.select("digit", F.coalesce(F.sum("total").over(smaller), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .join(F.broadcast(digits), "digit") \
        .select(F.col("block").alias("of"), F.col("digit").alias("value"), (F.col("base") + F.col("before")).alias("start"))

    def place(block: pa.Table, begin: pa.Table) -> pa.Table:
        at = np.full(1 << BLOCK_BITS, -1)
        at[block.column("place").to_numpy() & ((1 << BLOCK_BITS) - 1)] = np.arange(block.num_rows)
        block = block.take(pa.array(at[at >= 0]))  # as the pass before left them
        digit = block.column("digit").to_numpy()
        counts = np.bincount(digit, minlength=1 << DIGIT_BITS)
        start = np.zeros(1 << DIGIT_BITS, np.int64)
        start[begin.column("value").to_numpy()] = begin.column("start").to_numpy()
        order = np.argsort(digit.astype(np.uint16), kind="stable")  # numpy counts digits of 16 bits
        rank = np.empty(digit.size, np.int64)
        rank[order] = np.arange(digit.size) - np.repeat(np.cumsum(counts) - counts, counts)
        moved = block.set_column(block.schema.get_field_index("place"), "place", pa.array(start[digit] + rank))
        return moved.select(names)

    names = rows.columns
    return dealt.groupBy("block").cogroup(starts.groupBy("of")).applyInArrow(place, rows.schema)


def radix_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Renumber ``place`` by the long columns ``keys``, the first counting most: 0, 1, 2... without gaps.

    ``rows`` must be a stored table with a distinct, non-negative ``place``; rows
    equal in all keys keep its order. Keys hold no nulls. Each pass is written
    to the shared folder, so a lost executor costs at most one pass.
    """
    spark = rows.sparkSession
    ends = rows.agg(*[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    if ends[0] is None:
        return rows
    folder, n = new_run_dir(spark, "radix-sort"), 0
    for key in reversed(keys):
        least, most = ends[f"min_{key}"], ends[f"max_{key}"]
        # Every sort has a pass, as it closes the gaps between places.
        for shift in range(0, max((most - least).bit_length(), 1), DIGIT_BITS):
            from_zero = rows.withColumn("_key", F.col(key) - F.lit(least))
            counting_pass(from_zero, "_key", shift).drop("_key").write.parquet(f"{folder}/pass-{n}")
            rows, n = spark.read.parquet(f"{folder}/pass-{n}"), n + 1
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, longest: int = MAX_WORDS,
             buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw, else null.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down: those of highest score, equal ones by ascending id,
    a missing id first. Null and wordless texts have no features and weight 0.
    Repeated rows are documents of their own. Without target texts all buckets
    count as equally rare there. An empty table gives no rows.
    """
    spark = docs.sparkSession
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    path = new_run_dir(spark, "resampling")
    weigh(docs, gain, longest, seed).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    able = scored.filter(F.col("n_words") >= min_words)
    # Half an id at a time: differences of whole ones may not fit in 64 bits.
    high = F.coalesce(F.shiftright("doc_id", 32), F.lit(-(1 << 31) - 1))
    low = F.coalesce(F.col("doc_id").bitwiseAND(0xFFFFFFFF), F.lit(0))
    keyed = able.select("place", F.col("place").alias("row"), (-F.col("score")).alias("last"), high.alias("high"), low.alias("low"))
    drawn = able.count() * percent // 100
    ranked = radix_sort(keyed, ["last", "high", "low"]).filter(F.col("place") < drawn) \
        .select(F.col("row").alias("place"), (F.col("place") + 1).alias("rank"))
    return scored.join(ranked, "place", "left").select("doc_id", "n_features", "weight", "score", "rank")
