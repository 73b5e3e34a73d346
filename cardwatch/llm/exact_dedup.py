"""Exact deduplication through an extendible-hash index on shared files.

The index maps a text's 64-bit key to a chain of distinct texts. A directory of
leading key bits names the buckets; it doubles, and overfull buckets split,
until each holds few enough keys. Where its deepest slots are still overfull,
further key bits split them. A bucket is a range of keys with one owner
task, which walks its keys in order, chains texts that share a key, and compares
their bytes. Tasks merge the copies that they read themselves before anything
is shuffled, so that a text with very many copies stays cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

from .common import drop_rows, numbered, per_batch, text_bytes

#: Leading key bits up to which the directory doubles. Fuller slots split by further bits, so it stays small.
MAX_DEPTH = 16
#: Distinct keys that a bucket holds before it splits.
BUCKET_KEYS = 2000

ENTRY = "bucket long, key long, digest binary, last_id long, last_row string, copies long"


def digest_of(text: bytes) -> bytes:
    """SHA-256 of the text with A-Z lower-cased; ``bytes.lower`` changes nothing else."""
    return hashlib.sha256(text.lower()).digest()


def key_of(digest: bytes, key_bits: int) -> int:
    """The digest's leading bits as a signed 64-bit key."""
    return int.from_bytes(digest[:8], "big", signed=True) >> (64 - key_bits) << (64 - key_bits)


def with_keys(docs: DataFrame, key_bits: int) -> DataFrame:
    """``id``, ``row``, ``key`` and ``digest`` of every document."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests = [digest_of(text) for text in text_bytes(batch.column("text"))]
        keys = [key_of(d, key_bits) for d in digests]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row"), pa.array(keys, pa.int64()), pa.array(digests, pa.binary())],
            ["id", "row", "key", "digest"])
    return docs.mapInArrow(per_batch(step), "id long, row string, key long, digest binary")


def split_directory(cells: dict[int, int], capacity: int) -> tuple[int, list[int]]:
    """The directory's depth, and the bucket that each of its 2**depth slots points to.

    ``cells`` has the number of keys by their ``MAX_DEPTH`` leading bits. While
    a bucket at full depth is overfull, the directory doubles and such buckets
    split by the next bit. A bucket is named by its first slot at full depth.
    """
    depth, done, full = 0, [], [(0, sorted(cells.items()))]
    while True:
        sizes = [sum(n for _, n in held) for _, held in full]
        over = [b for b, size in zip(full, sizes, strict=True) if size > capacity]
        done += [(b[0], depth) for b, size in zip(full, sizes, strict=True) if size <= capacity]
        if not over or depth == MAX_DEPTH:
            done += [(start, depth) for start, _ in over]
            break
        depth, full = depth + 1, []
        for start, held in over:
            middle = start + (1 << (MAX_DEPTH - depth))
            full += [(start, [x for x in held if x[0] < middle]), (middle, [x for x in held if x[0] >= middle])]
    slots = [0] * (1 << depth)
    for start, own_depth in done:
        first = start >> (MAX_DEPTH - depth)
        for slot in range(first, first + (1 << (depth - own_depth))):
            slots[slot] = start
    return depth, slots


def further_bits(keys: DataFrame, capacity: int) -> DataFrame:
    """For each ``cell`` of distinct ``key``s, the leading bits by which it splits into buckets within ``capacity``.

    ``capacity`` + 1 neighbours in the order of keys never share that many
    bits. Cells within capacity get null.
    """
    before = F.lag("key", capacity).over(Window.partitionBy("cell").orderBy("key"))
    shared = 64 - F.length(F.bin(F.col("key").bitwiseXOR(before)))
    return keys.withColumn("shared", shared).groupBy("cell").agg((F.max("shared") + 1).alias("bits"))


def first_key(slot: int) -> int:
    """The least key of a slot at full depth, as a signed 64-bit number."""
    return int.from_bytes((slot << (64 - MAX_DEPTH)).to_bytes(8, "big"), "big", signed=True)


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a batch: its last id and row, and its number of copies."""
    for batch in batches:
        found: dict[bytes, list] = {}
        for i, row, text in zip(batch.column("id").to_pylist(), batch.column("row").to_pylist(),
                                text_bytes(batch.column("text")), strict=True):
            text = text.lower()
            last = (i is not None, i, row)
            if held := found.get(text):
                held[0], held[1] = max(held[0], last), held[1] + 1
            else:
                found[text] = [last, 1]
        digests = [hashlib.sha256(text).digest() for text in found]
        yield pa.RecordBatch.from_arrays([
            pa.array(digests, pa.binary()), pa.array(list(found), pa.binary()),
            pa.array([last[1] for last, _ in found.values()], pa.int64()),
            pa.array([last[2] for last, _ in found.values()], pa.string()),
            pa.array([n for _, n in found.values()], pa.int64())], ["digest", "text", "last_id", "last_row", "copies"])


def own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk an owner's rows in order of bucket and key; give one entry for each distinct text.

    Only the chain of the current key is held. Texts are equal when their bytes are.
    """
    at, chain, out = None, {}, []

    def entries() -> Iterator[pa.RecordBatch]:
        names = ["bucket", "key", "digest", "last_id", "last_row", "copies"]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(x), k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

    for batch in batches:
        cols = [batch.column(c).to_pylist() for c in ("bucket", "key", "digest", "last_id", "last_row", "copies")]
        for bucket, key, digest, last_id, last_row, copies, text in zip(*cols, text_bytes(batch.column("text")), strict=True):
            if (bucket, key) != at:
                out += [(*at, *link) for link in chain.values()]
                at, chain = (bucket, key), {}
            last = (last_id is not None, last_id, last_row)
            if link := chain.get(text):  # the dict compares bytes
                last = max(last, (link[1] is not None, link[1], link[2]))
                copies += link[3]
            chain[text] = (digest, last[1], last[2], copies)
        if out:
            yield from entries()
            out = []
    if at is not None:
        out += [(*at, *link) for link in chain.values()]
        yield from entries()


def build_index(docs: DataFrame, keys: DataFrame, key_bits: int, bucket_keys: int) -> DataFrame:
    """Write the index of ``docs`` (``id``, ``row``, ``text``) below the shared folder and read it back."""
    spark = docs.sparkSession
    distinct = keys.select("key", F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("cell")).distinct()
    # At most 2**MAX_DEPTH cells reach the driver, and as many slots go back.
    cells = {r["cell"]: r["count"] for r in distinct.groupBy("cell").count().collect()}
    depth, slots = split_directory(cells, bucket_keys)
    full = [(cell,) for cell, n in cells.items() if n > bucket_keys]  # each of these is a slot of its own
    bits = {}
    if full:
        crowded = distinct.join(F.broadcast(spark.createDataFrame(full, "cell long")), "cell")
        bits = dict(further_bits(crowded, bucket_keys).collect())
    # A bucket is named by its first key: that of its slot, with the further bits of its own keys.
    rows = [(slot, first_key(start), -1 << (64 - bits[slot]) if slot in bits else 0) for slot, start in enumerate(slots)]
    path = new_run_dir(spark, "exact-index")
    spark.createDataFrame(rows, "slot long, start long, further long").coalesce(1).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")

    merged = docs.mapInArrow(merge_copies, "digest binary, text binary, last_id long, last_row string, copies long")
    kept_bits = F.lit(-1 << (64 - key_bits) if key_bits < 64 else -1)
    key = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long").bitwiseAND(kept_bits)
    slot = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    routed = merged.withColumn("key", key).withColumn("slot", slot).join(F.broadcast(directory), "slot").withColumn(
        "bucket", F.col("start").bitwiseOR(F.col("key").bitwiseAND(F.col("further")))).drop("slot", "start", "further")
    (routed.repartition("bucket").sortWithinPartitions("bucket", "key")
     .mapInArrow(own_buckets, ENTRY).write.parquet(f"{path}/buckets"))
    return spark.read.parquet(f"{path}/buckets")


def find_copies(docs: DataFrame, key_bits: int = 64, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Per row of the stored table ``docs``: ``doc_id``, ``row``, ``digest`` and its text's entry.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty. ``last_id`` and ``last_row`` name the row of the group that stays:
    the one with the largest id, null being smallest, and of rows that repeat
    an id the last. ``copies`` is the size of the group. An empty table gives
    no rows.
    """
    docs = numbered(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "row")
    keys = with_keys(docs, key_bits).checkpoint()
    index = build_index(docs, keys, key_bits, bucket_keys)
    return (keys.join(index.drop("bucket"), ["key", "digest"])
            .select(F.col("id").alias("doc_id"), "row", "digest", "last_id", "last_row", "copies"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of the stored table ``docs`` that stay: one for each distinct text, unchanged."""
    return drop_rows(docs, find_copies(docs).filter("row != last_row"), "row")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Report per document: the row that stays for its text, the group's size and the text's digest."""
    return find_copies(docs).select(
        "doc_id", F.col("last_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("last_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
