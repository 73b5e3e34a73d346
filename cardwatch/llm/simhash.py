"""SimHash near-duplicates by ball hashing from both ends.

Documents whose 64-bit fingerprints differ in at most three bits are linked.
Every distinct fingerprint emits all variants within half that radius; two
linked fingerprints then meet in a common variant. An odd radius is made even
by leaving out one of three blocks of bits in turn: for some block that holds a
differing bit, the others differ in one bit less. Fingerprints that meet are
verified on all 64 bits, and each set that met is reduced to stars, so links
grow with the fingerprints and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import drop_rows, numbered, per_batch, text_bytes
from .components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Hashes whose bits are counted at once.
HASH_BLOCK = 1 << 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is the majority over its shingles' hashes; none give 0."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASH_BLOCK):
        ones += np.unpackbits(hashes[i:i + HASH_BLOCK, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row`` and ``fingerprint`` of each row of the stored table ``docs``."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(text, width) for text in text_bytes(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(prints, pa.int64())], ["doc_id", "row", "fingerprint"])
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "row")
    return rows.mapInArrow(per_batch(step), "doc_id long, row string, fingerprint long")


def signed(bits: int) -> int:
    """An unsigned 64-bit number as Spark's long."""
    return bits - (1 << 64) if bits >> 63 else bits


def variants(print_: Column, max_distance: int = MAX_DISTANCE) -> Column:
    """All variants within half of ``max_distance``, of the whole fingerprint or without each block."""
    blocks = [range(0, 22), range(22, 43), range(43, 64)] if max_distance % 2 else [range(0)]
    out = []
    for block in blocks:
        kept = [i for i in range(64) if i not in block]
        base = print_.bitwiseAND(F.lit(signed(sum(1 << i for i in kept))))
        for flips in range(max_distance // 2 + 1):
            out += [base.bitwiseXOR(F.lit(signed(sum(1 << i for i in bits)))) for bits in combinations(kept, flips)]
    return F.array(*out)


def distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits of signed 64-bit fingerprints."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def stars(met: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints that met, each to the first of its connected set."""
    left, links = np.unique(met), []
    while left.size > 1:
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and left.size:
            near = distance(left, reached.pop()) <= max_distance
            reached += list(left[near])
            links += [(int(x), int(root)) for x in left[near]]
            left = left[~near]
    return links


def links_between(max_distance: int):
    """Find verified links among fingerprints that share a variant, from rows sorted by variant."""
    def links_of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if keys.size else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, keys.size])
        two = starts[sizes == 2]
        a, b = prints[two], prints[two + 1]
        near = distance(a, b) <= max_distance
        pairs = [np.stack([a[near], b[near]], 1)]
        seen = set()
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            met = np.sort(prints[start:start + size])
            if (same := met.tobytes()) not in seen:
                seen.add(same)
                pairs.append(np.array(stars(met, max_distance), np.int64).reshape(-1, 2))
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last variant so far
        for batch in batches:
            keys, prints = batch.column("variant").to_numpy(), batch.column("fingerprint").to_numpy()
            if not keys.size:
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or held and held[0][0][0] != keys[0]:
                ready = [*held, (keys[:last], prints[:last])]
                if held and held[0][0][0] != keys[0] and not last:
                    ready = held
                yield links_of(*map(np.concatenate, zip(*ready, strict=True)))
                held = []
            held.append((keys[last:], prints[last:]))
        if held:
            yield links_of(*map(np.concatenate, zip(*held, strict=True)))
    return run


def near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of the stored table ``docs``: ``doc_id``, ``row``, ``fingerprint``, ``first_id``, ``first_row``.

    The last two name the smallest id reachable over links, itself included,
    and its row; a null id is smaller than others. Null and wordless texts have
    fingerprint zero and are linked like any other. Of rows that repeat an id
    the first is named. An empty table gives no rows.
    """
    prints = with_fingerprints(docs, width).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    # The table is narrow, so few tasks would hold it; its variants are many times larger.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = nodes.select("fingerprint").repartition(spread).select("fingerprint", F.explode(variants(F.col("fingerprint"), max_distance)).alias("variant"))
    links = (met.repartition("variant").sortWithinPartitions("variant")
             .mapInArrow(links_between(max_distance), "a long, b long"))
    roots = components(links)
    linked = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    named = linked.drop("first").join(firsts, "root").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select(
        "doc_id", "row", "fingerprint", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"))


def drop_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of the stored table ``docs`` that stay: one for each group of near copies, unchanged."""
    return drop_rows(docs, near_copies(docs, width, max_distance).filter("row != first_row"), "row")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Report per document: its fingerprint in hexadecimal, and the smallest id of its group."""
    return near_copies(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))
