"""Similarity join of documents on their word n-grams, with prefix trees.

Two documents are linked if the Jaccard similarity of their n-gram sets reaches
a limit. The range of hashes is cut into so many blocks that linked sets agree
in one of them at least, and sets that agree in a block meet in a group. A group
stores its sets in a prefix tree, all in one order with common n-grams first, so
that alike sets share long paths. A set is matched against all paths at once: each
node adds its part to the overlap, and a subtree is left when what remains of
the sets is too short to reach the limit, or when all of it is already in the
same class. First each set goes to two groups only, which finds most links;
then groups that still hold several classes are joined in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

from .common import numbered, per_batch, text_bytes
from .components import components

SHINGLE_WORDS = 3
MIN_PERCENT = 90
#: N-grams that one part of a group holds; a task joins two parts.
PART_SHINGLES = 2_000_000
#: Most bits of the filter that picks documents to compare: 16 MB.
FILTER_BITS = 1 << 27
MIXER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words; a shorter text is one run, no words none."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(1, hashes.size - width + 1) if hashes.size else 0, np.uint64)
    for i in range(min(width, hashes.size)):
        runs = runs * MIXER + hashes[i:i + runs.size]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def bands(percent: int) -> np.ndarray:
    """First sizes of the size bands: linked sets lie in the same band or in neighbouring ones."""
    first = [1]
    while first[-1] < 1 << 32:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def block_keys(found: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of a set, of which it shares at least one with every set linked to it.

    For each band the range of hashes is cut into one block more than linked sets
    up to its sizes can differ in n-grams, so one block at least is the same in both.
    A set is cut for its own band and for the next, where it meets larger sets. Keys
    of a set's own band are even.
    """
    if not found.size:
        return found
    sums = np.r_[np.uint64(0), np.cumsum((found ^ (found >> np.uint64(29))) * MIXER)]
    own, keys = int(np.searchsorted(first, found.size, "right")) - 1, []
    for band in (own, own + 1):
        blocks = int(2 * (first[band + 1] - 1) * (100 - percent) // (100 + percent)) + 1
        number = np.arange(blocks, dtype=np.uint64)
        cuts = np.r_[np.searchsorted(found, number * np.uint64((2**64 - 1) // blocks)), found.size]
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        mixed = (content ^ (content >> np.uint64(31))) * MIXER + number * np.uint64(1 << 10) + np.uint64(band)
        keys.append(mixed << np.uint64(1) | np.uint64(band > own))
    return np.concatenate(keys)


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of long numbers with the bits of the hashes."""
    sizes = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values.view(np.int64)))


def with_signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``row``, set size ``n``, a ``digest`` of the set, and the keys of its ``blocks``."""
    first = bands(percent)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, keys = [], [], []
        for text in text_bytes(batch.column("text")):
            found = shingles(text, width)
            sizes.append(found.size)
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            keys.append(block_keys(found, first, percent))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists(keys)],
            ["doc_id", "row", "n", "digest", "blocks"])
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "row")
    return rows.mapInArrow(per_batch(step), "doc_id long, row string, n long, digest binary, blocks array<long>")


def row_filter(wanted: DataFrame) -> np.ndarray:
    """Bits that are set for the hashes of all wanted rows and for few others, unless these are very many."""
    bits = min(1 << max(10, (16 * wanted.count()).bit_length()), FILTER_BITS)
    words = wanted.select(F.pmod(F.xxhash64("row"), F.lit(bits)).alias("place")) \
        .groupBy(F.shiftright("place", 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(place & 7 as int)))").alias("bits")).toArrow()
    found = np.zeros(bits // 8, np.uint8)
    found[words.column("byte").to_numpy()] = words.column("bits").to_numpy()
    return found


def with_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and all n-grams of the documents whose row is in ``wanted``.

    A filter of bounded size picks them while texts are read, so that few other sets and no texts are shuffled.
    """
    bits = row_filter(wanted)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        place = batch.column("place").to_numpy()
        batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7) & 1).astype(bool)))
        found = [shingles(text, width) for text in text_bytes(batch.column("text"))]
        return pa.RecordBatch.from_arrays([batch.column("row"), lists(found)], ["row", "shingles"])

    rows = numbered(docs.select("text"), "row").withColumn("place", F.pmod(F.xxhash64("row"), F.lit(8 * bits.size)))
    return rows.mapInArrow(per_batch(step), "row string, shingles array<long>").join(wanted, "row").select("node", "shingles")


class Classes(list):
    """Union-find over numbers."""

    def of(self, x: int) -> int:
        while self[x] != x:
            self[x] = x = self[self[x]]
        return x


class Path:
    """A node of a prefix tree: a run of n-grams shared by all sets below it."""

    __slots__ = ("run", "depth", "least", "most", "member", "uniform", "ends", "next")

    def __init__(self, run: np.ndarray, depth: int, size: int, member: int):
        self.run, self.depth = run, depth  # n-grams on the way here, this run included
        self.least = self.most = size  # set sizes below
        self.member, self.uniform = member, True  # a set below, and whether all below were in its class
        self.ends: int | None = None  # the set that ends here
        self.next: dict[int, Path] = {}


class PrefixTree:
    """Ordered sets of numbers below ``top``, joined with each new one before it is stored."""

    def __init__(self, percent: int, classes: Classes, top: int):
        self.percent, self.classes, self.mark = percent, classes, np.zeros(top, bool)
        self.root = Path(np.zeros(0, np.int64), 0, 0, 0)
        self.sizes: dict[int, int] = {}

    def links(self, x: int, items: np.ndarray) -> list[int]:
        """Stored sets linked with ``items``, at least one of each class that has any."""
        found, classes, size, of = [], self.classes, items.size, self.classes.of
        both, share = 100 + self.percent, self.percent
        self.mark[items] = True
        stack = [(p, 0) for p in self.root.next.values()]
        while stack:
            path, overlap = stack.pop()
            if path.uniform and of(path.member) == of(x):
                continue
            overlap += int(np.count_nonzero(self.mark[path.run]))
            left = size - int(np.searchsorted(items, path.run[-1], "right"))
            best = min(max(path.depth + left, path.least), path.most)  # the set size below that could match best
            if both * (overlap + min(left, best - path.depth)) < share * (size + best):
                continue
            if path.ends is not None and both * overlap >= share * (size + self.sizes[path.ends]) and of(path.ends) != of(x):
                found.append(path.ends)
                classes[of(path.ends)] = of(x)
            stack += [(p, overlap) for p in path.next.values()]
        self.mark[items] = False
        return found

    def add(self, x: int, items: np.ndarray) -> None:
        """Store a set, splitting the run where it leaves the tree."""
        self.sizes[x], path, at, of = items.size, self.root, 0, self.classes.of
        while at < items.size:
            below = path.next.get(int(items[at]))
            if below is None:
                below = path.next[int(items[at])] = Path(items[at:], items.size, items.size, x)
            span = min(below.run.size, items.size - at)
            differs = np.flatnonzero(below.run[:span] != items[at:at + span])
            same = int(differs[0]) if differs.size else span
            if same < below.run.size:
                upper = Path(below.run[:same], at + same, below.least, below.member)
                upper.most, upper.uniform = below.most, below.uniform
                below.run = below.run[same:]
                upper.next[int(below.run[0])] = below
                path.next[int(items[at])] = below = upper
            below.least, below.most = min(below.least, items.size), max(below.most, items.size)
            below.uniform = below.uniform and of(below.member) == of(x)
            path, at = below, at + same
        path.ends = x


def join_group(percent: int):
    """Find links among the sets of one group that join its classes."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes, column = group.column("node").to_pylist(), group.column("shingles").combine_chunks()
        _, at, counts = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
        order = np.empty(counts.size, np.int64)
        order[np.argsort(-counts, kind="stable")] = np.arange(counts.size)  # common n-grams first
        items, ends = order[at], column.offsets.to_numpy()
        ends = ends - ends[0]
        first: dict[int, int] = {}
        classes = Classes(first.setdefault(c, i) for i, c in enumerate(group.column("class").to_pylist()))
        tree, links = PrefixTree(percent, classes, counts.size), []
        for x in range(len(nodes)):
            own = np.sort(items[ends[x]:ends[x + 1]])
            links += [(nodes[x], nodes[y]) for y in tree.links(x, own)]
            tree.add(x, own)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return run


def parts(members: DataFrame) -> DataFrame:
    """Number bounded ``part`` s of the sets that share a ``block``, those of one class next to each other."""
    before = Window.partitionBy("block").orderBy("class", "node")
    return members.withColumn("part", F.floor(F.sum("n").over(before) / PART_SHINGLES).cast("int"))


def by_family(members: DataFrame) -> DataFrame:
    """Let sets that chains of shared blocks join meet once, in place of once a block, where one part holds them all."""
    links = members.select("node", F.min("node").over(Window.partitionBy("block")).alias("first"))
    families = members.join(components(links), "node", "left").withColumn("family", F.coalesce("root", "node"))
    sizes = families.dropDuplicates(["node"]).groupBy("family").agg(F.sum("n").alias("held"))
    fits = F.col("held") < PART_SHINGLES
    group = F.struct(fits.alias("whole"), F.when(fits, F.col("family")).otherwise(F.col("block")).alias("key"))
    return families.join(sizes, "family").select("node", "n", "class", group.alias("block")).distinct()


def linked_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Enough links between the different ``sets`` of ``docs`` to join all that are linked: columns ``a`` and ``b``."""
    folder, spark = new_run_dir(docs.sparkSession, "ngram-join"), docs.sparkSession
    by_block = Window.partitionBy("block")
    # Smaller sets come to a block for the larger ones only: among themselves they meet in their own band.
    meeting = sets.select("node", F.posexplode("blocks").alias("place", "key")) \
        .select("node", "place", F.shiftright("key", 1).alias("block"), F.col("key").bitwiseAND(1).alias("smaller")) \
        .withColumn("sharing", F.count(F.lit(1)).over(by_block)).withColumn("all_smaller", F.min("smaller").over(by_block)) \
        .filter("sharing > 1 and all_smaller = 0").drop("smaller", "all_smaller")
    # Of blocks that the same sets share, one will do. Two hashes of all members tell them.
    members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).over(by_block).alias(f"members_{seed}") for seed in (1, 2)]
    alike = Window.partitionBy("sharing", "members_1", "members_2")
    meeting.select("*", *members).withColumn("one", F.min("block").over(alike)).filter("block = one") \
        .select("node", "place", "block").join(sets.select("node", "n", "row"), "node").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    with_sets(docs, shared.select("row", "node").distinct(), width).write.parquet(f"{folder}/sets")
    full = spark.read.parquet(f"{folder}/sets")
    join = join_group(percent)

    # Each set goes to the groups of its first and its last shared block.
    ends = shared.groupBy("node", "n").agg(F.min_by("block", "place").alias("x"), F.max_by("block", "place").alias("y"))
    picked = ends.select("node", "n", F.col("node").alias("class"), F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    parts(picked).join(full, "node").groupBy("block", "part").applyInArrow(join, "a long, b long") \
        .write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")

    # All groups that still hold several classes, but for those whose sets all met in the group before.
    earlier = F.lag("block").over(Window.partitionBy("node").orderBy("place"))
    classed = shared.withColumn("earlier", earlier).join(components(first), "node", "left") \
        .withColumn("class", F.coalesce("root", "node"))
    several = F.min("class").over(by_block) != F.max("class").over(by_block)
    met = (F.count("earlier").over(by_block) == F.count(F.lit(1)).over(by_block)) \
        & (F.min("earlier").over(by_block) == F.max("earlier").over(by_block))
    mixed = classed.withColumn("open", several & ~F.coalesce(met, F.lit(False))).filter("open").select("node", "n", "class", "block")
    # Every two parts of a group meet in one cell; cells of one class need no join.
    dealt = parts(by_family(mixed.checkpoint())).withColumn("last", F.max("part").over(by_block)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    cell = ["block", "low", "high"]
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    by_cell = Window.partitionBy(*cell)
    dealt = dealt.withColumn("open", F.min("class").over(by_cell) != F.max("class").over(by_cell)).filter("open")
    dealt.select("node", "class", *cell).join(full, "node").groupBy(*cell).applyInArrow(join, "a long, b long") \
        .write.parquet(f"{folder}/rest")
    return first.union(spark.read.parquet(f"{folder}/rest"))


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of the stored table ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    The last is the smallest id reachable over links, itself included; a null id
    is smaller than others. Documents are linked if at least ``percent`` in a
    hundred of the n-grams that either has are in both. Null, empty and wordless
    texts have no n-grams and no links. Repeated rows are linked like any
    copies. An empty table gives no rows.
    """
    folder, spark = new_run_dir(docs.sparkSession, "signatures"), docs.sparkSession
    with_signatures(docs, width, percent).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.filter("n > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id")).alias("least"), F.min("row").alias("row"), F.first("n").alias("n"), F.first("blocks").alias("blocks")) \
        .withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    classed = sets.select("node", "digest", "least").join(components(linked_sets(docs, sets, width, percent)), "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    least = classed.groupBy("root").agg(F.min("least").alias("of_class"))
    named = classed.join(least, "root").select("digest", "of_class")
    found = rows.select("doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"),
                        F.when(F.col("of_class").isNull(), F.col("doc_id")).otherwise(F.col("of_class.doc_id")).alias("component_id"))
