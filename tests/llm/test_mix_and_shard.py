"""Mixing and sharding against plain statements of their rules."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cardwatch.llm import mixing, sharding


def n_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share the total by weight; cap, and share the excess again, until no target is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in sizes if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > most * sizes[s] + 1e-6}
        if not over:
            return target
        capped |= over


def test_targets_match_repeated_sharing(spark):
    for n in range(1, 9):
        sizes = {f"s{i}": (i * 7919 + n * 31) % 50 for i in range(n)} | {None: 5 * n}
        docs = spark.createDataFrame([(1, "w " * size, s) for s, size in sizes.items()], "doc_id long, text string, source string")
        got = {r.source: r.target for r in mixing.source_targets(docs).collect()}
        assert got == pytest.approx(shared_targets(sizes))


def test_mixture_report(odd_docs, odd_rows):
    sizes = defaultdict(int)
    for r in odd_rows:
        sizes[r[3]] += n_words(r[1])
    found = mixing.mixture(odd_docs).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], n_words(r[1])) for r in odd_rows)
    assert {r.source_size for r in found} == set(sizes.values())
    assert all(r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0) for r in found)
    assert sorted(found, key=str) == sorted(mixing.mixture(odd_docs.repartition(5)).collect(), key=str)


def test_mixed_rows_are_copies_near_the_target(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 9), "hot" if i % 3 else f"s{i % 5}", 1, 2) for i in range(20_000)],
                                 "doc_id long, text string, source string, copies int, copy int")
    taken = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        taken[r.source] += n_words(r.text)
    for r in mixing.source_targets(docs).collect():
        assert taken[r.source] == pytest.approx(r.target, rel=0.08)


def test_smallest_capacity_matches_all_cuts():
    for seed in range(40):
        sizes = [(seed * 31 + i * i * 17) % 23 for i in range(8)]
        for shards in (1, 2, 3, 5):
            best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, 8), strict=True))
                       for cuts in combinations(range(9), shards - 1)) if shards > 1 else sum(sizes)
            assert sharding.smallest_capacity(sizes, shards) == best
            starts = [0, *sharding.cut(sizes, shards), 8]
            assert starts == sorted(starts) and max(sum(sizes[a:b]) for a, b in zip(starts, starts[1:], strict=False)) == best
    assert sharding.cut([], 3) == [0, 0]


def test_documents_have_gapless_slots_and_equal_texts_one_shard(odd_docs, odd_rows):
    found = sharding.byte_shards(odd_docs).collect()
    size = lambda t: len((t or "").encode())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (r[0], size(r[1]) + 16, zlib.crc32((r[1] or "").encode())) for r in odd_rows)
    slots, of = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        of[r.text_crc32].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) <= set(range(40))
    assert all(len(x) == 1 for x in of.values())


def test_shards_hold_the_texts(odd_docs, odd_rows):
    assert Counter((r.doc_id, r.text) for r in sharding.shard_documents(odd_docs).collect()) == Counter(r[:2] for r in odd_rows)


def test_shards_are_near_equal_beside_a_very_large_group(spark):
    docs = spark.createDataFrame([(i, "copied text " * 20 if i % 3 == 0 else f"text {i} " * 20) for i in range(12_000)],
                                 "doc_id long, text string")
    sizes = sorted(r[1] for r in sharding.shard_documents(docs, 12).groupBy("shard").sum("size").collect())
    assert len(sizes) == 12 and sizes[-2] < 1.03 * sizes[0]


def test_every_shard_is_a_run_of_the_ordered_cells(spark):
    sizes = {i: 5000 if i == 7 else 900 if i in (3, 11) else 10 + i % 5 for i in range(400)}
    cells = spark.createDataFrame(list(sizes.items()), "cell long, size long")
    placed = dict(cells.select("cell", sharding.shard_of(list(sizes.items()), 12, cells["cell"], cells["size"])).collect())
    order = sorted(sizes, key=lambda c: (-sizes[c], c))
    assert [placed[c] for c in order] == sorted(placed.values()) and set(placed.values()) == set(range(12))
    held = Counter()
    for cell, shard in placed.items():
        held[shard] += sizes[cell]
    assert max(held.values()) == 5000 == sharding.smallest_capacity([sizes[c] for c in order], 12)


def test_empty_tables(no_docs):
    assert mixing.mixture(no_docs).count() == 0 and mixing.mix(no_docs).count() == 0
    assert sharding.byte_shards(no_docs).count() == 0
