"""Exact and near duplicates against brute force over all pairs."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from cardwatch.llm import exact_dedup, simhash
from cardwatch.llm.common import numbered
from cardwatch.llm.components import components


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("key_bits", [64, 2])
def test_copies_match_grouping_by_text(odd_docs, odd_rows, key_bits):
    groups = defaultdict(list)
    for row in odd_rows:
        groups[lowered(row[1])].append(row[0])
    found = exact_dedup.find_copies(odd_docs, key_bits=key_bits, bucket_keys=3).collect()
    assert len(found) == len(odd_rows)
    by_digest = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[bytes(r.digest)]
        assert r.copies == len(ids)
        assert r.last_id == max((i for i in ids if i is not None), default=None)
    assert sum(r.row == r.last_row for r in found) == len(groups)


def test_one_unchanged_row_of_each_text_stays(odd_docs, odd_rows):
    kept = exact_dedup.drop_copies(odd_docs).collect()
    assert sorted(lowered(r.text) for r in kept) == sorted({lowered(r[1]) for r in odd_rows})
    assert {tuple(r) for r in kept} <= set(odd_rows)


def test_row_names_do_not_depend_on_how_files_are_split(spark, odd_docs, odd_rows):
    cost, names = "spark.sql.files.openCostInBytes", []
    before = spark.conf.get(cost)
    try:
        for size in ("1", "1g"):  # files cut among many tasks, then each read by one
            spark.conf.set(cost, size)
            names.append(sorted((str(r.doc_id), r.text or "", r.name) for r in numbered(odd_docs.select("doc_id", "text"), "name").collect()))
    finally:
        spark.conf.set(cost, before)
    assert names[0] == names[1] and len({n for *_, n in names[0]}) == len(odd_rows)


def test_directory_doubles_until_buckets_fit():
    cells = {i * 37 % 65536: 1 + i % 3 for i in range(5000)}
    depth, slots = exact_dedup.split_directory(cells, 100)
    held = defaultdict(int)
    for cell, n in cells.items():
        held[slots[cell >> (16 - depth)]] += n
    assert len(slots) == 2 ** depth and max(held.values()) <= 100
    assert exact_dedup.split_directory({}, 10) == (0, [0])
    assert exact_dedup.split_directory({5: 99}, 10)[0] == 16  # one cell can't be split


def test_slots_too_full_at_full_depth_split_by_further_bits(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_DEPTH", 2)
    docs = numbered(odd_docs.selectExpr("doc_id as id", "text"), "row")
    keys = exact_dedup.with_keys(docs, 64)
    index = exact_dedup.build_index(docs, keys, 64, bucket_keys=3).collect()
    buckets = defaultdict(set)
    for r in index:
        buckets[r.bucket].add(r.key)
    assert len({r.key for r in index}) == keys.select("key").distinct().count() > 4 * 3
    assert max(map(len, buckets.values())) <= 3
    ranges = sorted((min(k), max(k)) for k in buckets.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:], strict=False))


def plain_fingerprint(text: str | None) -> int:
    words = lowered(text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: list[int], distance: int = 3) -> list[int]:
    """For each fingerprint the place of the first that is reachable over links."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_near_copies_match_all_pairs(odd_docs, odd_rows):
    rows = sorted((r for r in odd_rows if r[0] is not None), key=lambda r: r[0])
    prints = [plain_fingerprint(r[1]) for r in rows]
    want = {r[0]: (f"{p:016x}", rows[k][0]) for r, p, k in zip(rows, prints, brute_groups(prints), strict=True)}
    got = simhash.near_copy_groups(odd_docs.filter("doc_id is not null")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == want


def test_every_pair_within_three_bits_meets(spark):
    from pyspark.sql import functions as F
    draw = np.random.default_rng(3)
    prints = []
    for _ in range(40):
        start = int(draw.integers(0, 2**63))
        prints.append(start)
        for bits in range(1, 5):  # up to four bits: the last must not link
            prints.append(start ^ sum(1 << int(b) for b in draw.choice(64, bits, replace=False)))
    rows = [(simhash.signed(p),) for p in prints]
    met = spark.createDataFrame(rows, "fingerprint long").select(
        "fingerprint", F.explode(simhash.variants(F.col("fingerprint"))).alias("variant"))
    links = met.repartition("variant").sortWithinPartitions("variant").mapInArrow(simhash.links_between(3), "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    want = brute_groups(prints)
    got = [roots.get(simhash.signed(p), simhash.signed(p)) for p in prints]
    assert all((got[i] == got[j]) == (want[i] == want[j]) for i in range(len(prints)) for j in range(i))


def test_one_row_of_each_near_group_stays(odd_docs, odd_rows):
    groups = {r.first_row for r in simhash.near_copies(odd_docs).collect()}
    kept = simhash.drop_near_copies(odd_docs).collect()
    assert len(kept) == len(groups) and {tuple(r) for r in kept} <= set(odd_rows)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1400)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain + star + [(5, 5)], "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1400)}


def test_empty_tables(no_docs):
    assert exact_dedup.copy_groups(no_docs).count() == 0 and exact_dedup.drop_copies(no_docs).columns == no_docs.columns
    assert simhash.near_copy_groups(no_docs).count() == 0 and simhash.drop_near_copies(no_docs).count() == 0


def test_few_links_are_not_dealt_out_anew_at_each_step(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = components(spark.createDataFrame([(n, n + 1) for n in range(40)], "x long, y long"))
        assert found.rdd.getNumPartitions() == 1
        assert {tuple(r) for r in found.collect()} == {(n, 0) for n in range(1, 41)}
    finally:
        spark.conf.set(name, before)
