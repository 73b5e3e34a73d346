"""Lexical search and importance resampling against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from cardwatch.llm import lexical_search, resampling

from .conftest import words

ITEMS = [(1, words(1, 15)), (2, None), (3, "one two two"), (4, words(8, 90)), (5, "?!"), (6, "zz-not-there"), (3, "x y z")]
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in PLAIN.findall(text or "")]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(*r, "clash") for r in ITEMS], "item_id long, text string, query string")


def best_by_all_scores(rows, items, top):
    counts = [(i, Counter(terms_of(t))) for i, t, *_ in rows]
    documents, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * documents // length
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, place + 1, i, -s) for place, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("block", "tree"), [(2000, 4096), (2, 7)])
def test_search_finds_the_best_of_all(odd_docs, odd_rows, items, monkeypatch, block, tree):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(lexical_search, "TREE_DOCS", tree)
    found = lexical_search.search(odd_docs, items, top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_all_scores(odd_rows, ITEMS, 7)


def test_balls_bound_all_scores_below_them():
    draw = np.random.default_rng(1)
    dense = draw.integers(0, 10**9, (500, 30)) * (draw.random((500, 30)) < 0.2)
    dense[:, 0] += 1  # no vector is empty
    dense[100:160] = dense[100]  # copies
    row, term = np.nonzero(dense)
    vectors = lexical_search.Vectors(np.r_[0, np.cumsum(np.bincount(row, minlength=500))], term, dense[row, term])
    tree, query = lexical_search.ball_tree(np.arange(500), vectors, 30), draw.integers(0, 4, 30)
    seen = []

    def walk(ball):
        docs = ball.docs if ball.docs is not None else np.concatenate([walk(p) for p in ball.parts])
        assert (dense[docs] @ query).max() <= ball.bound(np.arange(30), query, math.sqrt(query @ query))
        seen.append(docs.size)
        return docs
    assert sorted(walk(tree)) == list(range(500)) and len(seen) > 20


def test_search_without_rows(no_docs, odd_docs, items):
    assert lexical_search.search(no_docs, items).count() == 0
    assert lexical_search.search(odd_docs, items.limit(0)).count() == 0


def drawn_in_python(rows, target, percent, min_words):
    def features(text):
        w = terms_of(text)
        return [" ".join(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    def buckets(texts):
        return Counter(crc32(f.encode()) % 10_000 for t in texts for f in features(t))
    corpus, wanted = buckets(r[1] for r in rows), buckets(t for _, t in target)
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    out = []
    for i, text, *_ in rows:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
                     for b in (crc32(f.encode()) % 10_000 for f in found))
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([i, len(found), weight, score, None, len(terms_of(text)) >= min_words])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, r in enumerate(able[:len(able) * percent // 100]):
        r[4] = rank + 1
    return sorted(map(repr, (tuple(r[:5]) for r in out)))


@pytest.mark.parametrize(("percent", "min_words"), [(5, 20), (60, 0)])
def test_draw_matches_plain_python(odd_docs, odd_rows, items, percent, min_words):
    found = resampling.resample(odd_docs, items, percent, min_words)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(repr(tuple(r)) for r in found.collect()) == drawn_in_python(odd_rows, ITEMS, percent, min_words)


def test_draw_without_rows(no_docs, odd_docs, items):
    assert resampling.resample(no_docs, items).count() == 0
    assert resampling.resample(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_radix_sort_over_many_blocks_and_digits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 6)
    draw = random.Random(2)
    rows = [(3 * i, draw.choice([-(2**40), 0, 5, 2**35 + draw.randrange(99)]), draw.randrange(-3, 3)) for i in range(1000)]
    spark.createDataFrame(rows, "place long, a long, b long").repartition(4).write.parquet(f"{tmp_path}/rows")
    found = resampling.radix_sort(spark.read.parquet(f"{tmp_path}/rows"), ["a", "b"]).orderBy("place").collect()
    assert [r.place for r in found] == list(range(1000))
    assert [(r.a, r.b) for r in found] == sorted((a, b) for _, a, b in rows)
