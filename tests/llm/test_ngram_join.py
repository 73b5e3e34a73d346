"""The similarity join on word n-grams against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardwatch.llm import ngram_join

from .conftest import words


def word_sets(texts, width=3):
    found = []
    for text in texts:
        w = (text or "").encode().lower().split()
        found.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    return found


def classes_by_pairs(rows, percent):
    """(id, set size, smallest linked id) of each row; a missing id is smallest."""
    sets, root = word_sets([t for _, t in rows]), list(range(len(rows)))

    def of(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[of(a)] = of(b)
    ids = [(i is not None, i or 0) for i, _ in rows]
    least = {r: min(ids[x] for x in range(len(rows)) if of(x) == r) for r in set(map(of, range(len(rows))))}
    return sorted(((*ids[x], len(sets[x]), *least[of(x)]) for x in range(len(rows))))


def as_tuples(found):
    return sorted((r.doc_id is not None, r.doc_id or 0, r.n_shingles, r.component_id is not None, r.component_id or 0) for r in found.collect())


def test_odd_rows_match_all_pairs(odd_docs, odd_rows):
    assert as_tuples(ngram_join.similar_documents(odd_docs)) == classes_by_pairs([r[:2] for r in odd_rows], 90)


@pytest.fixture(scope="module")
def families(spark, tmp_path_factory):
    """Families of near copies around the limit, chains of small edits, and a passage that all texts share."""
    draw, rows = random.Random(3), []
    passage = words(99, 60)
    for family in range(8):
        text = words(200 + family, draw.randint(30, 150)).split()
        for _ in range(25):
            text = list(text) if family % 2 else words(200 + family, 100).split()
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = f"edit{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(text) + (" " + passage if family % 3 else "")))
    path = str(tmp_path_factory.mktemp("families") / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    return rows, spark.read.parquet(path)


@pytest.mark.parametrize(("percent", "part"), [(90, ngram_join.PART_SHINGLES), (90, 700), (70, 2000)])
def test_families_match_all_pairs_also_when_groups_are_split(families, monkeypatch, percent, part):
    rows, docs = families
    monkeypatch.setattr(ngram_join, "PART_SHINGLES", part)
    assert as_tuples(ngram_join.similar_documents(docs, percent=percent)) == classes_by_pairs(rows, percent)


def test_tree_finds_every_class_with_a_link():
    draw = random.Random(5)
    sets = [np.array(sorted(draw.sample(range(40), draw.randint(1, 12)))) for _ in range(300)]
    classes = ngram_join.Classes(range(len(sets)))
    tree = ngram_join.PrefixTree(60, classes, 40)
    for x, items in enumerate(sets):
        linked = {classes.of(y) for y in range(x) if 100 * len({*items} & {*sets[y]}) >= 60 * len({*items} | {*sets[y]})}
        found = tree.links(x, items)
        tree.add(x, items)
        assert all(100 * len({*items} & {*sets[y]}) >= 60 * len({*items} | {*sets[y]}) for y in found)
        assert {classes.of(y) for y in linked} <= {classes.of(x)}


def test_no_rows(no_docs):
    assert ngram_join.similar_documents(no_docs).columns == ["doc_id", "n_shingles", "component_id"]
    assert ngram_join.similar_documents(no_docs).count() == 0
