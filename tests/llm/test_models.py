"""Trained operators: held-out accuracy, plain statements of the rules, and odd rows. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import licences, recurrent, rule_ensemble, toxicity

INSULTS = ["blockhead", "nitwit", "dunce"]  # mild stand-ins for what the labels mark


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose, shouted or barred junk, and prose with insults, some with endings; labels for most."""
    draw, rows, labels = random.Random(5), [], []
    vocabulary = ["".join(draw.choices("abdeilmnorstu", k=draw.randint(2, 8))) for _ in range(800)]
    for i in range(900):
        words = draw.choices(vocabulary, k=draw.randint(60, 150))
        good, toxic = i % 5 != 0, i % 4 == 1
        for k in range(3 * toxic):
            words[draw.randrange(len(words))] = draw.choice(INSULTS) + draw.choice(["", "s", "ish"])
        text = " ".join(words) if good else " | ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, "x", 1))
        if i % 7:
            labels.append((i, int(good), int(toxic)))
    rows += [(10_000, None, "x", 1), (10_001, "", "x", 1), (10_002, "plain words " * 20_000, "x", 1), (None, "no id", "x", 1), rows[3]]
    labels += [(10_000, None, None), (99_999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, label int")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("score", "label", "modulus", "out"), [
    (rule_ensemble.score_quality, "quality", 3, 1), (toxicity.score_toxicity, "toxic", 5, 0)])
def test_held_out_rows_are_told_apart(corpus, score, label, modulus, out):
    docs, labels = corpus
    found = score(docs, labels).collect()
    assert len(found) == docs.count()
    known = {r.doc_id: r[label] for r in labels.collect() if r[label] is not None}
    held = [r for r in found if r.held_out and r.doc_id in known]
    assert sum(r.predicted == known[r.doc_id] for r in held) >= 0.95 * len(held) > 0
    for r in found:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % modulus == out)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_without_labels_or_rows(corpus):
    docs, labels = corpus
    for score in (rule_ensemble.score_quality, toxicity.score_toxicity):
        assert all(0 <= r.score <= 1 for r in score(docs.limit(3), labels.limit(0)).collect())
        assert score(docs.limit(0), labels).count() == 0


def test_rules_are_the_paths_of_the_trees():
    text = ("Tree 0 (weight 1.0):\n    If (feature 0 <= 2.5)\n     If (feature 1 <= 1.0)\n      Predict: 0.0\n"
            "     Else (feature 1 > 1.0)\n      Predict: 1.0\n    Else (feature 0 > 2.5)\n     Predict: 1.0\n")
    assert rule_ensemble.tree_rules(text, ["a", "b"]) == {
        (("a", False, 2.5),), (("a", True, 2.5),), (("a", False, 2.5), ("b", False, 1.0)), (("a", False, 2.5), ("b", True, 1.0))}


def test_network_gradients_match_differences():
    draw = np.random.default_rng(0)
    x, label = draw.normal(size=(6, 4, 3)), np.array([0, 1, 1, 0.0])
    real = np.ones((6, 4), bool)
    real[3:, 0] = False
    p = {k: v.astype(float) for k, v in recurrent.initial(3, 4, 1).items()}
    loss = lambda: np.mean(np.log1p(np.exp(np.where(label == 1, -1, 1) * recurrent.forward(p, x, real)[0])))
    for name, slope in recurrent.gradients(p, x, real, label).items():
        at = tuple(0 for _ in p[name].shape)
        p[name][at] += 1e-2
        high = loss()
        p[name][at] -= 2e-2
        assert (high - loss()) / 2e-2 == pytest.approx(slope[at], abs=1e-4)
        p[name][at] += 1e-2


def test_windows_cover_every_word():
    for n in (0, 1, toxicity.WINDOW, toxicity.WINDOW + 1, 1000):
        windows = toxicity.windows_of(np.arange(1, n + 1))
        assert set(windows.ravel()) - {0} == set(range(1, n + 1)) and (n == 0 or windows.any(1).all())


def test_insults_late_in_text_without_spaces_count(corpus, spark):
    docs, labels = corpus
    plain = docs.filter("doc_id = 4").first().text.replace(" ", "_")  # made-up texts whose words are joined
    rows = [(20_000, plain), (20_001, plain + "_blockhead_nitwit_dunce" * 3)]
    joined = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(joined, labels).filter("doc_id >= 20000").collect()}
    assert score[20_001] > score[20_000]


def test_long_words_are_read_whole():
    word = "".join(chr(0x4E00 + i) for i in range(1000))
    parts = [p.decode() for p in toxicity.words_of(f"a {word} b".encode())]
    assert max(map(len, parts)) <= toxicity.PART and (parts[0], parts[-1]) == ("a", "b")
    assert all(any(word[i:i + toxicity.GRAM] in p for p in parts) for i in range(len(word) - toxicity.GRAM + 1))


def test_notices_are_found_and_other_texts_left(spark):
    notices = {0: "Licensed under the Apache License, Version 2.0.", 1: "some words Released under the MIT License.",
               2: "LICENSED UNDER CC BY-NC 4.0", 3: "This work is licensed under the GNU General Public License, version 3."}
    rows = [(i, f"first line {i}\n{t}\nlast") for i, t in notices.items()] + [
        (10, None), (11, ""), (12, "Her driving licence expired."), (13, "The licensed premises closed early\n" * 3)]
    rows += [(100 + i, f"plain paragraph {i} on {i * 7} other things") for i in range(300)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).filter("confirmed").collect()
    assert {(r.doc_id, r.place, r.family) for r in found} == {(0, 1, "apache"), (1, 1, "mit"), (2, 1, "cc-by-nc"), (3, 1, "gpl")}
    assert licences.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_confirmable_notice_lacks_a_licence_word():
    pattern = re.compile(licences.LICENCE_WORD.replace(r"[\p{L}\p{N}]", r"[^\W_]"))
    for text in (t for ts in licences.TEMPLATES.values() for t in ts):
        found = re.findall(r"[^\W_]+", text.lower())
        pairs = set(zip(found, found[1:], strict=False))
        without = sum(not any(map(pattern.search, pair)) for pair in pairs)
        assert without < licences.SIMILARITY * len(pairs), text


def test_notices_in_other_words_are_found(spark):
    rows = [(0, "Distributed under the GPL version 2 or later"), (1, "Available under CC BY-SA 4.0")]
    rows += [(100 + i, f"plain paragraph {i} on {i * 7} other things") for i in range(300)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).filter("confirmed").collect()
    assert {(r.doc_id, r.family) for r in found} == {(0, "gpl"), (1, "cc-by-sa")}


def test_wrapped_notices_are_found_once(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\n"
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as "
           "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    rows = [(i, f"first line {i}\n\n{t}\n\nlast") for i, t in enumerate((mit, bsd, gpl))]
    rows += [(100 + i, f"plain paragraph {i} on {i * 7} other things") for i in range(300)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).filter("confirmed").collect()
    assert sorted((r.doc_id, r.place, r.family) for r in found) == [(0, 2, "mit"), (1, 2, "bsd"), (2, 2, "gpl")]


def test_bound_covers_all_paragraphs_kept_back(spark):
    text = "this program is free software published by the foundation under the terms of version 3"
    rows = [(i, 0, f"plain paragraph {i} on {i * 7} other things") for i in range(300)] + [(1000 + i, 0, f"{text} {i}") for i in range(9)]
    lines = spark.createDataFrame(rows, "doc_id long, place int, paragraph string")
    model, _, bound = licences.fit(lines.orderBy("doc_id"), 100 / len(rows))
    kept_back = lines.filter("pmod(xxhash64(paragraph), 3) = 2")
    highest = max(max(r.probability[1:]) for r in model.transform(licences.with_grams(kept_back)).collect())
    assert bound == max(0.5, highest)


def test_only_drawn_paragraphs_are_searched_for_licence_words(spark):
    rows = [(i, 0, f"plain paragraph {i} on {i * 7} other things") for i in range(300)]
    lines = spark.createDataFrame(rows, "doc_id long, place int, paragraph string")
    share = 0.1
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "place", "paragraph"), 11) / float(1 << 53)
    wanted = (F.pmod(F.xxhash64("paragraph"), F.lit(3)) == 2) | (draw < share)
    plain = F.assert_true(wanted, "searched without need").isNull()
    assert licences.fit(lines, share, plain)[2] == licences.fit(lines, share)[2]
