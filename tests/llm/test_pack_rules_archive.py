"""Packing, compression rules and web archives: exact round trips and plain statements of the rules."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import packing, text_rules, tokens, warc
from cardwatch.llm.tokens import word_tokenizer

from .conftest import words

LIMIT = 512


@pytest.fixture(scope="module")
def packed(odd_docs):
    return packing.pack(odd_docs, max_tokens=LIMIT).collect()


def test_pieces_equal_the_tokenizers_own_ids(packed, odd_rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = Counter()
    for r in odd_rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), LIMIT):
            part = ids[k:k + LIMIT]
            want[r[0], k // LIMIT, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want


def test_sequences_hold_the_token_ids(packed):
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_chunk_ids_equal_those_of_whole_texts():
    path = packing.default_tokenizer()
    own, plain = word_tokenizer(path), Tokenizer.from_file(path)
    letters = [*"abcdefghijklmnopqrstuvwxyzßàäåæçèéîñóôøúüýþÿÀÉ'.,-1$&!? \n", "n\u0301", "\u212b", "\uac00"]
    rng = np.random.default_rng(5)  # made-up strings of letters, accents and marks
    for _ in range(3000):
        text = "".join(rng.choice(letters, rng.integers(0, 30)))
        assert own.encode(text.encode()) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_tokens_count_only_as_written(name):
    path = os.path.join(os.path.dirname(packing.default_tokenizer()), name)
    own, plain = word_tokenizer(path), Tokenizer.from_file(path)
    for text in ("a <|endoftext|> b", "A <|ENDOFTEXT|>\nb <|StartOfText|>", "<|", "Two  Words\n"):
        assert own.encode(text.encode()) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_remembered_chunks_stay_in_bounds(monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 10_000)
    own, rng = tokens.WordTokenizer(packing.default_tokenizer()), np.random.default_rng(6)
    for _ in range(500):
        own.encode("".join(rng.choice([*"abcdefgh"], 7)).encode())
        assert own.known.used <= 10_000 and len(own.known) <= 100


def test_recurring_chunks_are_encoded_once(monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 10_000)
    known = tokens.ChunkIds(packing.default_tokenizer())
    ids = known["often"]
    for n in range(500):
        assert known[f"once{n}"] and known["often"] is ids


def test_sequences_are_gapless_and_few(packed):
    held = defaultdict(list)
    for r in packed:
        held[r.sequence_id].append((r.offset, r.length))
    for x in held.values():
        ends = np.cumsum([0, *(n for _, n in sorted(x))])
        assert [o for o, _ in sorted(x)] == list(ends[:-1]) and ends[-1] <= LIMIT
    alone = sum(r.length > LIMIT / 2 for r in packed)  # no two of these share a sequence
    assert len(held) <= 1.05 * max(sum(r.length for r in packed) / LIMIT, alone) + 1


@pytest.mark.parametrize("rule", ["residual", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 700)
    bins, offsets = packing.best_fit(lengths, (100, 5, 5000), rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and own.size <= 5 and ((own ** 2).sum() <= 5000 or own.size == 1)
        assert set(offsets[bins == b]) == {0, *np.cumsum(own)[:-1]} or len(set(offsets[bins == b])) == own.size


def plain_figures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_figures_match_their_definitions(odd_docs, odd_rows, spark):
    found = text_rules.judge(odd_docs).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((r[0], *plain_figures(r[1])) for r in odd_rows)
    lines = "a b\n\n \na b\nc|<d>\na b c d a b c\na b "
    assert text_rules.figures(lines.encode()) == plain_figures(lines)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_prose_stays_and_repetitive_or_random_text_goes(odd_docs, odd_rows):
    kept = text_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {3, 4, 7, 20, 30} <= ids and not ids & {0, 1, 2, 8, 9, 11, 12}
    noise = np.random.default_rng(2).integers(33, 127, 20_000).astype(np.uint8).tobytes()  # made-up random characters
    assert not text_rules.within_bands(noise) and not text_rules.within_bands(b"all the same words " * 400)


def test_junk_at_the_end_of_a_text_counts():
    prose = words(3, 2000).encode()
    junk = base64.b64encode(np.random.default_rng(4).bytes(3003))  # made-up random characters
    assert text_rules.within_bands(prose[:8100]) and not text_rules.within_bands(prose[:4096] + junk)


def test_learnt_bands_reject_junk_and_keep_held_out_good_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    learnt = text_rules.learn_bands(docs, labels.filter("doc_id % 2 = 0"))
    held_out = labels.filter("doc_id % 2 = 1").select("doc_id", "quality")
    judged = text_rules.judge(docs, learnt).filter("not base_failed").join(held_out, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.985 and share[0] <= 0.35


def test_without_good_texts_no_band_is_learnt(odd_docs):
    assert text_rules.learn_bands(odd_docs, odd_docs.selectExpr("doc_id", "0 as quality")) == {}


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: equal payloads, short ones, line ends and blank lines inside, no url, no html, no id."""
    big, odd = "<p>\r\n\r\n" + "é" * 700, "WARC/1.1\r\n\r\n"
    return [(1, "http://a/é b", big), (2, None, big), (3, "http://a/\r\nx", "tiny"), (4, "u", "tiny"), (5, "u", None), (6, "u", odd),
            (7, "u", big), (None, "u", big), (9, "u", "z" * 300_000), (5, "u", None)]


def test_archives_give_back_every_page(spark, pages, tmp_path):
    folder = f"file://{tmp_path}/warc"
    index = warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    assert index.count() == len(pages)
    found = warc.read(index, folder).collect()
    digest = lambda h: hashlib.sha1((h or "").encode()).hexdigest()
    want = Counter((i, len((h or "").encode()), digest(h), 7 if i in (1, 2) else None) for i, _, h in pages)
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == want
    for r in found:
        assert (r.record_type == "revisit") == (r.refers_to is not None)
        assert r.payload is None or hashlib.sha1(r.payload).hexdigest() == r.payload_digest
    one = warc.read(index.filter("page_id = 9"), folder).collect()
    assert [len(r.payload) for r in one] == [300_000]


def test_a_damaged_payload_is_an_error():
    digest = hashlib.sha1(b"payload").hexdigest()
    sound = warc.record(1, "http://a/", b"payload", digest, None)
    assert warc.parse(gzip.compress(sound))["payload"] == b"payload"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse(gzip.compress(sound.replace(b"payload\r\n\r\n", b"paylaod\r\n\r\n")))


def test_empty_tables(no_docs, spark, tmp_path):
    assert packing.pack(no_docs).count() == 0
    assert text_rules.judge(no_docs).count() == 0 and text_rules.keep_good(no_docs).count() == 0
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(empty).count() == 0
