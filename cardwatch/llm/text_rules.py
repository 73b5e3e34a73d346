"""Quality rules by compression: drop texts that compress far better or worse than prose.

A text's zstandard ratio (compressed over raw bytes) is held against a band for
its length, over the whole text and over fixed chunks of it. Repetitive text
falls below its band, random strings rise above. The bands are learnt from texts
labelled good; lengths that no such text has keep wide ones. Basic rules on
length and repeated word windows come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import per_batch, text_bytes

#: From this many bytes on, the least and greatest ratio of prose at zstandard level 3.
#: Shorter texts hold too little for a ratio to tell.
BANDS = ((0, 0.0, 9.9), (128, 0.50, 1.1), (256, 0.48, 0.95), (512, 0.45, 0.86), (1024, 0.42, 0.80), (2048, 0.40, 0.76),
         (4096, 0.38, 0.72), (8192, 0.36, 0.70), (16384, 0.34, 0.70), (65536, 0.30, 0.70))
CHUNK = 1024
CHUNK_BAND = (0.38, 0.75)
#: Share of a text's chunks that may lie outside their band.
ODD_CHUNKS = 0.25

#: Learnt bands for each doubling of the length, and the number of the band of all chunks.
PER_DOUBLING = 2
CHUNKS = -1
#: Quantiles of good texts' ratios where a learnt band ends.
ENDS = (0.001, 0.999)

MIN_WORDS = 50
#: Most words in repeated windows, in hundredths of all words.
MAX_REPEATED = 50
WINDOW = 3
SYMBOLS = b"#*$%&|<>"

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    """One compressor for each worker process."""
    return zstandard.ZstdCompressor(level=3)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more, each counted once."""
    if len(words) <= width:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    windows = ids[:len(words) - width + 1]
    for k in range(1, width):
        if k > 1 and len(numbers) > 1_000_000:  # keep the next product within 63 bits
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * len(numbers) + ids[k:len(words) - width + 1 + k]
    _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(sizes[group] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((edges.cumsum() > 0).sum())


def figures(text: bytes) -> tuple[int, ...]:
    """The ``FIGURES`` of a whole UTF-8 text. Words are split by ASCII white space."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def ratio(data: bytes) -> float:
    """Compressed over raw bytes."""
    return len(compressor().compress(data)) / len(data)


def band_of(size: int) -> int:
    """The learnt band for texts of ``size`` bytes."""
    return int(PER_DOUBLING * log2(size))


def chunk_ratios(text: bytes) -> list[float]:
    """Ratios of the text's full chunks; one at its end may overlap the chunk before."""
    starts = [*range(0, len(text) - CHUNK + 1, CHUNK)]
    if starts and len(text) % CHUNK:
        starts.append(len(text) - CHUNK)
    return [ratio(text[i:i + CHUNK]) for i in starts]


def learn_bands(docs: DataFrame, labels: DataFrame) -> dict[int, tuple[float, float]]:
    """Least and greatest ratio of the texts that ``labels`` (``doc_id``, ``quality``) marks good, by band.

    Every labelled text counts, in all its chunks; those with too few words are
    left out. Bands widen by 1%, and by more where few texts taught them. Without
    good texts there are none. At most a hundred bands reach the driver.
    """
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bands, whole, chunks = [], [], [], []
        for i, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), strict=True):
            if i is not None and len(text.split()) >= MIN_WORDS:
                ids.append(i)
                bands.append(band_of(len(text)))
                whole.append(ratio(text))
                chunks.append(chunk_ratios(text))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(bands, pa.int32()), pa.array(whole, pa.float32()),
                                           pa.array(chunks, pa.list_(pa.float32()))], ["doc_id", "band", "whole", "chunks"])

    measured = docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        per_batch(step), "doc_id long, band int, whole float, chunks array<float>")
    good = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")).filter("quality = 1")
    ratios = measured.join(good, "doc_id", "left_semi").select(F.explode(F.concat(
        F.array(F.struct("band", F.col("whole").alias("ratio"))),
        F.transform("chunks", lambda x: F.struct(F.lit(CHUNKS).alias("band"), x.alias("ratio"))))).alias("x"))
    found = ratios.groupBy("x.band").agg(F.count("*").alias("n"), F.percentile_approx("x.ratio", list(ENDS), 10_000).alias("ends"))
    return {r.band: (r.ends[0] * (0.99 - 0.3 / r.n), r.ends[1] * (1.01 + 0.3 / r.n)) for r in found.collect()}


def within_bands(text: bytes, learnt: dict[int, tuple[float, float]] | None = None) -> bool:
    """Whether the whole text, and enough of its chunks, compress like prose."""
    if not text:
        return True
    learnt = learnt or {}
    least, most = learnt.get(band_of(len(text))) or max(b for b in BANDS if b[0] <= len(text))[1:]
    if not least <= ratio(text) <= most:
        return False
    least, most = learnt.get(CHUNKS, CHUNK_BAND)
    ratios = chunk_ratios(text)
    return sum(not least <= x <= most for x in ratios) <= ODD_CHUNKS * len(ratios)


def verdict(text: bytes, learnt: dict[int, tuple[float, float]] | None = None) -> tuple:
    """The figures of a text, whether it fails the basic rules, and whether it is kept."""
    found = figures(text)
    failed = found[0] < MIN_WORDS or 100 * found[-1] > MAX_REPEATED * found[0]
    return *found, failed, not failed and within_bands(text, learnt)


def judge(docs: DataFrame, learnt: dict[int, tuple[float, float]] | None = None) -> DataFrame:
    """Report per document: its figures, ``base_failed`` and ``kept``, by the bands of ``learn_bands`` if given.

    Null and wordless texts have no words and fail; repeated rows are judged
    each time; an empty table gives no rows.
    """
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [verdict(text, learnt) for text in text_bytes(batch.column("text"))]
        columns = [pa.array(x) for x in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 5 + [pa.array([], pa.bool_())] * 2
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *FIGURES, "base_failed", "kept"])

    schema = "doc_id long, " + ", ".join(f"{x} long" for x in FIGURES) + ", base_failed boolean, kept boolean"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(per_batch(step), schema)


def keep_good(docs: DataFrame, learnt: dict[int, tuple[float, float]] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, unchanged; ``judge`` says which those are."""
    place = docs.columns.index("text")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([verdict(text, learnt)[-1] for text in text_bytes(batch.column(place))], pa.bool_()))

    return docs.mapInArrow(step, docs.schema)
