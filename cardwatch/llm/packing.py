"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are taken from long to short, and each goes
to an open sequence with room in every dimension: the one whose room is nearest
to the piece (``residual``), or whose room points most along it (``dot``).
Only lengths are packed; the tokens join their places afterwards. Pieces are
dealt at random into groups of bounded size, each packed by one task, which costs
at most about one part-filled sequence per group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir

from .common import per_batch, text_bytes
from .tokens import word_tokenizer

TOKENS = 4096
END_ID = 1
#: Pieces that one task packs together.
GROUP_PIECES = 20_000


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(docs: DataFrame, tokenizer: str, max_tokens: int = TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts and cut them: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``ids``.

    A document's ids are its tokens and then ``end_id``; a null or empty text
    has that id alone. Only documents above ``max_tokens`` are cut.
    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    width, end = 4 * max_tokens, np.array([end_id], "<u4").tobytes()

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = word_tokenizer(tokenizer).encode
        of, number, parts = [], [], []
        for i, text in enumerate(text_bytes(batch.column("text"))):
            data = encode(text) + end
            cuts = range(0, len(data), width)
            of += [i] * len(cuts)
            number += range(len(cuts))
            parts += [data[c:c + width] for c in cuts]
        number = np.array(number, np.int32)
        columns = [batch.column("doc_id").take(pa.array(of, pa.int64())), pa.array(number),
                   pa.array(number.astype(np.int64) * max_tokens), pa.array([len(p) // 4 for p in parts], pa.int64()),
                   pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(per_batch(step), schema)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float], rule: str = "residual",
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the token offset of each piece.

    ``capacity`` bounds tokens, documents and attention cost. A piece that alone
    exceeds a bound gets a bin to itself.
    """
    top, weigh = np.array(capacity, float)[:, None], np.array(weights)[:, None]
    needs = np.stack([lengths, np.ones_like(lengths), lengths.astype(float) ** 2]) / top
    bins, offsets = np.zeros(lengths.size, np.int64), np.zeros(lengths.size, np.int64)
    room = np.zeros((3, lengths.size))  # share of each capacity that is left, by open bin
    ids, used = np.zeros(lengths.size, np.int64), np.zeros(lengths.size, np.int64)
    opened, total, slack = 0, 0, 1e-9
    for i in np.argsort(-lengths, kind="stable"):
        need, left = needs[:, i, None], room[:, :opened]
        fits = np.flatnonzero((left + slack >= need).all(0))
        if fits.size:
            free = left[:, fits]
            value = -(weigh * need * free).sum(0) if rule == "dot" else (weigh * (free - need) ** 2).sum(0)
            at = fits[value.argmin()]
        else:
            at, opened = opened, opened + 1
            room[:, at], ids[at], used[at] = 1.0, total, 0
            total += 1
        bins[i], offsets[i] = ids[at], used[at]
        room[:, at] -= need[:, 0]
        used[at] += lengths[i]
        if room[:, at].min() <= slack:  # full: its place goes to the last open bin
            opened -= 1
            room[:, at], ids[at], used[at] = room[:, opened], ids[opened], used[opened]
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = TOKENS, max_documents: int = TOKENS,
         max_attention: int = TOKENS ** 2, rule: str = "residual", end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document: the columns of ``pieces``, ``sequence_id`` and ``offset``.

    Offsets within a sequence run from 0 without gaps. ``rule`` is ``residual``
    or ``dot``. Repeated rows are packed as often as they occur, null ids like
    others; an empty table gives no rows.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "pieces")
    cut = pieces(docs, tokenizer or default_tokenizer(), max_tokens, end_id)
    cut.withColumn("n", F.monotonically_increasing_id()).write.parquet(path)
    cut = spark.read.parquet(path)
    groups = max(1, round(cut.count() / GROUP_PIECES))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        group = table.column("grp")[0].as_py()
        bins, offsets = best_fit(table.column("length").to_numpy(), (max_tokens, max_documents, max_attention), rule)
        return pa.table({"n": table.column("n"), "sequence_id": pa.array((group << 32) + bins), "offset": pa.array(offsets)})

    places = (cut.select("n", "length", F.pmod(F.xxhash64("n"), F.lit(groups)).alias("grp"))
              .groupBy("grp").applyInArrow(place, "n long, sequence_id long, offset long"))
    return cut.join(places, "n").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")
