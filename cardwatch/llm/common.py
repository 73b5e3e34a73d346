"""Helpers shared by the corpus operators: words, row names, bounded broadcasts, Arrow steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Most rows that a table may have to be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000


def whole_text(col: str = "text") -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(col), F.lit(""))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Cut the lineage of a narrow table and mark it for broadcast if it has at most ``max_rows``.

    A larger table is returned unmarked: the join then shuffles, and adaptive
    execution splits its skewed partitions.
    """
    saved = df.checkpoint()
    return F.broadcast(saved) if saved.limit(max_rows + 1).count() <= max_rows else saved


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Name the rows of a stored table, so that repeated rows can be told apart.

    A name is the row's file and its place in it. It is the same at each scan,
    however the files are split among tasks, and sorts in that order. ``docs``
    must be a scan of Parquet files, perhaps filtered or with columns selected or added.
    """
    stored = docs.metadataColumn("_metadata")
    place = F.lpad(stored["row_index"].cast("string"), 19, "0")
    return docs.withColumn(name, F.concat_ws("#", stored["file_path"], place))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_rows(docs: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """The rows of the scan ``docs`` whose name is not in column ``row`` of ``dropped``.

    Adaptive execution broadcasts the dropped names only when they measure
    below the session's threshold; else both sides are shuffled by row name.
    """
    name = unused_name(docs, row)
    gone = dropped.select(F.col(row).alias(name))
    return numbered(docs, name).join(gone, name, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow column, one at a time; null counts as empty."""
    for value in column.cast(pa.large_binary()) if pa.types.is_large_string(column.type) else column.cast(pa.binary()):
        yield value.as_py() or b""


#: Bytes between words turned into spaces, and A-Z into lower case. Letters and digits stay, as do all characters beyond ASCII.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def per_batch(step: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Turn a function of one Arrow batch into one that ``mapInArrow`` takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield step(batch)
    return run
