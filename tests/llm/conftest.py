"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, copies int"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyzé", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty, blank and very long texts, copies in other case, near copies, repeated rows, a null source."""
    base = words(1, 120)
    texts = [None, "", " \n\t ", base, base.upper(), base.replace("é", "É"), base + " end", words(2, 30_000),
             "one", "one two", "a b\x0bc\x85d e", "=" * 5000, "x y z " * 100, base]
    texts += [words(i, 80) for i in range(20, 60)] + [words(7, 90)] * 30
    rows = [(i, t, "en", ["b", "a", None, "a"][i % 4], len(t or ""), "r", 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[0], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    """The rows as a stored table of several files."""
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(odd_rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs, spark, tmp_path_factory):
    """A stored table without rows."""
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)
