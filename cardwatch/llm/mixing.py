"""Mix sources to target weights by repeating and thinning documents.

Sizes are counted in words and summed per source. Each source gets a target by
weight, a target over size gives the source's repetition rate, and every
document is taken ``floor(rate)`` times plus once more with a probability equal
to the fraction, drawn from a seeded hash of its id. No document moves between
partitions, so a source with a third of all rows is no harder than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, broadcast_if_small, unused_name, whole_text

#: Shares of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Most times that a source, and so a document, is repeated.
MAX_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """Words in the whole text; null has none."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def source_targets(docs: DataFrame, source: str = "source", text: str = "text",
                   weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` and ``rate``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the size of the whole corpus. No target exceeds ``max_repeats`` times its
    source's size; the excess is shared by weight among the others. With
    sources ordered by cap over weight, those before the water level are at
    their cap and the rest get weight times level. Sources without words get 0.
    An empty table gives no rows. The windows hold one row per source.
    """
    sizes = (docs.select(F.col(f"`{source}`").alias("source"), word_count(text).alias("size"))
             .groupBy("source").agg(F.sum("size").alias("source_size")))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sizes.select(
        "*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (levels.withColumn("level", F.max(fits).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def copies(rate: Column, doc_id: Column, seed: int, max_repeats: int = MAX_REPEATS) -> Column:
    """How often a document is taken: ``floor(rate)``, and once more by a seeded draw."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / float(1 << 53)
    whole = F.floor(rate)
    return F.least(whole + (draw < rate - whole).cast("long"), F.lit(max_repeats).cast("long"))


def with_copies(docs: DataFrame, name: str = "copies", doc_id: str = "doc_id", source: str = "source",
                text: str = "text", weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 17) -> DataFrame:
    """``docs`` with a struct column ``name``: its source's figures and ``n``, the copies to take.

    Runs over the same documents with the same seed agree. Rows with the same
    id share one draw; a null id is an id like others. Null sources are one
    source.
    """
    plan = broadcast_if_small(source_targets(docs, source, text, weights, max_repeats))
    held = unused_name(docs, "mix_plan")
    plan = plan.select(F.struct("source", "source_size", "target", "rate").alias(held))
    joined = docs.join(plan, F.col(f"`{source}`").eqNullSafe(F.col(f"{held}.source")), "left")
    n = copies(F.col(f"{held}.rate"), F.col(f"`{doc_id}`"), seed, max_repeats)
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        F.col(f"{held}.source_size").alias("source_size"), F.col(f"{held}.target").alias("target"),
        n.alias("n")).alias(name))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, with the same columns."""
    name = unused_name(docs, "copies")
    taken = with_copies(docs, name, **options).filter(F.col(f"{name}.n") > 0)
    every = unused_name(taken, "copy")
    return (taken.withColumn(every, F.explode(F.sequence(F.lit(1).cast("long"), F.col(f"{name}.n"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixture(docs: DataFrame) -> DataFrame:
    """Report of the mix: per document its size, its source's size and target, and the words taken."""
    sized = with_copies(docs.select("doc_id", "source", "text"))
    return sized.select("doc_id", word_count().alias("size"), "copies.source_size", "copies.target", "copies.n").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("n")).alias("taken"))
