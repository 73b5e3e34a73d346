"""Text quality by a sparse rule ensemble.

Shallow trees over text statistics propose conjunctive rules: every path from a
root is one. A logistic model with a lasso penalty weighs the rules and leaves
few of them. The rules that stay are compiled into one Spark column expression,
so scoring is a plain projection without a model object or Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, whole_text

#: Most labelled rows that the model is fitted on; of more, a share is drawn by a hash of the id.
TRAINING_ROWS = 40_000
TREES, DEPTH, PENALTY = 24, 3, 0.002

#: Characters counted per character of the text.
CHARACTERS = {"upper": r"\p{Lu}", "digit": r"\p{N}", "exclaim": r"[!?]", "bar": r"[|<>{}\[\]]", "sign": r"[#*$%&@^~=_\\/+]",
              "stop": r"[.,;:]", "accent": r"[^\x00-\x7F]"}


def statistics(text: Column) -> dict[str, Column]:
    """The statistics of a whole text by name; a text without words has zeros."""
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n = F.size(words)
    lines = F.filter(F.split(text, "\n"), lambda x: x != "")
    share = {name: F.regexp_count(text, F.lit(pattern)) / chars for name, pattern in CHARACTERS.items()}
    return share | {
        "log_words": F.log1p(n),
        "word_length": F.length(text) / F.greatest(n, F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(n, F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
        "words_per_line": F.log1p(n / F.greatest(F.size(lines), F.lit(1))),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a set of (statistic, is_above, threshold) conditions."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...]

    def score(self) -> Column:
        """The probability of good quality, over the statistics' columns."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    """Whether all conditions of a rule hold."""
    held = F.lit(True)
    for name, above, threshold in rule:
        held = held & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return held


def tree_rules(description: str, names: list[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root in a forest's printed description, with the tightest bound per side."""
    found, path = set(), []
    for line in description.split("\n"):
        if not (m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)):
            path = [] if "Tree" in line else path
            continue
        depth = len(m[1])
        path = [x for x in path if x[0] < depth] + [(depth, names[int(m[2])], m[3] == ">", float(m[4]))]
        tight: dict[tuple[str, bool], float] = {}
        for _, name, above, threshold in path:
            old = tight.get((name, above), threshold)
            tight[name, above] = max(old, threshold) if above else min(old, threshold)
        found.add(tuple(sorted((name, above, t) for (name, above), t in tight.items())))
    return found


def fit(labelled: DataFrame, names: list[str], label: str = "label", seed: int = 7) -> RuleModel:
    """Fit the ensemble on rows with the statistics ``names`` and a 0/1 ``label``.

    With one class, or no rows, the model is the share of that class alone.
    """
    n, ones = labelled.agg(F.count("*"), F.sum(label)).first()
    if not n or ones in (0, n):
        share = ((ones or 0) + 1) / (n + 2)
        return RuleModel(-math.log(1 / share - 1), ())
    rows = labelled.select(F.col(label).cast("double").alias("label"), *names)
    vectors = rows.select("label", array_to_vector(F.array(*[F.col(x).cast("double") for x in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, subsamplingRate=0.7).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString, names))
    marks = rows.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(marks)
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), tuple((float(w), r) for w, r in zip(weights, rules, strict=True) if w))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The model learns from ``labels.quality`` of rows whose id's CRC-32 is not 1
    modulo 3; others are held out. Only the text enters a score. Null texts
    count as empty; rows without a label, or with a null one, are scored but
    not learnt from. An empty table gives no rows.
    """
    text = statistics(F.col("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = (docs.select("doc_id", whole_text().alias("text"))
            .select("doc_id", held_out.alias("held_out"), *[x.cast("double").alias(name) for name, x in text.items()]).checkpoint())
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label"))
    learnt = rows.filter("not held_out").join(known, "doc_id")
    share = TRAINING_ROWS / max(learnt.count(), 1)
    if share < 1:
        learnt = learnt.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(learnt.checkpoint(), list(text))
    return rows.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
