"""Class-weighted random forest on the 66 features: fit, score, explain, save and load.

Preparation is fitted on the training rows only: feature cutoffs, medians for
missing values, and centring and scaling by the mean and population
deviation. Applying it is one projection feeding MLlib's ``VectorAssembler``;
the forest itself is MLlib's distributed ``RandomForestClassifier`` with the
balanced class weight as ``weightCol``. Only fitted numbers (66 medians,
means and divisors, two weights, the trees) ever reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch import config as C
from cardwatch.config import FraudConfig
from cardwatch.operators import features as feat
from cardwatch.operators.forest import Nodes, saved_nodes
from cardwatch.operators.quantiles import approx_quantiles, exact_quantiles, long_form
from cardwatch.session import new_run_dir


def feature_columns(featured: DataFrame, signals: Sequence[str] = C.SIGNAL_COLUMNS) -> dict[str, Column]:
    """The model features of a feature table with these signals, as named double columns."""
    spread = {s: F.col("v")[j] for j, s in enumerate(signals)}
    spread |= {f"{s}_extreme": F.col("v_extreme")[j] for j, s in enumerate(signals)}
    return {n: spread.get(n, F.col(n)).cast("double") for n in feat.model_features(signals)}


def fit_medians(featured: DataFrame, approximate: bool = False, signals: Sequence[str] = C.SIGNAL_COLUMNS
                ) -> tuple[dict[str, float | None], dict[str, int]]:
    """Median (interpolated at 0.5) of every feature over its non-NULL values, and NULL counts."""
    cols = feature_columns(featured, signals)
    fit = approx_quantiles if approximate else exact_quantiles
    q = fit(featured, cols, [(n, 0.5) for n in cols])
    counts = long_form(featured, list(cols.values())).groupBy("place").agg(F.count_if(F.col("x").isNull())).collect()
    nulls = dict(map(tuple, counts))
    return {n: q[(n, 0.5)] for n in cols}, {n: nulls.get(i, 0) for i, n in enumerate(cols)}


def fit_scaling(featured: DataFrame, medians: dict[str, float | None], signals: Sequence[str] = C.SIGNAL_COLUMNS
                ) -> dict[str, tuple[float, float, float]]:
    """(mean, population std, divisor) per feature after median filling; divisor 1 when std is 0.

    Features with no values at all (NULL median) are skipped.
    """
    cols = feature_columns(featured, signals)
    usable = [n for n in cols if medians.get(n) is not None]
    if not usable:
        return {}
    filled = [F.coalesce(cols[n], F.lit(medians[n])) for n in usable]
    rows = long_form(featured, filled).groupBy("place").agg(F.avg("x"), F.stddev_pop("x")).collect()
    found = {place: (mean, std, std if std else 1.0) for place, mean, std in rows}
    return {n: found.get(i, (None, None, 1.0)) for i, n in enumerate(usable)}


def class_weights(df: DataFrame, label: str = "Class") -> DataFrame:
    """Per class present: rows and the balanced weight n / (2 * n_class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("transactions"))
    # At most one row per label value: the window over all of them is bounded.
    total = F.sum("transactions").over(Window.partitionBy())
    return counts.select(label, "transactions",
                         (total / (F.lit(2.0) * F.col("transactions"))).alias("weight"))


@dataclass
class FraudModel:
    """Fitted cutoffs, medians, scaling and forest: everything needed to score new rows."""

    cutoffs: feat.Cutoffs
    medians: dict[str, float | None]
    scaling: dict[str, tuple[float, float, float]]
    forest: RandomForestClassificationModel
    path: str | None = None  # where it is saved, if it is

    @property
    def signals(self) -> list[str]:
        return feat.signal_columns(self.cutoffs.signals)

    @property
    def inputs(self) -> list[str]:
        return [n for n in feat.model_features(self.signals) if n in self.scaling]

    def _scaled(self, featured: DataFrame) -> dict[str, Column]:
        """The model's inputs, imputed and scaled."""
        cols = feature_columns(featured, self.signals)
        return {n: (F.coalesce(cols[n], F.lit(self.medians[n])) - F.lit(self.scaling[n][0])) / F.lit(self.scaling[n][2])
                for n in self.inputs}

    def model_inputs(self, featured: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus the assembled, imputed and scaled feature vector."""
        scaled = {f"_in_{n}": c for n, c in self._scaled(featured).items()}
        projected = featured.select(*keep, *[c.alias(n) for n, c in scaled.items()])
        return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(projected) \
            .select(*keep, "features")

    @cached_property
    def _nodes(self) -> Broadcast[Nodes]:
        """The forest's nodes on every executor. They are read from the saved model: one not saved yet is saved first."""
        spark = SparkSession.active()
        if self.path is None:
            self.save(spark, new_run_dir(spark, "model"))
        return spark.sparkContext.broadcast(saved_nodes(spark, f"{self.path}/forest"))

    def score_features(self, featured: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus fraud_probability, P(class 1) of the forest."""
        nodes = self._nodes

        def scores(*inputs: pa.Array) -> pa.Array:
            return pa.array(nodes.value.scores(np.column_stack([x.to_numpy(zero_copy_only=False) for x in inputs])))

        return featured.select(*keep, F.arrow_udf(scores, "double")(*self._scaled(featured).values()).alias("fraud_probability"))

    def featurize(self, rows: DataFrame, keep=("Class",)) -> DataFrame:
        return feat.feature_table(rows, self.cutoffs, keep=keep)

    def importances(self) -> list[tuple[str, float]]:
        """(feature, importance) for every feature in table order; dropped features get 0."""
        imp = dict(zip(self.inputs, self.forest.featureImportances.toArray().tolist()))
        return [(n, float(imp.get(n, 0.0))) for n in feat.model_features(self.signals)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest and the fitted numbers under ``path`` (any Hadoop file system)."""
        self.forest.write().overwrite().save(f"{path}/forest")
        doc = json.dumps({"cutoffs": self.cutoffs.to_dict(), "medians": self.medians,
                          "scaling": {k: list(v) for k, v in self.scaling.items()}})
        spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/params")
        self.path = path

    @staticmethod
    def load(spark: SparkSession, path: str) -> FraudModel:
        doc = json.loads(spark.read.text(f"{path}/params").collect()[0]["value"])
        return FraudModel(
            cutoffs=feat.Cutoffs.from_dict(doc["cutoffs"]),
            medians=doc["medians"],
            scaling={k: tuple(v) for k, v in doc["scaling"].items()},
            forest=RandomForestClassificationModel.load(f"{path}/forest"),
            path=path,
        )


#: Training rows in one partition. The forest keeps 5 to 6 KB for each row while it grows 400 trees,
#: and every task reads its whole partition at each level.
ROWS_PER_PART = 50_000


def training_parts(rows: int) -> int:
    """Partitions of the training rows: their size stays the same however many rows there are."""
    return max(8, -(-rows // ROWS_PER_PART))


def fit_forest(train_rows: DataFrame, cfg: FraudConfig = FraudConfig(), approximate: bool = False) -> FraudModel:
    """Fit cutoffs, medians, scaling and the class-weighted forest on training rows.

    ``train_rows`` has the raw columns of valid_txns (one row per transaction).
    The rows are kept (memory, then disk) while the preparation statistics and
    the forest read them several times, and released afterwards.
    """
    # Bootstrap draws follow the place of each row, so the places are set by the data alone.
    parts = training_parts(train_rows.count())
    train_rows = (train_rows.repartition(parts, "txn_id").sortWithinPartitions("txn_id")
                  .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _fit(train_rows, cfg, approximate)
    finally:
        train_rows.unpersist()


def _fit(train_rows: DataFrame, cfg: FraudConfig, approximate: bool) -> FraudModel:
    labels = train_rows.groupBy("Class").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {int(r["Class"]): int(r["n"]) for r in labels}
    if len(counts) < 2:
        raise ValueError(f"the training rows hold one class only: {sorted(counts)}")
    cut = feat.fit_cutoffs(train_rows, cfg.amount_levels, cfg.tail_level, approximate)
    featured = feat.feature_table(train_rows, cut, keep=("Class",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_featured(featured, cut, counts, cfg, approximate)
    finally:
        featured.unpersist()


def _fit_featured(featured: DataFrame, cut: feat.Cutoffs, counts: dict[int, int], cfg: FraudConfig,
                  approximate: bool) -> FraudModel:
    total = sum(counts.values())
    signals = feat.signal_columns(cut.signals)
    medians, _ = fit_medians(featured, approximate, signals)
    scaling = fit_scaling(featured, medians, signals)
    if not scaling:
        raise ValueError("no feature has a value on the training rows")
    weight = None
    for cls, n in counts.items():
        w = F.lit(total / (2.0 * n))
        weight = F.when(F.col("Class") == cls, w) if weight is None else weight.when(F.col("Class") == cls, w)
    shell = FraudModel(cut, medians, scaling, forest=None)
    inputs = shell.model_inputs(featured.withColumn("_w", weight), ["Class", "_w"]) \
        .withColumn("Class", F.col("Class").cast("double")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="Class", weightCol="_w", numTrees=cfg.num_trees,
        maxDepth=cfg.max_depth, minInstancesPerNode=cfg.min_rows_per_leaf,
        featureSubsetStrategy="sqrt", maxBins=cfg.max_bins, seed=cfg.seed,
        # Keep each row's node ids between levels instead of re-walking every
        # tree, and give each pass room for more nodes: fewer, cheaper passes
        # over the training rows. The id cache is checkpointed every 10 levels
        # when the session has a checkpoint folder, which bounds its lineage.
        cacheNodeIds=True, maxMemoryInMB=1024, checkpointInterval=10,
    )
    try:
        shell.forest = rf.fit(inputs)
    finally:
        inputs.unpersist()
    return shell
