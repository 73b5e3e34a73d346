"""Building blocks that turn the raw tables into the scored production table.

These compose the operators lazily; fitting the feature cutoffs is the only
step that runs Spark jobs (it returns numbers that later steps use as literals).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import FraudConfig
from cardwatch.operators import current, features, split, triage
from cardwatch.sources import tables


def featured(valid_df: DataFrame, cfg: FraudConfig = FraudConfig(), approximate: bool = False
             ) -> tuple[DataFrame, features.Cutoffs]:
    """Feature table of ``valid_df`` with cutoffs fitted on all of its rows."""
    cut = features.fit_cutoffs(valid_df, cfg.amount_levels, cfg.tail_level, approximate)
    return features.feature_table(valid_df, cut), cut


@dataclass
class ProductionData:
    """The raw tables of one location and the frames every report derives from them."""

    card: DataFrame
    scores_log: DataFrame
    valid: DataFrame
    cfg: FraudConfig

    @staticmethod
    def load(spark: SparkSession, base_dir: str, cfg: FraudConfig = FraudConfig()) -> ProductionData:
        card = tables.card_txns(spark, base_dir)
        return ProductionData(card, tables.txn_scores(spark, base_dir), current.valid_txns(card), cfg)

    def features(self) -> DataFrame:
        return featured(self.valid, self.cfg)[0]

    def production_scores(self) -> DataFrame:
        return current.run_scores(self.scores_log, self.cfg.production_run)

    def scored(self) -> DataFrame:
        """scored_transactions: featured valid rows with a non-NULL production score, triaged."""
        return triage.scored_transactions(self.features(), self.production_scores(),
                                          self.cfg.alert_threshold, self.cfg.reason_gate)

    def graded(self, rows: DataFrame | None = None) -> DataFrame:
        """Scored rows with the columns that follow from score and time alone: no cutoff is fitted.

        ``rows`` is ``valid``, perhaps with columns added.
        """
        rows = self.valid if rows is None else rows
        extra = [c for c in rows.columns if c not in self.valid.columns]
        timed = features.time_features(rows.columns)
        joined = rows.select("txn_id", "Time", "Amount", *[c.alias(n) for n, c in timed.items()],
                             F.col("Class").alias("actual_fraud"), *extra) \
            .join(self.production_scores(), "txn_id")
        return joined.select("*", *triage.score_columns(F.col("fraud_probability"), self.cfg.alert_threshold))

    def split(self) -> DataFrame:
        return split.stratified_split(self.valid, self.cfg.seed, self.cfg.train_percent)

    def rows_with_split(self) -> DataFrame:
        """Every column of the valid rows, and their split."""
        return split.assign_splits(self.valid, seed=self.cfg.seed, train_percent=self.cfg.train_percent)

    def graded_with_split(self) -> DataFrame:
        return self.graded(self.rows_with_split())


def split_rows(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)
