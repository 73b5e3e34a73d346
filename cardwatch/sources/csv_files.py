"""Read whole CSV files of labelled transactions (Time, V1..V28, Amount, Class) with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cardwatch import config as C
from cardwatch.operators.current import nan_as_null

TRANSACTIONS_CSV = StructType(
    [StructField("Time", DoubleType())]
    + [StructField(s, DoubleType()) for s in C.SIGNAL_COLUMNS]
    + [StructField("Amount", DoubleType()), StructField("Class", IntegerType())]
)


def read_transactions_csv(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Header CSV files at ``path`` as typed rows; a malformed value fails the read.

    Nothing is inferred: columns are matched to the declared schema by header
    name, NaN becomes NULL, and the label is an integer. Plain exports carry
    no id, so ``with_ids`` numbers the rows (``txn_id``); the numbers depend
    on how the files are cut into tasks, so write the table with its ids once
    and split, fit and score the written copy.
    """
    df = (spark.read.schema(TRANSACTIONS_CSV).option("header", True).option("mode", "FAILFAST")
          .option("enforceSchema", False).csv(path))
    df = nan_as_null(df)
    if with_ids:
        df = df.withColumn("txn_id", F.monotonically_increasing_id())
    return df
