"""Sinks: tables in the shared folder, header CSV exports, typed dashboard feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cardwatch import config as C


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Reading the table back cuts the lineage: later steps start from files in
    the shared folder, not from a recomputation of everything before them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def flat_for_csv(df: DataFrame) -> DataFrame:
    """Spread the signal arrays v and v_extreme into V1..V28 and V1_extreme..V28_extreme."""
    out = []
    for f in df.schema.fields:
        if f.name == "v" and isinstance(f.dataType, ArrayType):
            out += [F.col("v")[j].alias(s) for j, s in enumerate(C.SIGNAL_COLUMNS)]
        elif f.name == "v_extreme" and isinstance(f.dataType, ArrayType):
            out += [F.col("v_extreme")[j].alias(f"{s}_extreme") for j, s in enumerate(C.SIGNAL_COLUMNS)]
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Header CSV folder at ``path``, replacing any earlier one; arrays are spread first.

    ``single_file`` coalesces to one part file, meant for small report tables only.
    """
    flat = flat_for_csv(df)
    if single_file:
        flat = flat.coalesce(1)
    flat.write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a header CSV folder; with a schema, a value of the wrong type fails the read."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def publish_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Let the catalog table ``name`` show the header CSV folder ``path`` instead of an earlier one.

    Only the table's definition changes; files of the earlier folder stay where
    they are. A table whose files the catalog owns is refused, as replacing it
    would delete them.
    """
    columns = read_csv(spark, path).columns
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not a table over exported files")
        if spark.table(name).columns == columns:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.catalog.createTable(name, path, "csv", schema, header="true")
