"""Stage tables: Parquet tables between pipeline steps, with declared schemas.

Writes always go to a new location (an existing path is an error, never
overwritten); reads use the declared schema, never inference, and a missing
location is an error rather than an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wearcast.config import READINGS

LABELLED_SCHEMA = T.StructType(
    [T.StructField("split", T.StringType()), T.StructField("folder", T.StringType()),
     T.StructField("dataset", T.StringType()), T.StructField("line_no", T.LongType()),
     T.StructField("unit", T.LongType()), T.StructField("cycle", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in READINGS]
    + [T.StructField("failure_cycle", T.LongType()), T.StructField("RUL", T.LongType())])


def write_stage_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      fmt: str = "parquet") -> str:
    """Write ``df`` to a new ``path`` (mode ``errorifexists``)."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_stage_table(spark: SparkSession, path: str, schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a stage table with its declared schema, columns in schema order."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(path)
    return df.select(*[f.name for f in schema.fields])
