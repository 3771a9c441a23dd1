"""Incremental loading of run-history deliveries ("drops"), one folder each.

Labelling never mixes folders (every label key includes the folder), so a
folder's labelled rows depend on that folder only. A run prepares all
requested folders in one Spark job, writes them as a new partition of the
table, and then appends one manifest record per folder. The
table is, per folder, the version of its latest manifest record, so
re-delivering a folder replaces its rows, and a run stopped before its
manifest write leaves no trace in the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.operators.labels import LABELLED_COLUMNS
from wearcast.plans.preparation import prepare_fleets
from wearcast.sources.stage_tables import LABELLED_SCHEMA
from wearcast.streaming.tables import path_exists

MANIFEST = T.StructType([T.StructField("folder", T.StringType()),
                         T.StructField("run", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())])


#: The table's partition columns: the run that wrote a row, and the folder with a prefix (files outside any folder have an empty one).
PARTITIONS = ["run", "delivery"]


def delivery(folder: str) -> F.Column:
    return F.concat(F.lit("_"), F.col(folder))


class DropTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/manifest"):
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").json(f"{self.root}/manifest")

    def loaded(self) -> DataFrame:
        """Latest manifest record per folder."""
        w = Window.partitionBy("folder").orderBy(F.col("loaded_at").desc(), F.col("run").desc())
        return self.manifest().withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")

    def load(self, source_lines: DataFrame, folders: list[str] | None = None, reload: bool = False) -> list[str]:
        """Prepare and publish ``folders`` (default: every folder not loaded yet)."""
        folder = F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1)
        lines = source_lines.withColumn("_folder", folder)
        found = lines.select(F.col("_folder").alias("folder")).distinct()
        if folders is not None:
            found = found.where(F.col("folder").isin(folders))
        if not reload:
            found = found.join(self.loaded(), "folder", "left_anti")
        todo = sorted(r["folder"] for r in found.collect())
        if not todo:
            return []
        run = uuid.uuid4().hex
        prepared = prepare_fleets(lines.where(F.col("_folder").isin(todo)).drop("_folder"))
        (prepared.rows.withColumn("delivery", delivery("folder")).write.mode("errorifexists")
         .partitionBy("delivery").parquet(f"{self.root}/rows/run={run}"))
        prepared.rejects.write.mode("errorifexists").parquet(f"{self.root}/rejects/run={run}")
        prepared.audit.write.mode("errorifexists").parquet(f"{self.root}/truth_audit/run={run}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        records = self.spark.createDataFrame([(f, run, now) for f in todo], MANIFEST)
        records.coalesce(1).write.mode("errorifexists").json(f"{self.root}/manifest/{run}")
        return todo

    def read(self) -> DataFrame:
        """The rows of every folder's latest version."""
        if not path_exists(self.spark, f"{self.root}/rows"):
            return self.spark.createDataFrame([], LABELLED_SCHEMA)
        schema = T.StructType(LABELLED_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in PARTITIONS])
        latest = self.loaded().select("run", delivery("folder").alias("delivery"))
        return (self.spark.read.schema(schema).parquet(f"{self.root}/rows")
                .join(latest, PARTITIONS, "left_semi").select(*LABELLED_COLUMNS))
