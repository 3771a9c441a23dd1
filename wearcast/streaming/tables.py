"""Tables that streaming batches write into, restart-safe without a table format.

Each committed batch writes its data under ``data/<uuid>`` and then a commit
record ``commits/b=<batch id>`` naming it. A batch whose record exists is
skipped, so a batch re-run after a restart changes nothing; data written
without its record is never read. A *versioned* table is the data of the
highest committed batch (each batch writes the whole new version); an
*append* table is the union of every committed batch's data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("b", T.LongType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, append: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.append = append

    def _commits(self) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.root}/commits"):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")

    def latest_batch(self) -> int | None:
        """Highest committed batch id, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("b")).first()[0]

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/commits/b={batch_id}/_SUCCESS")

    def read(self) -> DataFrame:
        commits = self._commits()
        empty = self.spark.createDataFrame([], self.schema)
        if commits is None:
            return empty
        if self.append:
            paths = [r["path"] for r in commits.select("path").collect()]
        else:
            row = commits.orderBy(F.col("b").desc()).select("path").first()
            paths = [] if row is None else [row["path"]]
        if not paths:
            return empty
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as batch ``batch_id``'s data unless that batch is already committed."""
        if self.committed(batch_id):
            return False
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame([(path,)], "path string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/b={batch_id}")
        return True
