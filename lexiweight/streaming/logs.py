"""Per-batch tables written by streaming jobs.

A streaming job's ``foreachBatch`` writes what one micro-batch produced to
``<root>/batch=<id>``, overwriting that folder. A micro-batch that Spark
replays after a failure therefore replaces its own earlier output instead of
adding to it, and readers that combine all batches see every change exactly once. Together with the query's
checkpoint this gives exactly-once results across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BatchLog:
    """An append-only table of per-batch outputs under one folder."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Stores ``rows`` as batch ``batch_id`` and returns them read back from storage."""
        path = f"{self.root}/batch={batch_id}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read(self) -> DataFrame:
        """Rows of every batch written so far."""
        try:
            return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch=*")
        except Exception as error:  # nothing written yet
            if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
                raise
            return self.spark.createDataFrame([], self.schema)
