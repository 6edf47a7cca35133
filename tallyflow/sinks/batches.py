"""Idempotent per-batch table: one folder per micro-batch id.

``foreachBatch`` may run a batch again after a failure.  Writing batch ``b``
always overwrites folder ``batch_id=b``, so a re-run replaces its own output
and never adds to it.  Readers see the union of all batch folders with the
``batch_id`` column, and can keep the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyflow.session import delete_folder, list_children, path_exists

BATCH_COL = "batch_id"


class BatchTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: set[int] = set()

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite) the rows of one batch."""
        df.write.mode("overwrite").parquet(self.folder(batch_id))
        self._written.add(batch_id)

    def forget(self, spark: SparkSession, before: int) -> None:
        """Delete the batches below ``before`` that this object has written."""
        for batch_id in sorted(b for b in self._written if b < before):
            delete_folder(spark, self.folder(batch_id))
            self._written.remove(batch_id)

    def committed(self, spark: SparkSession) -> list[int]:
        """Batch ids whose write finished (the folder holds a success marker)."""
        ids = []
        for name in list_children(spark, self.path):
            if name.startswith(f"{BATCH_COL}="):
                b = int(name.split("=", 1)[1])
                if path_exists(spark, f"{self.folder(b)}/_SUCCESS"):
                    ids.append(b)
        return sorted(ids)

    def latest_before(self, spark: SparkSession, batch_id: int) -> int | None:
        """The newest committed batch id below ``batch_id``."""
        ids = [b for b in self.committed(spark) if b < batch_id]
        return ids[-1] if ids else None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All committed batches with a ``batch_id`` column (empty when nothing was written)."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        ids = self.committed(spark)
        if not ids:
            return spark.createDataFrame([], full)
        return spark.read.schema(full).option("basePath", self.path).parquet(*map(self.folder, ids))

    def read_batch(self, spark: SparkSession, schema: T.StructType, batch_id: int) -> DataFrame:
        return spark.read.schema(schema).parquet(self.folder(batch_id))

    def last_batch(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Rows of the newest batch only (for sinks that rewrite a full result each trigger)."""
        ids = self.committed(spark)
        return self.read_batch(spark, schema, ids[-1]) if ids else spark.createDataFrame([], schema)
