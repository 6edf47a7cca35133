"""A result table that micro-batches add to, kept in a bounded number of folders.

Each batch writes only its own rows.  Once ``fold_after`` batches have gathered, the next one first
merges them into the base table, so a reader merges one base with a few changes however long the
stream has run.  A batch that is run again replaces its own rows and is never merged before it is
complete.  Folders that no reader needs any more are deleted by the run that wrote them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyflow.sinks.batches import BatchTable


class MergedTable:
    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], fold_after: int = 20):
        """``merge`` takes rows of any batches and returns fewer with the same columns and meaning."""
        self.merge = merge
        self.fold_after = fold_after
        self.base = BatchTable(f"{path.rstrip('/')}/base")
        self.changes = BatchTable(f"{path.rstrip('/')}/changes")

    def _parts(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, list[int]]:
        """The newest base (named after the last batch in it) and the batches since, below ``before``."""
        bases = self.base.committed(spark)
        base = bases[-1] if bases else None
        return base, [b for b in self.changes.committed(spark)
                      if (base is None or b > base) and (before is None or b < before)]

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        base, changes = self._parts(spark)
        return batch_id in changes or (base is not None and batch_id <= base)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch; a batch that is in the base already changes nothing."""
        spark = rows.sparkSession
        base, changes = self._parts(spark, batch_id)
        if base is not None and batch_id <= base:
            return
        if len(changes) >= self.fold_after:
            self.base.write(self.read(spark, rows.schema, batch_id), changes[-1])
            # Someone may be reading the base before this one and its changes: they go next time.
            if base is not None:
                self.base.forget(spark, base)
                self.changes.forget(spark, base + 1)
        self.changes.write(rows, batch_id)

    def read(self, spark: SparkSession, schema: T.StructType, before: int | None = None) -> DataFrame:
        """The merged rows of all batches, or of those below ``before``."""
        base, changes = self._parts(spark, before)
        folders = ([self.base.folder(base)] if base is not None else []) + [self.changes.folder(b) for b in changes]
        if not folders:
            return spark.createDataFrame([], schema)
        # Merged rows may be null where those of a batch cannot be.
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        # The folder names hold batch ids, which are no column here.
        parts = [spark.read.schema(schema).option("basePath", folder).parquet(folder) for folder in folders[:1]]
        if len(folders) > 1:
            parts.append(spark.read.schema(schema).option("basePath", self.changes.path).parquet(*folders[1:]).select(*schema.names))
        return self.merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
