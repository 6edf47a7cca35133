"""A persistent table of counts per key, merged batch by batch without double counting.

A batch writes only the counts of its own keys; they are added up when the table is read and, from
time to time, for good.  A batch is counted once however often it is retried.  Optionally the table
also records which positions of which source (for example lines of a file) it has absorbed, so that
they can be left out when they arrive again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.ranges import merge_ranges, outside_ranges, position_ranges
from tallyflow.sinks.merged import MergedTable


class CountTable:
    def __init__(self, path: str, keys: list[str], key_types: list[T.DataType],
                 value: str = "cnt", source: str | None = None, position: str | None = None, fold_after: int = 20):
        self.path = path.rstrip("/")
        self.keys = keys
        self.value = value
        self.source = source
        self.position = position
        self.schema = T.StructType([T.StructField(k, t) for k, t in zip(keys, key_types)]
                                   + [T.StructField(value, T.LongType())])
        self.sources_schema = T.StructType([T.StructField(source or "source", T.StringType()),
                                            T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
        self._data = MergedTable(f"{self.path}/data", self._sum, fold_after)
        self._sources = MergedTable(f"{self.path}/sources", lambda ranges: merge_ranges(ranges, [source or "source"]), fold_after)

    def _sum(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(F.sum(self.value).cast("bigint").alias(self.value))

    def current(self, spark: SparkSession) -> DataFrame:
        """The table after the latest committed merge."""
        return self._data.read(spark, self.schema)

    def unmerged(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows of batch ``batch_id`` whose source and position no earlier batch has merged."""
        seen = self._sources.read(rows.sparkSession, self.sources_schema, before=batch_id)
        return outside_ranges(rows, seen, [self.source], self.position)

    def merge(self, counts: DataFrame, batch_id: int, sources: DataFrame | None = None) -> None:
        """Add ``counts`` (keys + value) as batch ``batch_id``.

        With a source column, pass the rows that were counted in ``sources``: their
        positions are recorded together with the counts.
        """
        if self._data.committed(counts.sparkSession, batch_id):
            return
        if self.source:
            # Sources first: the counts' success marker is the commit point.
            self._sources.add(position_ranges(sources, [self.source], self.position), batch_id)
        self._data.add(self._sum(counts), batch_id)
