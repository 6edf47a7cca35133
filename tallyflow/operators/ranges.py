"""Ranges of whole numbers per key, to remember which lines or offsets were handled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Positions of one key merged in one task at first, so that a busy key is spread over tasks.
BLOCK_POSITIONS = 100_000


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Join overlapping and neighbouring ranges (``first`` to ``last``, inclusive) of each key."""
    ordered = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce((F.col("first") > reach + 1).cast("long"), F.lit(0))
    return (ranges.withColumn("gap", gap).withColumn("island", F.sum("gap").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("island"))


def position_ranges(rows: DataFrame, keys: list[str], position: str) -> DataFrame:
    """Ranges that the positions of ``rows`` fill; rows with a null key or position have none."""
    at = F.col(position).cast("long")
    places = rows.select(*keys, at.alias("first"), at.alias("last")).na.drop()
    blocks = places.withColumn("block", F.floor(F.col("first") / BLOCK_POSITIONS))
    return merge_ranges(merge_ranges(blocks, [*keys, "block"]).drop("block"), keys)


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: list[str], position: str) -> DataFrame:
    """Rows whose position lies in no range of their key; those with a null key or position stay."""
    known = ranges.select(*(F.col(k).alias(f"known_{k}") for k in keys), "first", "last")
    same = [F.col(k) == F.col(f"known_{k}") for k in keys]
    return rows.join(known, [*same, F.col(position).between(F.col("first"), F.col("last"))], "left_anti")
