"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their content, and shards are ranges of that order.  The
range boundaries are found by counting: each round counts the exact bytes below some
candidate keys around every open boundary, then narrows the candidates, until each
boundary is within tolerance of its share.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, whole_text
from tallyflow.session import new_run_dir

SHARDS = 40
#: Bytes that each row takes in a shard besides its text.
ROW_BYTES = 16
#: Largest accepted distance of a boundary from its share, as a part of a shard.
TOLERANCE = 0.0005
#: Candidate keys counted in each round for every open boundary.
PROBES = 64
#: Rows that are numbered together in one task.
SLOT_ROWS = 500_000

LOWEST, HIGHEST = -(2 ** 63), 2 ** 63 - 1


def row_size(text: Column) -> Column:
    return (F.octet_length(whole_text(text)) + ROW_BYTES).cast("long")


def _histogram(keys: DataFrame, bounds: list[int]) -> list[tuple[int, int]]:
    """Rows and bytes of each interval between ``bounds``; a key equal to a bound lies above it."""
    edges = np.array(bounds, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros(len(edges) + 1, dtype=np.int64)
        sizes = np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column("key").to_numpy(), side="right")
            rows += np.bincount(at, minlength=len(rows))
            np.add.at(sizes, at, batch.column("size").to_numpy())
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"bin": used, "rows": rows[used], "bytes": sizes[used]})

    counted = (keys.select("key", "size").mapInArrow(count, "bin long, rows long, bytes long")
               .groupBy("bin").agg(F.sum("rows"), F.sum("bytes")).collect())
    found = {row[0]: (row[1], row[2]) for row in counted}
    return [found.get(i, (0, 0)) for i in range(len(bounds) + 1)]


def find_boundaries(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut the rows of ``keys`` (``key`` long, ``size`` long) into ``shards`` near-equal parts."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    target = [total * (i + 1) / shards for i in range(shards - 1)]
    low = [(LOWEST, 0)] * (shards - 1)       # key, exact bytes below it
    high = [(HIGHEST, total)] * (shards - 1)
    while True:
        open_ = [i for i in range(shards - 1) if high[i][0] - low[i][0] > 1 and min(
            target[i] - low[i][1], high[i][1] - target[i]) > tolerance * total / shards]
        if not open_:
            return [min(low[i], high[i], key=lambda x: abs(x[1] - target[i]))[0] for i in range(shards - 1)]
        probes = sorted({low[i][0] + (high[i][0] - low[i][0]) * k // PROBES for i in open_ for k in range(1, PROBES)}
                        - {low[i][0] for i in open_})
        below = np.cumsum([size for _, size in _histogram(keys, probes)])[:-1].tolist()
        for i in open_:
            for probe, size in zip(probes, below):
                if size <= target[i] and probe > low[i][0]:
                    low[i] = (probe, size)
                if size >= target[i] and probe < high[i][0]:
                    high[i] = (probe, size)


def _interval(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` at or below ``key``."""
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= key)) if bounds else F.lit(0)


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards hold near-equal bytes: a text's UTF-8 bytes (none for null) plus 16 for each
    row.  ``slot`` counts from 0 in each shard without gaps.  Placement depends on id and
    text only; exact repeats of a row stay together.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    text = whole_text(F.col(text_column))
    sized = docs.select(F.col(id_column).alias("doc_id"), row_size(text).alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    sized = sized.withColumn("key", F.xxhash64("doc_id", "text_crc32", "size"))
    # Texts are read once; the rounds count over this slim table.
    path = new_run_dir(spark, "shards")
    sized.write.parquet(path)
    rows = spark.read.parquet(path)
    cuts = find_boundaries(rows, shards)
    # Each shard is numbered in several ranges, so that no task sorts a whole shard.
    edges = [LOWEST, *cuts, HIGHEST]
    ranges = max(1, -(-rows.count() // (shards * SLOT_ROWS)))
    finer = sorted({a + (b - a) * k // ranges for a, b in zip(edges, edges[1:]) for k in range(ranges)} - {LOWEST})
    first, slots = [], 0
    for i, (n, _) in enumerate(_histogram(rows, finer)):
        if i and finer[i - 1] in cuts:
            slots = 0
        first.append(slots)
        slots += n
    placed = rows.withColumn("range", _interval(F.col("key"), finer))
    order = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32")
    before = F.get(F.array(*[F.lit(n).cast("long") for n in first]), F.col("range"))
    return placed.select("doc_id", "size", "text_crc32", _interval(F.col("key"), cuts).alias("shard"),
                         (before + F.row_number().over(order) - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of each document, for files of equal size that are read in parallel."""
    return (assign_shards(read_corpus_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
