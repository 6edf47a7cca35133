"""Counting, thresholds and top-k reports.

Counts are plain ``groupBy().count()`` aggregates, which Spark plans as a
partial (map-side) aggregate, one hash shuffle of the partial results and a
final aggregate.  A hot key therefore costs one partial row per input
partition, not a hot task.  Top-k plans as ``TakeOrderedAndProject``: every
partition keeps its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import explode_tokens, tokens


def count_by(df: DataFrame, *keys: str, name: str = "cnt") -> DataFrame:
    """Number of rows per distinct key: ``keys`` + ``name`` (bigint)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, line: str = "line", by: list[str] | None = None,
               name: str = "cnt") -> DataFrame:
    """Occurrences of every token: ``by`` + ``word``, ``name``."""
    by = by or []
    words = lines.select(*by, F.explode(tokens(line)).alias("word"))
    return count_by(words, *by, "word", name=name)


def at_least(counts: DataFrame, minimum: int = 2, cnt: str = "cnt") -> DataFrame:
    """Keep rows whose count is at least ``minimum`` (inclusive)."""
    return counts.where(F.col(cnt) >= F.lit(minimum))


def by_count_desc(counts: DataFrame, key: str, cnt: str = "cnt") -> DataFrame:
    """Order by count descending, ties by key ascending (code-point order)."""
    return counts.orderBy(F.col(cnt).desc(), F.col(key).asc())


def top_k(counts: DataFrame, key: str, k: int = 10, cnt: str = "cnt",
          rank: str = "rank") -> DataFrame:
    """The k rows with the largest count (ties by key ascending) with rank 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``; the rank is
    numbered on those k rows only.
    """
    order = [F.col(cnt).desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_tokens_per_line(lines: DataFrame, line_id: str = "line_id",
                             line: str = "line") -> DataFrame:
    """Each distinct token of each line once: ``line_id``, ``word``.  No shuffle."""
    return lines.select(line_id, F.explode(F.array_distinct(tokens(line))).alias("word"))


def vocabulary_totals(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """Vocabulary size and token total from a word count: ``n_words``, ``n_tokens``."""
    return counts.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum(cnt), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order: Column | str,
                   values: list[str]) -> DataFrame:
    """For every key, the ``values`` of the row with the greatest ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best tell each file from the others: file_name, rank, word, cnt, score.

    ``score`` is the word's count times the logarithm of all files over the files that contain it,
    rounded to six decimals; words in every file score nothing and are left out.
    """
    words = explode_tokens(lines, "line", "word", ["file_name"]).where(F.col("word") != "")
    counts = words.groupBy("file_name", "word").agg(F.count("*").alias("cnt"))
    files = lines.agg(F.count_distinct("file_name").alias("n_files"))
    spread = counts.groupBy("word").agg(F.count("*").alias("n_with")).crossJoin(F.broadcast(files)).where("n_with < n_files")
    score = F.round(F.col("cnt") * F.log(F.col("n_files") / F.col("n_with")), 6)
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("file_name", "rank", "word", "cnt", "score"))
