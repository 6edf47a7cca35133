"""Corpus jobs: word counts, frequent and top words, per-file and per-line words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tallyflow.functions.text import tokens
from tallyflow.operators import counts, sketches
from tallyflow.session import new_run_dir, table_path
from tallyflow.sinks.count_table import CountTable
from tallyflow.sinks.tables import write_table
from tallyflow.sources.schemas import CORPUS_LINES
from tallyflow.sources.tables import read_table, read_text_lines
from tallyflow.streaming.runner import AVAILABLE_NOW, run_until_done, start
from tallyflow.streaming.sources import file_stream

TOP_K = 10
MIN_COUNT = 2

# Tokens of a line: split at single spaces after dropping trailing spaces;
# an all-space line has none and an empty line has one empty token.
TOKENS_SQL = """
CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""

WORDS_SQL = f"SELECT unnest({TOKENS_SQL}) AS word FROM corpus_lines WHERE line IS NOT NULL"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({WORDS_SQL}) GROUP BY word"

FREQUENT_WORDS_SQL = f"""
SELECT word, cnt FROM ({WORD_COUNT_SQL}) WHERE cnt >= {MIN_COUNT} ORDER BY cnt DESC, word
"""

TOP_WORDS_SQL = f"""
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT {TOP_K}
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, count(*)::BIGINT AS cnt
FROM (SELECT file_name, unnest({TOKENS_SQL}) AS word FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY file_name, word
"""

LINE_DISTINCT_WORDS_SQL = f"""
SELECT DISTINCT line_id, word
FROM (SELECT line_id, unnest({TOKENS_SQL}) AS word FROM corpus_lines WHERE line IS NOT NULL)
"""

DISTINCT_WORD_TOTAL_SQL = f"""
SELECT count(DISTINCT word)::BIGINT AS n_words, count(*)::BIGINT AS n_tokens FROM ({WORDS_SQL})
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token, written to a result table: word, cnt."""
    result = counts.word_count(_lines(spark, folder).select("line"))
    return write_table(result, new_run_dir(spark, "word_count"))


def text_file_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every token in the plain-text files under ``path``: word, cnt."""
    return counts.word_count(read_text_lines(spark, path))


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words occurring at least twice, most frequent first: word, cnt."""
    c = counts.at_least(counts.word_count(_lines(spark, folder)), MIN_COUNT)
    return counts.by_count_desc(c, "word")


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent tokens: word, cnt, rank."""
    return counts.top_k(counts.word_count(_lines(spark, folder)), "word", TOP_K)


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per file: file_name, word, cnt."""
    return counts.word_count(_lines(spark, folder), by=["file_name"])


def line_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct token of each line: line_id, word."""
    return counts.distinct_tokens_per_line(_lines(spark, folder))


def distinct_word_total(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size and token total: n_words, n_tokens."""
    return counts.vocabulary_totals(counts.word_count(_lines(spark, folder)))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size: n_words_est."""
    words = _lines(spark, folder).select(F.explode(tokens("line")).alias("word"))
    return sketches.approx_distinct(words, "word", "n_words_est")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent-items sketch of the ten most frequent tokens: word, cnt_est."""
    words = _lines(spark, folder).select(F.explode(tokens("line")).alias("word"))
    return sketches.approx_top_k(words, "word", TOP_K)


FILE_KEYWORDS_SQL = f"""
WITH words AS (
    SELECT file_name, word, count(*)::BIGINT AS cnt
    FROM (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM corpus_lines) WHERE word <> '' GROUP BY ALL),
scored AS (
    SELECT *, round(cnt * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)), 6) AS score,
           count(*) OVER (PARTITION BY word) AS n_with FROM words),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank
    FROM scored WHERE n_with < (SELECT count(DISTINCT file_name) FROM corpus_lines))
SELECT file_name, rank::INTEGER AS rank, word, cnt, score FROM ranked WHERE rank <= {TOP_K}
"""


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each file from the others."""
    return counts.file_keywords(_lines(spark, folder), TOP_K)


# Incremental merge ----------------------------------------------------------------


def word_totals_table(run_dir: str) -> CountTable:
    """Word counts that remember which lines of which files they contain."""
    return CountTable(f"{run_dir}/word_counts", ["word"], [T.StringType()],
                      source="file_name", position="line_no")


def merge_word_counts(lines: DataFrame, run_dir: str, trigger: dict | None = None) -> DataFrame:
    """Merge the token counts of newly arrived lines into a persistent word-count table.

    ``lines`` is a stream of corpus lines (file_name, line_no, line).  Lines already in
    the table are skipped, so a file delivered again is not counted twice and one that
    arrives in parts is counted whole; each merge is keyed by its batch id, so a retried batch replaces itself.
    """
    table = word_totals_table(run_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = table.unmerged(batch, batch_id)
        table.merge(counts.word_count(fresh), batch_id, sources=fresh)

    run_until_done(start(lines, merge, f"{run_dir}/checkpoint", "append", trigger or AVAILABLE_NOW))
    return table.current(lines.sparkSession)


def word_count_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept current by merging arriving files into a table."""
    lines = file_stream(spark, table_path(folder, "corpus_lines"), CORPUS_LINES)
    return merge_word_counts(lines, new_run_dir(spark, "word_count_incremental_merge"))
