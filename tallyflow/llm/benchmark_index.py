"""Benchmark decontamination with a positional inverted index.

The phrases looked for are the windows of ten consecutive words of each benchmark item.
Every phrase is found through its rarest word in the corpus: the index stores the
postings (document, position, surrounding words) of those words only, and the other
words of a phrase are checked at their offsets from the posting.  The phrases are the
small side and are broadcast in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import (
    ALPHANUMERIC, NOT_ALPHANUMERIC, ascii_lower, free_name, read_corpus_table, text_key, whole_text,
)

PHRASE_WORDS = 10
#: Phrases broadcast at once, about 100 bytes each.
BLOCK_PHRASES = 100_000
#: A phrase is near a posting when so many of its ten words lie within nine words of it.
NEAR_WORDS = 8


def lower_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), NOT_ALPHANUMERIC), "")


def benchmark_phrases(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Distinct windows of ten words with the ids of their items: ``phrase``, ``length``, ``items``.

    An item of fewer words is one window; an item without words has none.
    """
    items = benchmark.select(F.col(id_column).cast("string").alias("item"),
                             lower_words(whole_text(F.col(text_column))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (PHRASE_WORDS - 1), F.lit(1)))
    windows = (items.withColumn("start", F.explode(starts))
               .withColumn("window", F.slice("words", F.col("start"), PHRASE_WORDS)))
    return (windows.groupBy(F.array_join("window", " ").alias("phrase"))
            .agg(F.first(F.size("window")).alias("length"), F.collect_set("item").alias("items")))


def _in_blocks(table: DataFrame, key: str, rows: int, block_rows: int) -> list[DataFrame]:
    """``table`` cut by a hash of ``key`` into blocks of about ``block_rows`` rows."""
    blocks = -(-rows // block_rows)
    return [table.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block) for block in range(blocks)]


def word_frequencies(docs: DataFrame, phrases: DataFrame, n_phrases: int, text_column: str = "text") -> DataFrame:
    """How often each word of the phrases occurs in all documents (``word``, ``n``)."""
    vocabulary = phrases.select(F.explode(F.split("phrase", " ")).alias("word")).distinct()
    words = docs.select(F.explode(lower_words(whole_text(F.col(text_column)))).alias("word"))
    # The vocabulary has at most ten words for each phrase.
    counted = [words.join(F.broadcast(block), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
               for block in _in_blocks(vocabulary, "word", n_phrases * PHRASE_WORDS, BLOCK_PHRASES * PHRASE_WORDS)]
    return reduce(DataFrame.unionAll, counted)


def rarest_words(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Phrases whose words all occur, with the rarest ``word`` and its ``offset`` in the phrase."""
    placed = phrases.select("phrase", "length", "items", F.posexplode(F.split("phrase", " ")).alias("offset", "word"))
    return (placed.join(frequencies, "word").groupBy("phrase")
            .agg(F.min(F.struct("n", "word", "offset")).alias("rarest"), F.count("*").alias("known"),
                 F.first("length").alias("length"), F.first("items").alias("items"))
            .where("known = length")
            .select("phrase", "length", "items", "rarest.word", "rarest.offset"))


def find_phrases(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Places where a benchmark phrase stands in a document, exactly or nearly.

    One row per phrase and posting: the document's id and ``text_key``, ``start`` (word
    position), ``length``, ``items`` and ``exact`` (all words at their offsets; else at
    least eight of ten within nine words).  Null and empty texts have no places; repeated
    rows give repeated places; without documents or benchmark there are none.
    """
    phrases = benchmark_phrases(benchmark)
    n_phrases = phrases.count()
    if not n_phrases:
        return docs.select(F.col(id_column).alias("doc_id"), text_key(F.col(text_column)).alias("text_key"),
                           F.lit(0).alias("start"), F.lit(0).alias("length"),
                           F.array(F.lit("")).alias("items"), F.lit(True).alias("exact")).where(F.lit(False))
    searched = rarest_words(phrases, word_frequencies(docs, phrases, n_phrases, text_column))
    words = docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text"))
    postings = (words.select("doc_id", text_key(F.col("text")).alias("text_key"), lower_words(F.col("text")).alias("words"))
                .select("doc_id", "text_key", "words", F.posexplode("words").alias("position", "word")))
    start = F.col("position") - F.col("offset")
    here = F.array_join(F.slice("words", F.greatest(start + 1, F.lit(1)), F.col("length")), " ")
    around = F.slice("words", F.greatest(F.col("position") - (PHRASE_WORDS - 2), F.lit(1)), 2 * PHRASE_WORDS - 1)
    shared = F.size(F.array_intersect(around, F.split("phrase", " ")))
    found = [postings.join(F.broadcast(block), "word")
             .select("doc_id", "text_key", start.alias("start"), "length", "items",
                     ((start >= 0) & (here == F.col("phrase"))).alias("exact"),
                     ((F.col("length") == PHRASE_WORDS) & (shared >= NEAR_WORDS)).alias("near"))
             .where("exact or near").drop("near")
             for block in _in_blocks(searched, "phrase", n_phrases, BLOCK_PHRASES)]
    return reduce(DataFrame.unionAll, found)


def _covered_words(spans: Column) -> Column:
    """Words inside any of the spans (start, end)."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen["reach"], span["end"]).alias("reach"),
            (seen["total"] + F.greatest(span["end"] - F.greatest(span["start"], seen["reach"]), F.lit(0))).alias("total")),
        lambda seen: seen["total"].cast("long"))


def measure_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: words inside benchmark phrases, and the items found.

    A null text has no words.  Repeated rows get the same result each.  ``n_near_items``
    counts items of which some phrase stands only nearly.
    """
    places = find_phrases(docs, benchmark, id_column, text_column)
    exact = F.col("exact")
    hits = places.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        _covered_words(F.collect_set(F.when(exact, F.struct("start", (F.col("start") + F.col("length")).alias("end")))))
        .alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(exact, F.col("items")))))).alias("items"),
        F.array_distinct(F.flatten(F.collect_set(F.when(~exact, F.col("items"))))).alias("near_items"))
    text = whole_text(F.col(text_column))
    counted = docs.select(F.col(id_column).alias("doc_id"), text_key(text).alias("text_key"),
                          F.regexp_count(text, F.lit(ALPHANUMERIC)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated"),
                    F.coalesce(F.size(F.array_except("near_items", "items")), F.lit(0)).cast("long").alias("n_near_items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` without any benchmark phrase, with all their columns.

    Rows with null or empty texts stay; repeated rows stay or go together.
    """
    hit_id, hit_key = free_name(docs, "hit_id"), free_name(docs, "hit_key")
    hits = (find_phrases(docs, benchmark, id_column, text_column).where("exact")
            .select(F.col("doc_id").alias(hit_id), F.col("text_key").alias(hit_key)).distinct())
    return docs.join(hits, docs[id_column].eqNullSafe(F.col(hit_id))
                     & (text_key(docs[text_column]) == F.col(hit_key)), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, which would spoil an evaluation."""
    return measure_contamination(read_corpus_table(spark, folder, "documents"),
                                 read_corpus_table(spark, folder, "benchmark"))
