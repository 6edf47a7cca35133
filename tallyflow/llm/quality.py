"""Quality rules: a short-circuit cascade of cheap text statistics.

Every rule rejects a kind of text that is not prose.  A text is kept when no rule
rejects it, so the order of the rules cannot change the outcome, only the work.
``rule_order`` measures cost and rejection of each rule on a sample and puts those that
reject most per second first; the cascade stops at the first rule that rejects.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import WHITE_SPACE, let, read_corpus_table, whole_text

#: Texts looked at to order the rules.  The order never changes a verdict.
SAMPLE_ROWS = 400
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def word_characters(words: Column) -> Column:
    """Code points in all words."""
    return F.length(F.array_join(words, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: let(
            F.sort_array(F.transform(F.filter(p, lambda x, k: (
                (k > 0) & (x["h"] == F.get(p, k - 1)["h"])) | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))),
                lambda x: x["i"])),
            # Each start covers five words, or as many as lie before the next start.
            lambda starts: F.aggregate(
                F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n)))

    def windows(w: Column) -> Column:
        """A hash for each window, put together from hashes of words and pairs of words."""
        def both(x: Column, y: Column) -> Column:
            return F.xxhash64(x, y)

        n = F.size(w) - (WINDOW - 1)
        return let(F.transform(w, lambda word: F.xxhash64(word)), lambda h: let(
            F.zip_with(F.slice(h, 1, n + 2), F.slice(h, 2, n + 2), both), lambda pairs: F.zip_with(
                F.zip_with(F.slice(pairs, 1, n), F.slice(pairs, 3, n), both), F.slice(h, WINDOW, n), both)))

    return F.when(F.size(words) > WINDOW, let(windows(words), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))).otherwise(F.lit(0)).cast("long")


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, for a text that is not null and its words."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": word_characters(words),
        "n_symbols": symbol_count(text),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(F.split(text, "\n")),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }


def quality_rules(m: dict[str, Column]) -> dict[str, Column]:
    """Name and rejecting condition of each rule, over the measures of a text."""
    return {
        "few_words": m["n_words"] < MIN_WORDS,
        # Decoration such as *** or $$$ behind most words, tables and markup.
        "symbols": m["n_symbols"] * 100 > m["word_chars"] * 8,
        # Shouting: more than half of the letters are capitals.
        "capitals": m["n_capitals"] * 2 > m["n_letters"],
        # Words far longer than in prose: encoded data or text without spaces.
        "word_length": m["word_chars"] > 40 * m["n_words"],
        # Numbers and punctuation instead of words.
        "letters": m["n_letters"] * 2 < m["word_chars"],
        # The same lines again and again.
        "lines": m["n_dup_lines"] * 2 > m["n_lines"],
        "repeats": m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT,
    }


def rule_order(docs: DataFrame, rules: dict[str, Column], text_column: str = "text",
               sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejection per second, highest first, measured on ``sample_rows`` texts."""
    spark = docs.sparkSession
    texts = docs.select(whole_text(F.col(text_column)).alias("text")).take(sample_rows)
    if not texts:
        return list(rules)
    sample = spark.createDataFrame([(row.text,) for row in texts], "text string").coalesce(1)
    worth = {}
    for name, rejects in rules.items():
        started = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        worth[name] = (rejected + 0.5) / (time.perf_counter() - started)
    return sorted(rules, key=worth.get, reverse=True)


def passes_cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True unless a rule rejects; later rules are not evaluated after a rejection."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(False)).otherwise(verdict)
    return verdict


def keep_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text passes all rules, with all their columns.

    Null, empty and very short texts are rejected; repeated rows are judged alike and
    all stay or go; an empty table stays empty.
    """
    def verdict(words: Column) -> Column:
        measures = text_measures(text, words)
        shared = [measures[name].alias(name) for name in ("word_chars", "n_letters")]
        return let(F.struct(*shared), lambda known: passes_cascade(
            quality_rules(measures | {name: known[name] for name in ("word_chars", "n_letters")}), order))

    order = rule_order(docs, quality_rules(text_measures(F.col("text"), text_words(F.col("text")))), text_column)
    text = whole_text(F.col(text_column))
    # Several rules use the same words and counts; a filter would compute them anew for each use.
    return docs.where(let(text_words(text), verdict))


def measure_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict for every row of ``docs``; a null text has no words.

    ``base_failed`` marks texts of fewer than 10 words or with more than 20 % of their
    words in repeated five-word windows; ``kept`` adds the verdict of the cascade.
    """
    text = F.col("text")
    order = rule_order(docs, quality_rules(text_measures(text, text_words(text))), text_column)
    words = (docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text"))
             .withColumn("words", text_words(text)))
    measures = text_measures(text, F.col("words"))
    returned = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = words.select("doc_id", "text", "words", *[measures[name].alias(name) for name in returned])
    rules = quality_rules(measures | {name: F.col(name) for name in returned})
    return measured.select(
        "doc_id", *returned, (rules["few_words"] | rules["repeats"]).alias("base_failed"),
        passes_cascade(rules, order).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is fit for training."""
    return measure_quality(read_corpus_table(spark, folder, "documents"))
