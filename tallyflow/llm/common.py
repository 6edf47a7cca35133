"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import new_run_dir, table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of characters that separate words made of ASCII letters, digits and any non-ASCII character.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The words between them, in texts that may hold capitals.
ALPHANUMERIC = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Runs of ASCII white space, which separate words that keep their punctuation.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) with the schema it is stored with."""
    return spark.read.parquet(table_path(folder, name))


def whole_text(text: Column) -> Column:
    """The text itself; a null text counts as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that other letters stay distinct."""
    return F.translate(text, UPPER, UPPER.lower())


def spaced_words(text: Column) -> Column:
    """Lower-cased words, each followed by one space: ``"Hi, you!"`` gives ``"hi you "``.

    The number of words before any point is the number of spaces before it.
    """
    return F.ltrim(F.regexp_replace(F.concat(ascii_lower(text), F.lit(" ")), NOT_ALPHANUMERIC, " "))


def count_spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def text_key(text: Column) -> Column:
    """A 64-bit key of the text, which tells apart rows that share an id."""
    return F.xxhash64(whole_text(text))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back: later steps need not compute it again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
