"""Tokenizing and field extraction on text lines.

Tokens follow the classic ``String.split(" ")`` rule: a line is cut at every
single ASCII space, trailing empty tokens are dropped and leading or inner
empty tokens are kept.  Hence

    "a b"   -> ["a", "b"]        "a  b" -> ["a", "", "b"]
    " a"    -> ["", "a"]         "a  "  -> ["a"]
    ""      -> [""]              "  "   -> []
    null    -> []

Tokens are exact strings: case, tabs, punctuation and carriage returns stay
inside them and no Unicode normalization happens.  Everything is a built-in
Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str) -> Column:
    """Array of tokens of ``line`` (empty array for null or all-space lines)."""
    line = _col(line)
    # rtrim removes only ASCII spaces, which is exactly "drop trailing empty tokens".
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.array().cast("array<string>"))
        .when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def explode_tokens(df, line: str = "line", word: str = "word", keep: list[str] | None = None):
    """One row per token occurrence: ``keep`` columns plus ``word``."""
    keep = keep or []
    return df.select(*keep, F.explode(tokens(line)).alias(word))


def client_of(line: Column | str) -> Column:
    """Text before the first ASCII space, or the whole line if it has none."""
    return F.substring_index(_col(line), " ", 1)


def line_reject_reason(line: Column | str) -> Column:
    """Why a log line yields no client, or null when it yields one.

    'null' for a null line, 'empty' for '', 'blank' for a non-empty line of only
    spaces and 'leading_space' for any other line that starts with a space.
    """
    line = _col(line)
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(line == F.lit(""), F.lit("empty"))
        .when(F.rtrim(line) == F.lit(""), F.lit("blank"))
        .when(client_of(line) == F.lit(""), F.lit("leading_space"))
    )


def utf8_text(payload: Column | str) -> Column:
    """Bytes decoded as UTF-8 text, or null when null or not valid UTF-8."""
    return F.try_validate_utf8(_col(payload).cast("string"))
