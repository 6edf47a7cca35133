import pytest
from pyspark.sql import functions as F

from tallyflow.functions.text import client_of, line_reject_reason, tokens

# Tokenizing and client extraction on hand-made lines (made up for the test).
CASES = [
    ("a b", ["a", "b"], "a", None),
    ("a  b", ["a", "", "b"], "a", None),
    (" a", ["", "a"], None, "leading_space"),
    ("a  ", ["a"], "a", None),
    ("", [""], None, "empty"),
    ("  ", [], None, "blank"),
    ("a\tb\t", ["a\tb\t"], "a\tb\t", None),
    (None, [], None, "null"),
    ("Café café CAFÉ,\r", ["Café", "café", "CAFÉ,\r"], "Café", None),
    (" \t", ["", "\t"], None, "leading_space"),
]


def test_tokens_and_clients(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    rows = df.select("i", tokens("line").alias("t"),
                     F.when(line_reject_reason("line").isNull(), client_of("line")).alias("c"),
                     line_reject_reason("line").alias("r")).orderBy("i").collect()
    for row, (line, toks, client, reason) in zip(rows, CASES):
        assert row.t == toks, line
        assert row.c == client, line
        assert row.r == reason, line
