"""Periodic runs against a plain search of every period, on texts made up for these tests."""

import random
from itertools import chain

from tallyflow.llm import periodic_runs


def plain_runs(words: list[str]) -> tuple[list[tuple], str]:
    """All runs by trying each period, and the text without their repeats."""
    smallest = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end + period - i >= max(6, 4 * period):
                smallest.setdefault((i, end + period - i), period)
            i = end + 1
    runs = sorted(((start, length, period) for (start, length), period in smallest.items()), key=lambda r: (r[0], r[2]))
    repeated = set(chain.from_iterable(range(start + period, start + length) for start, length, period in runs))
    return runs, " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_runs_equal_a_plain_search():
    rng = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 5)):
            letters = "abcdefgh"[:rng.choice([1, 2, 3, 8])]
            words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
            if rng.random() < 0.5:
                words = words[:rng.randint(0, 20)] + words[:rng.randint(1, 7)] * rng.randint(2, 9) + words[5:20]
            texts.append(words)
        runs, collapsed = periodic_runs.search_texts([" ".join(words).encode() for words in texts])
        for words, found, text in zip(texts, runs.to_pylist(), collapsed):
            assert ([tuple(run.values()) for run in found], text.decode()) == plain_runs(words)


def test_odd_texts(spark):
    long = "loop the same four " * 30_000
    texts = [(1, None), (2, ""), (3, " \n\t "), (3, "a\x0bb a\tb  a b a b\n"), (None, "no run here"), (5, "x " * 5), (6, "x " * 6),
             (7, long), (8, "é\x1cé é é é é é é"), (3, "a\x0bb a\tb  a b a b\n")]
    # "runs" and "n_runs" clash with names of the result.
    docs = spark.createDataFrame([(i, text, "r", 1) for i, text in texts], "doc_id long, text string, runs string, n_runs int")
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == len(texts)
    by_id = {row.doc_id: row for row in found}
    assert [by_id[i].n_runs for i in (1, 2, None, 5)] == [0, 0, 0, 0] and by_id[1].collapsed == by_id[2].collapsed == ""
    assert sorted((row.collapsed, row.n_runs) for row in found if row.doc_id == 3) == [("", 0), ("a b", 1), ("a b", 1)]
    assert by_id[6].runs == [(0, 6, 1)] and by_id[6].collapsed == "x"
    assert by_id[7].runs == [(0, 120_000, 4)] and by_id[7].collapsed == "loop the same four"
    assert by_id[8].runs == [(1, 6, 1)] and by_id[8].collapsed == "é\x1cé é"


def test_summary_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c b c b c"), (2, "none")], "doc_id long, text string")
    first, second = sorted(periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).collect())
    assert first[1:6] == (2, 6, 14, 2, 7000)
    assert second[1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
