"""Runs of words that repeat with a fixed period, as in text that a faulty crawler or model has looped.

A run is a stretch of consecutive words with smallest period ``q`` that holds at least four periods
and six words, and that no neighbouring word extends.  They are found with an enhanced suffix array:

1. Suffixes of each text are sorted by doubling; the ranks of every doubling step are kept, as they
   tell in one lookup whether two windows of 1, 2, 4, ... words are equal.
2. The common prefixes of neighbouring suffixes form nested intervals.  In an interval of depth ``d``,
   suffix ``i`` starts a square (a window of ``d`` words, twice) that cannot move right exactly when
   suffix ``i + d`` lies in another child of the interval.  Testing ``i + d`` and ``i - d`` for the
   suffixes of all but the largest child finds every such square, in O(n log n) tests.
3. Moving a square left while it stays one gives its run.  Of equal stretches the smallest period counts.

All steps work on arrays of a whole block of texts; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.common import whole_text

LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Bytes of text searched together.
BLOCK_BYTES = 1_000_000
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``starts[i]`` to ``starts[i] + sizes[i] - 1``, one after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for each step ``k`` the ranks by the first ``2**k`` symbols.

    No symbol may equal the last one.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    keys, tied, rank, steps, width = symbols[order], np.arange(n), np.empty(n, dtype=np.int64), [], 1
    while True:
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        steps.append(rank.copy())
        tied = tied[~(fresh & np.concatenate([fresh[1:], [True]]))]
        if not len(tied):
            return order, steps
        suffixes = order[tied]
        keys = rank[suffixes] * n + rank[suffixes + width]
        sorting = np.argsort(keys, kind="stable")
        order[tied], keys = suffixes[sorting], keys[sorting]
        width *= 2


def common_prefixes(order: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Number of symbols that each suffix shares with the one before it in order; 0 for the first."""
    shared = np.zeros(len(order), dtype=np.int64)
    pairs = np.flatnonzero(steps[0][order[1:]] == steps[0][order[:-1]]) + 1
    left, right, length = order[pairs - 1], order[pairs], np.zeros(len(pairs), dtype=np.int64)
    for k in reversed(range(len(steps))):
        length += (steps[k][left + length] == steps[k][right + length]).astype(np.int64) << k
    shared[pairs] = length
    return shared


def previous_smaller(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted position, the nearest one before it with a smaller value; 0 ends every search."""
    found = np.arange(len(values)) - 1
    while len(wanted):
        wanted = wanted[values[found[wanted]] >= values[wanted]]
        found[wanted] = found[found[wanted]]
    return found


def branching_squares(order: np.ndarray, rank: np.ndarray, shared: np.ndarray,
                      wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares that cannot move right, from the intervals that ``wanted`` lie in."""
    n = len(order)
    low = previous_smaller(shared, wanted)[wanted]
    mirrored = np.append(shared, 0)[::-1]
    high = n - previous_smaller(mirrored, n - wanted)[n - wanted]
    # Intervals that have the same bounds are one; the wanted positions inside split it into children.
    bounds, interval = np.unique(low * (n + 1) + high, return_inverse=True)
    interval = np.concatenate([np.arange(len(bounds)), interval])
    starts = np.concatenate([bounds // (n + 1), wanted])
    sorting = np.argsort(interval, kind="stable")
    interval, starts = interval[sorting], starts[sorting]
    first = np.concatenate([[True], interval[1:] != interval[:-1]])
    ends = np.where(np.append(first[1:], True), (bounds % (n + 1))[interval], np.append(starts[1:], 0))
    depths = np.zeros(len(bounds), dtype=np.int64)
    depths[interval[~first]] = shared[starts[~first]]
    # The largest child of each interval is left out.
    by_size = np.lexsort((ends - starts, interval))
    smaller = by_size[interval[by_size] == np.append(interval[by_size][1:], -1)]
    sizes = (ends - starts)[smaller]
    child = np.repeat(smaller, sizes)
    suffixes = order[ranges(starts[smaller], sizes)]
    depth, low, high = depths[interval[child]], (bounds // (n + 1))[interval[child]], (bounds % (n + 1))[interval[child]]
    found = []
    for step, square in ((depth, 0), (-depth, -depth)):
        other = suffixes + step
        place = rank[np.maximum(other, 0)]
        hit = (other >= 0) & (low <= place) & (place < high) & ((place < starts[child]) | (place >= ends[child]))
        found.append(((suffixes + square)[hit], depth[hit]))
    return np.concatenate([found[0][0], found[1][0]]), np.concatenate([found[0][1], found[1][1]])


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of the runs, by start and period.

    ``words`` are numbers that tell words apart; text ``i`` holds ``first[i]`` to ``first[i + 1]``.
    """
    none = np.zeros(0, dtype=np.int64)
    sizes = np.diff(first)
    if len(words) < LEAST_WORDS:
        return none, none, none
    # Words carry the number of their text, so that nothing matches across texts.
    text = np.repeat(np.arange(len(sizes)), sizes)
    symbols = np.append(text * (int(words.max()) + 1) + words, np.iinfo(np.int64).max)
    order, steps = sort_suffixes(symbols)
    shared = common_prefixes(order, steps)
    # The first two periods of a run are followed by as many again: texts without a common prefix
    # of that length have no runs.  The suffixes of a text are neighbours, in the text's own place.
    repeats = np.zeros(len(sizes), dtype=bool)
    repeats[text[np.flatnonzero(shared >= LEAST_WORDS - 1)]] = True
    wanted = np.flatnonzero(shared[:-1])
    wanted = wanted[repeats[text[wanted]]]
    wanted = wanted[shared[wanted] * LEAST_PERIODS <= sizes[text[wanted]]]
    if not len(wanted):
        return none, none, none
    starts, periods = branching_squares(order, steps[-1], shared, wanted)
    ends = starts + 2 * periods
    for k in reversed(range(len(steps))):
        moved = starts - (1 << k)
        place = np.maximum(moved, 0)
        starts = np.where((moved >= 0) & (steps[k][place] == steps[k][place + periods]), moved, starts)
    long = ends - starts >= np.maximum(LEAST_PERIODS * periods, LEAST_WORDS)
    starts, ends, periods = starts[long], ends[long], periods[long]
    sorting = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[sorting], ends[sorting], periods[sorting]
    smallest = np.ones(len(starts), dtype=bool)
    smallest[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, ends, periods = starts[smallest], ends[smallest], periods[smallest]
    sorting = np.lexsort((periods, starts))
    return starts[sorting], ends[sorting], periods[sorting]


def search_texts(texts: list[bytes]) -> tuple[pa.Array, list[bytes]]:
    """The runs of each text, and its words without the repeated periods."""
    split = [text.split() for text in texts]
    first = np.concatenate([[0], np.cumsum([len(words) for words in split])])
    numbers = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode().indices
    starts, ends, periods = find_runs(numbers.to_numpy().astype(np.int64), first)
    text = np.searchsorted(first, starts, side="right") - 1
    change = np.bincount(starts + periods, minlength=first[-1] + 1) - np.bincount(ends, minlength=first[-1] + 1)
    kept = np.cumsum(change) == 0
    looped = set(text.tolist())
    collapsed = [b" ".join(compress(words, kept[first[i]:first[i + 1]].tolist()) if i in looped else words)
                 for i, words in enumerate(split)]
    runs = pa.StructArray.from_arrays([pa.array(starts - first[text]), pa.array(ends - starts), pa.array(periods)],
                                      fields=list(RUN_TYPE))
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), collapsed


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Periodic runs of every text: ``doc_id``, ``n_runs``, ``runs``, ``collapsed``.

    ``runs`` lists start (in words from 0), length and period, by start and period.  ``collapsed`` is
    the text with only the first period of each run, its words joined by one space.  Words are
    separated by ASCII white space.  Null, empty and blank texts have no runs and an empty
    ``collapsed``; repeated rows and null ids are kept; an empty table gives no rows.  Columns other
    than the two named are not read.  Each text is searched whole, at about 300 bytes of memory a word.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            size = np.cumsum([len(text) for text in texts])
            cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES, prepend=0, append=-1))
            for start, end in zip(np.append(0, cuts[:-1]), cuts):
                if start < end:
                    runs, collapsed = search_texts(texts[start:end])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, end - start), runs.value_lengths(), runs, pa.array(collapsed).view(pa.string())],
                        names=["doc_id", "n_runs", "runs", "collapsed"])

    return (docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).cast("binary").alias("text"))
            .mapInArrow(search, f"doc_id {id_type}, n_runs int, "
                                "runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """One line per text about its runs: ``doc_id``, ``n_runs``, the strongest run, and digests.

    The strongest run holds the most periods (ties: the first); its ``start``, ``length``, ``period``
    and ``exponent_milli`` (thousandths of a period) are null where there is none.  The digests are of
    the list of runs and of the collapsed text, to compare versions of a corpus.
    """
    nothing = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    strongest = F.aggregate(
        "runs", nothing,
        lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return (found.select("doc_id", F.col("n_runs").cast("long"), strongest.alias("best"), F.sha2(listed, 256).alias("runs_sha256"),
                         F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
