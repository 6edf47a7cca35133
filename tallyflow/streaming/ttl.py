"""Running totals that are dropped when a key stays idle for some seconds of clock time.

Each partition first counts its own occurrences, so a busy word reaches its state as a few rows.
Spark keeps one total per word in checkpointed state and removes it when the word's timer ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def count_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences per word of one partition."""
    for frame in frames:
        yield frame.groupby("word", as_index=False, sort=False).size().rename(columns={"size": "cnt"})


def clock_totals(words: DataFrame, ttl_seconds: float = 10) -> DataFrame:
    """Running ``total`` per ``word``; a null total says that the word was idle and has been dropped.

    A word that returns after its time starts again from zero, also when its timer has not been handled yet.
    """
    ttl_ms = int(ttl_seconds * 1000)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            total = None
        else:
            now = state.getCurrentProcessingTimeMs()
            before, seen = state.get if state.exists else (0, now)
            total = sum(int(frame["cnt"].sum()) for frame in frames) + (before if now - seen <= ttl_ms else 0)
            state.update((total, now))
            state.setTimeoutDuration(ttl_ms)
        yield pd.DataFrame({"word": [key[0]], "total": pd.array([total], dtype="Int64")})

    return (words.select("word").mapInPandas(count_partition, "word string, cnt long").groupBy("word")
            .applyInPandasWithState(update, "word string, total long", "total long, seen long", "update",
                                    GroupStateTimeout.ProcessingTimeTimeout))
