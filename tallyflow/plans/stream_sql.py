"""DuckDB statements for word-stream results, built over an events subquery.

``events`` is any subquery with columns ``us`` (event time in epoch
microseconds) and ``word`` (one row per token occurrence).
"""

from __future__ import annotations


def tokens_sql(text: str) -> str:
    """Tokens of ``text``: split at single spaces after dropping trailing spaces."""
    return (f"CASE WHEN {text} <> '' AND rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({text}, ' '), ' ') END")


def interval_counts_sql(events: str, size_us: int = 5_000_000) -> str:
    return f"""
SELECT make_timestamp((us // {size_us}) * {size_us}) AS batch_start, word, count(*)::BIGINT AS cnt
FROM ({events}) GROUP BY ALL
"""


def sliding_counts_sql(events: str, size_us: int = 10_000_000, slide_us: int = 5_000_000) -> str:
    offsets = ", ".join(f"({k})" for k in range(size_us // slide_us))
    return f"""
SELECT make_timestamp(s) AS window_start, make_timestamp(s + {size_us}) AS window_end, word,
       count(*)::BIGINT AS cnt
FROM (SELECT word, (us // {slide_us} - k) * {slide_us} AS s FROM ({events}), (VALUES {offsets}) t(k))
GROUP BY ALL
"""


def running_counts_sql(events: str, key: str = "word", total: str = "total") -> str:
    return f'SELECT word AS "{key}", count(*)::BIGINT AS "{total}" FROM ({events}) GROUP BY word'


def top_words_sql(events: str, k: int = 10) -> str:
    return f"""
SELECT word, total, CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank
FROM ({running_counts_sql(events)}) ORDER BY total DESC, word LIMIT {k}
"""


def window_dedup_sql(events: str, size_us: int = 10_000_000) -> str:
    return f"""
SELECT DISTINCT make_timestamp((us // {size_us}) * {size_us}) AS window_start,
       make_timestamp((us // {size_us}) * {size_us} + {size_us}) AS window_end, word
FROM ({events})
"""


def sessions_sql(events: str, gap_us: int = 10_000_000) -> str:
    return f"""
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + {gap_us}) AS session_end,
       count(*)::BIGINT AS cnt
FROM (SELECT word, us, sum(brk) OVER (PARTITION BY word ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT word, us, CASE WHEN us - lag(us) OVER (PARTITION BY word ORDER BY us) > {gap_us}
                                  THEN 1 ELSE 0 END AS brk FROM ({events})))
GROUP BY word, sid
"""


def _runs_sql(events: str, gap_us: int, interval_us: int) -> str:
    # Per word and interval: occurrences, first and last time, and the run they belong to.
    return f"""
SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY iv ROWS UNBOUNDED PRECEDING) AS run
FROM (SELECT *, CASE WHEN lo - lag(hi) OVER (PARTITION BY word ORDER BY iv) > {gap_us}
                     THEN 1 ELSE 0 END AS brk
      FROM (SELECT word, us // {interval_us} AS iv, count(*) AS n, min(us) AS lo, max(us) AS hi
            FROM ({events}) GROUP BY word, iv))
"""


def ttl_counts_sql(events: str, gap_us: int = 10_000_000, interval_us: int = 5_000_000) -> str:
    return f"""
SELECT make_timestamp(iv * {interval_us}) AS batch_start, word,
       (sum(n) OVER (PARTITION BY word, run ORDER BY iv ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM ({_runs_sql(events, gap_us, interval_us)})
"""


def expiry_notices_sql(events: str, max_us: str, gap_us: int = 10_000_000,
                       interval_us: int = 5_000_000) -> str:
    """Closed runs; ``max_us`` is a scalar subquery giving the stream's latest event time."""
    return f"""
SELECT word, make_timestamp(max(hi)) AS last_seen, sum(n)::BIGINT AS total
FROM ({_runs_sql(events, gap_us, interval_us)}) GROUP BY word, run
HAVING max(hi) + {gap_us} < ({max_us})
"""
