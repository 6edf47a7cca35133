"""Exact repeats of 100 bytes or more, found with a Burrows-Wheeler transform.

Equal strings of 100 bytes have the same smallest 32-byte substring (their anchor) at the
same place.  Only texts around anchors that occur again need a closer look, so one index
over the whole corpus is never built.  Copies of a whole surrounding are settled by their
digest.  The distinct ones are indexed together, anchor by anchor: intervals of the
transform are extended backwards, breadth first, which yields the common prefixes of
neighbouring suffixes in increasing length.  The search stops at 100 bytes; neighbours
without a shorter common prefix by then begin with the same 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, saved, whole_text
from tallyflow.llm.shingles import mix, text_blocks

REPEAT_BYTES = 100
ANCHOR_BYTES = 32
#: Bytes of one text searched for anchors at once; pieces overlap by one string.
PIECE_BYTES = 4_000_000
#: Surroundings indexed together.
INDEXED = 3000

_BASE = np.array([0xD6E8FEB86659FD93], dtype=np.uint64)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of the texts ``data[offsets[i]:offsets[i + 1]]`` and the strings they stand for.

    For each anchor: ``row`` (text), ``start`` (first string, in bytes of the text),
    ``last`` (further strings), ``at`` (anchor after ``start``), ``key`` (its hash) and
    ``digest`` (of all bytes of its strings).
    """
    n = len(data)
    if n < REPEAT_BYTES:
        return {name: np.zeros(0, dtype=np.int64) for name in ("row", "start", "last", "at", "key", "digest")}
    hashes, power, width = {1: _VALUES[data]}, _BASE, 1
    while width <= ANCHOR_BYTES:  # the hash of 2 k bytes from those of its halves
        half = hashes[width]
        hashes[2 * width] = half[:-width] * power + half[width:]
        power, width = power * power, 2 * width
    anchors = mix(hashes[ANCHOR_BYTES])
    bits = np.uint64(max(1, n.bit_length()))
    low = (anchors >> bits << bits) | np.arange(len(anchors), dtype=np.uint64)
    span, reach = REPEAT_BYTES - ANCHOR_BYTES + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - (span - reach)], low[span - reach:])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Strings that run over the end of their text do not count.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + REPEAT_BYTES <= offsets[row + 1]
    starts = np.flatnonzero(inside)
    anchor = anchor[starts]
    fresh = np.flatnonzero(np.diff(anchor, prepend=-1))
    begin, end = starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1]
    anchor, row = anchor[fresh], row[begin]
    # The bytes of all strings of an anchor: overlapping 64-byte hashes from start to end.
    digest = np.zeros(len(begin), dtype=np.uint64)
    wide = hashes[2 * ANCHOR_BYTES]
    for at in (begin, begin + REPEAT_BYTES - 64, (begin + end + REPEAT_BYTES - 64) // 2, end, end + REPEAT_BYTES - 64):
        digest = mix(digest * _BASE + wide[at])
    digest = mix(digest + ((anchor - begin) * 1000 + end - begin).astype(np.uint64))
    return {"row": row, "start": begin - offsets[row], "last": end - begin, "at": anchor - begin,
            "key": anchors[anchor].astype(np.int64), "digest": digest.astype(np.int64)}


def text_anchors(texts: DataFrame) -> DataFrame:
    """One row for each anchor of each text (``doc_id``, ``text``)."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                for piece in range(0, max(1, len(data) - REPEAT_BYTES + 1), PIECE_BYTES):
                    own = offsets if len(data) <= PIECE_BYTES else np.array([0, min(len(data) - piece, PIECE_BYTES + REPEAT_BYTES - 1)])
                    found = find_anchors(data[piece:piece + own[-1]], own)
                    ids = batch.column(0).take(pa.array(found.pop("row") + first))
                    found["start"] = found["start"] + piece
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(found[k], t) for k, t in (("start", pa.int64()), ("last", pa.int16()), ("at", pa.int16()),
                                                                   ("key", pa.int64()), ("digest", pa.int64())))],
                        ["doc_id", "start", "last", "at", "key", "digest"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(anchors, f"doc_id {id_type}, start long, last short, at short, key long, digest long")


def suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Suffix array by doubling; no two suffixes may agree in ``longest`` symbols."""
    # Begin with as many symbols as one integer holds.
    bits = int(symbols.max() + 1).bit_length()
    width = 62 // bits
    pair = np.zeros(len(symbols), dtype=np.int64)
    for k in range(width):
        pair[:len(pair) - k] |= (symbols[k:] + 1) << (bits * (width - 1 - k))
    while True:
        order = np.argsort(pair)
        if width >= longest:
            return order
        rank = np.empty(len(pair), dtype=np.int64)
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
        pair = rank * (len(rank) + 1)
        pair[:-width] += rank[width:] + 1
        width *= 2


def repeat_classes(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, place and class of every 100-byte string in ``pieces``; equal strings share a class."""
    lengths = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(lengths)
    # Every piece ends with a symbol of its own, below all bytes.
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8).astype(np.int64) + len(pieces)
    symbols[ends - 1] = np.arange(len(pieces))
    n = len(symbols)
    order = suffix_order(symbols, int(lengths.max()))
    transform = symbols[order - 1]
    step = np.empty(n, dtype=np.int64)  # from a suffix to the one that is a symbol longer
    step[np.argsort(transform, kind="stable")] = np.arange(n)
    parted = np.zeros(n + 1, dtype=bool)  # a common prefix shorter than the length reached so far
    parted[[0, n]] = True
    first, last = np.array([0]), np.array([n])
    for _ in range(REPEAT_BYTES):
        if not len(first):
            break
        sizes = last - first
        inside = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        owner = np.repeat(np.arange(len(first)), sizes)
        to = step[inside]
        real = transform[inside] >= len(pieces)
        # Where the interval is extended by a piece's end, a suffix stands alone.
        parted[to[~real]] = parted[to[~real] + 1] = True
        to, owner, symbol = to[real], owner[real], transform[inside][real]
        by_place = np.argsort(to)
        to, owner, symbol = to[by_place], owner[by_place], symbol[by_place]
        if not len(to):
            break
        edge = np.flatnonzero((np.diff(owner) != 0) | (np.diff(symbol) != 0))
        begin, end = to[np.append(0, edge + 1)], to[np.append(edge, len(to) - 1)] + 1
        fresh = ~(parted[begin] & parted[end])
        parted[begin] = parted[end] = True
        first, last = begin[fresh], end[fresh]
    classes = np.cumsum(parted[:n])
    piece = np.searchsorted(ends, order, side="right")
    whole = order + REPEAT_BYTES < ends[piece]
    return piece[whole], (order - (ends - lengths)[piece])[whole], classes[whole]


def _index_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that repeat earlier ones, from rows sorted by anchor.

    Rows of one anchor and block are indexed together.  If an anchor has more blocks, the
    first string of each class is returned too, with its digest ``same``, to be compared
    across blocks.
    """
    id_type = None

    def chunks() -> Iterator[list[tuple]]:
        rows: list[tuple] = []
        nonlocal id_type
        for batch in batches:
            id_type = batch.column("doc_id").type
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(rows) >= INDEXED and rows[-1][:2] != row[:2]:
                    yield rows
                    rows = []
                rows.append(row)
        if rows:
            yield rows

    for rows in chunks():
        _, _, blocks, ids, starts, pieces = zip(*rows)
        piece, place, classes = repeat_classes(list(pieces))
        document = np.unique(np.array(ids), return_inverse=True)[1][piece]
        at = np.array(starts)[piece] + place
        order = np.lexsort((at, document, classes))
        first = np.zeros(len(order), dtype=bool)
        first[order] = np.diff(classes[order], prepend=-1) != 0
        across = first & (np.array(blocks)[piece] > 1)
        # Neighbouring repeats of a piece become one row.
        again = np.flatnonzero(~first)
        again = again[np.lexsort((place[again], piece[again]))]
        edge = np.flatnonzero((np.diff(piece[again], prepend=-1) != 0) | (np.diff(place[again], prepend=-2) != 1))
        stop = np.append(edge[1:], len(again)) - 1 if len(edge) else edge
        out = [(ids[piece[again[i]]], int(at[again[i]]), int(at[again[j]] - at[again[i]]), None) for i, j in zip(edge, stop)]
        out += [(ids[piece[i]], int(at[i]), 0, hashlib.blake2b(pieces[piece[i]][place[i]:place[i] + REPEAT_BYTES], digest_size=16).digest())
                for i in np.flatnonzero(across)]
        if out:
            doc_ids, *others = map(list, zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, id_type), *(pa.array(v, t) for v, t in zip(others, (pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "start", "last", "same"])


def repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of 100-byte strings that start earlier too: in a smaller id, or before in the same text.

    Returns ``doc_id``, ``start`` (byte of the run's first string) and ``last`` (further
    strings).  Null, empty and short texts and rows with a null id have none; rows that
    repeat an id count as one document.
    """
    texts = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text")))
    anchors = text_anchors(texts)
    again = anchors.groupBy("key").count().where("count > 1").select("key")
    met = saved(anchors.join(again, "key"), "anchors")
    # Anchors with the same bytes around them: all but the first are repeats as a whole.
    firsts = saved(met.groupBy("key", "digest").agg(F.min(F.struct("doc_id", "start", "last")).alias("first")), "anchors")
    copies = (met.join(firsts, ["key", "digest"]).where("doc_id != first.doc_id or start != first.start")
              .select("doc_id", "start", F.col("last").cast("long").alias("last")))
    several = firsts.groupBy("key").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / INDEXED))
    surroundings = (firsts.join(several, "key").select("key", "blocks", "first.*").join(texts, "doc_id")
                    .select("key", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "blocks", "doc_id", "start",
                            F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"),
                                        F.col("last") + REPEAT_BYTES).alias("piece")))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    indexed = saved(surroundings.repartition("key", "block").sortWithinPartitions("key", "block")
                    .mapInArrow(_index_surroundings, f"doc_id {id_type}, start long, last long, same binary"), "repeats")
    across = indexed.where("same is not null")
    earliest = across.groupBy("same").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = across.join(earliest, "same").where("doc_id != first.doc_id or start != first.start").select("doc_id", "start", "last")
    return copies.unionByName(indexed.where("same is null").drop("same")).unionByName(later)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` without the bytes of repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes.  A null text counts as empty.  An empty table gives no rows.
    """
    spans = (repeated_strings(docs, id_column, text_column).groupBy(F.col("doc_id").alias("cut_id"))
             .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("last") + REPEAT_BYTES).alias("end"))).alias("cuts")))
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
            for text, cuts in zip(batch.column(1), batch.column(2)):
                data, reach, kept, spans = text.as_py().encode(), 0, [], 0
                for start, end in sorted((c["start"], c["end"]) for c in cuts.as_py() or ()):
                    if start > reach or not spans:
                        kept.append(data[reach:start])
                        spans += 1
                    reach = max(reach, end)
                kept = b"".join([*kept, data[reach:]])
                for name, value in zip(rows, (len(data), len(data) - len(kept), spans, kept)):
                    rows[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, pa.binary() if k == "kept" else pa.int64())
                                                                 for k, v in rows.items())], ["doc_id", *rows])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (texts.join(spans, F.col("doc_id") == F.col("cut_id"), "left").select("doc_id", "text", "cuts")
            .mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat earlier text word for word, and a digest of the rest."""
    return (cut_repeats(read_corpus_table(spark, folder, "documents"))
            .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
