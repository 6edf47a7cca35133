"""Passages that repeat across documents, found with compact windows.

Four hash functions order the five-word shingles of a text.  For each of them a Cartesian
tree groups all stretches of 46 shingles (50 words) that have the same smallest shingle: one
compact window stands for all of them.  Two texts that share a passage have windows with the
same smallest shingle.  A common phrase gives many texts such a window, so the keys of a window
are its smallest shingle together with the words before it, and with those after it: an edit
on one side leaves the other key.  Whole stretches are keys as well, as earlier texts may hold
only parts of a passage.  All keys are shuffled once, and every text is compared with the first
holder of each of its keys, which gives the exact extent of each repeated passage; no two
holders of a key are paired otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import free_name, read_corpus_table, saved, whole_text
from tallyflow.llm.shingles import SHINGLE_WORDS, Words, hash_shingles, hash_stretches, hash_words, mix, text_blocks

PASSAGE_WORDS = 50
PASSAGE_SHINGLES = PASSAGE_WORDS - SHINGLE_WORDS + 1
HASH_FUNCTIONS = 4
SIMILARITY = 0.75
#: Shingles before or after the smallest one of a window that are part of its key.
NEIGHBOURS = 5
#: Of this many whole stretches in a row, one is a key: passages of 57 words or more always have one.
STRETCH_STEP = 8
#: Texts compared in one block, with the texts they may repeat.
BLOCK_DOCUMENTS = 64
#: Shingles of one text whose windows are built together.
PIECE_SHINGLES = 2 ** 20


def window_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Compact windows in the ranges ``first:last``: place of the smallest value, begin and end.

    The smallest value of a range is the root of its Cartesian tree; the ranges left and
    right of it are its subtrees, followed while they are long enough for a passage.
    """
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    places = np.arange(len(values), dtype=np.uint64)
    # Order by value, then by place, in one integer.
    smallest = [(values >> bits << bits) | places]
    found = []
    while True:
        long_enough = last - first >= PASSAGE_SHINGLES
        first, last = first[long_enough], last[long_enough]
        if not len(first):
            return np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        while len(smallest) <= level.max():
            half = 2 ** (len(smallest) - 1)
            smallest.append(np.minimum(smallest[-1][:-half], smallest[-1][half:]))
        root = np.zeros(len(first), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            least = np.minimum(smallest[k][first[at]], smallest[k][last[at] - 2 ** int(k)])
            root[at] = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        found.append(np.stack([root, first, last]))
        first, last = np.concatenate([first, root + 1]), np.concatenate([root, last])


def chosen_stretches(stretches: np.ndarray) -> np.ndarray:
    """Places of the smallest of any ``STRETCH_STEP`` stretches in a row, which every text that holds these chooses alike.

    Places without a stretch have the largest 64-bit value.
    """
    none = np.uint64(2 ** 64 - 1)
    least = np.pad(stretches, STRETCH_STEP - 1, constant_values=none)
    for pick in (np.minimum, np.maximum):
        step = 1
        while step < STRETCH_STEP:
            least = pick(least[:-step], least[step:])
            step *= 2
    return np.flatnonzero((least == stretches) & (stretches < none))


def passage_keys(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of the places by which texts that share a passage are brought together."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in text_blocks(batch.column(1)):
                words = hash_words(data, offsets)
                shingles, counts = hash_shingles(words)
                first, last = [], []
                for i in np.flatnonzero(counts >= PASSAGE_SHINGLES).tolist():
                    begin, end = int(words.first[i]), int(words.first[i] + counts[i])
                    # Pieces of a very long text overlap, so that no passage is cut in all of them.
                    for at in range(begin, max(begin + 1, end - PASSAGE_SHINGLES + 1), PIECE_SHINGLES):
                        first.append(at)
                        last.append(min(end, at + PIECE_SHINGLES + PASSAGE_SHINGLES))
                if not first:
                    continue
                near = np.zeros(len(shingles), dtype=bool)
                for k in range(HASH_FUNCTIONS):
                    values = mix(shingles ^ mix(np.array([k + 1], dtype=np.uint64)))
                    root, begin, end = window_minima(values, np.array(first), np.array(last))
                    near[root[end - root > NEIGHBOURS]] = True
                    near[root[root - begin >= NEIGHBOURS] - NEIGHBOURS] = True
                near = np.flatnonzero(near)
                # Shingles from each place to the end of its text.
                left = np.repeat(words.first[:-1] + counts, np.diff(words.first)) - np.arange(len(shingles))
                whole = np.where(left >= PASSAGE_SHINGLES, hash_stretches(shingles, PASSAGE_SHINGLES), np.uint64(2 ** 64 - 1))
                chosen = chosen_stretches(whole)
                at = np.concatenate([near, chosen])
                key = np.concatenate([hash_stretches(shingles, NEIGHBOURS + 1)[near], whole[chosen]])
                owner = np.searchsorted(words.first, at, side="right") - 1
                # A text that repeats itself has the same key many times; one is enough.
                once = np.sort(np.unique(mix(key + mix(owner.astype(np.uint64))), return_index=True)[1])
                owner, key = owner[once], key[once]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column(0).take(pa.array(owner + start)), "key": key.astype(np.int64)})

    return docs.mapInArrow(keys, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long")


def passage_pairs(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``source_id`` and ``count``: keys of each document that ``source_id`` is the first to hold."""
    holders = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (passage_keys(texts).withColumn("source_id", F.first("doc_id").over(holders))
            .where("source_id < doc_id").groupBy("doc_id", "source_id").count())


def similar_stretches(shared: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of at least 46 shingles in which ``shared`` ones give the similarity asked for."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], shared.astype(np.int8), [0]])))
    found, start, end, hits = [], 0, 0, 0
    # With as many shingles on either side, similarity s needs 2 s / (1 + s) of them shared.
    needed = 2 * SIMILARITY / (1 + SIMILARITY)
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if hits and hits + b - a >= needed * (b - start):
            end, hits = b, hits + b - a
            continue
        if end - start >= PASSAGE_SHINGLES:
            found.append((start, end))
        start, end, hits = a, b, b - a
    return found + [(start, end)] * (end - start >= PASSAGE_SHINGLES)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that another document with a smaller id holds too.

    Returns ``doc_id``, ``source_id`` (the other document), ``start_word``, ``end_word``
    (exclusive) and the same place in UTF-8 bytes.  Documents without such a passage, with
    null or short texts or with a null id give no rows; rows that repeat an id count as one
    document, of which one text is used.
    """
    texts = (docs.where(F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text")))
    # One shared key is enough: an edited passage may have no other.
    pairs = saved(passage_pairs(texts), "pairs")
    # Documents with the same main source are compared together: each text is sent once, and
    # sources once for each block.
    # Sources with as many windows are told apart by id: blocks are sized and filled in separate steps.
    main = pairs.groupBy("doc_id").agg(F.max(F.struct("count", "source_id"))["source_id"].alias("family"))
    sizes = main.groupBy("family").count().select("family", F.ceil(F.col("count") / BLOCK_DOCUMENTS).alias("blocks"))
    blocks = main.join(sizes, "family").select("doc_id", "family", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    placed = saved(pairs.join(blocks, "doc_id").select("family", "block", "doc_id", "source_id"), "pairs")
    asked = placed.groupBy("family", "block").agg(F.collect_list(F.struct("doc_id", "source_id")).alias("pairs"))
    needed = placed.select("family", "block", F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()
    packed = needed.join(texts, "doc_id").groupBy("family", "block").agg(F.collect_list(F.struct("doc_id", "text")).alias("texts"))

    def hashed(text: str) -> tuple[Words, np.ndarray]:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        words = hash_words(data, np.array([0, len(data)]))
        shingles, counts = hash_shingles(words)
        return words, shingles[:counts[0]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pairs, texts = (batch.column(k).slice(row, 1).flatten() for k in ("pairs", "texts"))
                known = {doc: hashed(text.as_py()) for doc, text in zip(texts.field(0).to_pylist(), texts.field(1))}
                sources = {doc: np.unique(known[doc][1]) for doc in set(pairs.field(1).to_pylist())}
                found = []
                for i, (doc, source) in enumerate(zip(pairs.field(0).to_pylist(), pairs.field(1).to_pylist())):
                    (words, own), theirs = known[doc], sources[source]
                    if not len(own) or not len(theirs):
                        continue
                    at = np.minimum(np.searchsorted(theirs, own), len(theirs) - 1)
                    for start, last in similar_stretches(theirs[at] == own):
                        end = last + SHINGLE_WORDS - 1
                        found.append((i, start, end, int(words.starts[start]), int(words.ends[end - 1])))
                if found:
                    at, *places = (pa.array(values, pa.int64()) for values in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pairs.field(0).take(at), pairs.field(1).take(at), *places],
                        ["doc_id", "source_id", "start_word", "end_word", "start_byte", "end_byte"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (asked.join(packed, ["family", "block"]).select("pairs", "texts")
            .mapInArrow(compare, f"doc_id {id_type}, source_id {id_type}, start_word long, end_word long, "
                                 "start_byte long, end_byte long"))


def remove_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of all documents but the first that holds them.

    All columns stay; ``n_chars``, if there is one, is counted anew for changed texts.  A
    document of which no word is left is dropped.  Rows without repeated passages, null and
    short texts stay as they are.
    """
    cut_id, cuts = free_name(docs, "cut_id"), free_name(docs, "cuts")
    spans = (repeated_passages(docs, id_column, text_column).groupBy(F.col("doc_id").alias(cut_id))
             .agg(F.array_sort(F.collect_set(F.struct("start_byte", "end_byte"))).alias(cuts)))
    data = F.col(text_column).cast("binary")
    size = F.octet_length(text_column).cast("long")
    kept = F.aggregate(
        F.concat(cuts, F.array(F.struct(size.alias("start_byte"), size.alias("end_byte")))),
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(b"").alias("kept")),
        lambda seen, cut: F.struct(
            F.greatest(seen["reach"], cut["end_byte"]).alias("reach"),
            F.concat(seen["kept"], F.substring(data, (seen["reach"] + 1).cast("int"), F.greatest(
                cut["start_byte"] - seen["reach"], F.lit(0)).cast("int"))).alias("kept")),
        lambda seen: seen["kept"])
    cut = (docs.join(spans, docs[id_column] == F.col(cut_id), "left")
           .withColumn(text_column, F.when(F.col(cuts).isNull(), F.col(text_column)).otherwise(F.decode(kept, "UTF-8"))))
    if "n_chars" in docs.columns:
        of_type = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col(cuts).isNull(), F.col("n_chars")).otherwise(
            F.length(text_column).cast(of_type)))
    return cut.where(F.col(cuts).isNull() | F.col(text_column).rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat from earlier ones, which a model would learn by heart."""
    return repeated_passages(read_corpus_table(spark, folder, "documents"))
