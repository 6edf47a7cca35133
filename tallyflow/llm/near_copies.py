"""Near-duplicate documents with HyperMinHash sketches.

A document is its set of distinct five-word shingles.  Its sketch has one register for
each of 128 buckets of the hash space: the smallest hash of the bucket, stored as its
number of leading zeros and ten mantissa bits.  Documents that agree in a band of
registers are candidates.  Candidates whose estimated similarity, corrected for chance
agreement of registers, is far too low are dropped; the others are compared on their
full sets.  Documents with equal sets are compared once, as a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, saved, whole_text
from tallyflow.llm.components import connected_components
from tallyflow.llm.shingles import hash_shingles, hash_words, shingle_set, text_blocks

#: Documents are linked when they share so many percent of the union of their shingles.
SIMILAR_PERCENT = 75
BUCKET_BITS = 7
BUCKETS = 2 ** BUCKET_BITS
MANTISSA_BITS = 10
#: 32 bands of 4 registers miss a pair of similarity 0.75 once in 200,000 times.
BAND_REGISTERS = 4
#: Standard errors that an estimate may lie below the similarity asked for.
MARGIN = 4
#: Documents of a band whose registers are compared together with those of another block.
BLOCK_DOCUMENTS = 512
#: Shingles of the texts in such a block, on average; a block of long texts holds fewer of them.
BLOCK_SHINGLES = 1_000_000
#: Expected chance agreement of two registers, times 2 ** MANTISSA_BITS.
CHANCE = 0.169919487159739


def registers(smallest: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Compress the smallest hash of each bucket to leading zeros and mantissa.

    A bucket without a shingle copies the next filled one, marked with its distance, so
    that short texts agree in a band as often as long ones.
    """
    mantissa, exponent = np.frexp((smallest >> np.uint64(11)).astype(np.float64))
    code = ((53 - exponent) << MANTISSA_BITS) | ((mantissa * 2 - 1).clip(0) * 2 ** MANTISSA_BITS).astype(np.int64)
    at = np.where(filled, np.arange(BUCKETS), 2 * BUCKETS)
    at = np.concatenate([at, at + BUCKETS], axis=1)
    source = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :BUCKETS]
    copied = np.take_along_axis(code, source % BUCKETS, axis=1)
    return (copied + 31 * (source - np.arange(BUCKETS)) % 65536).astype(np.uint16)


def sketch_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Set size, set digest and registers of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                words = hash_words(data, offsets)
                shingles, counts = hash_shingles(words)
                smallest = np.zeros((last - first, BUCKETS), dtype=np.uint64)
                filled = np.zeros((last - first, BUCKETS), dtype=bool)
                sizes, digests = [], []
                for i, (start, n) in enumerate(zip(words.first.tolist(), counts.tolist())):
                    own = np.unique(shingles[start:start + n])
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    bucket = own >> np.uint64(64 - BUCKET_BITS)
                    at = np.flatnonzero(np.diff(bucket, prepend=np.uint64(BUCKETS)))
                    smallest[i, bucket[at]] = own[at] << np.uint64(BUCKET_BITS)
                    filled[i, bucket[at]] = True
                some = np.array(sizes) > 0
                codes = np.zeros((last - first, BUCKETS), dtype=np.uint16)
                if some.any():
                    codes[some] = registers(smallest[some], filled[some])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(first, last - first),
                    "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(digests, pa.binary()),
                    "registers": pa.array([row.tobytes() for row in codes], pa.binary())})

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text"))
            .mapInArrow(sketch, f"doc_id {id_type}, n_shingles long, set_id binary, registers binary"))


def band_keys(registers: Column) -> Column:
    """One key for each band: its number and registers (two bytes each), hashed."""
    size = 2 * BAND_REGISTERS
    return F.transform(F.sequence(F.lit(0), F.lit(BUCKETS // BAND_REGISTERS - 1)),
                       lambda band: F.xxhash64(band, F.substring(registers, band * size + 1, F.lit(size))))


def _similar(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """Whether sets may be similar enough, by their registers and sizes (shapes broadcast)."""
    n_one, n_other = n_one.astype(float), n_other.astype(float)
    ratio = n_one / n_other
    chance = CHANCE / 2 ** MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    estimate = ((one == other).mean(axis=-1) - chance) / (1 - chance)
    # Short texts fill few buckets, which makes their estimate less certain.
    asked = SIMILAR_PERCENT / 100
    error = np.sqrt(asked * (1 - asked) / np.minimum(BUCKETS, 1 + np.minimum(n_one, n_other) / 3))
    return ((estimate >= asked - MARGIN * error)
            & (100 * np.minimum(n_one, n_other) >= SIMILAR_PERCENT * np.maximum(n_one, n_other)))


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose registers agree often enough, once chance agreement is taken off."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = _similar(_matrix(batch.column("ra")), _matrix(batch.column("rb")),
                            batch.column("na").to_numpy(), batch.column("nb").to_numpy())
            yield batch.select(["a", "b", "band", "n"]).filter(pa.array(keep))

    id_type = pairs.schema["a"].dataType.simpleString()
    one, other = (sketches.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"n{k}"),
                                  F.col("registers").alias(f"r{k}")) for k in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(select, f"a {id_type}, b {id_type}, band long, n long")


def _joins_across(met: DataFrame, components: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join different components whose documents meet in a band.

    Only bands with several components are looked at.  Their documents are packed into blocks of
    bounded size.  Comparing the registers of two blocks tells which documents need their texts; the
    task that gets these confirms pairs on full sets, until the components concerned are joined.  So
    no table holds pairs of a band, and there are fewer links than documents.
    """
    placed = saved(met.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "number", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "bands")
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("most"),
                                        n_blocks.alias("n_blocks")).where("main != most").drop("most"))
    members = (placed.join(mixed, "band").join(sketches.select("doc_id", "registers"), "doc_id")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks")))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("band", "number", F.col("block").alias(f"{name}_block")).agg(
            F.collect_list(F.struct("doc_id", "component", "n_shingles", "registers")).alias(name))

    def near(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray, number: int) -> np.ndarray:
        # A pair that shares several bands is compared in the first of them.
        shared = (one == other).reshape(len(one), -1, BAND_REGISTERS).all(axis=2)
        return _similar(one, other, n_one, n_other) & (shared.argmax(axis=1) == number)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b = (batch.column(name).slice(k, 1).flatten() for name in ("one", "other"))
                of_a, n_a, of_b, n_b = (x.field(i).to_numpy(zero_copy_only=False) for x in (a, b) for i in (1, 2))
                ra, rb, number = _matrix(a.field(3)), _matrix(b.field(3)), batch.column("number")[k].as_py()
                used_a, used_b = np.zeros(len(ra), dtype=bool), np.zeros(len(rb), dtype=bool)
                for i in range(len(rb)):
                    found = (of_a != of_b[i]) & near(ra, rb[i], n_a, n_b[i:i + 1], number)
                    used_a |= found
                    used_b[i] = found.any()
                for side, used in ((a, used_a), (b, used_b)):
                    if used.any():
                        rows, at = side.filter(pa.array(used)), pa.array([k] * int(used.sum()))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(name).take(at) for name in place] + [rows.field(0), rows.field(1)],
                            names=[*place, "doc_id", "component"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                docs, number = batch.column("docs").slice(k, 1).flatten(), batch.column("number")[k].as_py()
                group, n = np.unique(docs.field(1).to_numpy(zero_copy_only=False), return_inverse=True)[1], docs.field(2).to_numpy()
                codes, sets, links = _matrix(docs.field(3)), {}, []
                for j in range(1, len(n)):
                    for i in np.flatnonzero((group[:j] != group[j]) & near(codes[:j], codes[j], n[:j], n[j:j + 1], number)):
                        if group[i] == group[j]:
                            continue
                        for doc in (i, j):
                            if doc not in sets:
                                sets[doc] = shingle_set(docs.field(4)[int(doc)].as_py())
                        if same_enough(sets[i], sets[j]):
                            links.append((i, j))
                            group[group == group[i]] = group[j]
                if links:
                    a, b = (docs.field(0).take(pa.array(side)) for side in zip(*links))
                    yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    id_type = sketches.schema["doc_id"].dataType.simpleString()
    place = ["band", "number", "one_block", "other_block"]
    needed = (blocks(members, "one").join(blocks(members.where("component != main"), "other"), ["band", "number"])
              .mapInArrow(select, f"band long, number int, one_block long, other_block long, doc_id {id_type}, component {id_type}"))
    return (needed.distinct().join(sketches.select("doc_id", "n_shingles", "registers"), "doc_id").join(texts, "doc_id")
            .groupBy(*place).agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "registers", "text")).alias("docs"))
            .select("number", "docs").mapInArrow(confirm, f"a {id_type}, b {id_type}"))


def same_enough(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets share enough of their union."""
    few, many = sorted((one, other), key=len)
    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
    both = np.count_nonzero(many[at] == few)
    return 100 * both >= SIMILAR_PERCENT * (len(few) + len(many) - both)


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` whose full shingle sets are similar enough.

    Pairs of a band are compared in blocks, so that a text is sent once for each block
    and not once for each pair.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, one, other = (batch.column(k).slice(row, 1).flatten() for k in ("pairs", "one", "other"))
                used = set(asked.field(0).to_pylist()) | set(asked.field(1).to_pylist())
                sets = {doc: shingle_set(text.as_py()) for docs in (one, other)
                        for doc, text in zip(docs.field(0).to_pylist(), docs.field(1)) if doc in used}
                keep = [same_enough(sets[a], sets[b]) for a, b in zip(asked.field(0).to_pylist(), asked.field(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([asked.field(0), asked.field(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def block(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.ceil(F.col("n") / BLOCK_DOCUMENTS))

    id_type = pairs.schema["a"].dataType.simpleString()
    placed = pairs.select("a", "b", "band", block("a").alias("block_a"), block("b").alias("block_b"))
    tasks = placed.groupBy("band", "block_a", "block_b").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    needed = placed.select("band", F.explode(F.array(
        F.struct(F.col("a").alias("doc_id"), F.col("block_a").alias("block")),
        F.struct(F.col("b").alias("doc_id"), F.col("block_b").alias("block")))).alias("x")).select("band", "x.*").distinct()
    packed = needed.join(texts, "doc_id").groupBy("band", "block").agg(F.collect_list(F.struct("doc_id", "text")).alias("docs"))
    return (tasks.join(packed.withColumnsRenamed({"block": "block_a", "docs": "one"}), ["band", "block_a"])
            .join(packed.withColumnsRenamed({"block": "block_b", "docs": "other"}), ["band", "block_b"])
            .select("pairs", "one", "other").mapInArrow(compare, f"a {id_type}, b {id_type}"))


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs whose documents are not in the same component yet."""
    one, other = (components.select(F.col("node").alias(k), F.col("component").alias(f"c{k}")) for k in ("a", "b"))
    return (pairs.join(one, "a", "left").join(other, "b", "left")
            .where(~F.col("ca").eqNullSafe(F.col("cb")) | F.col("ca").isNull()).select("a", "b", "band", "n"))


def near_copy_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links.  A null, empty or blank text
    is linked with nothing; rows that repeat an id share their component; rows with a null
    id are left without a component.  An empty table gives no rows.
    """
    sketches = saved(sketch_documents(docs, id_column, text_column), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    # Copies: documents with equal sets are represented by the smallest id.
    classes = saved(filled.groupBy("set_id").agg(F.min("doc_id").alias("first")), "classes")
    own = saved(filled.join(classes.select("first"), F.col("doc_id") == F.col("first"), "left_semi")
                .dropDuplicates(["doc_id"]), "sketches")
    banded = own.select("doc_id", "n_shingles", F.posexplode(band_keys(F.col("registers"))).alias("number", "band"))
    # Each member of a band is compared with the band's first document, never all with all.
    firsts = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = saved(banded.join(firsts, "band"), "bands")
    # Only the texts of documents that share a band with another one are looked at again.
    texts = saved(docs.select(F.col(id_column).alias("doc_id"), whole_text(F.col(text_column)).alias("text"))
                  .join(met.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    stars = saved(met.where("doc_id != a").groupBy("a", F.col("doc_id").alias("b"))
                  .agg(F.count("*").alias("bands"), F.min(F.struct("band", "n")).alias("band"))
                  .select("a", "b", "bands", "band.band", "band.n"), "pairs")
    # First with the one it shares most bands with; a pair already joined needs no other proof.
    # Ties go by id, so that every step that reads these pairs sees the same ones.
    closest = (stars.groupBy("b").agg(F.max(F.struct("bands", "a", "band", "n")).alias("x"))
               .select("x.a", "b", "x.band", "x.n"))
    links = saved(_confirmed(_estimated(closest, own), texts), "links")
    components = connected_components(links)
    links = saved(links.unionAll(_confirmed(_estimated(_apart(stars, components), own), texts)), "links")
    components = connected_components(links)
    # A link that no first document has shown joins two components that meet in a band.
    more = saved(_joins_across(met.select("band", "number", "doc_id", "n_shingles"), components, own, texts), "links")
    if not more.isEmpty():
        components = connected_components(links.unionAll(more))
    of_set = (classes.join(components, F.col("first") == F.col("node"), "left")
              .select("set_id", F.coalesce("component", "first").alias("component")))
    return sketches.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each component, that of the smallest id, with all columns.

    Rows without words stay; so do rows with a null id; rows that repeat an id stay together.
    """
    removed = (near_copy_components(docs, id_column, text_column).where("component_id != doc_id")
               .select(F.col("doc_id").alias(id_column)).distinct())
    return docs.join(removed, id_column, "left_anti")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents, of which training needs only one each."""
    return (near_copy_components(read_corpus_table(spark, folder, "documents"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
