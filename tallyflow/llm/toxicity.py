"""Toxicity scores from a bag of subwords.

Every word stands for itself and its character n-grams.  Each of these subwords has a
small vector; a text is the average vector of its subwords, and a linear softmax on top
gives the score.  Vectors and softmax are trained together.  Misspelled insults share
most n-grams with the words seen in training, and so their vectors.

Long texts would drown a few insults in an average over all words.  The bag therefore
holds only subwords whose frequency differs between the classes of the training rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.common import read_corpus_table, whole_text

#: Labelled texts of each class that the model is trained on, at most.
TRAINING_ROWS = 1500
FOLDS = 5
NGRAMS = (3, 4, 5)
BUCKETS = 2 ** 20
DIMENSIONS = 8
#: Standard errors by which a subword's frequencies must differ between the classes.
LEAST_DIFFERENCE = 3.5
ROUNDS = 150
WORD = re.compile(r"[^\W_]+")


#: Words whose subwords are remembered.
KNOWN_WORDS = 200_000


def subwords(word: str) -> list[int]:
    """Buckets of a word and of its character n-grams, with marks for its ends; some may repeat."""
    marked = f"<{word}>".encode()
    # Where characters begin, so that n-grams are cut from the bytes.
    at = range(len(marked)) if word.isascii() else [i for i, byte in enumerate(marked) if byte & 0xC0 != 0x80]
    at = [*at, len(marked)]
    return [crc32(marked) % BUCKETS, *[crc32(marked[i:j]) % BUCKETS for n in NGRAMS for i, j in zip(at, at[n:])]]


def text_bags(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct subword buckets of each text."""
    known = lru_cache(maxsize=KNOWN_WORDS)(subwords)
    return [np.array(sorted(set().union(*map(known, set(WORD.findall(text.lower()))))), dtype=np.int32) for text in texts]


class SubwordModel(NamedTuple):
    buckets: np.ndarray   # sorted buckets of the bag
    vectors: np.ndarray   # one row for each bucket
    weights: np.ndarray   # dimensions x 2 classes
    bias: np.ndarray

    def scorer(self) -> Callable[[str], float]:
        """A function that gives the probability of the toxic class for a text.

        Of the subwords of a word it remembers only the rows of those that the model knows, few or none.
        """
        rows = {bucket: row for row, bucket in enumerate(self.buckets.tolist())}
        inside = frozenset(rows)
        known = lru_cache(maxsize=KNOWN_WORDS)(lambda word: tuple(map(rows.get, inside.intersection(subwords(word)))))

        def score(text: str) -> float:
            at = sorted(set().union(*map(known, set(WORD.findall(text.lower())))))
            mean = self.vectors[at].mean(axis=0) if at else np.zeros(self.vectors.shape[1])
            logits = mean @ self.weights + self.bias
            return float(1 / (1 + np.exp(np.clip(logits[0] - logits[1], -50, 50))))

        return score

    def score(self, text: str) -> float:
        """Probability of the toxic class."""
        return self.scorer()(text)


def train_model(texts: list[str], toxic: list[int], rounds: int = ROUNDS) -> SubwordModel:
    """Fit vectors and softmax by full-batch gradient descent with adaptive steps."""
    y = np.array(toxic, dtype=np.int64)
    bags = text_bags(texts)
    seen = np.stack([np.bincount(np.concatenate([b for b, t in zip(bags, y) if t == k] or [np.zeros(0, np.int32)]),
                                 minlength=BUCKETS) for k in (0, 1)]).astype(float)
    totals = np.array([[max(1, np.sum(y == k))] for k in (0, 1)])
    share = (seen + 0.5) / (totals + 1)
    error = np.sqrt((share * (1 - share) / totals).clip(1e-12).sum(axis=0))
    buckets = np.flatnonzero((np.abs(share[1] - share[0]) / error > LEAST_DIFFERENCE) & (seen.sum(axis=0) >= 5))
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, (len(buckets), DIMENSIONS))
    # Before anything is learnt, and for texts without known subwords, the rarer class is less likely.
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, 2)), np.log([np.sum(y == 0) + 1.5, np.sum(y == 1) + 0.5])
    if not len(texts) or not len(buckets):
        return SubwordModel(buckets, vectors, weights, bias)
    inside = [np.searchsorted(buckets, np.intersect1d(b, buckets, assume_unique=True)) for b in bags]
    rows = np.repeat(np.arange(len(bags)), [len(b) for b in inside])
    columns = np.concatenate(inside)
    part = 1 / np.maximum(np.bincount(rows, minlength=len(bags)), 1)
    balance = (0.5 / totals[:, 0])[y]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, weights, bias)]
    order = np.argsort(columns, kind="stable")
    edges = np.flatnonzero(np.diff(columns[order], prepend=-1))
    filled = np.flatnonzero(part[np.arange(len(bags))] * np.bincount(rows, minlength=len(bags)) > 0)
    row_edges = np.searchsorted(rows, filled)
    for step in range(1, rounds + 1):
        mean = np.zeros((len(bags), DIMENSIONS))
        mean[filled] = np.add.reduceat(vectors[columns], row_edges) * part[filled, None]
        logits = mean @ weights + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        p *= balance[:, None]
        of_mean = (p @ weights.T) * part[:, None]
        of_vectors = np.zeros_like(vectors)
        of_vectors[columns[order][edges]] = np.add.reduceat(of_mean[rows[order]], edges)
        for (m, v), value, gradient in zip(state, (vectors, weights, bias), (
                of_vectors + 1e-7 * vectors, mean.T @ p + 1e-5 * weights, p.sum(axis=0))):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            value -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return SubwordModel(buckets, vectors, weights, bias)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by a checksum of its id is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], list[int]]:
    """Up to ``rows`` labelled texts of each class outside the held-out fold, spread over all ids."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    texts, toxic = [], []
    for kind in (0, 1):
        some = chosen.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        found = docs.select("doc_id", whole_text(F.col("text")).alias("text")).join(F.broadcast(some), "doc_id").collect()
        for row in sorted(found, key=lambda row: (row.doc_id, row.text)):
            texts.append(row.text)
            toxic.append(kind)
    return texts, toxic


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    The score depends on the text alone; null and empty texts get the score of an empty
    bag.  Repeated rows are scored alike; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most BUCKETS vectors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic = shared.value.scorer()
        for batch in batches:
            scores = pa.array([toxic(text.as_py()) for text in batch.column(2)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", held_out(F.col("doc_id")), whole_text(F.col("text")))
            .mapInArrow(score, f"doc_id {id_type}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from the labelled ones."""
    docs = read_corpus_table(spark, folder, "documents")
    return score_toxicity(docs, train_model(*training_rows(docs, read_corpus_table(spark, folder, "labels"))))
