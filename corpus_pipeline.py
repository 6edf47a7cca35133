"""From raw documents to token ids for training, in stages that can be run one by one.

Each stage takes the documents that the one before has kept, and its result is written as
Parquet before the next one reads it, so a lost executor or a failed stage never costs more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.benchmark_index import drop_contaminated
from tallyflow.llm.bpe import encode_texts
from tallyflow.llm.common import read_corpus_table, saved
from tallyflow.llm.near_copies import drop_near_copies
from tallyflow.llm.passages import remove_passages
from tallyflow.llm.quality import keep_quality


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_quality(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds already."""
    return remove_passages(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text of the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts; the rank file lies in the folder ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
