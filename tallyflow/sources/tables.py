"""Batch readers for Parquet tables, text files and in-memory records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyflow.session import table_path
from tallyflow.sources import schemas


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers only
    pay for the columns they select.
    """
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_text_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: ``line`` (and ``file_name``)."""
    df = spark.read.schema(schemas.TEXT_LINES).text(path)
    df = df.withColumnRenamed("value", "line")
    if with_file:
        from pyspark.sql import functions as F
        df = df.withColumn("file_name", F.col("_metadata.file_path"))
    return df


def records_to_table(spark: SparkSession, records: Iterable[tuple | dict],
                     schema: T.StructType) -> DataFrame:
    """Distribute in-memory records as a table with a fixed schema."""
    return spark.createDataFrame(list(records), schema=schema)


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a table to a record schema by column name and type.

    Columns are reordered and up-cast to the schema, and missing ones are null;
    a lossy cast is an analysis error.
    """
    return df.to(schema)
