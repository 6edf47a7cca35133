"""Stream readers.

Live sources (socket, message broker) and a file source that replays stored
tables with the same columns.  Downstream operators only see columns, so a
pipeline tested on replayed files runs unchanged on the live source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyflow.session import path_is_file


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or a single file) as they appear."""
    if path_is_file(spark, path):
        # A single file is streamed through a glob that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def socket_stream(spark: SparkSession, host: str = "127.0.0.1", port: int = 12345) -> DataFrame:
    """Text lines from a TCP socket with their arrival time: ``value``, ``timestamp``."""
    return (spark.readStream.format("socket").option("host", host).option("port", int(port))
            .option("includeTimestamp", True).load())


def kafka_stream(spark: SparkSession, servers: str = "127.0.0.1:9092",
                 topics: str = "lines,lines_backfill", starting_offsets: str = "latest") -> DataFrame:
    """Messages of the subscribed topics with the broker's columns.

    Consumed offsets live in the query checkpoint, so a restarted query
    resumes where it stopped; it fails when the broker no longer has them.  Needs the Kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())
