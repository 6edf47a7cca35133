"""Readers of in-memory records and live sources; no connection is made."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tallyflow.sources import schemas
from tallyflow.sources.tables import bind_schema, records_to_table
from tallyflow.streaming.sources import kafka_stream, socket_stream


def test_records_become_a_typed_table(spark):
    people = records_to_table(spark, [("Ann", 20), ("Bo", None)], schemas.PERSONS)
    assert people.schema == schemas.PERSONS and people.where("age = 20").collect() == [("Ann", 20)]
    swapped = people.select("age", "name")
    assert bind_schema(swapped, schemas.PERSONS).columns == ["name", "age"]
    assert bind_schema(people.select("name"), schemas.PERSONS).collect() == [("Ann", None), ("Bo", None)]
    with pytest.raises(AnalysisException):
        bind_schema(people.selectExpr("name", "'20' AS age"), schemas.PERSONS).collect()


def test_socket_lines_carry_their_arrival_time(spark):
    lines = socket_stream(spark, "127.0.0.1", 12345)
    assert lines.isStreaming and lines.dtypes == [("value", "string"), ("timestamp", "timestamp")]


def test_kafka_options():
    seen = {}

    class Reader:
        def format(self, name):
            seen["format"] = name
            return self

        def option(self, key, value):
            seen[key] = value
            return self

        def load(self):
            return seen

    options = kafka_stream(SimpleNamespace(readStream=Reader()), "broker:9092", "a,b", "earliest")
    assert options["format"] == "kafka" and options["subscribe"] == "a,b" and options["startingOffsets"] == "earliest"
    # Messages that the broker no longer has must fail the job, not vanish from it.
    assert options.get("failOnDataLoss", "true") == "true"
