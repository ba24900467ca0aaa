"""Tests for the Kafka source using a stubbed connector and client; no broker is required."""

import json
from collections import namedtuple
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from logflow.model import Scope
from logflow.sources.kafka import KafkaLog, fetch_broker_bounds
from logflow.sources.offset_store import OffsetStore
from logflow.streaming.consumer import Consumer
from tests.support import START_TIME, rows

FETCHED_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, timestamp TIMESTAMP,"
    " timestampType INT"
)
FETCHED_ROWS = [
    (b"k", b"\xff", "a", 0, 25, START_TIME, 0),
    (None, None, "b", 1, 2**33, START_TIME, 1),
]
EXPECTED_LOG_ROWS = [
    ("a", 0, 25, b"k", b"\xff", START_TIME, START_TIME),
    ("b", 1, 2**33, None, None, None, START_TIME),
]


@pytest.fixture
def connector(spark, tmp_path, monkeypatch):
    """Stub the Kafka connector to return ``FETCHED_ROWS`` and capture the options passed to it."""
    path = str(tmp_path / "fetched")
    captured_options = {}
    spark.createDataFrame(FETCHED_ROWS, FETCHED_SCHEMA).write.parquet(path)

    def fake_format(reader, format_name):
        def capture_options(**options):
            captured_options.update(options, format=format_name)
            return SimpleNamespace(
                load=lambda: reader.schema(FETCHED_SCHEMA).parquet(path)
            )

        return SimpleNamespace(options=capture_options)

    monkeypatch.setattr(DataStreamReader, "format", fake_format)
    monkeypatch.setattr(DataFrameReader, "format", fake_format)
    return captured_options


def test_consumer_assigns_and_seeks_each_partition(spark, connector, tmp_path):
    schema = "topic STRING, partition_id LONG, start_offset LONG"
    start_offsets_df = spark.createDataFrame(
        [("b", 1, 2**33), ("a", 0, 25), ("a", 3, 7)], schema
    )
    source = KafkaLog(spark, "broker.invalid:9092", 1000, {"security.protocol": "SSL"})
    store = OffsetStore(spark, str(tmp_path / "store"))
    scope = Scope("g")
    consumed_rows = []
    Consumer(
        source,
        store,
        scope,
        start_offsets_df,
        lambda records, _: consumed_rows.extend(rows(records)),
    ).catch_up()

    assert consumed_rows == EXPECTED_LOG_ROWS
    assert rows(store.saved(scope)) == [("a", 0, 26), ("a", 3, 7), ("b", 1, 2**33 + 1)]
    assert json.loads(connector.pop("assign")) == {"a": [0, 3], "b": [1]}
    offsets = json.loads(connector.pop("startingOffsets"))
    assert offsets == {"a": {"0": 25, "3": 7}, "b": {"1": 2**33}}
    assert connector == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "maxOffsetsPerTrigger": "1000",
    }


def test_range_read_sets_starting_and_ending_offsets(spark, connector):
    ranges_df = spark.createDataFrame(
        [("a", 0, 25, 30)],
        "topic STRING, partition_id LONG, from_offset LONG, until_offset LONG",
    )
    assert (
        rows(KafkaLog(spark, "broker.invalid:9092").read(ranges_df))
        == EXPECTED_LOG_ROWS
    )
    assert json.loads(connector["startingOffsets"]) == {"a": {"0": 25}}
    assert json.loads(connector["endingOffsets"]) == {"a": {"0": 30}}


class _Partition(namedtuple("_Partition", "name number")):
    def topic(self):
        return self.name

    def partition(self):
        return self.number


def test_bounds_include_empty_partitions_and_skip_unknown_topics():
    bounds = {
        _Partition("a", 0): (5, 9),
        _Partition("a", 1): (0, 0),
        _Partition("b", 0): (1, 2),
    }
    client = SimpleNamespace(
        listTopics=lambda: {
            topic: [p for p in bounds if p.name == topic] for topic in "ab"
        },
        beginningOffsets=lambda partitions: {p: bounds[p][0] for p in partitions},
        endOffsets=lambda partitions: {p: bounds[p][1] for p in partitions},
    )
    assert fetch_broker_bounds(client, ["a", "unknown"], _Partition) == [
        ("a", 0, 5, 9),
        ("a", 1, 0, 0),
    ]
    assert len(fetch_broker_bounds(client, None, _Partition)) == 3
