"""Log source backed by Kafka brokers. Requires Spark's Kafka connector on the classpath."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.model import PARTITION_COLS
from logflow.sources.tables import SCHEMAS

# The connector takes the partition assignment as a single JSON option, so its size must be capped.
MAX_PARTITIONS = 1_000_000

_BYTE_ARRAY_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
# The connector's timestampType value for producer-assigned timestamps.
_CREATE_TIME = 0


@dataclass(frozen=True)
class KafkaLog:
    """A live Kafka log. ``client_options`` are Kafka consumer properties, such as TLS settings."""

    spark: SparkSession
    brokers: str
    records_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)
    max_partitions: int = MAX_PARTITIONS

    ordered = True

    def bounds(self, topics: Sequence[str] | None) -> DataFrame:
        """Fetch offset bounds from the brokers, including those of empty partitions."""
        kafka = self.spark._jvm.org.apache.kafka
        deserializers = {
            "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
            "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
        }
        with closing(
            kafka.clients.consumer.KafkaConsumer(self._properties() | deserializers)
        ) as consumer:
            rows = fetch_broker_bounds(consumer, topics, kafka.common.TopicPartition)
        return self.spark.createDataFrame(rows, SCHEMAS["partition_bounds"])

    def stream(self, start_offsets_df: DataFrame) -> DataFrame:
        """Stream exactly the given partitions. Any added later are picked up by the next run."""
        options = self._options(start_offsets_df, "start_offset")
        if self.records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return to_log_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, ranges_df: DataFrame) -> DataFrame:
        """Read the records in ``[from_offset, until_offset)``, given one range per partition."""
        options = self._options(ranges_df, "from_offset")
        end_offsets = collect_offsets_by_topic(
            ranges_df, "until_offset", self.max_partitions
        )
        options["endingOffsets"] = json.dumps(end_offsets)
        return to_log_records(self.spark.read.format("kafka").options(**options).load())

    def _properties(self) -> dict[str, str]:
        return {**self.client_options, "bootstrap.servers": self.brokers}

    def _options(self, offsets_df: DataFrame, offset_col: str) -> dict[str, str]:
        offsets = collect_offsets_by_topic(offsets_df, offset_col, self.max_partitions)
        return {
            **{f"kafka.{name}": value for name, value in self._properties().items()},
            "assign": json.dumps(
                {
                    topic: list(partition_offsets)
                    for topic, partition_offsets in offsets.items()
                }
            ),
            "startingOffsets": json.dumps(offsets),
        }


def fetch_broker_bounds(
    consumer, topics: Sequence[str] | None, topic_partition_cls
) -> list[tuple]:
    """Fetch the earliest and latest offset of each partition of ``topics`` using a Kafka consumer."""
    topic_metadata = consumer.listTopics()
    topic_names = [
        name
        for name in (topic_metadata if topics is None else topics)
        if name in topic_metadata
    ]
    partitions = [
        topic_partition_cls(name, p.partition())
        for name in topic_names
        for p in topic_metadata[name]
    ]
    earliest = consumer.beginningOffsets(partitions)
    latest = consumer.endOffsets(partitions)
    return [(p.topic(), p.partition(), earliest[p], latest[p]) for p in partitions]


def collect_offsets_by_topic(
    offsets_df: DataFrame, offset_col: str, max_partitions: int
) -> dict[str, dict[int, int]]:
    """Collect offsets as ``{topic: {partition: offset}}``, the format the connector expects."""
    rows = (
        offsets_df.select(*PARTITION_COLS, offset_col)
        .limit(max_partitions + 1)
        .collect()
    )
    if len(rows) > max_partitions:
        raise ValueError(
            f"more than {max_partitions} partitions are assigned; raise max_partitions"
        )
    offsets: dict[str, dict[int, int]] = defaultdict(dict)
    for topic, partition_id, offset in sorted(rows):
        offsets[topic][partition_id] = offset
    return dict(offsets)


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    """Map the connector's columns to the log schema.

    A Kafka record has only one timestamp, so it is used as the append time regardless of its type.
    """
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.when(F.col("timestampType") == _CREATE_TIME, F.col("timestamp")).alias(
            "created_at"
        ),
        F.col("timestamp").alias("appended_at"),
    )
