"""The patient topic, backed by Kafka or a folder of Parquet files.

Both backends return messages matching ``MESSAGE_SCHEMA`` and publish the ``payload`` column as keyless
UTF-8 messages, so jobs are backend-agnostic.
"""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    now,
    shiftleft,
    xxhash64,
)

from veilflow.config import ConfigError, required
from veilflow.functions.times import to_utc
from veilflow.storage import files

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = "message_id bigint, msg_partition bigint, msg_offset bigint, sent_at timestamp_ntz, value binary"

# A Kafka message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48


class Topic(ABC):
    name: str

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. A query with a new checkpoint starts from the earliest message."""

    @abstractmethod
    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    @abstractmethod
    def _write(self, values_df: DataFrame) -> None:
        """Write the binary ``value`` column to the topic."""

    def publish(self, payloads_df: DataFrame) -> int:
        """Publish one message per row and return the message count once the write succeeds."""
        observation = Observation()
        values_df = payloads_df.select(col("payload").cast("binary").alias("value"))
        self._write(values_df.observe(observation, count("*").alias("messages")))
        log.info("Published %d messages to %s", observation.get["messages"], self.name)
        return observation.get["messages"]


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. ``options`` are passed to Spark's connector, e.g. ``maxOffsetsPerTrigger``, ``minPartitions``."""

    name: str
    broker: str
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, Any]:
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.broker, **subscription, **self.options}

    def write_options(self) -> dict[str, Any]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages_from_kafka(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        return messages_from_kafka(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def _write(self, values_df: DataFrame) -> None:
        values_df.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by the Parquet folder at path ``name``.

    ``options`` are passed to Spark's file stream source, e.g. ``maxBytesPerTrigger``. Published messages have
    no partition or offset. Concurrent publishers are not supported.
    """

    name: str
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.name, MESSAGE_SCHEMA, **self.options)

    def replay(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.name)

    def _write(self, values_df: DataFrame) -> None:
        message_id = xxhash64(lit(uuid.uuid4().hex), monotonically_increasing_id())
        messages_df = values_df.select(
            message_id.alias("message_id"), to_utc(now()).alias("sent_at"), "value"
        )
        messages_df.write.mode("append").parquet(self.name)


def topic_from_config(config: Mapping[str, Any]) -> Topic:
    """Build a topic from ``{"format", "topic", "broker", "options"}``. The format defaults to ``kafka``."""
    name = required(config, "topic", "The topic")
    options = config.get("options", {})
    topic_format = config.get("format", "kafka")
    if topic_format == "kafka":
        return KafkaTopic(name, required(config, "broker", "A Kafka topic"), options)
    if topic_format == "parquet":
        return FolderTopic(name, options)
    raise ConfigError(f"Unknown topic format {topic_format!r}; known: kafka, parquet")


def messages_from_kafka(kafka_df: DataFrame) -> DataFrame:
    partition = col("partition").cast("long")
    return kafka_df.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("message_id"),
        partition.alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc(col("timestamp")).alias("sent_at"),
        "value",
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: Any
) -> DataFrame:
    """Stream a Parquet folder or file. Spark only accepts a single file as a glob pattern."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Nothing to stream at {path}")
    if files.is_file(spark, path):
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
