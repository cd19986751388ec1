from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import IntegerType, StructField, StructType

from tests.helpers import row_multiset, make_messages_df, record
from veilflow.config import ConfigError
from veilflow.sinks.output_table import CheckpointMismatch, OutputTable
from veilflow.sources.topic import (
    MESSAGE_SCHEMA,
    FolderTopic,
    messages_from_kafka,
    topic_from_config,
)
from veilflow.streaming.consumer import load_new_messages, start_consumer


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def output(tmp_path):
    return OutputTable.local(str(tmp_path))


def send(spark, topic, *records):
    make_messages_df(spark, records).write.mode("append").parquet(topic.name)


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_consumer_runs_until_stopped(spark, policy, topic, tmp_path, interval):
    output = OutputTable.from_config({"base_dir": str(tmp_path), "interval": interval})
    send(spark, topic, record(1))
    query = start_consumer(topic.stream(spark), policy, output)
    try:
        query.processAllAvailable()
        send(spark, topic, record(2))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert row_multiset(output.read(spark).select("PatientId")) == row_multiset(
        [(1,), (2,)]
    )


def test_appends_each_message_exactly_once_across_restarts(
    spark, policy, topic, output
):
    send(spark, topic, record(1), record(1))
    load_new_messages(spark, topic, policy, output, load_run=1)

    send(spark, topic, record(1), record(2), record(3))
    failing_expr = when(col("message_id") == 2, raise_error("made-up crash")).otherwise(
        col("value")
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_consumer(
            topic.stream(spark).withColumn("value", failing_expr),
            policy,
            output,
            True,
            2,
        ).awaitTermination()
    assert output.read(spark).count() == 2

    load_new_messages(spark, topic, policy, output, load_run=2)
    stored_files = sorted(Path(output.path).rglob("*"))
    load_new_messages(spark, topic, policy, output, load_run=3)
    assert sorted(Path(output.path).rglob("*")) == stored_files
    assert row_multiset(
        output.read(spark).select("PatientId", "load_run")
    ) == row_multiset([(1, 1), (1, 1), (1, 2), (2, 2), (3, 2)])


def test_rejects_mismatched_table_and_checkpoint(
    spark, policy, topic, output, tmp_path
):
    send(spark, topic, record())
    load_new_messages(spark, topic, policy, output)
    for mismatched_output in (
        replace(output, checkpoint=f"{tmp_path}/new"),
        replace(output, path=f"{tmp_path}/new"),
    ):
        with pytest.raises(CheckpointMismatch):
            load_new_messages(spark, topic, policy, mismatched_output)


def test_schema_evolution_leaves_new_field_null_in_existing_rows(
    spark, policy, topic, output
):
    send(spark, topic, record(1, Age=30))
    load_new_messages(spark, topic, policy, output)
    send(spark, topic, record(2, Age=40), record(3, Age="50"))
    updated_policy = replace(
        policy, schema=StructType([*policy.schema, StructField("Age", IntegerType())])
    )
    load_new_messages(spark, topic, updated_policy, output)
    assert row_multiset(output.read(spark).select("PatientId", "Age")) == row_multiset(
        [(1, None), (2, 40), (3, None)]
    )


def test_output_config_resolves_table_and_checkpoint_paths():
    assert OutputTable.from_config({"base_dir": "/base/"}) == OutputTable(
        "/base/patients", "/base/checkpoints/patients"
    )
    remote_output = OutputTable.from_config(
        {"target": "remote", "remote_path": "hdfs://host/t/", "format": "delta"}
    )
    assert remote_output == OutputTable(
        "hdfs://host/t", "hdfs://host/t_checkpoints", "delta"
    )


@pytest.mark.parametrize(
    "config",
    [
        {"target": "moon"},
        {"target": "remote"},
        {},
        {"base_dir": "/base", "format": "csv"},
    ],
)
def test_rejects_invalid_output_config(config):
    with pytest.raises(ConfigError):
        OutputTable.from_config(config)


def test_reads_kafka_topic_from_earliest_offset():
    kafka_topic = topic_from_config(
        {"broker": "host:9092", "topic": "patients", "options": {"minPartitions": 64}}
    )
    common_options = {"kafka.bootstrap.servers": "host:9092", "minPartitions": 64}
    assert kafka_topic.read_options() == common_options | {
        "subscribe": "patients",
        "startingOffsets": "earliest",
    }
    assert kafka_topic.write_options() == common_options | {"topic": "patients"}


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark):
    sent_at = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
    records = spark.createDataFrame(
        [(b"x", 2, 5, sent_at)],
        "value binary, partition int, offset long, timestamp timestamp",
    )
    messages = messages_from_kafka(records)
    assert messages.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert row_multiset(messages) == row_multiset(
        [(2 * 2**48 + 5, 2, 5, sent_at.replace(tzinfo=None), b"x")]
    )
