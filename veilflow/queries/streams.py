"""Streaming jobs, each run until all available topic messages are processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.sources.dataset import Dataset
from veilflow.sources.locations import parse_eligible_locations
from veilflow.sources.tables import read_table
from veilflow.storage.workspace import new_folder
from veilflow.streaming import (
    consumer,
    monitoring,
    opt_outs,
    quarantine,
    records,
    threshold,
)


def deidentify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the output table, with one masked row per accepted message."""
    output = OutputTable.local(new_folder(spark, "stream"))
    consumer.load_new_messages(
        spark, Dataset(spark, data_dir).topic(), Policy.load(), output
    )
    return output.read(spark)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic position, rejection reason and size of each quarantined message."""
    path = new_folder(spark, "quarantine")
    _run_stream_to_completion(
        spark, data_dir, quarantine.start_quarantining_consumer, quarantine_path=path
    )
    return read_table(spark, path).drop("value")


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted records and return one masked row for each."""
    return _run_stream_to_completion(
        spark, data_dir, records.start_distinct_records
    ).read(spark)


def stream_current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest masked record and message count for each patient."""
    return _run_stream_to_completion(
        spark, data_dir, records.start_current_patients
    ).read(spark)


def stream_fill_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked messages with missing cities filled in from the postcode lookup."""
    locations_df = parse_eligible_locations(
        Dataset(spark, data_dir).table("location_responses")
    )
    return _run_stream_to_completion(
        spark, data_dir, consumer.start_city_filling_consumer, locations=locations_df
    ).read(spark)


def stream_daily_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and patients by day, region and disease."""
    return _run_stream_to_completion(
        spark, data_dir, monitoring.start_daily_counts
    ).read(spark)


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least ten messages and a rejection rate above 20%."""
    return monitoring.read_alerts(
        spark,
        _run_stream_to_completion(spark, data_dir, monitoring.start_reject_alerts),
    )


def stream_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition's messages, splitting on gaps longer than ten minutes."""
    return monitoring.read_bursts(
        spark, _run_stream_to_completion(spark, data_dir, monitoring.start_bursts)
    )


def stream_opt_out_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted messages sent in the week after the patient's opt-out request."""
    opt_outs_df = Dataset(spark, data_dir).stream("opt_outs")
    return _run_stream_to_completion(
        spark, data_dir, opt_outs.start_opt_out_matches, opt_outs=opt_outs_df
    ).read(spark)


def stream_without_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the output table, excluding patients who have opted out."""
    opt_outs_df = Dataset(spark, data_dir).table("opt_outs")
    return _run_stream_to_completion(
        spark, data_dir, opt_outs.start_consumer_without_opt_outs, excluded=opt_outs_df
    ).read(spark)


def stream_threshold_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masked messages whose city and truncated postcode are shared by at least five patients."""
    return _run_stream_to_completion(
        spark, data_dir, threshold.start_threshold_release
    ).read(spark)


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery], **inputs
) -> OutputTable:
    output = OutputTable.local(new_folder(spark, "stream"))
    messages_df = Dataset(spark, data_dir).stream("topic_messages")
    start(
        messages_df, policy=Policy.load(), output=output, drain=True, **inputs
    ).awaitTermination()
    return output
