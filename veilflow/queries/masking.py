"""Batch parsing and masking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilflow import patients
from veilflow.operators.chain import TransformChain
from veilflow.operators.mappings import rollup_by_table
from veilflow.policy import POLICY_FOLDER, Policy
from veilflow.sources.dataset import Dataset
from veilflow.storage.workspace import materialize
from veilflow.streaming import quarantine


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's id and parsed record, with nulls where the payload is malformed."""
    return Policy.load().parse(
        Dataset(spark, data_dir).table("topic_messages"), "message_id"
    )


def deidentify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify the whole topic in batch, returning the rows that the streaming consumer would append."""
    return Policy.load().deidentify(Dataset(spark, data_dir).topic().replay(spark))


def recover_quoted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and mask the records that the consumer rejects only because a publisher quoted the id."""
    policy = Policy.load()
    messages = Dataset(spark, data_dir).table("topic_messages")
    return quarantine.recover_quoted_ids(
        policy.judge(messages, "message_id", "value"), policy
    )


def deidentify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the complete exported records with the same transform chain as the stream, and materialize the result."""
    masked = patients.masked(Dataset(spark, data_dir).records())
    return materialize(masked.select(*patients.MASKED_COLUMNS), "masked")


def configured_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every exported record with a stricter transform chain that also hides the city and generalizes diseases."""
    chain = TransformChain.load(POLICY_FOLDER / "coarse.json")
    return patients.apply_chain(_load_records_without_metadata(spark, data_dir), chain)


def custom_pseudonym_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the records and replace each id with a keyed pseudonym, using a custom transform plugged into the chain."""
    chain = TransformChain.load(POLICY_FOLDER / "pseudonymous.json")
    return patients.masked(_load_records_without_metadata(spark, data_dir), chain)


def clean_and_deidentify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records before masking so that no full postcode or free-text note leaks, and materialize the result."""
    chain = TransformChain.load(POLICY_FOLDER / "repairing.json")
    return materialize(
        patients.apply_chain(_load_records_without_metadata(spark, data_dir), chain),
        "repaired",
    )


def rollup_large_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's region in the mapping table, and flag whether its city is listed there."""
    dataset = Dataset(spark, data_dir)
    cities = dataset.records().select("record_id", "city")
    return rollup_by_table(
        cities,
        "region",
        dataset.table("region_lists"),
        "city",
        "Unassigned",
        "is_listed",
    )


def _load_records_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).records().drop("batch_id", "recorded_at")
