"""Data quality reports for incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilflow import patients
from veilflow.policy import Policy
from veilflow.quality import documents, fields, identity, messages, places
from veilflow.sources.dataset import Dataset
from veilflow.sources.locations import parse_locations


def daily_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of loaded, rejected (by reason), duplicate and new-patient messages."""
    return messages.daily_intake(
        Dataset(spark, data_dir).table("topic_messages"), Policy.load()
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types on the topic, with when each was first and last seen."""
    return messages.schema_drift(
        Dataset(spark, data_dir).table("topic_messages"), Policy.load()
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and late messages for each topic partition."""
    return messages.partition_audit(Dataset(spark, data_dir).table("topic_messages"))


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payload totals and approximate size percentiles."""
    return messages.message_sizes(Dataset(spark, data_dir).table("topic_messages"))


def document_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result the next run would get when fetching each stored document."""
    return documents.build_fetch_report(
        Dataset(spark, data_dir).table("store_documents"), Policy.load()
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the array files, document store and topic for each patient."""
    source_dfs = map(
        Dataset(spark, data_dir).table,
        ["array_files", "store_documents", "topic_messages"],
    )
    return documents.reconcile(*source_dfs, Policy.load())


def profile_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five record fields for completeness and identifiability."""
    return fields.profile_fields(Dataset(spark, data_dir).records())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs, cities and postcodes that each occur in at least 0.5% of exported records."""
    return fields.find_frequent_values(
        Dataset(spark, data_dir).records(), ["patient_id", "city", "post_code"]
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct patient counts per region."""
    return fields.estimate_distinct_patients(
        patients.masked(Dataset(spark, data_dir).records())
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten masked records per region and day for manual review."""
    return fields.stratified_sample(patients.masked(Dataset(spark, data_dir).records()))


def unmapped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city spellings missing from all region lists and suggest a likely match for each."""
    dataset = Dataset(spark, data_dir)
    return places.find_unmapped_cities(dataset.records(), dataset.table("region_lists"))


def rollup_to_top_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city to its root label in the region hierarchy, flagging paths that reach a cycle."""
    dataset = Dataset(spark, data_dir)
    return places.resolve_city_root_labels(
        dataset.records(), dataset.table("region_lists")
    )


def validate_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each record's postcode exists in the lookup and matches its city."""
    dataset = Dataset(spark, data_dir)
    return places.validate_postcodes(
        dataset.records(), parse_locations(dataset.table("location_responses"))
    )


def conflicting_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs associated with more than one name."""
    return identity.find_conflicting_ids(Dataset(spark, data_dir).records())


def similar_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patient IDs with the same postcode and a fuzzy name match."""
    return identity.find_similar_pairs(Dataset(spark, data_dir).records())


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that likely belong to the same person."""
    return identity.cluster_identities(Dataset(spark, data_dir).records())
