"""Jobs that move records between tables, files, the document store and the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, size

from veilflow import patients
from veilflow.operators.envelopes import RECORD_PATH, NESTED_RECORD_PATH
from veilflow.plans import publishing, synthetic, unpacking, uploading
from veilflow.policy import Policy
from veilflow.sinks.json_files import write_array_files
from veilflow.sources import locations
from veilflow.sources.array_files import read_exported_arrays
from veilflow.sources.dataset import Dataset
from veilflow.sources.tables import read_table
from veilflow.sources.topic import FolderTopic
from veilflow.storage.workspace import new_folder

_PATIENTS_PER_LOOKUP = 10


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported records to a topic, and return each payload with its field count and decoded values."""
    records = Dataset(spark, data_dir).records()
    topic = FolderTopic(new_folder(spark, "topic"))
    publishing.publish_records(records, topic)
    payloads = topic.replay(spark).select(col("value").cast("string").alias("payload"))
    fields = col("fields")
    values = [
        fields[field].cast(records.schema[name].dataType).alias(name)
        for name, field in patients.COLUMN_TO_FIELD.items()
    ]
    decoded = payloads.withColumn("fields", from_json("payload", "map<string, string>"))
    return decoded.select("payload", size(fields).alias("n_fields"), *values)


def wrap_record_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each export batch into envelopes of up to 100 records for the document store."""
    return uploading.build_record_envelopes(Dataset(spark, data_dir).records())


def unwrap_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from every stored version, handling both single- and double-wrapped envelopes."""
    versions = Dataset(spark, data_dir).table("store_documents")
    paths = (RECORD_PATH, NESTED_RECORD_PATH)
    return unpacking.extract_version_records(
        versions, paths, Policy.load(), new_folder(spark, "unusable")
    )


def document_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the masked inserts, updates and deletes between successive versions of each document."""
    path = new_folder(spark, "changes")
    unpacking.write_change_feed(
        Dataset(spark, data_dir).table("store_documents"), Policy.load(), path
    )
    return read_table(spark, path)


def export_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the masked records as JSON array files partitioned by region, and read them back."""
    folder = new_folder(spark, "export")
    exported = patients.select_json_fields(
        patients.masked(Dataset(spark, data_dir).table("patient_records"))
    )
    write_array_files(exported, folder, split_by="Region")
    return read_exported_arrays(spark, folder, exported.schema)


def eligible_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations in England or Wales from the lookup responses."""
    return locations.parse_eligible_locations(
        Dataset(spark, data_dir).table("location_responses")
    )


def assign_random_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each exported record's location with a random eligible location."""
    return synthetic.relocate(
        Dataset(spark, data_dir).records(), eligible_locations(spark, data_dir)
    )


def generate_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten synthetic patients per location lookup, write them as JSON array files and read them back."""
    n_patients = (
        _PATIENTS_PER_LOOKUP
        * Dataset(spark, data_dir).table("location_responses").count()
    )
    return synthetic.generate_files(
        eligible_locations(spark, data_dir), new_folder(spark, "generated"), n_patients
    )
