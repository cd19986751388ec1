"""Individual pipeline steps, each run on a full table for inspection or benchmarking in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from veilflow import patients
from veilflow.functions import json_text
from veilflow.operators import envelopes, records
from veilflow.plans import publishing, synthetic
from veilflow.policy import Policy
from veilflow.sinks.json_files import write_json_lines
from veilflow.sinks.output_table import OutputTable
from veilflow.sources import locations
from veilflow.sources.dataset import Dataset
from veilflow.sources.topic import FolderTopic
from veilflow.storage.workspace import new_folder
from veilflow.streaming.consumer import load_new_messages


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table from the earliest message and return it with decoded payloads."""
    output = OutputTable.local(new_folder(spark, "archive"))
    output.append(
        Dataset(spark, data_dir).topic().stream(spark), drain=True
    ).awaitTermination()
    return (
        output.read(spark)
        .withColumn("payload", json_text.decode_payload(col("value")))
        .drop("value")
    )


def load_remote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the output table using a remote target, with the checkpoint in a sibling directory."""
    output = OutputTable.from_config(
        {"target": "remote", "remote_path": f"{new_folder(spark, 'remote')}/patients"}
    )
    load_new_messages(spark, Dataset(spark, data_dir).topic(), Policy.load(), output)
    return output.read(spark)


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string."""
    messages_df = Dataset(spark, data_dir).table("topic_messages")
    return messages_df.select(
        "message_id", json_text.decode_payload(col("value")).alias("payload")
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each exported record to JSON."""
    return (
        Dataset(spark, data_dir)
        .records()
        .select("record_id", patients.record_to_json().alias("payload"))
    )


def flatten_lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the ``result`` struct of each lookup response into columns."""
    schema = StructType.fromDDL(
        "result struct<postcode: string, country: string, admin_district: string>"
    )
    responses_df = Dataset(spark, data_dir).table("location_responses")
    parsed_df = records.with_column_evaluated_once(
        responses_df,
        "result",
        json_text.parse_json_strict(col("body"), schema)["result"],
    )
    return records.flatten_struct(parsed_df.select("lookup_id", "result"), "result")


def answered_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract country, city and postcode from each lookup response with status 200."""
    return locations.parse_locations(
        Dataset(spark, data_dir).table("location_responses")
    )


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported records that have both an ID and a name."""
    return patients.filter_complete(Dataset(spark, data_dir).records())


def common_disease_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported records whose disease exactly matches one of the five common diseases."""
    return records.filter_in_list(
        Dataset(spark, data_dir).records(), "disease", patients.COMMON_DISEASES
    )


def regions_of_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's city and mapped region."""
    return _apply_standard_transform(spark, data_dir, "Region").select(
        "record_id", "city", "region"
    )


def masked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's masked name. Null names are masked too."""
    return _apply_standard_transform(spark, data_dir, "PatientName").select(
        "record_id", "patient_name"
    )


def shortened_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's truncated postcode."""
    return _apply_standard_transform(spark, data_dir, "PostCode").select(
        "record_id", "post_code"
    )


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each usable document version into one JSON string per element."""
    unwrapped_df = envelopes.unwrap_envelopes(
        Dataset(spark, data_dir).table("store_documents")
    )
    return envelopes.explode_elements(unwrapped_df, "version_id")


def generated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic patient per location lookup."""
    responses_df = Dataset(spark, data_dir).table("location_responses")
    return synthetic.generate_patients(
        locations.parse_eligible_locations(responses_df), responses_df.count()
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the masked records as JSON Lines and read them back."""
    folder = new_folder(spark, "lines")
    export_df = patients.select_json_fields(
        patients.masked(Dataset(spark, data_dir).records())
    )
    write_json_lines(export_df, folder)
    return spark.read.schema(export_df.schema).json(folder)


def count_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exported records and return the reported message count and the actual count on the topic."""
    topic = FolderTopic(new_folder(spark, "topic"))
    n_reported = publishing.publish_records(Dataset(spark, data_dir).records(), topic)
    return topic.replay(spark).agg(
        lit(n_reported).cast("long").alias("n_reported"), count("*").alias("n_on_topic")
    )


def _apply_standard_transform(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    return patients.apply_chain(
        Dataset(spark, data_dir).records(), patients.load_standard_chain().only(field)
    )
