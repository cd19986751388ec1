"""Raw input dataset: a folder with one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from veilflow.sources.topic import MESSAGE_SCHEMA, FolderTopic, stream_parquet

SCHEMAS = {
    "patient_records": (
        "record_id bigint, batch_id bigint, recorded_at timestamp_ntz, patient_id bigint, "
        "patient_name string, city string, post_code string, disease string"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "array_files": "file_id bigint, file_name string, saved_at timestamp_ntz, content string",
    "store_documents": "version_id bigint, doc_id string, stored_at timestamp_ntz, status int, body string",
    "post_responses": "response_id bigint, file_id bigint, status int, body string",
    "location_responses": "lookup_id bigint, asked_at timestamp_ntz, status int, body string",
    "opt_outs": "request_id bigint, patient_id bigint, requested_at timestamp_ntz",
    "region_lists": "entry_id bigint, list_label string, list_member string",
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(table_name), SCHEMAS[table_name])

    def topic(self) -> FolderTopic:
        return FolderTopic(self.path("topic_messages"))

    def records(self) -> DataFrame:
        return self.table("patient_records")
