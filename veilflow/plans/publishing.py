"""Publish source records to the topic as is, without schema validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from veilflow import patients
from veilflow.functions.json_text import array_length
from veilflow.operators.envelopes import explode_elements, unwrap_envelopes
from veilflow.operators.records import with_column_evaluated_once
from veilflow.sinks.reports import report_problems
from veilflow.sources.array_files import file_outcome, parse_arrays
from veilflow.sources.document_store import DocumentStore
from veilflow.sources.topic import Topic
from veilflow.storage.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class PublishResult:
    n_messages: int
    n_unusable: int


def publish_files(contents: DataFrame, topic: Topic, report_path: str) -> PublishResult:
    """Publish every element of each valid JSON array file. Invalid files are reported at ``report_path``.

    The files are read twice rather than materialized. As in ``publish_documents``, the topic is written last,
    so a run that fails earlier can be retried without publishing duplicates.
    """
    outcomes = with_column_evaluated_once(
        contents, "outcome", file_outcome(array_length(col("content")))
    )
    n_unusable = report_problems(outcomes.drop("content"), report_path)
    return PublishResult(
        topic.publish(explode_elements(parse_arrays(contents))), n_unusable
    )


def publish_documents(
    doc_ids: DataFrame, store: DocumentStore, topic: Topic, report_path: str
) -> PublishResult:
    """Fetch each document once and publish its records. Unusable responses are reported at ``report_path``."""
    with scratch_scope(doc_ids.sparkSession):
        parsed_documents = materialize(
            unwrap_envelopes(store.fetch(doc_ids), store.record_paths)
        )
        n_unusable = report_problems(parsed_documents, report_path)
        return PublishResult(
            topic.publish(explode_elements(parsed_documents)), n_unusable
        )


def publish_records(records: DataFrame, topic: Topic) -> int:
    """Publish each row of an export as one JSON record and return the message count."""
    return topic.publish(records.select(patients.record_to_json().alias("payload")))
