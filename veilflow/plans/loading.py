"""Multi-stage batch pipelines that run to completion, intended as scheduler entry points."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from veilflow.plans.maintenance import replicate
from veilflow.plans.publishing import PublishResult, publish_documents
from veilflow.plans.uploading import UploadResult, get_current_doc_ids, upload_files
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.sources.document_store import DocumentStore
from veilflow.sources.tables import read_table
from veilflow.sources.topic import Topic
from veilflow.streaming.consumer import load_new_messages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainReport:
    upload: UploadResult
    publication: PublishResult
    n_loaded_rows: int


def fetch_publish_and_load(
    doc_ids: DataFrame,
    store: DocumentStore,
    topic: Topic,
    policy: Policy,
    output: OutputTable,
    load_run: int | None = None,
) -> PublishResult:
    """Run the daily job: publish the documents' records, then load new messages from the topic.

    Every run republishes the documents in full. If only the load fails, retry with ``load_new_messages``,
    which resumes from the checkpoint without appending duplicates.
    """
    publish_result = publish_documents(
        doc_ids, store, topic, output.beside("unusable_documents")
    )
    load_new_messages(doc_ids.sparkSession, topic, policy, output, load_run)
    return publish_result


def files_to_replica(
    contents: DataFrame,
    store: DocumentStore,
    topic: Topic,
    policy: Policy,
    output: OutputTable,
    replica_path: str,
) -> ChainReport:
    """Run the pipeline end to end: upload files, publish their records, load the table and replicate it."""
    spark = contents.sparkSession
    upload_result = upload_files(
        contents, store, output.beside("receipts"), output.beside("unusable_files")
    )
    doc_ids = get_current_doc_ids(read_table(spark, output.beside("receipts")))
    publish_result = fetch_publish_and_load(doc_ids, store, topic, policy, output)
    report = ChainReport(
        upload_result,
        publish_result,
        replicate(spark, output.path, replica_path, output.format),
    )
    log.info("%s", report)
    return report
