"""Upload records to the document store and track the results in a receipts table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    sha2,
    struct,
    when,
)

from veilflow import patients
from veilflow.functions.json_text import array_length
from veilflow.operators.envelopes import build_envelope, wrap_envelopes
from veilflow.operators.joins import lookup_join
from veilflow.operators.records import with_column_evaluated_once
from veilflow.sinks.reports import report_problems
from veilflow.sources.array_files import file_outcome
from veilflow.sources.document_store import DocumentStore
from veilflow.storage.versioned import VersionedTable
from veilflow.storage.workspace import staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UploadResult:
    n_skipped_files: int
    n_posted_files: int
    n_stored_files: int
    n_stored_records: int

    @property
    def n_unusable(self) -> int:
        """Number of files that still have no document ID."""
        return self.n_skipped_files + self.n_posted_files - self.n_stored_files


def upload_files(
    contents: DataFrame, store: DocumentStore, receipts_path: str, report_path: str
) -> UploadResult:
    """Upload valid JSON array files whose content isn't stored yet, and upsert the results into the receipts table.

    A file has one receipt per content ``revision``, with ``n_records``, ``attempts``, the latest attempt's
    ``upload_run`` and ``status``, ``doc_id`` and ``is_stored``. ``is_current`` flags the latest stored revision.
    Failed uploads are recorded rather than raised, and a rerun sends only failed, new and changed files. All
    attempts for a revision share a request ID the store can use as an idempotency key. Invalid files are reported.
    """
    receipts = VersionedTable(
        contents.sparkSession, receipts_path, keys=["file_id", "revision"]
    )
    pending = _find_pending_uploads(
        contents.select("file_id", "content", sha2("content", 256).alias("digest")),
        receipts,
    )
    n_records = col("n_records")
    revision = col("revision")
    requests = with_column_evaluated_once(
        pending, "n_records", array_length(col("content")).cast("long")
    ).select(
        "file_id",
        revision,
        "digest",
        lit(receipts.next_version() + 1).alias("upload_run"),
        n_records,
        (col("attempts") + 1).alias("attempts"),
        file_outcome(n_records).alias("outcome"),
        when(n_records.isNotNull(), build_envelope(col("content"))).alias("body"),
    )
    metrics = Observation()
    responses = (
        store.post(
            requests, request_id=concat_ws("/", "file_id", when(revision > 1, revision))
        )
        .withColumns(
            dict.fromkeys(["is_stored", "is_current"], col("doc_id").isNotNull())
        )
        .observe(
            metrics,
            count("n_records").alias("n_posted_files"),
            count_if("is_stored").alias("n_stored_files"),
            coalesce(F.sum(when(col("is_stored"), n_records)), lit(0)).alias(
                "n_stored_records"
            ),
        )
    )
    with staged(responses) as outcomes:
        changes = outcomes.where(n_records.isNotNull()).drop("outcome")
        if receipts.exists():
            superseded = (
                receipts.read()
                .where("is_current")
                .join(changes.where("is_stored"), "file_id", "semi")
            )
            changes = changes.unionByName(
                superseded.withColumn("is_current", lit(False))
            )
        receipts.merge(changes)
        result = UploadResult(
            report_problems(outcomes.select("file_id", "outcome"), report_path),
            **metrics.get,
        )
    log.info("%s", result)
    return result


def get_current_doc_ids(receipts: DataFrame) -> DataFrame:
    """Select ``doc_id``, excluding superseded documents if the table has an ``is_current`` column."""
    return (
        receipts.where("is_current") if "is_current" in receipts.columns else receipts
    ).select("doc_id")


def _find_pending_uploads(contents: DataFrame, receipts: VersionedTable) -> DataFrame:
    """Return the files pending upload, with their ``revision`` and its number of previous ``attempts``."""
    if not receipts.exists():
        return contents.withColumns({"revision": lit(1), "attempts": lit(0)})
    digest = col("digest")
    last_receipt = col("last")
    aggregations = (
        F.max(struct("revision", digest, "attempts")).alias("last"),
        F.max(when(col("is_current"), digest)).alias("stored_digest"),
    )
    joined_df = lookup_join(
        contents, receipts.read().groupBy("file_id").agg(*aggregations), ["file_id"]
    )
    is_retry = digest.eqNullSafe(last_receipt["digest"]) & last_receipt.isNotNull()
    return joined_df.where(
        digest.isNull() | ~digest.eqNullSafe(col("stored_digest"))
    ).withColumns(
        {
            "revision": coalesce(last_receipt["revision"], lit(0))
            + (~is_retry).cast("int"),
            "attempts": when(is_retry, last_receipt["attempts"]).otherwise(0),
        }
    )


def build_record_envelopes(records: DataFrame, size: int = 100) -> DataFrame:
    """Split each export batch into envelopes of at most ``size`` records, ordered by ``record_id``."""
    return wrap_envelopes(
        records.drop("recorded_at"),
        "batch_id",
        "record_id",
        patients.record_to_json(),
        size,
    )


def upload_records(
    records: DataFrame, store: DocumentStore, receipts_path: str, size: int = 100
) -> DataFrame:
    """Upload an export in envelopes and return the receipts table, which has one row per envelope."""
    keys = ["batch_id", "envelope_no"]
    envelopes = build_record_envelopes(records, size).select(*keys, "n_records", "body")
    receipts = VersionedTable(records.sparkSession, receipts_path, keys)
    receipts.merge(store.post(envelopes, request_id=concat_ws("/", *keys)))
    return receipts.read()
