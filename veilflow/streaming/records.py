"""Consumers that deduplicate republished messages, either by record or by patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from veilflow.functions.hashing import fingerprint
from veilflow.functions.text import column
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.storage.versioned import VersionedTable
from veilflow.streaming.batches import (
    is_new_group,
    start_append_stream,
    start_upsert_stream,
)


def start_distinct_records(
    messages: DataFrame, policy: Policy, output: OutputTable, drain: bool = False
) -> StreamingQuery:
    """Mask and append each distinct record once, regardless of how late its duplicates arrive.

    Duplicates are identified by a hash of the unmasked record, so the checkpoint holds no names or full postcodes.
    """
    records = policy.accept(messages).withColumn(
        "_record", fingerprint(*map(column, policy.schema.names))
    )
    masked = policy.mask(records)
    deduplicated = masked.groupBy(*map(column, masked.columns)).agg(
        is_new_group().alias("_is_new")
    )
    new_records = deduplicated.where("_is_new").drop("_record", "_is_new")
    return start_append_stream(
        new_records, output, lambda batch: batch, "update", drain
    )


def start_current_patients(
    messages: DataFrame, policy: Policy, output: OutputTable, drain: bool = False
) -> StreamingQuery:
    """Upsert the latest masked record for each PatientId, along with the patient's total message count.

    A late message is counted but never overwrites a newer record.
    """
    order_columns = ["sent_at", "message_id"]
    masked = policy.deidentify(messages, *order_columns)
    value_columns = [
        name for name in masked.columns if name not in ("PatientId", *order_columns)
    ]
    latest = F.max(struct(*order_columns, *map(column, value_columns))).alias("_latest")
    patients = (
        masked.groupBy("PatientId")
        .agg(latest, count("*").alias("n_messages"))
        .select(
            "PatientId",
            *(
                col("_latest")[name].alias(name)
                for name in value_columns + order_columns
            ),
            "n_messages",
        )
    )
    return start_upsert_stream(
        patients, output, VersionedTable.merge, ["PatientId"], drain
    )
