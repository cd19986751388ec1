"""Quarantine rejected messages and recover those with a quoted ID, the most common cause of rejection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from veilflow.functions.text import column
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.storage.workspace import materialize

_MESSAGE_POSITION_COLUMNS = ("message_id", "msg_partition", "msg_offset")


def start_quarantining_consumer(
    messages: DataFrame,
    policy: Policy,
    output: OutputTable,
    quarantine_path: str,
    drain: bool = False,
) -> StreamingQuery:
    """Mask and append accepted messages to the output and quarantine the rest, writing each exactly once.

    The quarantine table stores each message's position in the topic, ``reason``, ``n_bytes`` and the raw
    ``value``. It contains personal data, so restrict access to ``quarantine_path``.
    """
    quarantine = output.companion(messages.sparkSession, quarantine_path)
    is_rejected = col("reason").isNotNull()
    validation_results = policy.judge(
        messages, *_MESSAGE_POSITION_COLUMNS, "value"
    ).withColumn("value", when(is_rejected, col("value")))

    def mask_accepted(batch: DataFrame) -> DataFrame:
        return policy.mask(
            batch.where(~is_rejected).select(*map(column, policy.schema.names))
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch)
        rejected = parsed.where(is_rejected).select(
            *_MESSAGE_POSITION_COLUMNS,
            "reason",
            length("value").alias("n_bytes"),
            "value",
        )
        quarantine.append_batch(rejected, batch_id)
        output.append_batch(mask_accepted(parsed), batch_id)

    # Build the masking plan up front so an invalid transform list fails before any data is read.
    mask_accepted(validation_results)
    return output.write_batches(validation_results, write_batch, "append", drain)


def recover_quoted_ids(rejected: DataFrame, policy: Policy) -> DataFrame:
    """Return masked records, with ``message_id``, for messages rejected only because the ID was sent as a string."""
    fields = [
        StructField("PatientId", StringType()) if field.name == "PatientId" else field
        for field in policy.schema
    ]
    lenient_policy = replace(policy, schema=StructType(fields))
    raw_id = col("PatientId")
    records = lenient_policy.accept(
        rejected.where(col("reason") == "no_id"), "message_id"
    ).where(raw_id.rlike(r"^-?\d+\z"))
    return policy.mask(
        records.withColumn("PatientId", raw_id.try_cast("int")).dropna(
            subset="PatientId"
        )
    )
