"""Streaming queries that filter out or detect records published after a patient has opted out."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    to_date,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from veilflow.operators.joins import micro_batch_join
from veilflow.operators.skew import shuffle_partitions
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.storage.workspace import materialize_with_stats
from veilflow.streaming.batches import start_append_stream

# The ID that source systems assign to unidentified patients.
PLACEHOLDER_ID = 0


def start_consumer_without_opt_outs(
    messages: DataFrame,
    excluded: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
) -> StreamingQuery:
    """Start a consumer that filters out patients whose ``patient_id`` is in ``excluded`` at query start.

    Documents are republished in full every day, so an erased patient would otherwise be re-ingested.
    """
    excluded_ids = materialize_with_stats(
        excluded.select(col("patient_id").cast("long").alias("_patient")).distinct()
    )
    records = policy.accept(messages).withColumn(
        "_patient", col("PatientId").cast("long")
    )

    def exclude_opt_outs(batch: DataFrame) -> DataFrame:
        return micro_batch_join(batch, excluded_ids, "_patient", "anti").drop(
            "_patient"
        )

    return start_append_stream(
        policy.mask(records), output, exclude_opt_outs, "append", drain
    )


def start_opt_out_matches(
    messages: DataFrame,
    opt_outs: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
    days: int = 7,
    busy_ids: Sequence[int] = (PLACEHOLDER_ID,),
) -> StreamingQuery:
    """Join each opt-out request to the patient's accepted messages sent in the next ``days`` and append the matches.

    Either side may arrive first and arbitrarily late, so the stream-stream join keeps the IDs and timestamps of
    both in state. The join key is patient, period and salt. This spreads a hot key across tasks and avoids
    comparing a request with the patient's messages from unrelated periods. Requests are replicated for every salt,
    so only the hot keys in ``busy_ids`` get one salt per shuffle partition; other IDs get the square root of that
    number. ``days``, ``busy_ids`` and the partition count are pinned in the checkpoint on the first run.
    """
    spark = messages.sparkSession
    join_layout = [days, list(busy_ids), shuffle_partitions(spark)]
    days, busy_ids, n_partitions = output.fixed_setting(
        spark, "join_layout", join_layout
    )
    n_salts = when(col("patient_id").isin(busy_ids), n_partitions).otherwise(
        math.isqrt(n_partitions)
    )

    def to_period(timestamp_column: str) -> Column:
        return floor(unix_date(to_date(timestamp_column)) / days)

    accepted = policy.required_only().accept(messages, "message_id", "sent_at")
    salted_messages = accepted.select(
        "message_id",
        "sent_at",
        col("PatientId").cast("long").alias("patient_id"),
        to_period("sent_at").alias("period"),
    ).withColumn("salt", pmod(xxhash64("message_id"), n_salts).cast("int"))
    salted_requests = (
        opt_outs.select("request_id", "patient_id", "requested_at")
        .where(col("patient_id").isNotNull())
        .dropDuplicates(["request_id"])
        .withColumn(
            "period",
            explode(array(to_period("requested_at"), to_period("requested_at") + 1)),
        )
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    )
    sent_at = col("sent_at")
    requested_at = col("requested_at")
    matches = (
        salted_requests.join(salted_messages, ["patient_id", "period", "salt"])
        .where(
            (sent_at >= requested_at)
            & (sent_at < requested_at + make_dt_interval(lit(days)))
        )
        .select("request_id", "message_id", "patient_id", "requested_at", "sent_at")
    )
    return output.append(matches, drain)
