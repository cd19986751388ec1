"""Streaming consumer that reads the topic, drops incomplete records, masks the rest and appends them to the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from veilflow.operators.joins import micro_batch_join
from veilflow.operators.latest import latest_per_key
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.sources.topic import Topic
from veilflow.storage.workspace import materialize_with_stats
from veilflow.streaming.batches import start_append_stream


def start_consumer(
    messages: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
    load_run: int | None = None,
) -> StreamingQuery:
    """Mask each accepted message and append it exactly once. The query is stateless and needs no shuffle.

    Restarting from the same checkpoint resumes where the previous run stopped or crashed. If given, ``load_run``
    is added as a column to the rows this run appends.
    """
    masked = policy.deidentify(messages)
    if load_run is not None:
        masked = masked.withColumn("load_run", lit(load_run))
    return output.append(masked, drain)


def load_new_messages(
    spark: SparkSession,
    topic: Topic,
    policy: Policy,
    output: OutputTable,
    load_run: int | None = None,
) -> None:
    """Run the consumer and block until all messages currently available in the topic are loaded."""
    start_consumer(
        topic.stream(spark), policy, output, drain=True, load_run=load_run
    ).awaitTermination()


def start_city_filling_consumer(
    messages: DataFrame,
    locations: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
) -> StreamingQuery:
    """Start a consumer that fills null or empty cities before masking, using the latest lookup for the full postcode.

    Output rows also include ``message_id`` and ``is_filled``. The lookup table is read once, at query start.
    """
    valid_lookups = locations.select("post_code", "lookup_id", "city").dropna()
    latest_lookups = latest_per_key(valid_lookups, ["post_code"], ["lookup_id"])
    city_lookup = materialize_with_stats(
        latest_lookups.select(
            col("post_code").alias("_wanted"), col("city").alias("_found")
        )
    )
    is_city_missing = coalesce("City", lit("")) == ""
    records = policy.accept(messages, "message_id").withColumn(
        "_wanted", when(is_city_missing, col("PostCode"))
    )

    def fill_city_and_mask(batch: DataFrame) -> DataFrame:
        filled = micro_batch_join(batch, city_lookup, "_wanted", "left").withColumn(
            "City", coalesce("_found", "City")
        )
        return (
            policy.mask(filled)
            .withColumn("is_filled", col("_found").isNotNull())
            .drop("_wanted", "_found")
        )

    # Build the masking plan up front so an invalid transform list fails before any data is read.
    policy.mask(records)
    return start_append_stream(records, output, fill_city_and_mask, "append", drain)
