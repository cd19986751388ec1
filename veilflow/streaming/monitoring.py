"""Streaming metrics for the topic: daily counts, reject rate alerts and publishing bursts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from veilflow.functions.times import seconds_between
from veilflow.operators.joins import lookup_join
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.storage.partitioned import PartitionedTable
from veilflow.storage.versioned import VersionedTable
from veilflow.storage.workspace import materialize_with_stats
from veilflow.streaming.batches import (
    is_new_group,
    load_or_compute_batch,
    start_upsert_stream,
)

_COUNT_GROUP_KEYS = ["sent_day", "Region", "Disease"]
_FIRST_DAY = "first_day"


def start_daily_counts(
    messages: DataFrame, policy: Policy, output: OutputTable, drain: bool = False
) -> StreamingQuery:
    """Maintain ``n_records`` and the exact distinct count ``n_patients`` per day, region and disease.

    The state store holds one small row per group and one per patient in that group, so a group's patients are
    never collected into a single row. Each micro-batch emits the running record total and the new patients for
    every affected group. The new patients are added to the stored count.
    """
    masked = policy.deidentify(messages, "sent_at").withColumn(
        "sent_day", to_date("sent_at")
    )
    patient_keys = [*_COUNT_GROUP_KEYS, "PatientId"]
    is_new_patient = is_new_group() & (grouping("PatientId") == 0)
    running_counts = masked.groupingSets(
        [_COUNT_GROUP_KEYS, patient_keys], *patient_keys
    ).agg(
        count("*").alias("n_records"), is_new_patient.cast("long").alias("n_patients")
    )

    def aggregate_counts(partial_counts: DataFrame) -> DataFrame:
        # max() picks the group's new total, which is never below the stored total or any per-patient count.
        aggregations = F.max("n_records").alias("n_records"), F.sum("n_patients").alias(
            "n_patients"
        )
        return partial_counts.groupBy(*_COUNT_GROUP_KEYS).agg(*aggregations)

    def upsert_counts(table: VersionedTable, batch: DataFrame, version: int) -> None:
        counts = aggregate_counts(batch)
        if table.exists():
            # Spark applies the semi-join during the table scan, so only the affected groups are shuffled.
            batch_counts = materialize_with_stats(counts)
            stored_counts = lookup_join(
                table.read(), batch_counts, _COUNT_GROUP_KEYS, "semi", nulls_match=True
            )
            counts = aggregate_counts(batch_counts.rows.unionByName(stored_counts))
        table.merge(counts, version)

    return start_upsert_stream(
        running_counts.drop("PatientId"),
        output,
        upsert_counts,
        _COUNT_GROUP_KEYS,
        drain,
    )


def start_reject_alerts(
    messages: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
    min_messages: int = 10,
    usual_share: Fraction = Fraction(1, 5),
) -> StreamingQuery:
    """Count total and rejected messages in one-hour windows that slide every 15 minutes.

    ``is_alert`` is set when a window has at least ``min_messages`` and its reject rate exceeds ``usual_share``.
    Windows without an alert are stored too, because a late message can clear an existing alert.
    """
    n_messages = col("n_messages")
    n_rejected = col("n_rejected")
    exceeds_threshold = (
        n_rejected * usual_share.denominator > n_messages * usual_share.numerator
    )
    window_stats = (
        policy.required_only()
        .judge(messages, "sent_at")
        .groupBy(window("sent_at", "1 hour", "15 minutes"))
        .agg(count("*").alias("n_messages"), count("reason").alias("n_rejected"))
        .select(
            col("window.start").alias("window_start"),
            n_messages,
            n_rejected,
            (n_rejected / n_messages).alias("reject_share"),
            ((n_messages >= min_messages) & exceeds_threshold).alias("is_alert"),
        )
    )
    return start_upsert_stream(
        window_stats, output, VersionedTable.merge, ["window_start"], drain
    )


def read_alerts(spark: SparkSession, output: OutputTable) -> DataFrame:
    return output.read(spark).where("is_alert").drop("is_alert")


def start_bursts(
    messages: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
    gap_seconds: int = 600,
) -> StreamingQuery:
    """Sessionize each topic partition into bursts, one row each. A gap longer than ``gap_seconds`` ends a burst.

    The output table, partitioned by burst start date, is the only state. Each micro-batch is pre-aggregated into
    tumbling windows of ``gap_seconds``, since messages in one window always belong to the same burst. Only the
    table partitions affected by these windows are rewritten.
    """
    spark = messages.sparkSession
    output.require_parquet()
    table = PartitionedTable(spark, output.path, _FIRST_DAY, "date")
    first_day = to_date("first_sent_at")
    gap = make_dt_interval(secs=lit(gap_seconds))

    def compute_changes(batch: DataFrame) -> DataFrame:
        intervals = batch.groupBy(
            "msg_partition", window("sent_at", f"{gap_seconds} seconds")
        ).agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("n_messages"),
            count_if(col("reason").isNull()).alias("n_accepted"),
        )
        intervals = intervals.drop("window")
        new_row_columns = {_FIRST_DAY: first_day, "is_current": lit(True)}
        if not table.exists():
            return _merge_intervals(intervals, gap_seconds).withColumns(new_row_columns)

        intervals = materialize_with_stats(intervals).rows
        stored_bursts = table.read()
        days_within_gap = sequence(
            to_date(col("first_sent_at") - gap), to_date(col("last_sent_at") + gap)
        )
        affected_days = intervals.select(
            explode(days_within_gap).alias("day")
        ).distinct()
        bursts_by_day = stored_bursts.withColumn(
            "day", explode(sequence(first_day, to_date("last_sent_at")))
        )
        affected_partitions = (
            lookup_join(bursts_by_day, affected_days, ["day"], "semi")
            .select(_FIRST_DAY)
            .distinct()
        )
        old_bursts = lookup_join(
            stored_bursts, affected_partitions, [_FIRST_DAY], "semi"
        )
        new_bursts = _merge_intervals(
            intervals.unionByName(old_bursts.drop(_FIRST_DAY)), gap_seconds
        ).withColumns(new_row_columns)
        return new_bursts.unionByName(old_bursts.withColumn("is_current", lit(False)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = load_or_compute_batch(
            spark, output, batch_id, lambda: compute_changes(batch)
        )
        bursts = changes.where("is_current").drop("is_current").repartition(_FIRST_DAY)
        if batch_id:
            table.replace_partitions(
                bursts,
                [day for (day,) in changes.select(_FIRST_DAY).distinct().collect()],
            )
        else:
            table.replace_all(bursts)

    validation_results = policy.required_only().judge(
        messages, "msg_partition", "sent_at"
    )
    return output.write_batches(validation_results, write_batch, "append", drain)


def read_bursts(spark: SparkSession, output: OutputTable) -> DataFrame:
    return output.read(spark).drop(_FIRST_DAY)


def _merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each topic partition's intervals (windows or bursts) that overlap or are at most ``gap_seconds`` apart."""
    window_spec = Window.partitionBy("msg_partition").orderBy("first_sent_at")
    max_previous_end = F.max("last_sent_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_start",
            seconds_between(max_previous_end, col("first_sent_at")) > gap_seconds,
        )
        .withColumn("burst_no", count_if("is_start").over(window_spec))
        .groupBy("msg_partition", "burst_no")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_accepted").alias("n_accepted"),
        )
        .drop("burst_no")
    )
