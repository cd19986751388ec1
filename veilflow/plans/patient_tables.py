"""Build current-state and history tables for patients from repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from veilflow import patients
from veilflow.operators.latest import latest_per_key
from veilflow.operators.ordering import (
    OrderedGroups,
    apply_to_ordered_groups,
    lead,
    group_size,
    row_index,
    lag,
)
from veilflow.storage.versioned import VersionedTable

_TRACKED_COLUMNS = ("city", "post_code", "disease")


def current_patients_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, keys=["patient_id"], precedence=patients.RECENCY_COLUMNS
    )


def upsert_patients(masked_records: DataFrame, path: str) -> None:
    """Upsert records into a table with one row per patient, updating a row only with a more recent record.

    Loads are idempotent and can be applied in any order.
    """
    latest = latest_per_key(
        masked_records.select(*patients.MASKED_COLUMNS),
        ["patient_id"],
        patients.RECENCY_COLUMNS,
    )
    current_patients_table(masked_records.sparkSession, path).merge(latest)


def upsert_backlog(masked_records: DataFrame, path: str, n_loads: int) -> None:
    """Upsert a backlog as ``n_loads`` consecutive ``batch_id`` ranges. Each load commits separately."""
    min_batch_id, max_batch_id = masked_records.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    min_batch_id, max_batch_id = min_batch_id or 0, max_batch_id or 0
    bounds = [
        min_batch_id + (max_batch_id - min_batch_id + 1) * i // n_loads
        for i in range(n_loads + 1)
    ]
    for start, end in zip(bounds, bounds[1:]):
        upsert_patients(
            masked_records.where(col("batch_id").between(start, end - 1)), path
        )


def history(masked_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each patient's city, postcode and disease, with one row per validity period.

    A period runs from its first record to the start of the next period; the last is open-ended. Skewed keys,
    such as a widely shared placeholder ID, are split into blocks to avoid sorting them in a single task.
    """
    records = masked_records.select(
        "patient_id", *patients.RECENCY_COLUMNS, *_TRACKED_COLUMNS
    )
    return apply_to_ordered_groups(
        records,
        "patient_id",
        patients.RECENCY_COLUMNS,
        _build_validity_periods,
        distinct=True,
    )


def _build_validity_periods(records: OrderedGroups) -> DataFrame:
    state = struct(*_TRACKED_COLUMNS)
    previous_state = col("before")
    next_start = col("after")
    period_starts = (
        records.with_running(
            before=lag(state), record_no=row_index(), n_patient_records=group_size()
        )
        .where(~state.eqNullSafe(previous_state))
        .with_running(
            n_earlier=row_index(), after=lead(struct("recorded_at", "record_no"))
        )
    )
    return period_starts.rows.select(
        "patient_id",
        (col("n_earlier") + 1).alias("version_no"),
        *_TRACKED_COLUMNS,
        col("recorded_at").alias("valid_from"),
        next_start["recorded_at"].alias("valid_to"),
        (
            coalesce(next_start["record_no"], "n_patient_records") - col("record_no")
        ).alias("n_records"),
    )
