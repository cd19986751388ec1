"""Patient records exported by source systems, and the transformations shared across jobs.

An export has ``record_id``, ``batch_id``, ``recorded_at`` and a column for each of the five record fields.
Rows with the same ``record_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from veilflow.functions.json_text import encode_record
from veilflow.operators.chain import TransformChain
from veilflow.operators.latest import latest_per_key
from veilflow.operators.records import filter_required
from veilflow.policy import STANDARD_TRANSFORMS

# Maps table column names to JSON field names.
COLUMN_TO_FIELD = {
    "patient_id": "PatientId",
    "patient_name": "PatientName",
    "city": "City",
    "post_code": "PostCode",
    "disease": "Disease",
}
MASKED_COLUMN_TO_FIELD = COLUMN_TO_FIELD | {"region": "Region"}
MASKED_COLUMNS = ("record_id", "recorded_at", *MASKED_COLUMN_TO_FIELD)

# The most frequent diseases, also used to generate synthetic records.
COMMON_DISEASES = ("Depression", "Schizophrenia", "Cancer", "Diabetes", "Hypertension")

# Ordering columns for a patient's records; the record that sorts last is the current one.
RECENCY_COLUMNS = ("recorded_at", "record_id")


def load_standard_chain() -> TransformChain:
    return TransformChain.load(STANDARD_TRANSFORMS)


def filter_complete(records: DataFrame) -> DataFrame:
    """Return the records that have both a patient ID and a name."""
    return filter_required(records, ["patient_id", "patient_name"])


def deduplicate_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``record_id`` and the given columns, then deduplicate. Only these columns are shuffled."""
    return records.select("record_id", *columns).distinct()


def current(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``patient_id`` and the given columns from each patient's latest record."""
    latest = latest_per_key(
        records.select("patient_id", *RECENCY_COLUMNS, *columns),
        ["patient_id"],
        RECENCY_COLUMNS,
    )
    return latest.drop(*RECENCY_COLUMNS)


def apply_chain(records: DataFrame, chain: TransformChain) -> DataFrame:
    """Apply a transform chain to a table. Chains use JSON field names so batch and streaming can share them."""
    field_to_column = {field: name for name, field in MASKED_COLUMN_TO_FIELD.items()}
    return chain(records.withColumnsRenamed(MASKED_COLUMN_TO_FIELD)).withColumnsRenamed(
        field_to_column
    )


def masked(records: DataFrame, chain: TransformChain | None = None) -> DataFrame:
    """Drop incomplete records and mask the rest with ``chain``, which defaults to the standard chain."""
    return apply_chain(
        filter_complete(records), load_standard_chain() if chain is None else chain
    )


def select_json_fields(masked_records: DataFrame) -> DataFrame:
    """Select the masked record columns and rename them to their JSON field names."""
    return masked_records.select(*MASKED_COLUMN_TO_FIELD).withColumnsRenamed(
        MASKED_COLUMN_TO_FIELD
    )


def record_to_json() -> Column:
    """Serialize a row's record fields to a JSON string."""
    return encode_record(
        *(col(name).alias(field) for name, field in COLUMN_TO_FIELD.items())
    )
