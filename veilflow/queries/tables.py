"""Queries that build, preview and correct stored tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from veilflow import patients
from veilflow.operators.chain import TransformChain
from veilflow.plans import maintenance, patient_tables
from veilflow.plans.stored_records import StoredRecords
from veilflow.policy import POLICY_FOLDER, Policy
from veilflow.queries.streams import deidentify_stream
from veilflow.sources.dataset import Dataset
from veilflow.sources.tables import preview, read_table
from veilflow.storage.workspace import materialize, new_folder


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the output table and return the 20 rows with the highest patient IDs."""
    return preview(
        deidentify_stream(spark, data_dir),
        sort=["PatientId:desc", "City", "PostCode", "Disease"],
    )


def backfill_by_day(
    spark: SparkSession,
    data_dir: str,
    redo: tuple[date, date] = (date(2025, 6, 1), date(2025, 6, 7)),
    new_mask: str = "REDACTED",
) -> DataFrame:
    """Backfill all daily partitions, then reprocess the ``redo`` date range with a new name mask."""
    messages_df = Dataset(spark, data_dir).table("topic_messages")
    policy = Policy.load()
    path = new_folder(spark, "days")
    maintenance.backfill(messages_df, policy, path)
    updated_policy = replace(
        policy, mask=policy.mask.with_parameters("PatientName", new_value=new_mask)
    )
    maintenance.backfill(messages_df, updated_policy, path, redo)
    backfilled_df = maintenance.get_daily_partitioned_table(spark, path).read()
    return backfilled_df.select(
        "message_id", "sent_day", *patients.MASKED_COLUMN_TO_FIELD.values()
    )


def upsert_current_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export batches into a table in two loads and return each patient's latest masked record."""
    path = new_folder(spark, "current")
    patient_tables.upsert_backlog(
        patients.masked(Dataset(spark, data_dir).records()), path, n_loads=2
    )
    return read_table(spark, path)


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table (SCD Type 2) of each patient's masked location and disease."""
    return materialize(
        patient_tables.history(patients.masked(Dataset(spark, data_dir).records())),
        "history",
    )


def erase_opted_out_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase opted-out patients from the stored masked records and return the remaining rows."""
    table = _store_records(spark, data_dir)
    table.erase(
        Dataset(spark, data_dir).table("opt_outs"), new_folder(spark, "erasures")
    )
    return table.read()


def remap_stored_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrected region lists and count the stored rows and patients that change region."""
    return _store_records(spark, data_dir).remap_regions(
        TransformChain.load(POLICY_FOLDER / "corrected_regions.json")
    )


def _store_records(spark: SparkSession, data_dir: str) -> StoredRecords:
    table = StoredRecords(spark, new_folder(spark, "records"))
    table.write(
        patients.masked(Dataset(spark, data_dir).records()).select(
            *patients.MASKED_COLUMNS
        )
    )
    return table
