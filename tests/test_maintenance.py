from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from tests.helpers import (
    assert_equals_sql,
    row_multiset,
    make_messages_df,
    physical_plan,
    record,
)
from veilflow import patients
from veilflow.operators.chain import TransformChain
from veilflow.plans import maintenance, patient_tables
from veilflow.plans.stored_records import StoredRecords
from veilflow.policy import POLICY_FOLDER
from veilflow.queries.equivalents import get_query_sql
from veilflow.sinks.output_table import OutputTable
from veilflow.sources import tables
from veilflow.sources.dataset import Dataset
from veilflow.sources.topic import FolderTopic
from veilflow.storage.partitioned import PartitionedTable
from veilflow.streaming.consumer import load_new_messages


def listing(path) -> set[Path]:
    return {file for file in Path(path).rglob("*") if file.is_file()}


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def output(spark, policy, topic, tmp_path):
    """Return a table with committed rows for patients 1, 1 and 2, plus an uncommitted file for patient 9."""
    table = OutputTable.local(str(tmp_path))
    make_messages_df(spark, [record(1), record(1), record(2, city=None)]).write.parquet(
        topic.name
    )
    load_new_messages(spark, topic, policy, table)
    policy.deidentify(make_messages_df(spark, [record(9)])).write.mode(
        "append"
    ).parquet(table.path)
    return table


@pytest.fixture
def masked(spark, awkward_dir):
    return patients.masked(Dataset(spark, awkward_dir).records())


def test_uncommitted_rows_are_visible_only_to_data_file_scan(spark, output):
    files_before = listing(output.path)
    scanned_df = tables.scan_data_files(spark, output.path)
    assert row_multiset(scanned_df.select("PatientId", "is_committed")) == row_multiset(
        [(1, True), (1, True), (2, True), (9, False)]
    )
    assert row_multiset(
        scanned_df.where("is_committed").drop("is_committed")
    ) == row_multiset(output.read(spark))
    assert listing(output.path) == files_before


def test_sorted_preview_avoids_full_sort(spark, output):
    preview_df = tables.preview(output.read(spark), 2, ["Disease:desc", "City"])
    assert [row.PatientId for row in preview_df.collect()] == [2, 1]
    assert "TakeOrderedAndProject" in physical_plan(preview_df)


def test_replica_contains_only_committed_rows(spark, output, tmp_path):
    replica_path = f"{tmp_path}/replica"
    files_before = listing(output.path)
    spark.range(5).write.parquet(replica_path)
    for _ in range(2):
        assert maintenance.replicate(spark, output.path, replica_path) == 3
        assert row_multiset(tables.read_table(spark, replica_path)) == row_multiset(
            output.read(spark)
        )
    assert listing(output.path) == files_before


def test_corrupt_source_leaves_existing_replica_intact(spark, tmp_path):
    source_path = tmp_path / "source"
    replica_path = f"{tmp_path}/replica"
    spark.range(10_000, numPartitions=2).write.parquet(str(source_path))
    maintenance.replicate(spark, str(source_path), replica_path)
    # Corrupt the data pages but leave the Parquet footer intact, so the copy starts before it fails.
    with next(source_path.glob("*.parquet")).open("r+b") as file:
        file.write(bytes(1_000))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        maintenance.replicate(spark, str(source_path), replica_path)
    assert row_multiset(spark.read.parquet(replica_path)) == row_multiset(
        zip(range(10_000))
    )


def test_diff_compares_committed_rows_including_duplicates(spark, output, tmp_path):
    df = output.read(spark)
    df.select(*df.columns[::-1]).distinct().write.parquet(f"{tmp_path}/folded")
    diff_df = maintenance.diff_tables(spark, output.path, f"{tmp_path}/folded")
    assert row_multiset(
        diff_df.select("PatientId", "n_source", "n_copy")
    ) == row_multiset([(1, 2, 1)])
    df.drop("City").write.parquet(f"{tmp_path}/narrow")
    with pytest.raises(ValueError, match="different columns"):
        maintenance.diff_tables(spark, output.path, f"{tmp_path}/narrow")


def test_replicate_rejects_missing_source_and_overlapping_paths(
    spark, output, tmp_path
):
    files_before = listing(tmp_path)
    with pytest.raises(FileNotFoundError):
        maintenance.replicate(spark, f"{tmp_path}/nothing", output.path)
    for destination in (f"file://{output.path}/", f"{output.path}/copy", str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            maintenance.replicate(spark, output.path, destination)
    assert listing(tmp_path) == files_before


def test_stream_resumes_after_compaction(spark, policy, topic, output, tmp_path):
    compacted_df = maintenance.compact(spark, output.path, f"{tmp_path}/compacted")
    assert row_multiset(compacted_df.select("PatientId", "n_copies")) == row_multiset(
        [(1, 2), (2, 1)]
    )
    assert len(compacted_df.inputFiles()) == 1

    make_messages_df(spark, map(record, range(1, 200))).write.mode("append").parquet(
        topic.name
    )
    load_new_messages(spark, topic, policy, output)
    compacted_df = maintenance.compact(
        spark, output.path, f"{tmp_path}/compacted", file_bytes=4_000
    )
    assert row_multiset(compacted_df.groupBy("n_copies").count()) == row_multiset(
        [(3, 1), (1, 199)]
    )
    assert len(compacted_df.inputFiles()) > 1


def test_backfill_overwrites_only_requested_date_partitions(
    spark, policy, awkward_dir, tmp_path
):
    messages_df = Dataset(spark, awkward_dir).table("topic_messages")
    days = (date(2025, 6, 1), date(2025, 6, 7))
    maintenance.backfill(messages_df, policy, str(tmp_path))
    files_before = listing(tmp_path)
    updated_policy = replace(
        policy, mask=policy.mask.with_parameters("PatientName", new_value="REDACTED")
    )
    for _ in range(2):
        maintenance.backfill(messages_df, updated_policy, str(tmp_path), days)

    assert {file.parent.name for file in files_before ^ listing(tmp_path)} == {
        "sent_day=2025-06-01",
        "sent_day=2025-06-07",
    }
    result_df = tables.read_table(spark, str(tmp_path)).select(
        "message_id", "sent_day", *policy.schema.names, "Region"
    )
    assert_equals_sql(result_df, get_query_sql("backfill_by_day"), awkward_dir)


def test_upsert_is_idempotent_and_independent_of_batching_and_order(
    spark, masked, awkward_dir, tmp_path
):
    for remainder in (2, 0, 1, 0, 2):
        patient_tables.upsert_patients(
            masked.where(pmod("batch_id", lit(3)) == remainder), str(tmp_path)
        )
    assert_equals_sql(
        tables.read_table(spark, str(tmp_path)),
        get_query_sql("upsert_current_patients"),
        awkward_dir,
    )


def test_erasure_removes_patients_from_all_data_files(spark, tmp_path):
    path = tmp_path / "records"
    log_path = f"{tmp_path}/log"
    table = StoredRecords(spark, str(path))
    table.write(
        spark.createDataFrame(zip([1, 1, *range(2, 10)]), "patient_id long"),
        n_buckets=64,
    )
    files_before = listing(path)
    opt_outs_df = spark.createDataFrame(zip([1, 1, 2, 77, None]), "patient_id long")

    table.erase(opt_outs_df, log_path)
    remaining_ids = [
        value
        for file in path.rglob("*.parquet")
        for value in pq.ParquetFile(file).read()["patient_id"].to_pylist()
    ]
    assert sorted(remaining_ids) == list(range(3, 10))
    assert len({file.parent for file in files_before - listing(path)}) <= 2
    assert row_multiset(tables.read_table(spark, log_path)) == row_multiset(
        [(1, 2), (2, 1), (77, 0)]
    )

    files_after = listing(path)
    table.erase(opt_outs_df, log_path)
    assert listing(path) == files_after
    assert row_multiset(tables.read_table(spark, log_path)) == row_multiset(
        [(1, 2), (2, 1), (77, 0)]
    )


@pytest.mark.parametrize("moment", ["before", "midway", "after"])
def test_erasure_recovers_from_crash_without_data_loss_or_double_counting(
    spark, tmp_path, moment
):
    table = StoredRecords(spark, f"{tmp_path}/records")
    log_path = f"{tmp_path}/log"
    original_replace_partitions = PartitionedTable.replace_partitions
    table.write(
        spark.createDataFrame(zip([1, 1, 2, 3]), "patient_id long"), n_buckets=1
    )

    def simulate_crash(partitioned_table, df, buckets):
        if moment != "before":
            original_replace_partitions(
                partitioned_table, df if moment == "after" else df.limit(0), buckets
            )
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(PartitionedTable, "replace_partitions", simulate_crash)
        table.erase(spark.range(1, 2).toDF("patient_id"), log_path)
    table.erase(spark.range(2, 3).toDF("patient_id"), log_path)
    assert row_multiset(tables.read_table(spark, log_path)) == row_multiset(
        [(1, 2), (2, 1)]
    )
    assert row_multiset(table.read()) == row_multiset([(3,)])


def test_remapping_updates_only_region_column(spark, masked, tmp_path):
    table = StoredRecords(spark, str(tmp_path))
    table.write(masked)
    remap_counts_df = table.remap_regions(
        TransformChain.load(POLICY_FOLDER / "corrected_regions.json")
    )
    assert sum(row.n_rows for row in remap_counts_df.collect()) == masked.count()
    city = col("city")
    corrected = when(city.isin("York", "Sheffield"), "North England").when(
        city == "Birmingham", "Mid-West England"
    )
    assert row_multiset(table.read()) == row_multiset(
        masked.withColumn("region", coalesce(corrected, "region"))
    )
