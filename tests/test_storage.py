from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, repeat, when

from tests.helpers import row_multiset
from veilflow.sources.tables import read_table
from veilflow.storage import files, workspace
from veilflow.storage.partitioned import PartitionedTable
from veilflow.storage.plain import replace_table
from veilflow.storage.versioned import VersionedTable


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value int")


def with_injected_failure(df):
    return df.withColumn(
        "value",
        when(col("value") >= 0, raise_error("made-up failure")).otherwise(col("value")),
    )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_gets_private_checkpoint_dir_without_config_change():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    checkpoint_dir = workspace.get_checkpoint_folder(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert Path(checkpoint_dir.removeprefix("file://")).stat().st_mode & 0o777 == 0o700


def test_staging_scope_cleans_up_only_its_own_tables(spark):
    materialized_df = workspace.materialize(spark.range(3))
    with workspace.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists()
    assert not staged_file.exists()
    assert materialized_df.count() == 3


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), files.TemporaryFolder(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()


def test_materialize_with_stats_counts_uncompressed_bytes(spark):
    materialized = workspace.materialize_with_stats(
        spark.range(100).select(repeat(lit("é"), 5_000).alias("text"))
    )
    assert materialized.n_rows == 100 and materialized.n_bytes >= 1_000_000


def test_merge_skips_replayed_versions_and_rejects_gaps(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"])
    for version in (0, 1, 1, 0):
        table.merge(make_key_value_df(spark, (version, 0)), version)
    assert row_multiset(table.read()) == row_multiset([(0, 0), (1, 0)])
    with pytest.raises(ValueError, match="lacks"):
        table.merge(make_key_value_df(spark), 3)


def test_merges_keep_one_row_per_key_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"])
    expected = {}
    for value in range(7):
        changes = {None: value, value % 3: None if value == 6 else value}
        table.merge(make_key_value_df(spark, *changes.items()))
        expected |= changes
        assert row_multiset(read_table(spark, str(tmp_path))) == row_multiset(
            expected.items()
        )
    referenced_files = table.read().inputFiles() + table.read(5).inputFiles()
    assert table.superseded_folders()
    assert not any(
        f"{folder}/" in file
        for folder in table.superseded_folders()
        for file in referenced_files
    )


def test_small_merge_does_not_rewrite_large_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"])
    table.merge(
        spark.range(100_000).select(
            col("id").cast("int").alias("key"), F.hash("id").alias("value")
        )
    )
    initial_size = files.size_in_bytes(spark, table.path)
    for value in range(3):
        table.merge(make_key_value_df(spark, (1, value)))
    assert files.size_in_bytes(spark, table.path) < initial_size * 1.05


def test_precedence_overrides_write_order(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"], precedence=["value"])
    for value in (1, 9, 5, 2):
        table.merge(make_key_value_df(spark, (1, value)))
    assert row_multiset(table.read()) == row_multiset([(1, 9)])


def test_failed_write_preserves_previous_state(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"])
    table.merge(make_key_value_df(spark, (1, 1)))

    def fail_validation(written_df):
        raise RuntimeError("made-up failure")

    with pytest.raises(Exception, match="made-up failure"):
        table.merge(with_injected_failure(make_key_value_df(spark, (1, 2))))
    with pytest.raises(RuntimeError):
        table.replace(make_key_value_df(spark, (1, 3)), check=fail_validation)
    assert row_multiset(read_table(spark, table.path)) == row_multiset([(1, 1)])
    table.merge(make_key_value_df(spark, (2, 4)))
    assert row_multiset(table.read()) == row_multiset([(1, 1), (2, 4)])


def test_replaced_table_is_plain_parquet_and_survives_failed_write(spark, tmp_path):
    path = f"{tmp_path}/table"
    for value in (1, 2):
        replace_table(make_key_value_df(spark, (1, value)), path)
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(with_injected_failure(make_key_value_df(spark, (1, 3))), path)
    assert row_multiset(spark.read.parquet(path)) == row_multiset([(1, 2)])


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./scratch", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert (
            files.to_arrow_uri(spark, "/scratch/a b")
            == "viewfs://cluster/scratch/a%20b"
        )
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_replace_partitions_overwrites_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key", "int")
    table.replace_all(make_key_value_df(spark, (1, 10), (2, 20), (3, 30)))
    untouched_files = sorted((tmp_path / "key=3").iterdir())

    with pytest.raises(Exception, match="made-up failure"):
        table.replace_partitions(with_injected_failure(table.read()), [1, 2])
    assert table.read().count() == 3

    table.replace_partitions(make_key_value_df(spark, (1, 11), (3, 31)), [1, 2, 4])
    assert row_multiset(table.read().select("key", "value")) == row_multiset(
        [(1, 11), (3, 30)]
    )
    assert sorted((tmp_path / "key=3").iterdir()) == untouched_files


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="something other"):
        PartitionedTable(spark, str(tmp_path), "key", "int").replace_all(
            make_key_value_df(spark, (1, 1))
        )
    with pytest.raises(ValueError, match="something other"):
        VersionedTable(spark, str(tmp_path)).replace(make_key_value_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="something other"):
        replace_table(make_key_value_df(spark, (1, 1)), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]
