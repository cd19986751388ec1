"""Read stored tables by path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from veilflow.functions.text import column
from veilflow.operators.joins import lookup_join
from veilflow.storage import files
from veilflow.storage.versioned import VersionedTable, is_versioned

# Partition column for tables partitioned by micro-batch.
STREAM_BATCH_COLUMN = "stream_batch"


def read_table(
    spark: SparkSession,
    path: str,
    table_format: str = "parquet",
    merge_schema: bool = True,
) -> DataFrame:
    """Read the latest committed state of any table written by this library, using its stored schema.

    Uncommitted files are ignored. Columns added through schema evolution are null in older rows.
    Schema merging opens every file; without ``merge_schema``, the schema is taken from a single file.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    if is_versioned(spark, path):
        return VersionedTable(spark, path).read()
    return (
        spark.read.format(table_format)
        .option("mergeSchema", merge_schema)
        .load(path)
        .drop(STREAM_BATCH_COLUMN)
    )


def read_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all data files of an output table, including uncommitted ones. The glob excludes the logs."""
    return spark.read.option("mergeSchema", True).parquet(
        f"{path.rstrip('/')}/*.parquet"
    )


def scan_data_files(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Return ``read_data_files`` with an ``is_committed`` flag, which is false for rows from failed writes."""
    file_name = col("_metadata.file_name").alias("_file")
    committed_files_df = (
        read_table(spark, path, table_format).select(file_name).distinct()
    )
    stored_df = read_data_files(spark, path).select("*", file_name)
    flagged_df = lookup_join(
        stored_df, committed_files_df.withColumn("is_committed", lit(True)), ["_file"]
    )
    return flagged_df.drop("_file").fillna({"is_committed": False})


def preview(df: DataFrame, limit: int = 20, sort: Sequence[str] = ()) -> DataFrame:
    """The first rows by columns such as ``City`` or ``PatientId:desc``; without any, whichever come first."""
    return (df.orderBy(*map(_sort_key, sort)) if sort else df).limit(limit)


def _sort_key(setting: str) -> Column:
    if setting.endswith(":desc"):
        return column(setting.removesuffix(":desc")).desc()
    return column(setting.removesuffix(":asc")).asc()
