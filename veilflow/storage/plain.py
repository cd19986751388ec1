"""Staged writes to plain Parquet tables, compatible with any Parquet reader."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from veilflow.storage import files


def create_table(df: DataFrame, path: str) -> None:
    """Atomically create a table if it does not already exist."""
    if not files.has_content(df.sparkSession, path):
        replace_table(df, path)


def replace_table(
    df: DataFrame, path: str, check: Callable[[DataFrame], None] | None = None
) -> None:
    """Write ``df`` to a staging folder and replace the table once the write completes.

    ``check`` validates the staged data and may raise to abort. Any failure up to that point leaves the existing table
    unchanged. The swap only renames files, but it is not safe for concurrent readers.
    """
    spark = df.sparkSession
    path = files.qualify_path(df.sparkSession, path)
    if files.has_content(spark, path) and not files.matches_any(
        spark, f"{path}/{{*.parquet,*=*}}"
    ):
        raise ValueError(f"{path} holds something other than a table")
    with files.TemporaryFolder(
        spark, f"{path.rpartition('/')[0]}/_incoming-{uuid.uuid4().hex}"
    ) as staging_folder:
        df.write.parquet(f"{staging_folder}/rows")
        staged_df = spark.read.schema(df.schema).parquet(f"{staging_folder}/rows")
        if check is not None:
            check(staged_df)
        if files.exists(spark, path):
            staged_df.limit(0).write.mode("overwrite").parquet(path)
            files.move_matches(spark, f"{staging_folder}/rows/*.parquet", path)
        else:
            files.rename(spark, f"{staging_folder}/rows", path)
