"""Readers for files that are each expected to contain one JSON array of records.

A JSON array is not splittable, so each file is read by a single task and parallelism is across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from veilflow.functions import json_text
from veilflow.operators.records import with_column_evaluated_once
from veilflow.sources.folders import FileListing


def load_files(
    spark: SparkSession, path: str, manifest_df: DataFrame | None = None
) -> DataFrame:
    """Return ``file_id`` and ``content`` for each file at ``path``, which may be a folder or a single file.

    ``manifest_df`` lists the expected files by ``file_id`` and ``file_name`` (relative to the folder); missing
    files get null content. Without a manifest, every file is read and its name is used as its ID.
    """
    listing = FileListing.of(spark, path)
    return read_contents(listing, resolve_file_names(listing, manifest_df)).drop(
        "file_name"
    )


def resolve_file_names(
    listing: FileListing, manifest_df: DataFrame | None
) -> DataFrame:
    """Return ``file_id`` and ``file_name`` for each file to read. ``file_name`` is null for missing files."""
    if manifest_df is None:
        return listing.entries.select(col("file_name").alias("file_id"), "file_name")
    expected_df = manifest_df.select("file_id", col("file_name").alias("expected_name"))
    joined_df = expected_df.join(
        listing.entries, col("expected_name") == col("file_name"), "left"
    )
    return joined_df.select("file_id", "file_name")


def read_contents(listing: FileListing, files_df: DataFrame) -> DataFrame:
    return listing.read(files_df).withColumn(
        "content", json_text.decode_payload(col("content"))
    )


def parse_arrays(contents_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``elements``, an array of JSON strings, and an ``outcome``.

    The outcome is ``ok``, ``missing``, or ``unreadable`` if the content is not a single complete, valid array.
    """
    parsed_df = with_column_evaluated_once(
        contents_df, "elements", json_text.array_elements(col("content"))
    )
    return parsed_df.withColumn("outcome", file_outcome(col("elements"))).drop(
        "content"
    )


def file_outcome(parsed: Column) -> Column:
    return (
        when(col("content").isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .otherwise("ok")
    )


def read_exported_arrays(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read records from array files that are known to be valid, failing fast on malformed input."""
    reader = spark.read.schema(schema).options(
        multiLine=True, recursiveFileLookup=True, mode="FAILFAST"
    )
    return reader.json(folder)
