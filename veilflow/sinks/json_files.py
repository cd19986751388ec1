"""JSON file exports for consumers without a cluster. Each export overwrites the target folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from veilflow.functions.json_text import encode_record
from veilflow.functions.text import column
from veilflow.operators.skew import plan_shuffle

# CSV is the only Spark writer with a configurable file extension. These options make it write JSON strings
# unchanged, since serialized JSON contains no raw control characters.
_RAW_TEXT_CSV_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x03",
    "compression": "none",
}


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write records as JSON Lines, a splittable format with one object per line."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(folder)


def write_array_files(
    df: DataFrame, folder: str, per_file: int = 1_000, split_by: str | None = None
) -> None:
    """Write one JSON array of 1 to ``per_file`` records per file, optionally partitioned by ``split_by``.

    The input is computed once: the serialized JSON is persisted to executor disk between sizing and packing.
    """
    if per_file < 1:
        raise ValueError("A file holds at least one record")
    subfolder = (
        (column(split_by) if split_by else lit(None)).cast("string").alias("_subfolder")
    )
    json_df = df.select(subfolder, encode_record("*").alias("_text")).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        arrays_df = _pack_json_arrays(json_df, per_file)
        if split_by:
            writer = arrays_df.select(
                col("_subfolder").alias(split_by), "_text"
            ).write.partitionBy(split_by)
        else:
            writer = arrays_df.select("_text").write
        writer.mode("overwrite").options(
            maxRecordsPerFile=1,
            partitionOverwriteMode="static",
            **_RAW_TEXT_CSV_OPTIONS,
        ).csv(folder)
    finally:
        json_df.unpersist()


def _pack_json_arrays(json_df: DataFrame, per_file: int) -> DataFrame:
    """Concatenate the ``_text`` values of each ``_subfolder`` into JSON arrays of up to ``per_file`` elements.

    The input is sized first, so more data results in more tasks rather than larger ones. Large subfolders
    are salted across all tasks; each small subfolder goes to a single task to limit its file count.
    """
    hot_keys, n_tasks = plan_shuffle(json_df, ["_subfolder"])
    # Adding the input partition ID spreads out even identical records and is stable across task retries.
    shuffle_key = when(
        hot_keys.matches(), F.hash("_text").cast("long") + col("_partition")
    )
    # In an unpartitioned write, task 0 writes a file even if it has no rows, so a small export must go there.
    shuffle_key = shuffle_key.when(col("_subfolder").isNull(), 0).otherwise(
        F.hash("_subfolder")
    )
    group_keys = ["_task", "_subfolder"]
    json_array = concat(lit("["), array_join(collect_list("_text"), ","), lit("]"))
    return (
        json_df.withColumn("_partition", spark_partition_id())
        .select(
            pmod(shuffle_key, lit(n_tasks)).cast("int").alias("_task"),
            "_subfolder",
            "_text",
        )
        .repartitionById(n_tasks, "_task")
        .withColumn(
            "_number",
            row_number().over(Window.partitionBy(*group_keys).orderBy("_task")),
        )
        .groupBy(*group_keys, expr(f"(_number - 1) div {per_file}"))
        .agg(json_array.alias("_text"))
    )
