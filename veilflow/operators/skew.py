"""Detect data skew: frequent values and hot keys with too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, desc, lit, spark_partition_id, xxhash64

from veilflow.storage.workspace import estimate_row_bytes

HOT_KEY_ROWS_CONF = "spark.veilflow.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

TASK_BYTES_CONF = "spark.veilflow.taskBytes"
_DEFAULT_TASK_BYTES = 32 * 1024 * 1024

# Any key outside the top 1,000 accounts for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SKETCH_SIZE = 4_096

# Sketches are first merged into this many groups, so no single task merges a sketch from every input partition.
_MERGE_GROUPS = 512


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def commonest_values(
    rows: DataFrame,
    values: Mapping[str, Column],
    count: int,
    sketch_size: int,
    sum_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row with ``n_rows`` and the approximate top ``count`` items and their counts for each of ``values``.

    Uses fixed-size sketches in a single pass, without shuffling input rows. Counts are overestimated by at most
    ``3.5 * n_rows / sketch_size``, and items rarer than that may be missed. Any ``sum_cols`` are summed in the
    same pass. Empty input produces no rows.
    """
    max_items_tracked, sum_cols = lit(sketch_size), sum_cols or {}
    sketches = (
        rows.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                call_function(
                    "approx_top_k_accumulate", value, max_items_tracked
                ).alias(name)
                for name, value in values.items()
            ),
            *(F.sum(col).alias(name) for name, col in sum_cols.items()),
        )
    )

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", F.col(name), max_items_tracked)
        return call_function("approx_top_k_estimate", merged, lit(count)).alias(name)

    totals = (F.sum(name).alias(name) for name in ("n_rows", *sum_cols))
    # Group by a constant so that empty input, which has no sketch to estimate from, produces no rows.
    summary = sketches.groupBy(lit(True)).agg(*totals, *map(estimate_top_k, values))
    return summary.select("n_rows", *values, *sum_cols)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's hot keys. Hash collisions are harmless: a colliding cold key is just treated as hot."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        return xxhash64(*self.keys).isin(list(self.hashes))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys whose row count exceeds both the average per shuffle partition and ``spark.veilflow.hotKeyRows``."""
    return _estimate_hot_keys_and_tasks(rows, keys, width=lit(0))[0]


def plan_shuffle(rows: DataFrame, keys: Sequence[str]) -> tuple[HotKeys, int]:
    """Return the hot keys and a task count that uses every core and caps tasks at about ``spark.veilflow.taskBytes``.

    Spark's own partitions are limited in number and sized by compressed bytes, a fraction of a sort's memory use.
    Takes one pass over all columns. A key with more rows than fit in one task is always hot.
    """
    hot_keys, n_tasks = _estimate_hot_keys_and_tasks(
        rows, keys, estimate_row_bytes(rows)
    )
    return hot_keys, max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def _estimate_hot_keys_and_tasks(
    rows: DataFrame, keys: Sequence[str], width: Column
) -> tuple[HotKeys, int]:
    spark = rows.sparkSession
    values = {"hashes": xxhash64(*keys)}
    summary = commonest_values(
        rows, values, _MAX_HOT_KEYS, _SKETCH_SIZE, {"n_bytes": width}
    ).collect()
    n_rows, candidates, n_bytes = summary[0] if summary else (0, [], 0)
    n_tasks = max(
        1,
        math.ceil(
            n_bytes / int(spark.conf.get(TASK_BYTES_CONF, str(_DEFAULT_TASK_BYTES)))
        ),
    )
    threshold = min(
        n_rows // n_tasks,
        max(_get_hot_key_threshold(spark), n_rows // shuffle_partitions(spark)),
    )
    return (
        HotKeys(
            tuple(keys),
            tuple(key_hash for key_hash, count in candidates if count > threshold),
        ),
        n_tasks,
    )


def hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hot keys from a precomputed per-key ``count`` column, without rescanning the source table."""
    hot_key_counts = counts.where(
        F.col("count") > _get_hot_key_threshold(counts.sparkSession)
    ).orderBy(desc("count"))
    hashes = hot_key_counts.limit(_MAX_HOT_KEYS).select(xxhash64(*keys)).collect()
    return HotKeys(tuple(keys), tuple(key_hash for (key_hash,) in hashes))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
