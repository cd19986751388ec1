"""Replication, compaction and backfill of the output table."""

from __future__ import annotations

import logging
import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    lit,
    struct,
    to_date,
    xxhash64,
)

from veilflow.functions.text import column
from veilflow.functions.times import moment
from veilflow.policy import Policy
from veilflow.sources.tables import read_table
from veilflow.storage import files
from veilflow.storage.partitioned import PartitionedTable
from veilflow.storage.plain import replace_table
from veilflow.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def replicate(
    spark: SparkSession, source: str, destination: str, table_format: str = "parquet"
) -> int:
    """Overwrite the destination with the source's committed rows and return the row count.

    The previous replica is kept until the new one is complete, so a corrupt source can't destroy it.
    """
    source_df = read_table(spark, source, table_format)
    files.require_disjoint_paths(spark, source, destination)
    n_rows = source_df.count()

    def validate_row_count(written_df: DataFrame) -> None:
        if (n_written := written_df.count()) != n_rows:
            raise RuntimeError(
                f"The copy has {n_written} rows, but {source} has {n_rows}"
            )

    if table_format == "delta":
        source_df.write.format(table_format).mode("overwrite").option(
            "overwriteSchema", True
        ).save(destination)
    else:
        replace_table(source_df, destination, validate_row_count)
    log.info("Copied %d rows from %s to %s", n_rows, source, destination)
    return n_rows


def diff_tables(
    spark: SparkSession, source: str, replica: str, table_format: str = "parquet"
) -> DataFrame:
    """Return committed rows whose occurrence counts, ``n_source`` and ``n_copy``, differ between two tables."""
    tables = {
        "n_source": read_table(spark, source, table_format),
        "n_copy": read_table(spark, replica, table_format),
    }
    if sorted(tables["n_source"].dtypes) != sorted(tables["n_copy"].dtypes):
        raise ValueError(f"{source} and {replica} have different columns")
    row = struct(*map(column, tables["n_source"].columns)).alias("row")
    combined_df = DataFrame.union(
        *(df.select(row, lit(side).alias("side")) for side, df in tables.items())
    )
    counts = combined_df.groupBy("row").agg(
        *(count_if(col("side") == side).alias(side) for side in tables)
    )
    return counts.where("n_source != n_copy").select("row.*", *tables)


def compact(
    spark: SparkSession,
    source: str,
    destination: str,
    table_format: str = "parquet",
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Write a deduplicated copy in files of about ``file_bytes``, with each row's occurrence count in ``n_copies``.

    The copy is committed only if ``n_copies`` sums to the source row count. The source is not modified,
    so its streaming query can keep running.
    """
    source_df = read_table(spark, source, table_format)
    files.require_disjoint_paths(spark, source, destination)
    n_rows, n_distinct = source_df.agg(
        count("*"), approx_count_distinct(xxhash64("*"))
    ).first()
    estimated_bytes = files.size_in_bytes(spark, source) * min(
        1, n_distinct / max(n_rows, 1)
    )

    def validate_row_count(written_df: DataFrame) -> None:
        n_written = written_df.agg(F.sum("n_copies")).first()[0] or 0
        if n_written != n_rows:
            raise RuntimeError(
                f"The compacted table stands for {n_written} rows, but {source} has {n_rows}"
            )

    columns = [column(name) for name in source_df.columns]
    deduplicated_df = source_df.groupBy(*columns).agg(count("*").alias("n_copies"))
    table = VersionedTable(spark, destination)
    n_files = max(1, math.ceil(estimated_bytes / file_bytes))
    table.replace(
        deduplicated_df.repartition(n_files, *columns), check=validate_row_count
    )
    return table.read()


def get_daily_partitioned_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, "sent_day", "date")


def backfill(
    messages: DataFrame,
    policy: Policy,
    path: str,
    date_range: tuple[date, date] | None = None,
) -> None:
    """Replay messages in batch into a table partitioned by the date of ``sent_at``.

    Given an inclusive ``date_range``, only those days are read and overwritten; otherwise the whole table is.
    """
    table = get_daily_partitioned_table(messages.sparkSession, path)

    def deidentify_and_rebalance(df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("sent_day", to_date("sent_at"))
        return table.balanced(policy.deidentify(dated_df, "message_id", "sent_day"))

    if date_range is None:
        table.replace_all(deidentify_and_rebalance(messages))
        return
    first_day, last_day = date_range
    if last_day < first_day:
        raise ValueError(
            f"The last day {last_day} lies before the first day {first_day}"
        )
    end = last_day + timedelta(days=1)
    in_range = (col("sent_at") >= moment(first_day.isoformat())) & (
        col("sent_at") < moment(end.isoformat())
    )
    partition_dates = [
        first_day + timedelta(days=offset) for offset in range((end - first_day).days)
    ]
    table.replace_partitions(
        deidentify_and_rebalance(messages.where(in_range)), partition_dates
    )
