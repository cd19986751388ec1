"""Idempotent micro-batch writes for streaming queries.

These jobs set no watermark: late messages are always processed, so state never expires.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import now
from pyspark.sql.streaming import StreamingQuery

from veilflow.sinks.output_table import OutputTable
from veilflow.storage import files
from veilflow.storage.versioned import VersionedTable

BatchWriter = Callable[[VersionedTable, DataFrame, int], None]


def start_append_stream(
    stream_df: DataFrame,
    output: OutputTable,
    transform: Callable[[DataFrame], DataFrame],
    mode: str,
    drain: bool,
) -> StreamingQuery:
    """Append ``transform(batch_df)`` for each micro-batch not yet committed to the table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output.has_batch(batch_df.sparkSession, batch_id):
            _force_evaluation(batch_df)
        else:
            output.append_batch(transform(batch_df), batch_id)

    return output.write_batches(stream_df, write_batch, mode, drain)


def start_upsert_stream(
    stream_df: DataFrame,
    output: OutputTable,
    writer: BatchWriter,
    keys: Sequence[str],
    drain: bool,
) -> StreamingQuery:
    """Call ``writer(table, batch_df, version)`` with the updated rows of each micro-batch not yet committed."""
    output.require_parquet()
    table = VersionedTable(stream_df.sparkSession, output.path, keys)

    def write_batch(batch_df: DataFrame, version: int) -> None:
        if table.has(version):
            _force_evaluation(batch_df)
        else:
            writer(table, batch_df, version)

    return output.write_batches(stream_df, write_batch, "update", drain)


def load_or_compute_batch(
    spark: SparkSession,
    output: OutputTable,
    batch_id: int,
    compute: Callable[[], DataFrame],
) -> DataFrame:
    """Return the journaled result for this micro-batch, calling ``compute`` only if there is none.

    The result is stored with the checkpoint until the next batch, so a job that rewrites parts of a table
    from their previous contents can resume after a crash.
    """
    journal_folder = f"{output.checkpoint}/journal"
    if not files.exists(spark, f"{journal_folder}/_batch-{batch_id}"):
        compute().write.mode("overwrite").parquet(journal_folder)
        files.write_text(spark, f"{journal_folder}/_batch-{batch_id}", "")
    return spark.read.parquet(journal_folder)


def is_new_group() -> Column:
    """Return an aggregate expression that is true only in the micro-batch where a group first appears.

    The current timestamp is constant within a micro-batch. Unlike ``dropDuplicates``, partial aggregation
    combines duplicates before the shuffle, so a heavily duplicated record doesn't cause task skew.
    """
    return F.min(now()) == F.max(now())


def _force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch without rewriting it, as Spark only saves state for batches it computes."""
    batch_df.write.format("noop").mode("append").save()
