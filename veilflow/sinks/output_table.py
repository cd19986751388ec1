"""A streaming output table and the checkpoint that tracks its progress."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from veilflow.config import ConfigError, required
from veilflow.session import is_single_machine
from veilflow.sources.tables import STREAM_BATCH_COLUMN, read_table
from veilflow.storage import files
from veilflow.storage.plain import create_table
from veilflow.storage.workspace import scratch_scope

TABLE_FORMATS = ("parquet", "delta")
_DEFAULT_TABLE = "patients"

# State grows with the data, so use RocksDB to keep it on executor disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatch(RuntimeError):
    """Raised when a table and checkpoint are inconsistent, so continuing would lose or duplicate messages."""


@dataclass(frozen=True)
class OutputTable:
    """A checkpointed streaming sink. Set a trigger ``interval``, such as ``5 minutes``, to write fewer files."""

    path: str
    checkpoint: str
    format: str = "parquet"
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.format not in TABLE_FORMATS:
            raise ConfigError(
                f"Unknown table format {self.format!r}; known: {', '.join(TABLE_FORMATS)}"
            )

    @classmethod
    def local(
        cls, base_dir: str, table: str = _DEFAULT_TABLE, format: str = "parquet"
    ) -> OutputTable:
        """Configure a table and its checkpoint under the same base directory."""
        base_dir = base_dir.rstrip("/")
        return cls(f"{base_dir}/{table}", f"{base_dir}/checkpoints/{table}", format)

    @classmethod
    def remote(cls, path: str, format: str = "parquet") -> OutputTable:
        """Configure a table at any URI with a sibling checkpoint. Set credentials in the Hadoop configuration."""
        path = path.rstrip("/")
        return cls(path, f"{path}_checkpoints", format)

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> OutputTable:
        target = config.get("target", "local")
        table_format = config.get("format", "parquet")
        if target == "local":
            base_dir = required(config, "base_dir", "A local target")
            table = cls.local(
                base_dir, config.get("table", _DEFAULT_TABLE), table_format
            )
        elif target == "remote":
            table = cls.remote(
                required(config, "remote_path", "A remote target"), table_format
            )
        else:
            raise ConfigError(f"Unknown target {target!r}; known: local, remote")
        return replace(table, interval=config.get("interval"))

    def beside(self, suffix: str) -> str:
        """Return the sibling path for a related table, such as receipts or a report."""
        return f"{self.path}_{suffix}"

    def companion(self, spark: SparkSession, path: str) -> OutputTable:
        """Return a secondary output table for the same stream, validated against the shared checkpoint."""
        table = replace(self, path=path)
        table.require_matching_checkpoint(spark)
        return table

    def fixed_setting(self, spark: SparkSession, name: str, value: Any) -> Any:
        """Return a setting's value as persisted on the stream's first run. Use for settings that affect state layout."""
        self.require_matching_checkpoint(spark)
        path = f"{self.checkpoint}/settings/{name}.json"
        if not files.exists(spark, path):
            if not self._is_fresh(spark):
                raise CheckpointMismatch(
                    f"The checkpoint {self.checkpoint} is in use, but lacks {path}"
                )
            files.write_text(spark, path, json.dumps(value))
        return json.loads(files.read_text(spark, path))

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self.format)

    def append(self, stream_df: DataFrame, drain: bool = False) -> StreamingQuery:
        """Append a stream exactly once, until stopped or, with ``drain``, until all available data is processed."""
        writer = (
            stream_df.writeStream.format(self.format)
            .outputMode("append")
            .options(path=self.path, mergeSchema=True)
        )
        return self._start(stream_df.sparkSession, writer, drain)

    def write_batches(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str,
        drain: bool = False,
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its ID, cleaning up intermediate tables after each batch."""

        def write_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, batch_id)

        return self._start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(mode).foreachBatch(write_in_scratch_scope),
            drain,
        )

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch atomically and idempotently, skipping it if already written."""
        if self.format == "delta":
            writer = batch_df.write.format(self.format).mode("append")
            writer.options(
                txnAppId=self.checkpoint, txnVersion=batch_id, mergeSchema=True
            ).save(self.path)
        else:
            create_table(batch_df, f"{self.path}/{STREAM_BATCH_COLUMN}={batch_id}")

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether ``append_batch`` has written this batch as Parquet. Delta tracks its own batches."""
        return files.exists(spark, f"{self.path}/{STREAM_BATCH_COLUMN}={batch_id}")

    def require_parquet(self) -> None:
        if self.format != "parquet":
            raise ConfigError(f"This job writes Parquet, not {self.format}")

    def require_matching_checkpoint(self, spark: SparkSession) -> None:
        """Raise on a mismatch. A new checkpoint restarts batch IDs at 0, so a populated table would skip new batches."""
        table_exists = files.exists(spark, self.path)
        if (
            self._is_fresh(spark)
            and table_exists
            and files.size_in_bytes(spark, self.path)
        ):
            raise CheckpointMismatch(
                f"{self.path} is already loaded, but the checkpoint {self.checkpoint} is new"
            )
        if not table_exists and files.matches_any(
            spark, f"{self.checkpoint}/commits/[0-9]*"
        ):
            raise CheckpointMismatch(
                f"The checkpoint {self.checkpoint} is in use, but {self.path} is missing"
            )

    def _is_fresh(self, spark: SparkSession) -> bool:
        return not files.matches_any(spark, f"{self.checkpoint}/offsets/[0-9]*")

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, drain: bool
    ) -> StreamingQuery:
        self.require_matching_checkpoint(spark)
        if drain:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        with _use_default_settings(spark, _get_state_store_settings(spark)):
            return writer.option("checkpointLocation", self.checkpoint).start()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. Each shuffle partition opens a store, so local mode uses one per core, not 200."""
    if not is_single_machine(spark):
        return _ROCKSDB_STATE_SETTINGS
    return _ROCKSDB_STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query retains the values it was started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
