"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a result there cuts its lineage and lets several steps read it without computing it again.
Unlike a cache, the written copy survives the loss of executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from veilflow.functions.text import column
from veilflow.session import is_single_machine
from veilflow.storage import files

_session_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only single-machine sessions fall back to a temporary folder."""
    checkpoint_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_local_temp_folder().name}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="veilflow-")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return f"{_scope_folder.get() or _get_session_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Intended for jobs that write their own output, so unmasked copies are not retained and long-running
    streams don't accumulate temporary files.
    """
    with files.TemporaryFolder(spark, new_folder(spark, "scope")) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_session_folder(spark: SparkSession) -> str:
    root = get_checkpoint_folder(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _session_folders:
        folder = f"{root}/veilflow-{uuid.uuid4().hex}"
        files.make_session_folder(spark, folder)
        _session_folders[cache_key] = folder
    return _session_folders[cache_key]


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Eagerly write ``rows`` to an intermediate table and return a DataFrame that reads it."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = new_folder(spark, "result")
    with scratch_scope(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block."""
    with scratch_scope(rows.sparkSession):
        yield materialize(rows)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and estimated uncompressed size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def where(self, condition: Column | str, *columns: str) -> MaterializedTable:
        """Filter rows and select columns. The original statistics are kept as upper bounds."""
        return replace(self, rows=self.rows.where(condition).select(*columns))

    def renamed(self, **new_names: str) -> MaterializedTable:
        return replace(
            self,
            rows=self.rows.toDF(
                *(new_names.get(name, name) for name in self.rows.columns)
            ),
        )


def materialize_with_stats(rows: DataFrame) -> MaterializedTable:
    """Materialize ``rows``, collecting the row count and estimated size in the same pass."""
    stats = Observation()
    df = materialize(
        rows.observe(
            stats,
            count("*").alias("rows"),
            F.sum(estimate_row_bytes(rows)).alias("bytes"),
        )
    )
    return MaterializedTable(df, stats.get["rows"], stats.get["bytes"] or 0)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    return sum((_estimate_field_bytes(field) for field in rows.schema), lit(8))


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = value.cast("string")
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return coalesce(octet_length(value), lit(0)).cast("long") + 16
