"""Distributed listing, reading and overwriting of whole files.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and collect the full listing
in one process. The folder must be on a file system accessible to both Spark and pyarrow.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from veilflow.storage import files
from veilflow.storage.workspace import materialize

# Marker, checksum and temporary files created by Spark, Hadoop and this module.
_IGNORED_FILES_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.(crc|draft)", re.DOTALL)

_ENTRY_SCHEMA = pa.schema({"file_name": pa.string(), "n_bytes": pa.int64()})
_BYTES_PER_TASK = 128 * 1024 * 1024
_BYTES_PER_BATCH = 8 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 128 * 1024


@dataclass(frozen=True)
class FileListing:
    """A listing with the ``file_name`` (relative to ``uri``) and ``n_bytes`` of every file at a location."""

    uri: str
    entries: DataFrame
    cost_bytes: int

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> FileListing:
        """List a single file, or a folder recursively. Folders at the same depth are listed in parallel."""
        if not files.exists(spark, location):
            raise FileNotFoundError(f"No files at {location}")
        single_row_df = spark.range(1, numPartitions=1)
        if files.is_file(spark, location):
            folder, _, name = files.qualify_path(spark, location).rpartition("/")
            size = files.size_in_bytes(spark, location)
            entry_df = single_row_df.select(
                lit(name).alias("file_name"), lit(size).cast("long").alias("n_bytes")
            )
            return cls(files.to_arrow_uri(spark, folder), entry_df, size)

        uri = files.to_arrow_uri(spark, location)
        is_folder = col("file_name").endswith("/")
        metrics = count_if(is_folder).alias("folders"), F.sum(
            col("n_bytes") + _FILE_OPEN_COST_BYTES
        ).alias("cost")
        folders_df = single_row_df.select(lit("").alias("file_name"))
        file_dfs = []
        cost_bytes = 0
        while True:
            observation = Observation()
            level_df = materialize(
                _list_entries(folders_df, uri).observe(observation, *metrics), "listing"
            )
            file_dfs.append(level_df.where(~is_folder))
            cost_bytes += observation.get["cost"] or 0
            if not observation.get["folders"]:
                return cls(uri, reduce(DataFrame.union, file_dfs), cost_bytes)
            n_tasks = min(
                observation.get["folders"], spark.sparkContext.defaultParallelism
            )
            folders_df = level_df.where(is_folder).repartition(n_tasks)

    def read(self, df: DataFrame) -> DataFrame:
        """Add the ``content`` of each row's ``file_name``: null if the file is missing, empty if access is denied."""
        uri = self.uri

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            def read_content(name: str | None) -> bytes | None:
                if name is None:
                    return None
                try:
                    with fs.open_input_file(f"{root}/{name}") as file:
                        return file.read()
                except FileNotFoundError:
                    return None
                except PermissionError:
                    return b""

            def to_zero_copy_array(content: bytes | None) -> pa.Array:
                if not content:
                    return pa.array([content], pa.binary())
                _, offsets = pa.array([0, len(content)], pa.int32()).buffers()
                return pa.Array.from_buffers(
                    pa.binary(), 1, [None, offsets, pa.py_buffer(content)]
                )

            for batch in batches:
                contents, n_bytes = [], 0
                for stop, name in enumerate(batch["file_name"].to_pylist(), 1):
                    contents.append(read_content(name))
                    n_bytes += len(contents[-1] or b"")
                    if n_bytes >= _BYTES_PER_BATCH or stop == len(batch):
                        chunk = batch[stop - len(contents) : stop]
                        # Only the last file can be large. Yield it separately to avoid copying it in memory.
                        if len(contents) > 1:
                            yield chunk[:-1].append_column(
                                "content", pa.array(contents[:-1], pa.binary())
                            )
                        yield chunk[-1:].append_column(
                            "content", to_zero_copy_array(contents[-1])
                        )
                        contents, n_bytes = [], 0

        n_tasks = max(
            df.sparkSession.sparkContext.defaultParallelism,
            self.cost_bytes // _BYTES_PER_TASK,
        )
        schema = StructType(list(df.schema)).add("content", "binary")
        return df.repartition(n_tasks).mapInArrow(read_files, schema)

    def overwrite(self, contents_df: DataFrame) -> None:
        """Overwrite each ``file_name`` with ``content`` by writing a temporary file and moving it into place."""
        uri = self.uri

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for name, content in zip(
                    batch["file_name"].to_pylist(), batch["content"]
                ):
                    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                    with fs.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    fs.move(temp_path, f"{root}/{name}")
                yield batch.select(["file_name"])

        contents_df.mapInArrow(write_files, "file_name string").write.format(
            "noop"
        ).mode("append").save()


def _list_entries(folders_df: DataFrame, uri: str) -> DataFrame:
    """List the direct children of each folder. Subfolder names have a trailing slash."""

    def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["file_name"].to_pylist():
                infos = fs.get_file_info(FileSelector(f"{root}/{folder}"))
                infos = [
                    info
                    for info in infos
                    if not _IGNORED_FILES_PATTERN.fullmatch(info.base_name)
                ]
                names = [
                    folder + info.base_name + "/" * (info.type == FileType.Directory)
                    for info in infos
                ]
                yield pa.record_batch(
                    [names, [info.size for info in infos]], schema=_ENTRY_SCHEMA
                )

    return folders_df.select("file_name").mapInArrow(
        list_folders, "file_name string, n_bytes long"
    )
