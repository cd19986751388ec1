"""Deployment settings, loaded lazily from a folder of JSON files."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from veilflow.config import ConfigError, read_config, required
from veilflow.plans.uploading import get_current_doc_ids
from veilflow.policy import STANDARD_SCHEMA, STANDARD_TRANSFORMS, Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.sources.document_store import DocumentStore
from veilflow.sources.tables import read_table
from veilflow.sources.topic import Topic, topic_from_config


class Settings:
    """Config from ``topic.json``, ``output.json``, ``store.json`` and optional ``schema.json`` and ``transforms.json``."""

    def __init__(self, folder: str | Path):
        self.folder = Path(folder)
        if not self.folder.is_dir():
            raise ConfigError(f"No configuration folder at {folder}")

    @cached_property
    def policy(self) -> Policy:
        return Policy.load(
            self._own_or(STANDARD_SCHEMA), self._own_or(STANDARD_TRANSFORMS)
        )

    @cached_property
    def topic(self) -> Topic:
        return topic_from_config(self._read("topic.json"))

    @cached_property
    def output(self) -> OutputTable:
        return OutputTable.from_config(self._read("output.json"))

    @cached_property
    def store(self) -> DocumentStore:
        return DocumentStore.from_config(self._read("store.json"))

    @property
    def data_files(self) -> str:
        """Path to the JSON array file, or folder of files, to publish or upload."""
        return required(self._read("topic.json"), "data_file", "Reading record files")

    def document_ids(self, spark: SparkSession) -> DataFrame:
        """Return the document IDs to fetch, configured as a list or a path to a table with a ``doc_id`` column."""
        ids_or_path = required(
            self._read("store.json"), "document_ids", "Fetching documents"
        )
        if isinstance(ids_or_path, str):
            return get_current_doc_ids(read_table(spark, ids_or_path))
        return spark.createDataFrame(
            [(doc_id,) for doc_id in ids_or_path], "doc_id string"
        )

    def _read(self, file_name: str) -> dict[str, Any]:
        return read_config(self.folder / file_name)

    def _own_or(self, default_path: Path) -> Path:
        override_path = self.folder / default_path.name
        return override_path if override_path.exists() else default_path
