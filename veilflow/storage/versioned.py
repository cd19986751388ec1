"""A versioned Parquet table with atomic commits.

Version ``n`` is written to a new folder under ``table_version=n`` and committed by adding a marker file next to it.
An interrupted write leaves no marker, so readers still see the previous version. Streams use the batch ID as the
version, which makes replays idempotent. Files are never overwritten. Concurrent writers are not supported.

Only this library can read the format correctly, so it is reserved for merges and other changes that must be atomic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from veilflow.operators.latest import latest_per_key
from veilflow.storage import files

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_COMMITTED"

Check = Callable[[DataFrame], None]


@dataclass(frozen=True)
class _CommitMarker:
    """Metadata for reading one table version: the full snapshot at version ``base`` plus subsequent deltas."""

    schema: dict
    keys: list[str]
    precedence: list[str]
    base: int
    base_bytes: int
    added_bytes: int = 0
    # Successful attempt number by version, recorded only when the first attempt failed.
    retried: dict[str, int] = field(default_factory=dict)


def is_versioned(spark: SparkSession, path: str) -> bool:
    return files.matches_any(spark, f"{path.rstrip('/')}/{_VERSION_COLUMN}=*")


class VersionedTable:
    """A merge-on-read table with one current row per key. Without ``keys``, it is only ever replaced in full.

    Key conflicts are resolved by the highest ``precedence`` values, then by the latest version. A merge
    writes only the incoming rows as a delta, and deduplication happens on read. The table is compacted
    once the deltas reach the size of the base snapshot, so merge cost scales with the size of the change
    rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.precedence = list(precedence)
        markers = files.glob(spark, self._marker_path("*"))
        self._latest = max(
            (int(marker.split("/")[-2].partition("=")[2]) for marker in markers),
            default=-1,
        )

    def next_version(self) -> int:
        while files.exists(self.spark, self._marker_path(self._latest + 1)):
            self._latest += 1
        return self._latest + 1

    def exists(self) -> bool:
        return self.has(0)

    def has(self, version: int) -> bool:
        return 0 <= version < self.next_version()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        version = self.next_version() - 1 if version is None else version
        if not self.has(version):
            raise FileNotFoundError(
                f"No such committed version of the table {self.path}"
            )
        marker = self._marker(version)
        data_paths = [
            self._data_path(v, marker.retried.get(str(v), 0))
            for v in range(marker.base, version + 1)
        ]
        reader = self.spark.read.schema(StructType.fromJson(marker.schema)).option(
            "basePath", self.path
        )
        rows = reader.parquet(*data_paths).drop("table_attempt")
        if marker.keys and len(data_paths) > 1:
            rows = latest_per_key(
                rows, marker.keys, [*marker.precedence, _VERSION_COLUMN]
            )
        return rows.drop(_VERSION_COLUMN)

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` by key as ``version``, defaulting to the next. Already committed versions are skipped.

        Keys must be unique within ``rows``.
        """
        if not self._is_due(version):
            return
        latest_marker = self._latest_marker()
        if (
            latest_marker is None
            or latest_marker.added_bytes < latest_marker.base_bytes
        ):
            self._write(rows, extends=latest_marker)
        else:
            union_df = (
                self.read()
                .withColumn(_VERSION_COLUMN, lit(0))
                .unionByName(rows.withColumn(_VERSION_COLUMN, lit(1)))
            )
            self._write(
                latest_per_key(
                    union_df, self.keys, [*self.precedence, _VERSION_COLUMN]
                ).drop(_VERSION_COLUMN)
            )

    def replace(
        self, rows: DataFrame, version: int | None = None, check: Check | None = None
    ) -> None:
        """Replace the table with ``rows``. ``check`` validates the written data and may raise to abort the commit."""
        if self._is_due(version):
            self._write(rows, check=check)

    def superseded_folders(self) -> list[str]:
        """Return the folders not needed by the last two versions, which a retention policy can expire."""
        previous_version = self.next_version() - 2
        oldest_needed = (
            self._marker(previous_version).base if previous_version > 0 else 0
        )
        return [self._folder(version) for version in range(oldest_needed)]

    def _is_due(self, version: int | None) -> bool:
        next_version = self.next_version()
        if version is not None and version > next_version:
            raise ValueError(
                f"{self.path} lacks the versions from {next_version} on; cannot write version {version}"
            )
        if (
            next_version == 0
            and files.has_content(self.spark, self.path)
            and not is_versioned(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} holds something other than a versioned table"
            )
        return version in (None, next_version)

    def _write(
        self,
        rows: DataFrame,
        extends: _CommitMarker | None = None,
        check: Check | None = None,
    ) -> None:
        version = self.next_version()
        attempt = next(
            number
            for number in count()
            if not files.exists(self.spark, self._data_path(version, number))
        )
        data_path = self._data_path(version, attempt)
        rows.write.parquet(data_path)
        if check is not None:
            check(self.spark.read.schema(rows.schema).parquet(data_path))

        schema = rows.schema.jsonValue()
        n_bytes = files.size_in_bytes(self.spark, data_path)
        if extends is None:
            marker = _CommitMarker(
                schema, self.keys, self.precedence, base=version, base_bytes=n_bytes
            )
        else:
            marker = replace(
                extends, schema=schema, added_bytes=extends.added_bytes + n_bytes
            )
        if attempt:
            marker = replace(marker, retried=marker.retried | {str(version): attempt})
        files.write_text(
            self.spark, self._marker_path(version), json.dumps(asdict(marker))
        )

    def _latest_marker(self) -> _CommitMarker | None:
        return self._marker(self._latest) if self.exists() else None

    def _marker(self, version: int) -> _CommitMarker:
        return _CommitMarker(
            **json.loads(files.read_text(self.spark, self._marker_path(version)))
        )

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def _marker_path(self, version: int | str) -> str:
        return f"{self._folder(version)}/{_COMMIT_MARKER}"

    def _data_path(self, version: int, attempt: int) -> str:
        return f"{self._folder(version)}/table_attempt={attempt}"
