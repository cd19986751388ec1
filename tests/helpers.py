from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from veilflow.operators.joins import BROADCAST_BYTES_CONF
from veilflow.operators.skew import HOT_KEY_ROWS_CONF
from veilflow.sources.dataset import SCHEMAS

START = datetime(2025, 5, 1)

# Force the large-table code paths: disable broadcast joins and treat every frequent key as a hot key.
LARGE_TABLE_CONF = {
    BROADCAST_BYTES_CONF: "-1",
    HOT_KEY_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row, for comparisons that ignore order but not duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def record(
    patient_id=1,
    name="Ada Example",
    city="York",
    post_code="QA1 2BC",
    disease="Cancer",
    **more,
) -> dict:
    """Build a synthetic patient record."""
    return dict(
        PatientId=patient_id,
        PatientName=name,
        City=city,
        PostCode=post_code,
        Disease=disease,
        **more,
    )


def make_messages_df(
    spark: SparkSession, payloads: Iterable, first_id: int = 0
) -> DataFrame:
    """Build one message per payload, a minute apart. Bytes and None pass through; other values are JSON-encoded."""
    rows = [
        (
            message_id,
            0,
            message_id,
            START + timedelta(minutes=message_id),
            _as_bytes(payload),
        )
        for message_id, payload in enumerate(payloads, first_id)
    ]
    return spark.createDataFrame(rows, SCHEMAS["topic_messages"])


def _as_bytes(payload) -> bytes | None:
    return (
        payload
        if payload is None or isinstance(payload, bytes)
        else json.dumps(payload).encode()
    )


def assert_equals_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result. Doubles are compared with a small tolerance."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert actual_df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()

    def drop_doubles(row: tuple) -> tuple:
        return tuple(value for value, dtype in zip(row, types) if dtype != "double")

    def extract_doubles(rows: list[tuple]) -> list[float]:
        sorted_rows = sorted(rows, key=lambda row: repr(drop_doubles(row)))
        return [
            value
            for row in sorted_rows
            for value, dtype in zip(row, types)
            if dtype == "double"
        ]

    actual = actual_df.collect()
    actual_rows = row_multiset(map(drop_doubles, actual))
    expected_rows = row_multiset(map(drop_doubles, expected))
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not surplus and not missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
    assert extract_doubles(actual) == pytest.approx(
        extract_doubles(expected), rel=1e-9, abs=1e-12
    )
