"""Parse message bytes and JSON strings into typed records and filter out incomplete ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import DataType, StructType

from veilflow.functions import json_text
from veilflow.functions.text import column


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, ensuring an expensive expression is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. Using ``explode`` prevents
    this, because a filter cannot be pushed below the generator that produces the filtered column.
    """
    return df.withColumn(name, explode(array(expr)))


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, appended after the other columns in schema order."""
    fields = [
        column(struct_col)[field].alias(field)
        for field in df.schema[struct_col].dataType.names
    ]
    return df.select(
        *(column(name) for name in df.columns if name != struct_col), *fields
    )


def parse_records(
    df: DataFrame, json_col: Column, schema: StructType, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``json_col`` once and return ``keep_cols`` plus the schema's fields. No rows are dropped.

    Malformed JSON yields nulls. Field names are case-sensitive, duplicate fields take the last value, and
    non-string values in a string field are serialized as compact JSON.
    """
    parsed = with_column_evaluated_once(
        df, "_record", json_text.parse_record(json_col, schema)
    )
    return parsed.select(
        *keep_cols, *(F.col("_record")[name].alias(name) for name in schema.names)
    )


def extract_json_paths(
    df: DataFrame, json_col: str, paths: Mapping[str, tuple[str, DataType]]
) -> DataFrame:
    """Replace ``json_col`` with the nested values specified by ``paths`` as ``{column: (dotted path, type)}``.

    The JSON is parsed once. All values are null unless it is a single valid JSON object that matches the types.
    """
    schema = StructType()
    columns = {}
    for name, (path, data_type) in paths.items():
        *parents, leaf = path.split(".")
        struct_type = schema
        struct_col = F.col("_document")
        for parent in parents:
            if parent not in struct_type.names:
                struct_type.add(parent, StructType())
            struct_type = struct_type[parent].dataType
            struct_col = struct_col[parent]
        struct_type.add(leaf, data_type)
        columns[name] = struct_col[leaf]
    parsed = with_column_evaluated_once(
        df, "_document", json_text.parse_json_strict(column(json_col), schema)
    )
    return parsed.drop(json_col).withColumns(columns).drop("_document")


def all_not_null(columns: Iterable[Column]) -> Column:
    return reduce(and_, (col.isNotNull() for col in columns), lit(True))


def filter_required(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``. Empty strings are kept."""
    return df.where(all_not_null(map(column, required_cols)))


def filter_in_list(df: DataFrame, name: str, allowed_values: Iterable) -> DataFrame:
    """Keep rows where the column ``name`` exactly matches one of ``allowed_values``."""
    return df.where(column(name).isin(list(allowed_values)))
