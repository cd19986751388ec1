"""Helpers for reading text tables and joining cross-document results back to the source rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from veilflow.functions.text import column
from veilflow.llm.screens import SCREEN_BITS, prefilter_by_hash
from veilflow.operators.joins import can_broadcast, lookup_join
from veilflow.operators.skew import HotKeys, find_hot_keys
from veilflow.storage.workspace import MaterializedTable, materialize_with_stats

# Composite key of id and text hash, so that ids may be null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key, ``text``, and the original ``row``, nested in a struct to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        sanitized_text().alias("text"),
        row_struct(docs).alias("row"),
    )


def row_struct(rows: DataFrame) -> Column:
    return struct(*map(column, rows.columns))


def join_by_document(
    rows: DataFrame, results: DataFrame | MaterializedTable, how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` on the document key. Only duplicate rows cause skew, so hot key detection reads no text.

    Results that are too large to broadcast usually cover a small part of the corpus. Unless they would saturate
    the hash prefilter, only documents that pass it are shuffled, and the rest bypass the join.
    """
    if isinstance(results, DataFrame):
        results = materialize_with_stats(results)

    def find_hot_doc_ids(*_: DataFrame | Sequence[str]) -> HotKeys:
        return find_hot_keys(rows.dropna(subset="doc_id"), ["doc_id"])

    def join_results(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, results, DOCUMENT_KEY, how, nulls_match=True, find_hot=find_hot_doc_ids
        )

    if can_broadcast(results, rows.sparkSession) or results.n_rows > SCREEN_BITS:
        return join_results(rows)
    key_hash = xxhash64(*DOCUMENT_KEY)
    joined_df = join_results(prefilter_by_hash(rows, results.rows, key_hash))
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        prefilter_by_hash(rows, results.rows, key_hash, "anti"),
        allowMissingColumns=True,
    )


def restore_columns(
    rows: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any column with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    return rows.select(*columns.values())


def with_fields(rows: DataFrame, result: Column, names: Sequence[str]) -> DataFrame:
    """Add the named fields of a struct as columns via ``restore_columns``. The struct is computed once per row."""
    computed_df = rows.select(row_struct(rows).alias("row"), result.alias("result"))
    return restore_columns(computed_df, {name: col("result")[name] for name in names})
