"""Build and parse envelopes, the JSON record batches (``{"record": [...]}``) that the document store holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from veilflow.functions import json_text
from veilflow.operators.ordering import (
    OrderedGroups,
    apply_to_ordered_groups,
    row_index,
)
from veilflow.operators.records import with_column_evaluated_once

RECORD_PATH = "record"
NESTED_RECORD_PATH = "record.record"


def build_envelope(json_array: Column) -> Column:
    return concat(lit(f'{{"{RECORD_PATH}":'), json_array, lit("}"))


def wrap_envelopes(
    df: DataFrame, group_col: str, order_col: str, record_json: Column, size: int = 100
) -> DataFrame:
    """Batch each group's ``record_json`` values, in order, into envelopes of up to ``size`` records.

    Returns ``group_col``, ``envelope_no``, ``n_records``, ``first_<order_col>``, ``last_<order_col>`` and ``body``.
    """
    if size < 1:
        raise ValueError("An envelope holds at least one record")
    sorted_records = sort_array(
        collect_list(struct("_position", record_json.alias("text")))
    )["text"]

    def batch_records(groups: OrderedGroups) -> DataFrame:
        numbered = groups.with_running(_position=row_index()).rows
        return numbered.groupBy(
            group_col, expr(f"_position div {size}").cast("int").alias("envelope_no")
        ).agg(
            count("*").cast("int").alias("n_records"),
            F.min(order_col).alias(f"first_{order_col}"),
            F.max(order_col).alias(f"last_{order_col}"),
            build_envelope(
                concat(lit("["), array_join(sorted_records, ","), lit("]"))
            ).alias("body"),
        )

    return apply_to_ordered_groups(df, group_col, [order_col], batch_records)


def unwrap_envelopes(
    responses: DataFrame, paths: Sequence[str] = (RECORD_PATH,)
) -> DataFrame:
    """Extract the first array found at ``paths`` from each HTTP response and drop ``body``.

    Adds ``elements`` (JSON strings, null if no array is found), ``wrap_depth`` (the depth of the matching
    path) and ``outcome``: ``no_answer``, ``http_error``, ``bad_body``, ``no_array`` or ``ok``. A body is
    parsed again only if the earlier paths did not match.
    """
    status = col("status")
    body = col("body")
    elements = col("elements")
    parsed = responses.withColumns(
        {
            "elements": lit(None).cast("array<string>"),
            "wrap_depth": lit(None).cast("int"),
        }
    )
    for path in paths:
        extracted = coalesce(
            elements, when(status == 200, json_text.array_elements(body, path))
        )
        depth = coalesce("wrap_depth", when(elements.isNotNull(), len(path.split("."))))
        parsed = with_column_evaluated_once(parsed, "elements", extracted).withColumn(
            "wrap_depth", depth
        )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(elements.isNotNull(), "ok")
        .when(json_text.is_json_object(body), "no_array")
        .otherwise("bad_body")
    )
    return parsed.withColumn("outcome", outcome).drop("body")


def explode_elements(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``elements`` into rows of ``keep_cols``, a zero-based ``element_no`` and the JSON ``payload``."""
    return df.select(*keep_cols, posexplode("elements").alias("element_no", "payload"))
