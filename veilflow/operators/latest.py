"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from veilflow.functions.text import column


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key.

    Partial aggregation means each task shuffles only one row per key, regardless of how many it reads.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    latest = F.max(struct(*map(column, [*order_cols, *value_cols]))).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_winner.*")
        .select(*map(column, df.columns))
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_cols``, numbered from 1 in ``rank_col``.

    Spark applies window group limits (up to 1,000) within each task before the shuffle, so a hot key's
    rows are never all sent to one partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    return ranked.where(col(rank_col) <= n)
