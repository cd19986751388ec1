"""Window functions and row numbering for groups that are too large for one task.

A standard window shuffles all rows of a key to one task. This module splits hot keys into consecutive blocks.
The window runs within each block, and one summary row per block carries state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from veilflow.functions.json_text import constant_array
from veilflow.operators.joins import lookup_join
from veilflow.operators.skew import plan_shuffle, shuffle_partitions
from veilflow.storage.workspace import MaterializedTable, materialize

_BLOCK = "_block"
_NUMBERING_BUCKETS = 4_096

# Blocks are hash-partitioned, so several small blocks per task balance the load better than one large block.
_BLOCKS_PER_PARTITION = 4


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be computed block by block.

    ``over`` is applied twice: to ``value`` across the rows of a block, and to the result of ``summarize_block``
    across the blocks of a key. ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag(value: Column) -> BlockWindowFunction:
    """Return the previous row's value. ``value`` must be non-null; wrap nullable values in a struct."""
    return BlockWindowFunction(
        value, lambda col, window: F.lag(col).over(window), max_by, coalesce
    )


def lead(value: Column) -> BlockWindowFunction:
    """Return the next row's value. ``value`` must be non-null; wrap nullable values in a struct."""
    return BlockWindowFunction(
        value, lambda col, window: F.lead(col).over(window), min_by, coalesce
    )


def preceding_max(value: Column) -> BlockWindowFunction:
    """Return the running maximum, excluding the current row."""
    return BlockWindowFunction(
        value,
        lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        lambda col, _: F.max(col),
        greatest,
    )


def row_index() -> BlockWindowFunction:
    """Return the row's zero-based index within its group."""
    return BlockWindowFunction(
        lit(1),
        lambda col, window: coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), lit(0)
        ),
        lambda col, _: F.sum(col),
        lambda local_index, offset: local_index + coalesce(offset, lit(0)),
    )


def group_size() -> BlockWindowFunction:
    """Return the number of rows in the group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockWindowFunction(
        lit(1),
        lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded_frame)),
        lambda col, _: F.sum(col),
        lambda local_count, total_count: coalesce(total_count, local_count),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered rows grouped by key. Groups are split into blocks if ``table`` has a block column."""

    table: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def in_ranges(
        cls, df: DataFrame, key: str, order_cols: Sequence[str], width: int
    ) -> OrderedGroups:
        """Split each group at multiples of ``width`` in the first order column. Suitable for sequence numbers."""
        return cls(
            df.withColumn(_BLOCK, expr(f"`{order_cols[0]}` div {width}")),
            key,
            order_cols,
        )

    @classmethod
    def in_even_blocks(
        cls, df: DataFrame, key: str, order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the groups into evenly sized blocks, regardless of skew in the order columns.

        The input partition ID breaks ties, so even duplicate rows are spread across blocks. The result is
        materialized because the range boundaries are sampled and would change on recomputation.
        """
        blocks = (
            df.withColumn(_BLOCK, spark_partition_id())
            .repartitionByRange(
                _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession),
                key,
                *order_cols,
                _BLOCK,
            )
            .withColumn(_BLOCK, spark_partition_id())
        )
        return cls(materialize(blocks), key, order_cols)

    @property
    def rows(self) -> DataFrame:
        return self.table.drop(_BLOCK)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, table=self.table.where(condition))

    def with_running(self, **columns: BlockWindowFunction) -> OrderedGroups:
        """Add window function columns computed over each group. Successive calls share one shuffle."""
        has_blocks = _BLOCK in self.table.columns
        partition_cols = [self.key, _BLOCK] if has_blocks else [self.key]
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        result = self.table.withColumns(
            {name: func.over(func.value, window) for name, func in columns.items()}
        )
        if not has_blocks:
            return replace(self, table=result)

        carry_cols = {name: f"_carried_{name}" for name in columns}
        result = lookup_join(
            result,
            self._carries(columns).withColumnsRenamed(carry_cols),
            partition_cols,
            nulls_match=True,
        )
        combined = {
            name: func.combine(F.col(name), F.col(carry_cols[name]))
            for name, func in columns.items()
        }
        return replace(
            self, table=result.withColumns(combined).drop(*carry_cols.values())
        )

    def _carries(self, columns: dict[str, BlockWindowFunction]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = self.table.groupBy(self.key, _BLOCK).agg(
            *(
                func.summarize_block(func.value, sort_key).alias(name)
                for name, func in columns.items()
            )
        )
        summary_window = Window.partitionBy(self.key).orderBy(_BLOCK)
        return summaries.withColumns(
            {
                name: func.over(F.col(name), summary_window)
                for name, func in columns.items()
            }
        )


def apply_to_ordered_groups(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    func: Callable[[OrderedGroups], DataFrame],
    distinct: bool = False,
) -> DataFrame:
    """Apply ``func`` to the ordered rows of each key, deduplicating them first if ``distinct`` is set.

    Only hot keys are split into blocks. All other rows are shuffled once, by key, with the partition
    count chosen from the data size.
    """
    hot_keys, n_tasks = plan_shuffle(df, [key])
    cold_df = df.where(~hot_keys.matches()).repartition(n_tasks, key)
    hot_df = df.where(hot_keys.matches())
    if distinct:
        cold_df = cold_df.distinct()
        hot_df = hot_df.distinct()
    result = func(OrderedGroups(cold_df, key, order_cols))
    return (
        result.unionByName(func(OrderedGroups.in_even_blocks(hot_df, key, order_cols)))
        if hot_keys
        else result
    )


def number_rows(
    table: MaterializedTable, unique_key: str, name: str
) -> MaterializedTable:
    """Assign consecutive zero-based row numbers in an order that depends only on the values of ``unique_key``.

    Rows are numbered within a fixed number of hash buckets, then offset by the total size of the preceding buckets.
    """
    bucketed = table.rows.withColumn(
        "_bucket", pmod(xxhash64(unique_key), lit(_NUMBERING_BUCKETS)).cast("int")
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(_NUMBERING_BUCKETS)), initial=0
    )
    offset = constant_array(offsets, "bigint")[F.col("_bucket")]
    row_number = (
        offset
        + F.row_number().over(Window.partitionBy("_bucket").orderBy(unique_key))
        - 1
    )
    return MaterializedTable(
        bucketed.withColumn(name, row_number).drop("_bucket"),
        table.n_rows,
        table.n_bytes + 8 * table.n_rows,
    )
