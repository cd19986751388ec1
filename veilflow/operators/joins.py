"""Join large, possibly skewed DataFrames to lookup tables of unknown size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from veilflow.operators.records import all_not_null
from veilflow.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_keys_from_counts,
    shuffle_partitions,
)
from veilflow.storage.workspace import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

BROADCAST_BYTES_CONF = "spark.veilflow.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    find_hot: Callable[[DataFrame, Sequence[str]], HotKeys] = find_hot_keys,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. ``how`` is left, inner, semi or anti.

    The lookup is materialized first to measure its size. Up to ``spark.veilflow.broadcastBytes`` it is broadcast
    and ``df`` is not shuffled. Above that, both sides are shuffled, with hot keys salted across all partitions.
    Detecting hot keys takes an extra pass over ``df``, unless ``find_hot`` provides a cheaper method.
    A stream's hot keys aren't known in advance, so use ``micro_batch_join`` if its lookup may exceed the threshold.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_stats(lookup)
    join_keys = list(on)
    if can_broadcast(lookup, df.sparkSession):
        return _join(df, broadcast(lookup.rows), join_keys, how, nulls_match)
    hot_keys = (
        HotKeys(tuple(join_keys), ()) if df.isStreaming else find_hot(df, join_keys)
    )
    salted_df, salted_lookup = _salt_hot_keys(
        df, lookup.rows, join_keys, nulls_match, hot_keys
    )
    return _join(
        salted_df, salted_lookup.hint("merge"), [*join_keys, "_salt"], how, nulls_match
    ).drop("_salt")


def make_hot_key_finder(
    base_df: DataFrame,
) -> Callable[[DataFrame, Sequence[str]], HotKeys]:
    """Return a ``find_hot`` callback for chained lookups that scans ``base_df`` to avoid recomputing earlier joins."""
    return lambda _, keys: find_hot_keys(base_df, keys)


def join_to_counts(
    df: DataFrame, counts: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to its own aggregate, using the ``count`` column to detect hot keys without rescanning ``df``."""
    counts_table = materialize_with_stats(counts)
    return lookup_join(
        df,
        counts_table,
        on,
        how,
        find_hot=lambda _, keys: hot_keys_from_counts(counts_table.rows, keys),
    )


def micro_batch_join(
    batch_df: DataFrame, lookup: MaterializedTable, key: str, how: str
) -> DataFrame:
    """Run a left or anti ``lookup_join`` whose shuffle is bounded by the batch size, regardless of lookup size.

    A lookup that is too large to broadcast is first filtered to the batch's keys. Rows with a null key skip the join.
    """
    if can_broadcast(lookup, batch_df.sparkSession):
        return lookup_join(batch_df, lookup, [key], how)
    materialized_batch = materialize(batch_df)
    keyed_df = materialized_batch.where(col(key).isNotNull())
    filtered_lookup = lookup_join(
        lookup.rows, keyed_df.select(key).distinct(), [key], "semi"
    )
    joined = lookup_join(keyed_df, filtered_lookup, [key], how)
    return joined.unionByName(
        materialized_batch.where(col(key).isNull()), allowMissingColumns=True
    )


def can_broadcast(lookup: MaterializedTable, spark: SparkSession) -> bool:
    return lookup.n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    nulls_match: bool,
    hot_keys: HotKeys,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``df`` and replicate the matching lookup rows for every salt value."""
    is_hot = hot_keys.matches()
    n_salts = shuffle_partitions(df.sparkSession)
    # Salt by input partition ID, which spreads even identical rows and is stable across task retries.
    partition_id = col("_origin")
    salt = when(is_hot, pmod(partition_id, lit(n_salts))).otherwise(0)
    if not nulls_match:
        salt = when(all_not_null(map(col, join_keys)), salt).otherwise(partition_id)
    # Align the join key types, since equal values of different types can hash differently.
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in join_keys}
    )
    salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return (
        df.withColumn("_origin", spark_partition_id())
        .withColumn("_salt", salt)
        .drop("_origin"),
        lookup.withColumn("_salt", explode(salts)),
    )


def _join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in join_keys}

    def join_condition(key: str) -> Column:
        return (
            col(key).eqNullSafe(col(aliases[key]))
            if nulls_match
            else col(key) == col(aliases[key])
        )

    return df.join(
        lookup.withColumnsRenamed(aliases),
        [join_condition(key) for key in join_keys],
        how,
    ).drop(*aliases.values())
