"""Stratified sharding: shards have equal row counts and preserve the overall source distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, expr, lit, struct

from veilflow.functions.hashing import draw, seeded_random_int, fingerprint
from veilflow.functions.text import column
from veilflow.llm.corpus import restore_columns, row_struct
from veilflow.operators.joins import lookup_join
from veilflow.operators.ordering import OrderedGroups, group_size, row_index
from veilflow.storage.workspace import (
    materialize,
    materialize_with_stats,
    scratch_scope,
)

_PHASES = 1 << 30


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    Rows are ranked within each source by a seeded hash of ``shuffle_by``. Sorting all rows by relative rank (rank
    divided by source size) interleaves the sources evenly, and the result is split into shards whose row counts
    differ by at most one. Any contiguous range of slots therefore also matches the source distribution. Both
    rankings run in blocks, regardless of source size. All columns are shuffled along with them; ``write_shards``
    keeps the text out of these shuffles.

    Every row gets a slot, including duplicates, and null is treated like any other source or value. Ties on source
    and ``shuffle_by`` are broken arbitrarily; otherwise the result is independent of partitioning. With fewer rows
    than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    shuffle_key = struct(*map(column, shuffle_by))
    hashed = df.select(
        column(source_col).alias("stratum"),
        draw(seed, "shuffle", shuffle_key).alias("draw"),
        shuffle_key.alias("identity"),
        row_struct(df).alias("row"),
    )
    ranked = _rank_within_groups(materialize(hashed), "stratum", ["draw", "identity"])

    # Give each source its own random offset; otherwise all single-row sources would land in the middle shard.
    offset = seeded_random_int(_PHASES, seed, "phase", col("stratum")) / _PHASES
    relative_rank = (col("rank") + offset) / col("size")
    normalized = ranked.select(
        lit(0).alias("corpus"), relative_rank.alias("fraction"), "stratum", "row"
    )
    interleaved = _rank_within_groups(
        materialize(normalized), "corpus", ["fraction", "stratum"]
    )

    assigned = interleaved.withColumn("shard", expr(f"rank * {n_shards} div size"))
    first_rank = expr(f"(shard * size + {n_shards - 1}) div {n_shards}")
    return restore_columns(
        assigned, {"shard": col("shard").cast("int"), "slot": col("rank") - first_rank}
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    source_col: str = "source",
    seed: int = 0,
) -> None:
    """Write a new Parquet table partitioned by ``shard`` and sorted by ``slot``.

    Only row digests are ranked, then joined back to the full rows. Unique rows look up their slot. For duplicate
    rows the join is reversed: each slot looks up a single deduplicated copy.
    """
    rows = docs.select(
        fingerprint(row_struct(docs)).alias("digest"),
        column(source_col).alias("source"),
        row_struct(docs).alias("row"),
    )
    with scratch_scope(docs.sparkSession):
        assigned = assign_shards(
            rows.drop("row"), n_shards, shuffle_by=["digest"], seed=seed
        )
        slots = materialize(assigned.drop("source"))
        payloads = rows.drop("source")
        dup_digests = materialize_with_stats(
            slots.groupBy("digest").count().where("count > 1")
        )
        unique_rows = lookup_join(
            payloads,
            lookup_join(slots, dup_digests, ["digest"], "anti"),
            ["digest"],
            "inner",
        )
        dup_groups = lookup_join(payloads, dup_digests, ["digest"], "semi").groupBy(
            "digest"
        )
        deduplicated = dup_groups.agg(any_value("row").alias("row"))
        sharded = unique_rows.unionByName(
            lookup_join(slots, deduplicated, ["digest"], "inner")
        )
        ordered = restore_columns(
            sharded, {"shard": col("shard"), "slot": col("slot")}
        ).orderBy("shard", "slot")
        ordered.write.partitionBy("shard").parquet(output_dir)


def _rank_within_groups(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return (
        OrderedGroups.in_even_blocks(df, key, order_by)
        .with_running(rank=row_index(), size=group_size())
        .rows
    )
