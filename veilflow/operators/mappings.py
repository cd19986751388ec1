"""Rollups from a mapping table of any size, with the columns ``entry_id``, ``list_label`` and ``list_member``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, min_by

from veilflow.functions.text import column
from veilflow.operators.joins import lookup_join
from veilflow.storage.workspace import MaterializedTable, materialize_with_stats


def first_label_per_member(mapping: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``list_member``, keeping the lowest ``entry_id`` and its ``list_label``."""
    return (
        mapping.where(col("list_member").isNotNull())
        .groupBy("list_member")
        .agg(
            F.min("entry_id").alias("entry_id"),
            min_by("list_label", "entry_id").alias("list_label"),
        )
    )


def rollup_by_table(
    df: DataFrame,
    name: str,
    mapping: DataFrame,
    source: str,
    default: str | None = None,
    match_flag_col: str | None = None,
) -> DataFrame:
    """Look up the label for ``source`` and write it to the column ``name``, flagging matches in ``match_flag_col``.

    Unmatched and null values get ``default``, or the mapping's last label if no default is given.
    """
    labels = first_label_per_member(mapping).select(
        col("list_member").alias("_member"), col("list_label").alias("_label")
    )
    if default is None:
        default = mapping.agg(max_by("list_label", "entry_id")).first()[0]
    labelled = lookup_join(
        df.withColumn("_member", column(source)), labels, ["_member"]
    )
    labelled = labelled.withColumn(name, coalesce("_label", lit(default)))
    if match_flag_col:
        labelled = labelled.withColumn(match_flag_col, col("_label").isNotNull())
    return labelled.drop("_member", "_label")


def resolve_root_labels(mapping: DataFrame) -> MaterializedTable:
    """Resolve each ``list_member`` to its root label in a hierarchy where labels can also be members.

    If ``is_top`` is true, ``ancestor`` is the root label at distance ``n_steps``. Otherwise the member leads
    into a cycle. Pointer jumping doubles the distance covered in each iteration, so a hierarchy of depth d
    takes about log2(d) iterations. An acyclic path has members at every distance from its root, so once an
    iteration resolves no new members, only cycles remain.
    """
    ancestors = materialize_with_stats(
        first_label_per_member(mapping).select(
            "list_member",
            col("list_label").alias("ancestor"),
            lit(1).cast("long").alias("n_steps"),
            lit(False).alias("is_top"),
        )
    )
    n_resolved = 0
    while n_resolved < ancestors.n_rows:
        progress = Observation()
        ancestors = materialize_with_stats(
            _jump_pointers(ancestors).observe(
                progress, count_if("is_top").alias("n_at_top")
            )
        )
        if progress.get["n_at_top"] == n_resolved:
            break
        n_resolved = progress.get["n_at_top"]
    return ancestors


def _jump_pointers(ancestors: MaterializedTable) -> DataFrame:
    """Advance each member's pointer to its ancestor's ancestor."""
    next_hops = ancestors.renamed(
        list_member="ancestor",
        ancestor="next_ancestor",
        n_steps="next_steps",
        is_top="next_is_top",
    )
    return lookup_join(ancestors.rows, next_hops, ["ancestor"]).select(
        "list_member",
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (col("n_steps") + coalesce("next_steps", lit(0))).alias("n_steps"),
        coalesce("next_is_top", lit(True)).alias("is_top"),
    )
