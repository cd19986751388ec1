"""Connected components of a graph with integer node IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
)

from veilflow.functions.hashing import draw
from veilflow.operators.joins import lookup_join
from veilflow.storage.workspace import MaterializedTable, materialize_with_stats


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Map each ``node`` that has a neighbour in the two-column ``edges`` to a representative node, its ``component``.

    Uses randomized contraction: each iteration draws a new random ranking and merges every node into the
    lowest-ranked node in its neighbourhood, until no edges remain. This shrinks any graph by a constant factor,
    including long paths (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = materialize_with_stats(
        _normalize_edges(edges.toDF("node", "other"))
    )
    contractions: list[MaterializedTable] = []
    while remaining_edges.n_rows:
        leaders = materialize_with_stats(
            _select_leaders(remaining_edges.rows, seed=len(contractions))
        )
        contractions.append(leaders)
        remaining_edges = materialize_with_stats(
            _normalize_edges(
                _relabel(
                    _relabel(remaining_edges.rows, "node", leaders), "other", leaders
                )
            )
        )

    components = (
        contractions.pop()
        if contractions
        else remaining_edges.renamed(other="component")
    )
    for leaders in reversed(contractions):
        components = materialize_with_stats(
            _relabel(leaders.rows, "component", components)
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked of the node and its neighbours in a seeded random ranking."""

    def rank(node_col: str) -> Column:
        return draw(seed, "leader", col(node_col))

    edge_leader = when(rank("node") <= rank("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        edge_leader.alias("first"), explode(array("node", "other")).alias("end")
    )
    return endpoints.groupBy(col("end").alias("node")).agg(
        min_by("first", rank("first")).alias("component")
    )


def _relabel(df: DataFrame, node_col: str, labels: MaterializedTable) -> DataFrame:
    """Replace the node IDs in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(
        df, labels.renamed(node=node_col, component="_label"), [node_col]
    )
    return labelled.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
