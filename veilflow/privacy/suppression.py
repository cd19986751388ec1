"""Complementary cell suppression for two-way tables, so that small counts can't be derived from the totals.

A table with its totals is modeled as a circulation: flow runs from the grand total to each city, through the cells
to each disease, and back. Each entry is an edge from its ``tail`` to its ``head``. A suppressed count cannot be
derived exactly if it lies on a cycle of suppressed edges that can carry one unit of flow (one patient). Traversing
an edge in reverse decrements its count, which an attacker can rule out if it is 1, because empty cells aren't listed.

If a suppressed edge lies on no cycle, some group of nodes is *unprotected*: its suppressed edges can't carry flow
in and back out. Minimizing the number of suppressions is NP-hard, so in each iteration every unprotected group
greedily suppresses its cheapest boundary edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from veilflow.operators.joins import lookup_join
from veilflow.storage.workspace import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

# With more candidate edges than this, a group is not at risk of losing its last good candidate to another group.
_SUFFICIENT_CANDIDATES = 4


def apply_complementary_suppression(entries: DataFrame) -> DataFrame:
    """Set ``is_blank`` on additional entries until every suppressed entry lies on a cycle.

    Each entry has a unique numeric id ``entry``, the nodes ``tail`` and ``head``, a count ``n`` and a suppression
    ``cost``. The result is deterministic given these, and the input may contain several independent tables.
    """
    entries = materialize(entries)
    while (to_suppress := _find_secondary_suppressions(entries)) is not None:
        flagged = lookup_join(
            entries, to_suppress.withColumn("is_chosen", lit(True)), ["entry"]
        )
        entries = materialize(
            flagged.withColumn("is_blank", coalesce("is_chosen", "is_blank")).drop(
                "is_chosen"
            )
        )
    return entries


def _find_secondary_suppressions(entries: DataFrame) -> DataFrame | None:
    """Find entries to suppress, checking single nodes (no traversal needed), then components, then their splits at bridges."""
    edges = _to_bidirectional_edges(entries)
    if (to_suppress := _select_edges_to_suppress(edges)) is not None:
        return to_suppress
    components = _label_components(edges.where("is_blank"))
    for label_col in ("reach", "cycles"):
        contracted = edges
        for endpoint in ("node", "other"):
            labels = components.where(lit(True), "node", label_col).renamed(
                node=endpoint
            )
            contracted = (
                lookup_join(contracted, labels, [endpoint])
                .withColumn(endpoint, coalesce(label_col, endpoint))
                .drop(label_col)
            )
        if (to_suppress := _select_edges_to_suppress(contracted)) is not None:
            return to_suppress
    return None


def _to_bidirectional_edges(entries: DataFrame) -> DataFrame:
    """Return one row per entry and endpoint ``node``, with the ``other`` endpoint and whether flow can leave or enter."""

    def build_edge(
        node: str, other: str, can_leave: Column, can_enter: Column
    ) -> Column:
        endpoints = col(node).alias("node"), col(other).alias("other")
        return struct(
            *endpoints, can_leave.alias("can_leave"), can_enter.alias("can_enter")
        )

    can_increase = lit(True)
    can_decrease = col("n") > 1
    edges = array(
        build_edge("tail", "head", can_increase, can_decrease),
        build_edge("head", "tail", can_decrease, can_increase),
    )
    return entries.select("entry", "n", "cost", "is_blank", inline(edges))


def _select_edges_to_suppress(edges: DataFrame) -> DataFrame | None:
    """Return the ``entry`` ids to suppress for unprotected nodes, or None if all nodes are protected.

    Prefer edges that also protect the other endpoint, then edges that lead to other suppressed edges. An edge between
    two unprotected nodes is selected only if both rank it first, and nodes with few candidates take priority.
    """
    is_boundary = col("node") != col("other")
    can_leave, can_enter = (
        bool_or(is_boundary & col(name)).cast("int")
        for name in ("can_leave", "can_enter")
    )
    imbalance = when(
        (count_if(is_boundary) == 1) | (can_leave != can_enter), can_leave - can_enter
    )
    unprotected_metrics = Observation()
    node_status = (
        edges.where("is_blank")
        .groupBy("node")
        .agg(imbalance.alias("need"), lit(True).alias("has_blanks"))
    )
    node_status = materialize_with_stats(
        node_status.observe(unprotected_metrics, count("need").alias("nodes"))
    )
    if not unprotected_metrics.get["nodes"]:
        return None

    candidates = (
        lookup_join(edges.where(is_boundary & ~col("is_blank")), node_status, ["node"])
        .dropna()
        .drop("has_blanks")
    )
    candidates = lookup_join(
        candidates, node_status.renamed(node="other", need="other_need"), ["other"]
    )
    in_degrees = materialize_with_stats(
        candidates.groupBy("other").agg(count("*").alias("n_askers"))
    )
    candidates = lookup_join(candidates, in_degrees, ["other"])
    candidates = lookup_join(
        candidates, in_degrees.renamed(other="node", n_askers="n_choices"), ["node"]
    )

    is_mutual = col("other_need").isNotNull()
    protects_both = col("need") * col("other_need") <= 0
    priority = (
        when(protects_both, 0)
        .when(is_mutual, 2)
        .when(col("has_blanks"), 1)
        .otherwise(3)
    )
    n_candidates = least("n_askers", lit(_SUFFICIENT_CANDIDATES)) + least(
        "n_choices", lit(_SUFFICIENT_CANDIDATES)
    )
    # Don't sort mutual candidates by cell count: all nodes would pick the same neighbor and few would match per iteration.
    sort_keys = (
        priority,
        when(is_mutual, n_candidates).otherwise(-col("n_askers")),
        "cost",
        when(~is_mutual, col("n")),
    )
    best_edges = candidates.groupBy("node").agg(
        F.min(struct(*sort_keys, "entry", is_mutual.alias("is_mutual"))).alias("best")
    )
    return (
        best_edges.groupBy("best.entry", "best.is_mutual")
        .count()
        .where("count = 2 OR NOT is_mutual")
        .select("entry")
    )


def _label_components(suppressed_edges: DataFrame) -> MaterializedTable:
    """Assign each node a coarse and a fine component label. Nodes that differ in either label share no cycle.

    ``reach`` hashes the smallest upstream and downstream node ids. ``cycles`` refines it with the bridges: the
    suppressed edges that flow must cross in one direction from that root, and in the other direction to return.
    """

    def get_for_direction(outwards: bool, col_name: str) -> Column:
        return F.max(when(col("outwards") == outwards, col(col_name)))

    reach = xxhash64(get_for_direction(True, "root"), get_for_direction(False, "root"))
    bridges = array_intersect(
        get_for_direction(True, "crossings"), get_for_direction(False, "crossings")
    )
    labels = reach.alias("reach"), xxhash64(reach, bridges).alias("cycles")
    return materialize_with_stats(
        _propagate_reachability(suppressed_edges).groupBy("node").agg(*labels)
    )


def _propagate_reachability(suppressed_edges: DataFrame) -> DataFrame:
    """For each node and direction, find the smallest connected ``root`` and the edges common to all paths (``crossings``).

    Both are propagated along suppressed edges until convergence. The sentinel edge 0 is on every path, so its
    count is the number of paths.
    """
    outwards = col("outwards")
    node = col("node")
    other = col("other")
    # Hash the endpoint nearer the root first, so that an edge has the same id on the outbound and return paths.
    edge_id = xxhash64(node, other)
    directed_edges = suppressed_edges.withColumn(
        "outwards", explode(lit([True, False]))
    )
    traversable_edges = directed_edges.where(
        when(outwards, col("can_leave")).otherwise(col("can_enter"))
    )
    initial_paths = directed_edges.select(
        node, outwards, node.alias("root"), expr("array(0L) AS crossings")
    )
    rank_window = Window.partitionBy(node, outwards).orderBy("root", desc("count"))

    candidate_paths, checksum = initial_paths, None
    while True:
        observation = Observation()
        paths = materialize_with_stats(
            candidate_paths.select(
                node, outwards, "root", explode("crossings").alias("crossing")
            )
            .groupBy(node, outwards, "root", "crossing")
            .count()
            .withColumn("rank", rank().over(rank_window))
            .where("rank = 1")
            .groupBy(node, outwards, "root")
            .agg(sort_array(collect_list("crossing")).alias("crossings"))
            .observe(
                observation,
                bit_xor(xxhash64(node, outwards, "root", "crossings")).alias(
                    "checksum"
                ),
            )
        )
        if observation.get["checksum"] == checksum:
            return paths.rows
        checksum = observation.get["checksum"]
        next_hops = lookup_join(traversable_edges, paths, ["node", "outwards"], "inner")
        path_edges = array_union("crossings", array(edge_id))
        candidate_paths = initial_paths.union(
            next_hops.select(other, outwards, "root", path_edges)
        )
