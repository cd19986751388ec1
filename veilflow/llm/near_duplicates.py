"""Near-duplicate detection by LSH banding of HyperMinHash sketches, with exact verification on shingle sets.

Candidate pairs are never materialized as a table:

1. Documents with identical shingle sets are deduplicated into one *node*, however many there are.
2. Nodes that share a band form a bucket. Buckets with the same first node, their *pivot*, form a *neighbourhood*.
3. One task compares the nodes of a small neighbourhood, by sketch and then exactly, and returns a spanning forest.
4. Boilerplate or a large cluster of copies produces an oversized (``crowded``) neighbourhood. Prefix filtering
   rebuckets its nodes by their rarest shingles, which misses no pair and separates nodes that share only boilerplate.
   Each node is then compared with its prefix group's most representative node, and marked ``settled`` if similar.
5. Unsettled nodes are compared with all other nodes of their neighbourhood in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from veilflow.llm.arrays import (
    as_long_lists,
    as_struct,
    lengths_to_offsets,
    from_long_lists,
    apply_text_udf,
)
from veilflow.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_document_key,
    restore_columns,
)
from veilflow.llm.hyperminhash import N_BANDS, N_BUCKETS, band_keys, compute_registers
from veilflow.llm.shingles import shingle_sets, find_spanning_edges
from veilflow.operators.components import connected_components
from veilflow.operators.joins import join_to_counts, lookup_join
from veilflow.storage.workspace import materialize, materialize_with_cleanup

_FREQUENCY_BUCKETS = 1 << 20
_BUCKETS_PER_ROW = 1 << 8

# Per-node overhead added to the shingle count when sizing blocks. This bounds the number of small nodes in a tile.
_NODE_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``.

    The other two settings only affect how work is partitioned: a neighbourhood with more than ``crowd`` nodes is
    oversized, and a tile is a pair of blocks of about ``block_shingles`` shingles each.
    """

    shingle_words: int = 5
    min_percent: int = 75
    crowd: int = 64
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 65 <= self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the bands are laid out for 65 to 100 percent"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its component) and ``kept``.

    The document with that minimum id is kept. Full shingle sets are compared, with shingles hashed to 64 bits.

    A text that is null or has no words has no shingles and no matches; one shorter than a shingle is a single shingle.
    Duplicate rows get identical results, and sharing an id doesn't connect two texts. A row with a null id is
    kept only if all ids in its component are null. Empty input gives empty output, and other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_groups(with_document_key(docs).drop("row"), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, deduplicated by id and text but otherwise unchanged."""
    doc_counts = (
        group_near_duplicates(docs, similarity).groupBy(*DOCUMENT_KEY, "kept").count()
    )
    duplicate_keys = materialize(doc_counts.where("NOT kept OR count > 1"))
    keyed_docs = with_document_key(docs).drop("text")
    exact_duplicates = join_by_document(
        keyed_docs, duplicate_keys.where("kept"), "semi"
    ).groupBy(*DOCUMENT_KEY)
    deduplicated = exact_duplicates.agg(any_value("row").alias("row"))
    return restore_columns(
        join_by_document(keyed_docs, duplicate_keys, "anti").unionByName(deduplicated)
    )


def _assign_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = materialize(_deduplicate_shingle_sets(sketches))
    components = connected_components(
        _find_similarity_edges(_find_candidates(texts, nodes, similarity), similarity)
    )

    duplicate_nodes = (
        lookup_join(
            nodes.select("node", "fingerprint", "first_id", "n_rows"),
            components,
            ["node"],
        )
        .where(col("component").isNotNull() | (col("n_rows") > 1))
        .select(
            "fingerprint", "first_id", coalesce("component", "node").alias("component")
        )
    )
    min_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    labels = lookup_join(duplicate_nodes, min_ids, ["component"]).select(
        "fingerprint", "least_id"
    )
    return (
        lookup_join(sketches.drop("registers"), labels, ["fingerprint"])
        .select(
            *DOCUMENT_KEY,
            "n_shingles",
            coalesce("least_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_words = similarity.shingle_words

    def sketch_batch(batch: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(batch, n_words)
        return as_struct(
            {
                "n_shingles": np.diff(offsets),
                "fingerprint": pa.array(
                    [
                        xxh3_128_digest(hashes[start:stop])
                        for start, stop in pairwise(offsets)
                    ]
                ),
                "registers": pa.array(
                    [row.tobytes() for row in compute_registers(hashes, offsets)]
                ),
            }
        )

    sketches = apply_text_udf(
        sketch_batch,
        "n_shingles long, fingerprint binary, registers binary",
        col("text"),
    )
    return texts.select(*DOCUMENT_KEY, sketches.alias("sketch")).select(
        *DOCUMENT_KEY, "sketch.*"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return a ``node`` and a representative document per distinct set. Node ids are stable only once materialized."""
    representative = any_value(struct(*DOCUMENT_KEY, "n_shingles", "registers"))
    return (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("n_rows"),
            representative.alias("holder"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "fingerprint",
            "first_id",
            "n_rows",
            "holder.*",
        )
    )


def _find_candidates(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share a band, with ``shingles``, ``pivots`` of small neighbourhoods and a ``crowded`` flag."""
    n_words = similarity.shingle_words

    @arrow_udf("array<long>")
    def compute_band_keys(registers: pa.Array) -> pa.Array:
        keys = band_keys(
            np.frombuffer(b"".join(registers.to_pylist()), "<u2").reshape(-1, N_BUCKETS)
        )
        return as_long_lists(keys.ravel(), np.arange(len(registers) + 1) * N_BANDS)

    banded = nodes.withColumns(
        {
            "keys": compute_band_keys.asNondeterministic()("registers"),
            "oddness": col("node"),
        }
    )
    members = _build_neighbourhoods(banded, col("n_shingles"), similarity)
    oversized_groups = (
        members.groupBy("pivot").count().where(col("count") > similarity.crowd)
    )
    is_oversized = col("count").isNotNull()
    candidate_nodes = (
        join_to_counts(members, oversized_groups, ["pivot"])
        .groupBy("node")
        .agg(
            bool_or(is_oversized).alias("crowded"),
            collect_list(when(~is_oversized, col("pivot"))).alias("pivots"),
        )
        .join(nodes.select("node", *DOCUMENT_KEY, "n_shingles"), "node")
    )
    shingles = apply_text_udf(
        lambda batch: as_long_lists(*shingle_sets(batch, n_words)),
        "array<long>",
        col("text"),
    )
    candidate_docs = join_by_document(texts, candidate_nodes, "inner").dropDuplicates(
        ["node"]
    )
    return materialize(
        candidate_docs.select(
            "node", "n_shingles", "crowded", "pivots", shingles.alias("shingles")
        )
    )


def _build_neighbourhoods(
    nodes: DataFrame, max_overlap: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``node`` sharing one of its ``keys`` with that bucket's ``pivot``, the node with minimum ``oddness``.

    ``max_overlap`` is an upper bound on the shingles a node shares with a match found via the key at index ``place``.
    The node is pruned from a bucket if that bound is too low to match even the bucket's smallest set.
    """
    entries = nodes.select(
        "node", "n_shingles", "oddness", posexplode("keys").alias("place", "key")
    )
    pivot = min_by("node", "oddness").alias("pivot")
    min_set_size = F.min("n_shingles").alias("smallest")
    buckets = (
        entries.groupBy("key")
        .agg(count("*").alias("count"), pivot, min_set_size)
        .where("count > 1")
    )
    min_union_size = col("n_shingles") + col("smallest") - max_overlap
    can_match = 100 * max_overlap >= similarity.min_percent * min_union_size
    members = join_to_counts(entries, buckets, ["key"], "inner").where(can_match)
    return materialize(members.select("pivot", "node").distinct())


def _find_similarity_edges(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a linear number of edges with the same connected components as the full similarity graph."""
    crowded_nodes = candidates.where("crowded").select("node", "n_shingles", "shingles")
    prefix_groups = materialize(_group_by_rare_shingles(crowded_nodes, similarity))
    pivot_edges = prefix_groups.where("settled").select("pivot", "node")

    # Crowded nodes are matched with each other in the prefix groups, so they count as settled in small neighbourhoods.
    small_groups = candidates.select(
        explode("pivots").alias("pivot"),
        *crowded_nodes.columns,
        col("crowded").alias("settled"),
    )
    members = small_groups.withColumn("is_family", lit(False)).unionByName(
        prefix_groups.withColumn("is_family", lit(True))
    )
    return pivot_edges.union(
        _find_edges_in_tiles(_tiles(members, similarity), similarity.min_percent)
    )


def _group_by_rare_shingles(
    crowd: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup crowded nodes by their rarest shingles, marking those similar to their pivot as ``settled``."""
    prefixes = materialize(_with_rarest_shingles(crowd, similarity.min_percent))
    members = _build_neighbourhoods(
        prefixes, col("n_shingles") - col("place"), similarity
    )
    pivot_lookup = crowd.select(
        col("node").alias("pivot"), col("shingles").alias("typical")
    )
    pivots = pivot_lookup.join(members.select("pivot").distinct(), "pivot")
    pivot_pairs = lookup_join(members.join(crowd, "node"), pivots, ["pivot"])
    overlap = col("shared")
    is_similar = 100 * overlap >= similarity.min_percent * (
        col("n_shingles") + size("typical") - overlap
    )
    with_overlap = pivot_pairs.withColumn(
        "shared", size(array_intersect("shingles", "typical")).cast("long")
    )
    return with_overlap.select("pivot", *crowd.columns, is_similar.alias("settled"))


def _with_rarest_shingles(crowd: DataFrame, min_percent: int) -> DataFrame:
    """Select each node's rarest shingles as prefix-filter ``keys``: one more than a similar set can be missing.

    Two similar sets then both have their rarest shared shingle as a key (Chaudhuri, Ganti and Kaushik, 2006).
    This holds for any fixed shingle order, so approximate frequencies affect performance but never recall.
    """
    frequencies = crowd.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(crowd)
    )

    @arrow_udf("keys array<long>, oddness double")
    def select_rarest(shingles: pa.Array) -> pa.Array:
        hashes, offsets = from_long_lists(shingles)
        counts = frequencies.value[hashes % _FREQUENCY_BUCKETS]
        set_sizes = np.diff(offsets)
        prefix_lengths = set_sizes * (100 - min_percent) // 100 + 1
        sorted_indices = (
            start + np.argsort(counts[start:stop], kind="stable")
            for start, stop in pairwise(offsets)
        )
        prefix_indices = [
            indices[:length] for indices, length in zip(sorted_indices, prefix_lengths)
        ]
        keys = as_long_lists(
            hashes[np.concatenate(prefix_indices)], lengths_to_offsets(prefix_lengths)
        )
        return as_struct(
            {
                "keys": keys,
                "oddness": -np.add.reduceat(np.log(counts), offsets[:-1]) / set_sizes,
            }
        )

    return crowd.withColumn("rarest", select_rarest("shingles")).select(
        "node", "n_shingles", "rarest.*"
    )


def _count_shingle_frequencies(crowd: DataFrame) -> np.ndarray:
    """Count the shingles of all crowded nodes in a fixed number of hash buckets."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_BUCKETS, dtype=np.uint64)
        for batch in batches:
            np.add.at(
                counts,
                from_long_lists(batch["shingles"])[0] % _FREQUENCY_BUCKETS,
                np.uint64(1),
            )
        buckets = np.flatnonzero(counts)
        ranges, starts = np.unique(buckets // _BUCKETS_PER_ROW, return_index=True)
        offsets = pa.array([*starts, len(buckets)], pa.int32())
        bucket_counts = pa.MapArray.from_arrays(
            offsets, pa.array(buckets), pa.array(counts[buckets].view(np.int64))
        )
        yield pa.record_batch({"range": ranges, "counts": bucket_counts})

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_BUCKETS, dtype=np.int64)
        for batch in batches:
            np.add.at(
                counts,
                batch["counts"].keys.to_numpy(),
                batch["counts"].items.to_numpy(),
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(counts).astype(np.int32),
                "count": counts[counts > 0],
            }
        )

    partial_counts = crowd.select("shingles").mapInArrow(
        compute_partial_counts, "range long, counts map<long, long>"
    )
    totals = (
        partial_counts.repartition("range")
        .mapInArrow(merge_counts, "cell int, count long")
        .toArrow()
    )
    frequencies = np.zeros(_FREQUENCY_BUCKETS, dtype=np.int64)
    frequencies[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return frequencies


def _tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per (``left``, ``right``) pair of blocks in a neighbourhood, with their ``nodes``.

    Unsettled nodes go in the first blocks, and only those blocks can be ``left``. Most neighbourhoods fit in one tile.
    """
    group_keys = ["pivot", "is_family"]
    settled, block, n_unsettled, n_settled = map(
        col, ("settled", "block", "n_open", "n_settled")
    )

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(when(condition, col("n_shingles") + _NODE_WEIGHT).otherwise(0))
        return least(ceil(weight / similarity.block_shingles), count_if(condition))

    agg_exprs = count_blocks(~settled).alias("n_open"), count_blocks(settled).alias(
        "n_settled"
    )
    block_counts = members.groupBy(*group_keys).agg(*agg_exprs)
    node_hash = xxhash64("node")
    n_paired_blocks = when(settled, n_unsettled).otherwise(n_unsettled + n_settled)
    return (
        lookup_join(members, block_counts.where(n_unsettled > 0), group_keys, "inner")
        .withColumn(
            "block",
            when(settled, n_unsettled + pmod(node_hash, n_settled)).otherwise(
                pmod(node_hash, n_unsettled)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .groupBy(
            *group_keys,
            least(block, "partner").alias("left"),
            greatest(block, "partner").alias("right"),
        )
        .agg(collect_list(struct("node", block, "shingles")).alias("nodes"))
    )


def _find_edges_in_tiles(tiles: DataFrame, min_percent: int) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for left, right, tile in zip(
                batch["left"].to_pylist(), batch["right"].to_pylist(), batch["nodes"]
            ):
                nodes, blocks = (
                    tile.values.field(name).to_numpy() for name in ("node", "block")
                )
                shingles = from_long_lists(tile.values.field("shingles"))
                index_pairs = find_spanning_edges(
                    *shingles, blocks == left, blocks == right, min_percent
                )
                edges.extend((nodes[i], nodes[j]) for i, j in index_pairs)
            endpoints = np.array(edges, dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch({"node": endpoints[:, 0], "other": endpoints[:, 1]})

    return tiles.select("left", "right", "nodes").mapInArrow(
        find_edges, "node long, other long"
    )
