"""Detect ids that don't map one-to-one to patients. These checks run before masking, which irreversibly hides such cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    trim,
    when,
    xxhash64,
)

from veilflow import patients
from veilflow.functions.text import normalize_postcode, normalize_name
from veilflow.operators.components import connected_components
from veilflow.operators.joins import lookup_join
from veilflow.operators.latest import top_n_per_key
from veilflow.operators.similarity import (
    deletion_stems,
    one_edit_pairs,
    prefilter_similar_texts,
    text_key,
)
from veilflow.operators.skew import shuffle_partitions
from veilflow.storage.workspace import materialize

_IDS_PER_BLOCK = 512


def find_conflicting_ids(records: DataFrame) -> DataFrame:
    """Return the ids used with multiple names, and when the second name first appeared. The output contains no names."""
    name_stats = materialize(
        patients.deduplicate_records(
            _with_normalized_name(records),
            "patient_id",
            text_key(col("name")).alias("name"),
            "recorded_at",
        )
        .groupBy("patient_id", "name")
        .agg(count("*").alias("n"), F.min("recorded_at").alias("first_seen"))
        .drop("name")
    )
    totals = name_stats.groupBy("patient_id").agg(
        F.sum("n").alias("n_records"),
        count("*").alias("n_names"),
        F.max("n").alias("top_name_records"),
    )
    second_names = top_n_per_key(name_stats, ["patient_id"], ["first_seen"], 2).where(
        "rank = 2"
    )
    return totals.where("n_names > 1").join(
        second_names.select("patient_id", col("first_seen").alias("first_conflict_at")),
        "patient_id",
    )


def find_similar_pairs(records: DataFrame) -> DataFrame:
    """Return the pairs of ids that have had the same postcode and names within edit distance 1.

    Distinct names are matched first and then expanded to ids, so only matching pairs are generated.
    """
    id_cols = ("patient_id", "other_id")
    return (
        find_matching_blocks(_find_match_candidates(records))
        .select("distance", "other_ids", explode("ids").alias("patient_id"))
        .select("distance", "patient_id", explode("other_ids").alias("other_id"))
        .where(col("patient_id") != col("other_id"))
        .groupBy(least(*id_cols).alias("low_id"), greatest(*id_cols).alias("high_id"))
        .agg(F.min("distance").alias("distance"))
    )


def find_matching_blocks(identities: DataFrame) -> DataFrame:
    """Return evenly partitioned pairs of blocks, ``ids`` and ``other_ids``, whose names match at edit ``distance``.

    To avoid skew, the ids of a frequent name and postcode are split into blocks, so no single task generates all their pairs.
    """
    name_counts = materialize(
        identities.groupBy("code", "name").agg(count("*").alias("n_ids"))
    )
    name_key = text_key(col("name"))
    exact_matches = name_counts.where("n_ids > 1").select(
        "code", name_key.alias("key"), name_key.alias("other_key")
    )
    fuzzy_matches = one_edit_pairs(name_counts, ["code"], "name")

    n_blocks = coalesce(ceil(col("n_ids") / _IDS_PER_BLOCK), lit(1))
    blocks = (
        lookup_join(
            identities,
            name_counts.where(col("n_ids") > _IDS_PER_BLOCK),
            ["code", "name"],
        )
        .groupBy(
            "code",
            name_key.alias("key"),
            pmod(xxhash64("patient_id"), n_blocks).alias("block"),
        )
        .agg(collect_list("patient_id").alias("ids"))
    )
    return (
        exact_matches.withColumn("distance", lit(0))
        .unionByName(fuzzy_matches.withColumn("distance", lit(1)))
        .join(blocks, ["code", "key"])
        .join(
            blocks.toDF("code", "other_key", "other_block", "other_ids"),
            ["code", "other_key"],
        )
        .where("distance > 0 OR block <= other_block")
        .repartition(
            shuffle_partitions(identities.sparkSession),
            "code",
            "key",
            "block",
            "other_key",
            "other_block",
        )
    )


def cluster_identities(records: DataFrame) -> DataFrame:
    """Cluster ids into connected components of similar pairs, returning every id with its cluster's minimum id and size."""
    components = connected_components(
        _build_edges(_find_match_candidates(records))
    ).rows
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = lookup_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "patient_id"
    )
    all_ids = records.select("patient_id").dropna().distinct()
    return all_ids.join(members, "patient_id", "left").select(
        "patient_id",
        coalesce("cluster_id", "patient_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_edges(identities: DataFrame) -> DataFrame:
    """Build a linear number of edges with the same connected components as the full set of similar pairs.

    In a clique of mutually similar ids, each member is linked to a single representative.
    """
    name_stats = identities.groupBy("code", "name").agg(
        F.min("patient_id").alias("first_id"), count("*").alias("n_ids")
    )
    exact_matches = lookup_join(
        identities,
        name_stats.where("n_ids > 1").drop("n_ids"),
        ["code", "name"],
        "inner",
    )
    stem_window = Window.partitionBy("code", "stem").orderBy("cut")
    exact_stem_id = F.min(when(col("cut") == 0, col("first_id"))).over(stem_window)
    same_deletion_id = F.min("first_id").over(stem_window.rangeBetween(0, 0))
    fuzzy_matches = deletion_stems(name_stats.drop("n_ids"), "name").select(
        "first_id", coalesce(exact_stem_id, same_deletion_id)
    )
    return exact_matches.select("patient_id", "first_id").union(fuzzy_matches)


def _with_normalized_name(records: DataFrame) -> DataFrame:
    has_name = trim("patient_name") != ""
    return (
        patients.filter_complete(records)
        .where(has_name)
        .withColumn("name", normalize_name(col("patient_name")))
    )


def _find_match_candidates(records: DataFrame) -> DataFrame:
    """Return distinct match candidates as ``patient_id``, normalized postcode ``code`` and normalized ``name``."""
    with_postcode = _with_normalized_name(records).where(
        col("post_code").rlike(r"\p{Alnum}")
    )
    identities = with_postcode.select(
        "patient_id", normalize_postcode(col("post_code")).alias("code"), "name"
    ).distinct()
    return materialize(
        prefilter_similar_texts(materialize(identities), ["code"], "name")
    )
