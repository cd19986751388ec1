"""Exact edit-distance matching of strings without an all-pairs comparison.

An edit inserts, deletes or substitutes one code point (Levenshtein distance).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    octet_length,
    right,
    sequence,
    sha2,
    substr,
    when,
    xxhash64,
)

from veilflow.operators.joins import join_to_counts, lookup_join
from veilflow.operators.skew import plan_shuffle, shuffle_partitions
from veilflow.storage.workspace import materialize

_MAX_UNHASHED_KEY_LENGTH = 48
_SIGNATURE_SEGMENTS = 3
_SIGNATURES_PER_ROW = 2 * _SIGNATURE_SEGMENTS

# Up to this group size, pairwise matching takes about as many comparisons per string as a short string has stems.
_LARGEST_COMPARED_GROUP = 64


def text_key(text: Column) -> Column:
    """Return a bounded-size key for a string: the string itself if short, otherwise its SHA-256 digest."""
    return when(octet_length(text) <= _MAX_UNHASHED_KEY_LENGTH, text).otherwise(
        sha2(text, 256)
    )


def prefilter_similar_texts(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Drop most rows that have no match within one edit in their group. There are no false negatives.

    A row is kept if it shares a signature with another. Rows in non-skewed groups are shuffled once, and their
    signatures stay partition-local. Only hot groups have their signatures shuffled across all tasks.
    ``df`` must be deduplicated and is scanned several times.
    """
    hot_keys, n_tasks = plan_shuffle(df, group_cols)
    cold_df = df.where(~hot_keys.matches()).repartition(
        n_tasks * _SIGNATURES_PER_ROW, *group_cols
    )
    cold_candidates = _filter_duplicate_keys(
        _explode_signatures(cold_df, group_cols, text_col), "_outline", *group_cols
    )

    hot_signatures = _explode_signatures(
        df.where(hot_keys.matches()), group_cols, text_col
    )
    shared_signatures = hot_signatures.groupBy("_outline").count().where("count > 1")
    hot_candidates = join_to_counts(
        hot_signatures, shared_signatures, ["_outline"], "semi"
    )
    return (
        cold_candidates.select(*df.columns)
        .distinct()
        .unionByName(hot_candidates.select(*df.columns).distinct())
    )


def _explode_signatures(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Emit one row per signature (``_outline``), a hash of the group and the string with one segment removed.

    A single edit affects one segment, so strings one edit apart match once that segment is removed. Segment
    boundaries are based on the shorter string, so signatures are generated for both its length and length - 1.
    """
    text = col(text_col)
    length = col("_length")
    segment = col("_part")
    start, end = (
        floor(boundary * length / _SIGNATURE_SEGMENTS)
        for boundary in (segment, segment + 1)
    )
    return (
        df.withColumn("_length", explode(array(F.length(text), F.length(text) - 1)))
        .withColumn("_part", explode(sequence(lit(0), lit(_SIGNATURE_SEGMENTS - 1))))
        .withColumn(
            "_outline",
            xxhash64(
                *group_cols,
                length,
                segment,
                left(text, start),
                right(text, length - end),
            ),
        )
    )


def deletion_stems(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into deletion variants: ``stem`` omits the code point at position ``cut`` (0 for none).

    Two different strings are one edit apart if and only if they share a stem with the same ``cut``, or with
    ``cut`` 0 on one side. The number of strings sharing a ``stem`` and ``cut`` is bounded by the alphabet size.
    """
    text, position = col(text_col), col("cut")
    # Each string explodes into one row per code point, so use more partitions than the input size suggests.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession))
    return (
        repartitioned.withColumn("cut", explode(sequence(lit(0), F.length(text))))
        .withColumn(
            "stem", concat(left(text, position - 1), substr(text, position + 1))
        )
        .withColumn("stem", text_key(col("stem")))
        .drop(text_col)
    )


def one_edit_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return the pairs of strings in each group that are exactly one edit apart.

    ``key`` and ``other_key`` hold each string's ``text_key``. Pairs are unique unless the input has duplicates.

    Small groups are compared pairwise. Large groups are joined on their deletion stems, which scales
    linearly with group size but shuffles one row per code point.
    """
    keyed_df = df.select(
        *group_cols, col(text_col).alias("_text"), text_key(col(text_col)).alias("key")
    )
    large_group_counts = (
        df.groupBy(*group_cols).count().where(col("count") > _LARGEST_COMPARED_GROUP)
    )
    texts = materialize(join_to_counts(keyed_df, large_group_counts, group_cols))
    is_large_group = col("count").isNotNull()
    small_groups = texts.where(~is_large_group).drop("count")
    large_groups = texts.where(is_large_group).drop("count")
    return _pairs_by_comparison(small_groups, group_cols).unionByName(
        _pairs_by_stems(large_groups, group_cols).distinct()
    )


def _pairs_by_comparison(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    other_texts = texts.withColumnsRenamed({"_text": "_other_text", "key": "other_key"})
    length_diff = F.length("_other_text") - F.length("_text")
    is_in_order = when(length_diff == 0, col("key") < col("other_key")).otherwise(
        length_diff == 1
    )
    is_one_edit = is_in_order & (levenshtein("_text", "_other_text", 1) == 1)
    return (
        texts.join(other_texts.hint("merge"), list(group_cols))
        .where(is_one_edit)
        .select(*group_cols, "key", "other_key")
    )


def _pairs_by_stems(texts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Most stems are unmatched. Filtering them out first shuffles them once, whereas the self-join would do so twice.
    stems = materialize(
        _filter_duplicate_keys(deletion_stems(texts, "_text"), "stem", *group_cols)
    )
    other_stems = stems.withColumnsRenamed({"key": "other_key", "cut": "other_cut"})
    position = col("cut")
    other_position = col("other_cut")
    is_substitution = (position == other_position) & (col("key") < col("other_key"))
    is_one_edit = when(position == 0, other_position > 0).otherwise(is_substitution)
    return (
        stems.join(other_stems.hint("merge"), [*group_cols, "stem"])
        .where(is_one_edit)
        .select(*group_cols, "key", "other_key")
    )


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep only rows whose ``keys`` values occur more than once."""
    return (
        df.withColumn("_n", count("*").over(Window.partitionBy(*keys)))
        .where("_n > 1")
        .drop("_n")
    )


def join_within_distance(
    df: DataFrame, text_col: str, lookup: DataFrame, lookup_col: str, max_distance: int
) -> DataFrame:
    """Fuzzy-join ``df`` to ``lookup`` within ``max_distance`` edits, adding ``distance``. May return duplicate pairs.

    Each lookup string is split into ``max_distance + 1`` segments, so any match must contain one intact and near its
    original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only rows with such a segment are compared.
    """
    n_segments = max_distance + 1

    def extract_segment(name: str, shift: Column) -> Column:
        start, end = (
            floor((col("_piece_no") + offset) * col("_length") / n_segments)
            for offset in (0, 1)
        )
        return substr(col(name), start + shift + 1, end - start)

    segment_index = (
        lookup.withColumn("_length", F.length(lookup_col))
        .withColumn("_piece_no", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_piece", extract_segment(lookup_col, lit(0)))
    )
    alignments = ", ".join(
        f"({length_diff}, {segment_no}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_no in range(n_segments)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_diff - shift) <= max_distance - segment_no
    )
    probes = (
        df.selectExpr(
            "*", f"inline(array({alignments})) AS (_growth, _piece_no, _shift)"
        )
        .withColumn("_length", F.length(text_col) - col("_growth"))
        .withColumn("_piece", extract_segment(text_col, col("_shift")))
    )
    return (
        lookup_join(probes, segment_index, ["_length", "_piece_no", "_piece"], "inner")
        .select(
            *df.columns,
            *lookup.columns,
            levenshtein(text_col, lookup_col, max_distance).alias("distance"),
        )
        .where(col("distance") >= 0)
    )
