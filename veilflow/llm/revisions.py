"""Determine whether two texts that share a passage are revisions of each other, or one only quotes the other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    col,
    explode,
    size,
    sort_array,
)

from veilflow.llm.arrays import apply_text_udf, text_slices
from veilflow.llm.shingles import is_similar, shingle_sets
from veilflow.operators.joins import make_hot_key_finder, lookup_join
from veilflow.storage.workspace import materialize, materialize_with_stats

_SHINGLE_WORDS = 5
_SKETCH_HASHES = 256

# The probability that a sketch underestimates similarity by this many percentage points is at most about 1e-9.
_SKETCH_MARGIN = 20


def find_similar_pairs(
    pairs: DataFrame, texts: DataFrame, min_percent: int
) -> DataFrame:
    """Return the pairs with a shingle Jaccard similarity of at least ``min_percent``, adding both texts.

    ``pairs`` has two key columns, and the key column of ``texts`` must have the same name as the first.
    The texts are returned as ``text`` and ``other_text``.
    """
    key, other_key = pairs.columns
    candidates = materialize(
        _filter_candidate_pairs(pairs, texts, min_percent - _SKETCH_MARGIN)
    )
    candidate_keys = candidates.select(
        explode(array(key, other_key)).alias(key)
    ).distinct()
    candidate_texts = lookup_join(
        texts.select(key, "text"), candidate_keys, [key], "semi"
    )
    return verify_similar_pairs(
        _join_pair_values(candidates, candidate_texts, "text"), min_percent
    )


def verify_similar_pairs(pairs: DataFrame, min_percent: int) -> DataFrame:
    """Filter by the exact Jaccard similarity of ``text`` and ``other_text``. Texts without words never match."""

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in text_slices(texts):
            hashes, offsets = shingle_sets(texts[chunk], _SHINGLE_WORDS)
            yield from (hashes[start:stop] for start, stop in pairwise(offsets))

    @arrow_udf("boolean")
    def are_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        set_pairs = zip(iter_shingle_sets(texts), iter_shingle_sets(other_texts))
        return pa.array(
            [
                len(left) > 0 and is_similar(left, right, min_percent)
                for left, right in set_pairs
            ],
            pa.bool_(),
        )

    flagged = pairs.withColumn(
        "is_similar", are_similar.asNondeterministic()("text", "other_text")
    )
    return flagged.where("is_similar").drop("is_similar")


def _filter_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, min_percent: int
) -> DataFrame:
    """Return the pairs with an estimated Jaccard similarity of at least ``min_percent``.

    The estimate uses a bottom-k MinHash sketch: the 256 smallest shingle hashes across both full texts (Broder,
    "On the resemblance and containment of documents", 1997). Its standard error is about three percentage points.
    """

    def compute_sketches(batch: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(batch, _SHINGLE_WORDS)
        leading_bits = (hashes >> np.uint64(33)).astype(np.int32)
        sketches = [
            leading_bits[start:stop][:_SKETCH_HASHES]
            for start, stop in pairwise(offsets)
        ]
        return pa.array(sketches, pa.list_(pa.int32()))

    sketch = apply_text_udf(compute_sketches, "array<int>", col("text")).alias("sketch")
    sketch_pairs = _join_pair_values(
        pairs, texts.select(pairs.columns[0], sketch), "sketch"
    )
    union_sketch = F.slice(
        sort_array(array_union("sketch", "other_sketch")), 1, _SKETCH_HASHES
    )
    n_shared = size(array_intersect("drawn", array_intersect("sketch", "other_sketch")))
    candidates = sketch_pairs.withColumn("drawn", union_sketch).where(
        100 * n_shared >= min_percent * size("drawn")
    )
    return candidates.select(*pairs.columns)


def _join_pair_values(pairs: DataFrame, values: DataFrame, value_col: str) -> DataFrame:
    """Look up ``value_col`` in ``values`` for both keys of each pair, prefixing the second result with ``other_``."""
    key, other_key = pairs.columns
    lookup = materialize_with_stats(values.dropDuplicates([key]))
    find_hot = make_hot_key_finder(pairs)
    other_lookup = lookup.renamed(**{key: other_key, value_col: f"other_{value_col}"})
    return lookup_join(
        lookup_join(pairs, lookup, [key], find_hot=find_hot),
        other_lookup,
        [other_key],
        find_hot=find_hot,
    )
