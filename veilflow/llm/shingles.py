"""Word shingling and exact Jaccard comparison of a bounded number of shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from veilflow.llm.arrays import lengths_to_offsets, mix_hash64, split_words
from veilflow.llm.hyperminhash import Sketches, compute_registers
from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``n_words``-word shingles, and the offsets of each set.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than ``n_words``
    produces a single shingle of all its words, and a text without words produces none.
    """
    words, text_idx = split_words(pc.ascii_lower(texts))
    dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, dict_encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text so that shingles don't cross text boundaries.
    lengths = np.bincount(text_idx, minlength=len(texts))
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1], dtype=np.uint64)
    padded[np.arange(len(text_idx)) + text_idx * n_words] = word_hashes[
        dict_encoded.indices.to_numpy()
    ]
    hashes = padded
    for shift in range(1, n_words):
        hashes = hashes[:-1] * _MULTIPLIER + padded[shift:]
    hashes = mix_hash64(hashes)

    ends = starts[:-1] + np.maximum(lengths - n_words + 1, lengths > 0)
    is_shingle = np.zeros(len(hashes), dtype=bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        hashes[start:end].sort()
        is_shingle[start:end] = True
    is_first_occurrence = np.diff(hashes, prepend=np.uint64(0)) != 0
    is_first_occurrence[starts[:-1]] = True
    positions = np.flatnonzero(is_shingle & is_first_occurrence)
    return hashes[positions], np.searchsorted(positions, starts)


def find_spanning_edges(
    hashes: np.ndarray,
    offsets: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of the similarity graph between the left and right sets.

    Skips the exact comparison for pairs that are already in the same component or are ruled out by their sketches.
    """
    sets = [hashes[start:stop] for start, stop in pairwise(offsets)]
    sketches = Sketches(compute_registers(hashes, offsets), np.diff(offsets))
    component = np.arange(len(sets))
    is_candidate = is_right.copy()
    for left in np.flatnonzero(is_left):
        is_candidate[left] = False
        candidates = np.flatnonzero(is_candidate & (component != component[left]))
        if not len(candidates):
            continue
        for right in sketches.plausible(left, candidates, min_percent / 100):
            if component[right] != component[left] and is_similar(
                sets[left], sets[right], min_percent
            ):
                component[component == component[right]] = component[left]
                yield left, right


def is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    n_shared = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * n_shared >= min_percent * (len(left) + len(right) - n_shared)
