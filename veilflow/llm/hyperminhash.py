"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The top 8 bits of a hash select a bucket. For each bucket's minimum hash, a 16-bit register stores the number of
leading zeros after those bits, plus one, and the 10 bits that follow the first 1. An empty bucket's register is 0.
"""

from __future__ import annotations

import numpy as np

from veilflow.llm.arrays import mix_hash64
from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

N_BUCKETS = 256
# With 4 registers per LSH band, sets with similarity 0.75 share no band with a probability of about 1e-10.
N_BANDS = 64

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_EXACT_FLOAT_BITS = 53
_STANDARD_ERRORS = 6


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of hashes delimited by ``offsets``. Each set must be sorted ascending."""
    n_sets = len(offsets) - 1
    buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    flat_indices = np.repeat(np.arange(n_sets) * N_BUCKETS, np.diff(offsets)) + buckets
    is_bucket_min = np.diff(flat_indices, prepend=-1) != 0
    remaining_bits = (
        hashes[is_bucket_min]
        << np.uint64(_BUCKET_BITS)
        >> np.uint64(64 - _EXACT_FLOAT_BITS)
    )
    fraction, n_bits = np.frexp(remaining_bits.astype(np.float64))
    mantissa = (fraction * (2 << _MANTISSA_BITS)).astype(np.int32) % (
        1 << _MANTISSA_BITS
    )
    registers = np.zeros(n_sets * N_BUCKETS, dtype="<u2")
    registers[flat_indices[is_bucket_min]] = (
        _EXACT_FLOAT_BITS - n_bits + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(n_sets, N_BUCKETS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Compute one hash per LSH band for each sketch. The sketched sets must be non-empty.

    Each empty bucket copies the first non-empty bucket in its own random probe order, so that registers match as
    often for small sets as for large ones (Shrivastava, "Optimal densification", 2017).
    """
    buckets = np.arange(N_BUCKETS)
    sort_keys = mix_hash64(np.arange(N_BUCKETS**2, dtype=np.uint64)).reshape(
        N_BUCKETS, N_BUCKETS
    )
    sort_keys[buckets, buckets] = 0
    probe_order = sort_keys.argsort(axis=0).astype(np.uint8)
    probe_ranks = probe_order.argsort(axis=0).astype(np.uint8)

    first_filled_ranks = np.array(
        [probe_ranks[is_filled].min(axis=0) for is_filled in registers != 0]
    )
    source_buckets = np.ascontiguousarray(probe_order[first_filled_ranks, buckets])
    bands = np.ascontiguousarray(
        np.take_along_axis(registers, source_buckets, axis=1)
    ).view("<u8")
    salts = source_buckets.view("<u4").astype(np.uint64) * np.uint64(
        N_BANDS
    ) + np.arange(N_BANDS, dtype=np.uint64)
    return mix_hash64(mix_hash64(bands) + salts)


class Sketches:
    """Sketches of sets with known cardinalities, used to estimate similarity."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self._registers = registers
        # For each set, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros.
        survival_probs = np.exp(
            np.outer(cardinalities, np.log1p(-(0.5 ** np.arange(32)) / N_BUCKETS))
        )
        self._zero_chances = np.diff(survival_probs, axis=1)

    def similarity(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard similarity estimates and the number of non-empty buckets each is based on.

        Different hashes produce equal registers if their leading zero counts and mantissas match. The expected
        number of such collisions is subtracted from the match count.
        """
        query_registers = self._registers[query]
        candidate_registers = self._registers[candidates]
        matches = (
            (candidate_registers == query_registers) & (query_registers != 0)
        ).sum(axis=1)
        n_filled = np.count_nonzero(candidate_registers | query_registers, axis=1)
        collisions = (
            self._zero_chances[candidates]
            @ self._zero_chances[query]
            * N_BUCKETS
            / (1 << _MANTISSA_BITS)
        )
        return np.maximum(matches - collisions, 0) / n_filled, n_filled

    def plausible(
        self, query: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return candidates whose estimate is at most six standard errors below the threshold, most similar first."""
        estimates, n_filled = self.similarity(query, candidates)
        is_plausible = estimates >= threshold - _STANDARD_ERRORS * np.sqrt(
            threshold * (1 - threshold) / n_filled
        )
        return candidates[is_plausible][np.argsort(-estimates[is_plausible])]
