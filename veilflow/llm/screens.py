"""Map-side prefiltering that drops rows with no possible join match before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

_CELLS = 1 << 20
SCREEN_BITS = 64 * _CELLS


def prefilter_by_hash(
    rows: DataFrame, reference: DataFrame, key_hash: Column, how: str = "semi"
) -> DataFrame:
    """Return rows whose 64-bit ``key_hash`` may occur in ``reference``, or with ``anti``, those that definitely don't.

    Builds a single-hash Bloom filter of at most 2**20 rows, so it can be broadcast however large ``reference`` is.
    The false positive rate is about ``len(reference) / SCREEN_BITS``.
    """
    bucket = pmod(key_hash, lit(_CELLS))
    bit_idx = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    bloom_filter = reference.groupBy(bucket.alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        (bucket == col("cell")) & (bit_get("bits", bit_idx) == 1),
        how,
    )
