"""Deterministic pseudorandom values and keyed hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from veilflow.functions.json_text import constant_array

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_PADS = {"inner": 0x36, "outer": 0x5C}


def draw(seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed 64-bit integer for each key.

    Unlike ``rand``, the result doesn't depend on partitioning or row order, so it is stable across task
    retries. Different salts give independent values.
    """
    return xxhash64(lit(f"{seed}:{salt}"), key)


def seeded_random_int(upper_bound: int, seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed integer from 0 to ``upper_bound - 1`` for each key."""
    return pmod(draw(seed, salt, key), lit(upper_bound))


def seeded_choice(values: Sequence[str], seed: int, salt: str, key: Column) -> Column:
    """Sample one of ``values`` uniformly for each key."""
    return constant_array(values, "string")[
        seeded_random_int(len(values), seed, salt, key).cast("int")
    ]


def fingerprint(*columns: Column) -> Column:
    """Return a null-safe SHA-256 row hash of the given columns."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def hmac_sha256(spark: SparkSession, key: str, message: Column) -> Column:
    """Return the HMAC-SHA-256 of ``message`` as 64 hex digits.

    Spark prints literals in query plans and event logs, so the key is passed through scalar subqueries,
    whose values are never printed.
    """
    key_bytes = key.encode("utf-8")
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    key_bytes = key_bytes.ljust(_BLOCK_BYTES, b"\0")
    padded_keys_df = spark.createDataFrame(
        pa.table(
            {
                name: [bytes(byte ^ pad for byte in key_bytes)]
                for name, pad in _PADS.items()
            }
        )
    )
    inner_hash = sha2(
        concat(padded_keys_df.select("inner").scalar(), message.cast("binary")), 256
    )
    return sha2(concat(padded_keys_df.select("outer").scalar(), unhex(inner_hash)), 256)
