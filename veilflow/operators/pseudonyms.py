"""The ``Pseudonym`` transform type. Enable it by listing this module under ``modules`` in the transform config."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from veilflow.config import resolve_secret
from veilflow.functions.hashing import hmac_sha256
from veilflow.functions.text import column
from veilflow.operators.chain import register_transform


@register_transform("Pseudonym")
def pseudonymize(
    rows: DataFrame, name: str, source: str, key: str | Mapping[str, str]
) -> DataFrame:
    """Replace ``source`` with its HMAC, renamed to ``name``, so rows stay linkable without exposing the raw value."""
    pseudonym = hmac_sha256(
        rows.sparkSession, resolve_secret(key), column(source).cast("string")
    )
    return rows.withColumn(source, pseudonym).withColumnRenamed(source, name)
