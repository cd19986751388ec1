"""Reports on document store versions, and reconciliation across the files, store and topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    size,
    when,
)

from veilflow.functions.text import column
from veilflow.operators.envelopes import explode_elements, unwrap_envelopes
from veilflow.operators.joins import lookup_join
from veilflow.policy import Policy
from veilflow.sources.array_files import parse_arrays


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document, using a semi join on id to avoid sorting or comparing older bodies."""
    return lookup_join(
        versions, _get_latest_version_ids(versions), ["version_id"], "semi"
    )


def build_fetch_report(versions: DataFrame, policy: Policy) -> DataFrame:
    """Report whether each document's latest version is publishable, how many records would load, and the last valid version."""
    flagged = lookup_join(
        versions,
        _get_latest_version_ids(versions).withColumn("is_latest", lit(True)),
        ["version_id"],
    )
    latest_elements = coalesce(when(col("is_latest"), col("elements")), array())
    version_stats = unwrap_envelopes(flagged).withColumns(
        {
            "n_elements": size(latest_elements),
            "n_accepted": policy.count_accepted(latest_elements),
        }
    )
    return version_stats.groupBy("doc_id").agg(
        F.max("version_id").alias("version_id"),
        max_by("status", "version_id").alias("status"),
        max_by("outcome", "version_id").alias("outcome"),
        F.sum("n_elements").alias("n_elements"),
        F.sum("n_accepted").alias("n_accepted"),
        F.max(when(col("outcome") == "ok", col("version_id"))).alias(
            "last_ok_version_id"
        ),
    )


def reconcile(
    file_contents: DataFrame, versions: DataFrame, messages: DataFrame, policy: Policy
) -> DataFrame:
    """Count each patient's accepted records per source, and the distinct records missing from or found only in the topic."""
    payloads = {
        "files": explode_elements(parse_arrays(file_contents)),
        "store": explode_elements(unwrap_envelopes(get_latest_versions(versions))),
        "topic": messages.select(col("value").cast("string").alias("payload")),
    }
    all_payloads = reduce(
        DataFrame.union,
        (
            df.select("payload", lit(name).alias("origin"))
            for name, df in payloads.items()
        ),
    )
    record_counts = (
        policy.accept(all_payloads, "origin", source="payload")
        .groupBy(*map(column, policy.schema.names))
        .agg(*(count_if(col("origin") == name).alias(f"n_{name}") for name in payloads))
    )
    return record_counts.groupBy("PatientId").agg(
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in payloads),
        count_if(col("n_topic") == 0).alias("n_unpublished"),
        count_if(col("n_files") + col("n_store") == 0).alias("n_unsourced"),
    )


def _get_latest_version_ids(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("doc_id")
        .agg(F.max("version_id").alias("version_id"))
        .drop("doc_id")
    )
