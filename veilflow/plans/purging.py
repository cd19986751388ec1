"""Purge opted-out patients from the raw record files."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    lit,
    regexp_extract,
    transform,
    when,
)

from veilflow.operators.joins import lookup_join
from veilflow.sources.array_files import read_contents, resolve_file_names, parse_arrays
from veilflow.sources.folders import FileListing
from veilflow.storage.workspace import materialize, materialize_with_stats

log = logging.getLogger(__name__)


def purge_files(
    location: str, opt_outs: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Remove the records of patients in ``opt_outs`` by rewriting the JSON array files that contain them.

    Records are matched on PatientId, quoted or unquoted. All other elements keep their JSON value and
    order. Each file is replaced as a whole, so an interrupted job is safe to rerun.

    Returns each ``file_id`` with ``n_removed``, ``n_kept`` and its ``outcome``: ``rewritten``, ``untouched``, or
    ``missing`` and ``unreadable`` for files that couldn't be purged.
    """
    listing = FileListing.of(opt_outs.sparkSession, location)
    parsed_files = parse_arrays(
        read_contents(listing, resolve_file_names(listing, manifest))
    )
    scanned_files = materialize(
        parsed_files.withColumn("ids", transform("elements", _extract_patient_id)).drop(
            "elements"
        )
    )
    records = scanned_files.select(
        "file_id", "file_name", explode("ids").alias("patient_id")
    )
    affected_files = materialize_with_stats(
        lookup_join(
            records, opt_outs.select("patient_id").distinct(), ["patient_id"], "semi"
        )
        .groupBy("file_id", "file_name")
        .agg(count("*").alias("n_removed"), collect_set("patient_id").alias("leaving"))
    )

    def should_keep(element: Column) -> Column:
        return ~array_contains("leaving", _extract_patient_id(element)).eqNullSafe(True)

    purged_content = concat(
        lit("["), array_join(F.filter("elements", should_keep), ",\n"), lit("]")
    )
    files_to_rewrite = parse_arrays(read_contents(listing, affected_files.rows)).where(
        "outcome = 'ok'"
    )
    listing.overwrite(
        files_to_rewrite.select("file_name", purged_content.alias("content"))
    )
    log.info("Rewrote %d files at %s", affected_files.n_rows, location)

    is_valid = col("outcome") == "ok"
    n_removed = coalesce("n_removed", lit(0))
    outcome = (
        when(n_removed > 0, "rewritten")
        .when(is_valid, "untouched")
        .otherwise(col("outcome"))
    )
    return scanned_files.join(
        affected_files.rows.select("file_id", "n_removed"), "file_id", "left"
    ).select(
        "file_id",
        outcome.alias("outcome"),
        when(is_valid, n_removed).alias("n_removed"),
        (array_size("ids") - n_removed).alias("n_kept"),
    )


def _extract_patient_id(element: Column) -> Column:
    raw_id = when(
        element.startswith("{"), from_json(element, "PatientId string")["PatientId"]
    )
    return regexp_extract(raw_id, r"^-?(?:0|[1-9]\d*)\z", 0).try_cast("long")
