"""Extract typed records directly from files and documents, bypassing the topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct, when

from veilflow.functions.text import column
from veilflow.operators.envelopes import explode_elements, unwrap_envelopes
from veilflow.operators.joins import lookup_join
from veilflow.operators.ordering import OrderedGroups, apply_to_ordered_groups, lead
from veilflow.policy import Policy
from veilflow.sinks.reports import report_problems
from veilflow.sources.array_files import parse_arrays
from veilflow.storage.plain import replace_table
from veilflow.storage.workspace import materialize, staged


def extract_file_records(
    contents: DataFrame, policy: Policy, report_path: str
) -> DataFrame:
    """Return one row per array element, with its ``file_id`` and ``element_no``. Invalid files are reported."""
    return _extract_records(parse_arrays(contents), ["file_id"], policy, report_path)


def extract_version_records(
    versions: DataFrame, record_paths: Sequence[str], policy: Policy, report_path: str
) -> DataFrame:
    """Return one row per element of each document version. Responses with no array at any path are reported."""
    parsed_versions = unwrap_envelopes(
        versions.select("version_id", "doc_id", "status", "body"), record_paths
    )
    return _extract_records(
        parsed_versions, ["version_id", "doc_id", "wrap_depth"], policy, report_path
    )


def _extract_records(
    sources: DataFrame, lineage_columns: list[str], policy: Policy, report_path: str
) -> DataFrame:
    arrays = materialize(sources, "arrays")
    report_problems(arrays, report_path)
    return policy.parse(
        explode_elements(arrays, *lineage_columns),
        *lineage_columns,
        "element_no",
        source="payload",
    )


def write_change_feed(versions: DataFrame, policy: Policy, path: str) -> None:
    """Write a masked feed of the inserts, updates and deletes between consecutive usable versions of each document.

    Records are matched on PatientId, keeping the last one per version, and compared before masking. Each
    record is emitted as the new state of its own version and the old state of the next, so a single
    aggregation performs all comparisons.
    """
    usable_versions = unwrap_envelopes(
        versions.select("version_id", "doc_id", "status", "body")
    ).where("elements IS NOT NULL")
    with staged(usable_versions.select("version_id", "doc_id", "elements")) as arrays:
        next_versions = apply_to_ordered_groups(
            arrays.select("doc_id", "version_id"),
            "doc_id",
            ["version_id"],
            _with_next_version_id,
        )
        joined_df = lookup_join(arrays, next_versions, ["version_id"])
        lineage_columns = ["doc_id", "version_id", "next_version_id"]
        records = policy.accept(
            explode_elements(joined_df, *lineage_columns),
            *lineage_columns,
            "element_no",
            source="payload",
        )
        changes = _diff_versions(
            records, [name for name in policy.schema.names if name != "PatientId"]
        )
        replace_table(policy.mask(changes).drop("PatientName"), path)


def _with_next_version_id(versions: OrderedGroups) -> DataFrame:
    return versions.with_running(next_version_id=lead(col("version_id"))).rows.drop(
        "doc_id"
    )


def _diff_versions(records: DataFrame, fields: list[str]) -> DataFrame:
    state = struct("element_no", struct(*map(column, fields)).alias("record"))
    is_new_state = col("compared_in") == col("version_id")
    state_pairs = (
        records.withColumn(
            "compared_in", explode(array("version_id", "next_version_id"))
        )
        .where(col("compared_in").isNotNull())
        .groupBy("compared_in", "PatientId", "doc_id")
        .agg(
            F.max(when(is_new_state, state))["record"].alias("new"),
            F.max(when(~is_new_state, state))["record"].alias("old"),
        )
    )
    new, old = col("new"), col("old")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return state_pairs.where(~new.eqNullSafe(old)).select(
        col("compared_in").alias("version_id"),
        "PatientId",
        "doc_id",
        change_type.alias("change_type"),
        *(coalesce(new, old)[name].alias(name) for name in fields),
    )
