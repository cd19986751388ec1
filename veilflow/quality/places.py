"""Validate the cities and postcodes of records against the region lists and the postcode lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lower, min_by, struct, trim, when

from veilflow import patients
from veilflow.functions.text import normalize_postcode, null_if_empty
from veilflow.operators.joins import lookup_join
from veilflow.operators.latest import latest_per_key
from veilflow.operators.mappings import first_label_per_member, resolve_root_labels
from veilflow.operators.similarity import join_within_distance
from veilflow.sources.locations import ELIGIBLE_COUNTRIES
from veilflow.storage.workspace import materialize


def find_unmapped_cities(
    records: DataFrame, mapping: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the cities missing from the mapping, each with its closest match, ignoring case and surrounding spaces."""
    members = first_label_per_member(mapping)
    cities = _count_records_per_city(records).dropna()
    unmapped = materialize(
        cities.join(members, col("city") == col("list_member"), "anti")
    )
    fuzzy_matches = join_within_distance(
        unmapped.select("city", trim(lower("city")).alias("spelling")),
        "spelling",
        members.withColumn("listed_spelling", trim(lower("list_member"))),
        "listed_spelling",
        max_distance,
    )
    suggestion = struct(
        col("list_member").alias("suggested_member"),
        col("list_label").alias("suggested_label"),
        "distance",
    )
    best_matches = fuzzy_matches.groupBy("city").agg(
        min_by(suggestion, struct("distance", "entry_id")).alias("nearest")
    )
    return unmapped.join(best_matches, "city", "left").select(
        "city", "n_records", "nearest.*"
    )


def resolve_city_root_labels(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each city's root label and depth in the hierarchy, or an ``outcome`` of ``unlisted`` or ``cycle``."""
    root_labels = resolve_root_labels(mapping).renamed(list_member="city")
    is_root = col("is_top")
    return lookup_join(_count_records_per_city(records), root_labels, ["city"]).select(
        "city",
        "n_records",
        when(is_root.isNull(), "unlisted")
        .when(is_root, "ok")
        .otherwise("cycle")
        .alias("outcome"),
        when(is_root, col("ancestor")).alias("top_label"),
        when(is_root.isNull(), 0)
        .when(is_root, col("n_steps"))
        .cast("int")
        .alias("n_steps"),
    )


def validate_postcodes(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Validate each record against the latest lookup of its postcode, ignoring the postcode's case and spacing.

    The ``verdict`` is ``missing``, ``unknown``, ``outside`` (England and Wales), ``city_mismatch`` or ``ok``.
    """
    postcode = null_if_empty(normalize_postcode(col("post_code"))).alias("code")
    lookups = locations.select(
        postcode, "lookup_id", "country", col("city").alias("expected_city")
    )
    latest_lookups = latest_per_key(lookups, ["code"], ["lookup_id"]).select(
        "code",
        "expected_city",
        col("country").isin(*ELIGIBLE_COUNTRIES).eqNullSafe(True).alias("is_eligible"),
    )
    verdict = (
        when(col("code").isNull(), "missing")
        .when(col("is_eligible").isNull(), "unknown")
        .when(~col("is_eligible"), "outside")
        .when(~col("city").eqNullSafe(col("expected_city")), "city_mismatch")
        .otherwise("ok")
    )
    enriched = lookup_join(
        records.select("record_id", "city", postcode), latest_lookups, ["code"]
    )
    return patients.deduplicate_records(
        enriched, verdict.alias("verdict"), "expected_city"
    )


def _count_records_per_city(records: DataFrame) -> DataFrame:
    return records.groupBy("city").agg(count_distinct("record_id").alias("n_records"))
