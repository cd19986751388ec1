"""Re-identification risk of masked records. An equivalence class is the records sharing a city and truncated postcode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from veilflow import patients
from veilflow.functions.text import normalize_postcode, first_section
from veilflow.operators.chain import TransformChain
from veilflow.operators.joins import make_hot_key_finder, lookup_join
from veilflow.operators.records import all_not_null
from veilflow.storage.workspace import materialize

_QUASI_IDENTIFIERS = ["city", "post_code"]

# Matches a normalized postcode that still has its inward code.
_FULL_POSTCODE_PATTERN = "..[0-9][A-Z]{2}$"

# Shorter values cause false positives in substring matches.
_MIN_POSTCODE_LENGTH = 5
_MIN_NAME_LENGTH = 3

# The join keys that each linkage attack uses to match masked records to identified ones.
_ATTACK_JOIN_KEYS = {
    "id": ["PatientId"],
    "location": ["City", "PostCode"],
    "location_disease": ["City", "PostCode", "Disease"],
}


def find_masking_leaks(records: DataFrame, chain: TransformChain) -> DataFrame:
    """Return one row per record and leak type where a name or full postcode survives masking, omitting the leaked text."""
    raw_name = col("raw_name")
    raw_postcode = col("raw_code")
    raw_columns = {
        "raw_name": lower(trim("patient_name")),
        "raw_code": normalize_postcode(col("post_code")),
    }
    masked = patients.masked(records.withColumns(raw_columns), chain)
    masked_postcode = col("post_code")
    is_name_long_enough = length(raw_name) >= _MIN_NAME_LENGTH
    leak_checks = {
        "full_postcode": (length(masked_postcode) >= _MIN_POSTCODE_LENGTH)
        & normalize_postcode(masked_postcode).rlike(_FULL_POSTCODE_PATTERN),
        "name_in_city": is_name_long_enough & lower("city").contains(raw_name),
        "name_in_disease": is_name_long_enough & lower("disease").contains(raw_name),
        "postcode_in_disease": (length(raw_postcode) >= _MIN_POSTCODE_LENGTH)
        & normalize_postcode(col("disease")).contains(raw_postcode),
    }
    detected_leaks = explode(
        array(
            *(
                when(condition, leak_type)
                for leak_type, condition in leak_checks.items()
            )
        )
    )
    return masked.select("record_id", detected_leaks.alias("leak")).dropna().distinct()


def build_equivalence_class_report(
    masked_records: DataFrame, min_patients: int = 5, min_diseases: int = 2
) -> DataFrame:
    """Compute k-anonymity, l-diversity and t-closeness per class, over distinct (patient, class, disease) rows.

    The class and overall disease distributions both sum to 1, so their total variation distance is the sum of the
    positive differences. This needs only the diseases present in a class, avoiding a class-by-disease cross join.
    """
    entries = materialize(
        masked_records.select("patient_id", *_QUASI_IDENTIFIERS, "disease").distinct()
    )
    n_entries = entries.agg(count("*")).scalar()
    disease_totals = entries.groupBy("disease").agg(count("*").alias("n_overall"))
    classes = entries.groupBy(*_QUASI_IDENTIFIERS).agg(
        count_distinct("patient_id").alias("k_patients"), count("*").alias("size")
    )
    counts = materialize(
        entries.groupBy(*_QUASI_IDENTIFIERS, "disease").agg(count("*").alias("n"))
    )
    cells = lookup_join(counts, disease_totals, ["disease"], nulls_match=True)
    cells = lookup_join(
        cells,
        classes,
        _QUASI_IDENTIFIERS,
        nulls_match=True,
        find_hot=make_hot_key_finder(counts),
    )
    excess = greatest(col("n") / col("size") - col("n_overall") / n_entries, lit(0.0))
    return (
        cells.withColumn("excess", excess)
        .groupBy(*_QUASI_IDENTIFIERS, "k_patients")
        .agg(count("disease").alias("l_diseases"), F.sum("excess").alias("t_distance"))
        .withColumn(
            "at_risk",
            (col("k_patients") < min_patients) | (col("l_diseases") < min_diseases),
        )
    )


def assess_narrowing_risk(masked_records: DataFrame, locations: DataFrame) -> DataFrame:
    """For each class, count the public postcodes that match its truncated postcode, and those that also match its city."""
    public_postcodes = materialize(
        locations.select("city", col("post_code").alias("full_code"))
        .where(col("full_code").isNotNull())
        .distinct()
        .withColumn("post_code", first_section(col("full_code")))
    )
    by_postcode = public_postcodes.groupBy("post_code").agg(
        count_distinct("full_code").alias("n_by_postcode")
    )
    by_city_and_postcode = public_postcodes.groupBy(*_QUASI_IDENTIFIERS).agg(
        count("*").alias("n_by_both")
    )
    classes = masked_records.groupBy(*_QUASI_IDENTIFIERS).agg(
        count_distinct("patient_id").alias("n_patients")
    )
    return (
        lookup_join(classes, by_postcode, ["post_code"])
        .join(by_city_and_postcode, _QUASI_IDENTIFIERS, "left")
        .fillna(0, ["n_by_postcode", "n_by_both"])
        .withColumn("is_pinpointed", col("n_by_both") == 1)
    )


def assess_linkage_risk(
    targets: DataFrame, leaked: DataFrame, chain: TransformChain
) -> DataFrame:
    """Count the masked records that an attacker could re-identify using ``leaked`` records, per attack and region.

    Both inputs are unmasked; the attacker applies the same masking before joining. Each record is unmatched,
    ambiguous, identified or misidentified. Only the minimum and maximum name per join key are kept, which is
    enough to detect ambiguity regardless of the number of names. The output contains no names or ids.
    """

    def build_attack_key(attack_name: str, fields: list[str]) -> Column:
        values = [col(field).cast("string") for field in fields]
        return struct(
            lit(attack_name).alias("attack"),
            when(all_not_null(values), array(*values)).alias("key"),
        )

    def explode_attack_keys(records: DataFrame) -> DataFrame:
        masked = chain(records.withColumn("name", col("PatientName")))
        return masked.select(
            "Region",
            "name",
            inline(
                array(*(build_attack_key(*item) for item in _ATTACK_JOIN_KEYS.items()))
            ),
        )

    name = col("name")
    min_name = col("least")
    max_name = col("greatest")
    leaked_by_key = (
        explode_attack_keys(leaked)
        .dropna(subset=["name", "key"])
        .groupBy("attack", "key")
    )
    candidates = leaked_by_key.agg(
        F.min(name).alias("least"), F.max(name).alias("greatest")
    )
    return (
        lookup_join(explode_attack_keys(targets), candidates, ["attack", "key"])
        .groupBy("attack", "Region")
        .agg(
            count("*").alias("n_rows"),
            count_if(min_name.isNull()).alias("n_unmatched"),
            count_if(min_name != max_name).alias("n_ambiguous"),
            count_if((min_name == max_name) & (min_name == name)).alias("n_identified"),
            count_if((min_name == max_name) & (min_name != name)).alias("n_wrong"),
        )
    )
