"""Synthetic patients and random locations for test environments. Output is deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws

from veilflow import patients
from veilflow.functions.hashing import seeded_random_int, seeded_choice
from veilflow.operators.joins import lookup_join
from veilflow.operators.ordering import number_rows
from veilflow.sinks.json_files import write_array_files
from veilflow.sources.array_files import read_exported_arrays
from veilflow.storage.workspace import materialize_with_stats

DEFAULT_PATIENTS = 1_000

_ROWS_PER_TASK = 2_000_000
_SYLLABLES = [
    onset + rest for onset in "bdfhklmnrstv" for rest in ("a", "el", "in", "o", "ur")
]


def with_random_location(
    df: DataFrame, key: str, locations: DataFrame, seed: int
) -> DataFrame:
    """Assign each value of ``key`` a location, sampled uniformly with replacement.

    ``lookup_id``, ``city`` and ``post_code`` come from the same sampled row, so they are consistent.
    """
    candidates = materialize_with_stats(
        locations.select("lookup_id", "city", "post_code")
    )
    if candidates.n_rows == 0 and not df.isEmpty():
        raise ValueError("No lookup gives an eligible location to draw from")
    assigned_df = df.withColumn(
        "_choice",
        seeded_random_int(max(candidates.n_rows, 1), seed, "location", col(key)),
    )
    return lookup_join(
        assigned_df,
        number_rows(candidates, "lookup_id", "_choice"),
        ["_choice"],
        "inner",
    ).drop("_choice")


def relocate(records: DataFrame, locations: DataFrame, seed: int = 0) -> DataFrame:
    """Deduplicate exported records, drop the patient name and replace each location with a random one."""
    return with_random_location(
        patients.deduplicate_records(records, "patient_id", "disease"),
        "record_id",
        locations,
        seed,
    )


def generate_patients(
    locations: DataFrame, n_patients: int = DEFAULT_PATIENTS, seed: int = 0
) -> DataFrame:
    """Generate patients 1 to ``n_patients``, each with a synthetic name, a random location and a common disease."""
    if not 0 <= n_patients < 2**31:
        raise ValueError("The number of patients must fit the 32 bits of an id")
    spark = locations.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_patients // _ROWS_PER_TASK
    )
    patient_id = col("id")
    return with_random_location(
        spark.range(1, n_patients + 1, numPartitions=n_partitions),
        "id",
        locations,
        seed,
    ).select(
        patient_id.cast("int").alias("PatientId"),
        concat_ws(
            " ",
            _generate_word(2, seed, "given name", patient_id),
            _generate_word(3, seed, "surname", patient_id),
        ).alias("PatientName"),
        col("city").alias("City"),
        col("post_code").alias("PostCode"),
        seeded_choice(patients.COMMON_DISEASES, seed, "disease", patient_id).alias(
            "Disease"
        ),
    )


def generate_files(
    locations: DataFrame,
    folder: str,
    n_patients: int = DEFAULT_PATIENTS,
    seed: int = 0,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Overwrite the folder with JSON array files of synthetic patients, then read them back as a DataFrame."""
    synthetic_patients = generate_patients(locations, n_patients, seed)
    write_array_files(synthetic_patients, folder, records_per_file)
    return read_exported_arrays(
        locations.sparkSession, folder, synthetic_patients.schema
    )


def _generate_word(n_syllables: int, seed: int, salt: str, key: Column) -> Column:
    choices = [
        [syllable.capitalize() for syllable in _SYLLABLES],
        *[_SYLLABLES] * (n_syllables - 1),
    ]
    return concat(
        *(
            seeded_choice(values, seed, f"{salt} {position}", key)
            for position, values in enumerate(choices)
        )
    )
