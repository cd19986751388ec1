"""Disease statistics that are safe to publish. ``current_records`` always has one row per patient."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    grouping,
    lit,
    pandas_udf,
    struct,
    to_json,
    when,
    xxhash64,
)

from veilflow import patients
from veilflow.operators.joins import lookup_join
from veilflow.operators.latest import top_n_per_key
from veilflow.privacy.suppression import apply_complementary_suppression
from veilflow.storage.plain import create_table
from veilflow.storage.workspace import materialize

_GROUPING_SETS = (
    ["region", "city", "disease"],
    ["region", "disease"],
    ["region"],
    ["disease"],
    [],
)


def compute_suppressed_counts(masked_records: DataFrame, k: int = 5) -> DataFrame:
    """Count distinct patients by region, city and disease and at four coarser grains, suppressing counts below ``k``."""
    columns = _GROUPING_SETS[0]
    grain = concat_ws("_", *(when(grouping(name) == 0, name) for name in columns))
    n_patients = count_distinct("patient_id")
    return (
        masked_records.select("patient_id", *columns)
        .distinct()
        .groupingSets(_GROUPING_SETS, *columns)
        .agg(
            grain.alias("grain"), when(n_patients >= k, n_patients).alias("n_patients")
        )
        .replace("", "total", "grain")
        .select("grain", *columns, "n_patients")
    )


def build_protected_table(
    current_records: DataFrame, k: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Count patients by city and disease with all totals, suppressing cells so that no count below ``k`` can be derived.

    ``grain`` is ``city_disease``, ``city``, ``disease`` or ``total``, and ``n_patients`` is null where suppressed.
    Primary and secondary suppressions are not distinguished in the output, as that would help an attacker.
    Each combination of values in the ``by`` columns gets a separate table.
    """
    has_city = grouping("city") == 0
    has_disease = grouping("disease") == 0
    # Suppressing a total loses more information than suppressing a cell.
    cost = 2 * grouping("city") + grouping("disease")
    grain = lit(["city_disease", "city", "disease", "total"])[cost]

    def build_node_id(dimension: str, is_grouped: Column) -> Column:
        return xxhash64(to_json(struct(*by, dimension)), lit(dimension), is_grouped)

    row_node = build_node_id("city", has_city)
    column_node = build_node_id("disease", has_disease)
    grouping_sets = [
        [*by, *dimensions]
        for dimensions in (["city", "disease"], ["city"], ["disease"], [])
    ]
    entries = current_records.groupingSets(grouping_sets, *by, "city", "disease").agg(
        grain.alias("grain"),
        count("*").alias("n"),
        (count("*") < k).alias("is_blank"),
        cost.alias("cost"),
        xxhash64(row_node, column_node).alias("entry"),
        when(has_city == has_disease, row_node).otherwise(column_node).alias("tail"),
        when(has_city == has_disease, column_node).otherwise(row_node).alias("head"),
    )
    n_patients = when(~col("is_blank"), col("n"))
    return apply_complementary_suppression(entries).select(
        *by, "grain", "city", "disease", n_patients.alias("n_patients")
    )


def release_noisy_counts(
    current_records: DataFrame, locations: DataFrame, path: str, epsilon: float = 1.0
) -> DataFrame:
    """Publish counts per public city and common disease with Laplace noise, and return the stored release.

    Each patient contributes to at most one cell, and the set of cells is independent of the patients, so noise of
    scale ``1 / epsilon`` gives epsilon-differential privacy. The noise uses OS randomness: a seed would appear
    in Spark's logs and allow the noise to be subtracted. An existing release at ``path`` is never overwritten,
    since fresh noise on the same counts could be averaged out.
    """

    def add_noise(counts: pd.Series) -> pd.Series:
        rng = random.SystemRandom()
        return counts + [
            rng.expovariate(epsilon) - rng.expovariate(epsilon) for _ in counts
        ]

    cities = locations.select("city").dropna().distinct()
    cells = cities.withColumn("disease", explode(lit(list(patients.COMMON_DISEASES))))
    counts = cells.join(
        current_records.groupBy("city", "disease").count(), ["city", "disease"], "left"
    ).fillna({"count": 0})
    noisy_count = pandas_udf(add_noise, "double").asNondeterministic()("count")
    create_table(
        counts.select("city", "disease", noisy_count.alias("noisy_count")), path
    )
    return current_records.sparkSession.read.parquet(path)


def find_hotspots(
    current_records: DataFrame, k: int = 5, per_disease: int = 10
) -> DataFrame:
    """For each disease, return the cities where its share of patients is highest, among those with at least ``k`` cases."""
    observed = col("n")
    cells = _with_totals(
        _compute_cell_counts(current_records.dropna(subset=["city", "disease"]))
    ).where(observed >= k)
    share = observed / col("n_city")
    expected = col("n_city").cast("double") * col("n_disease") / col("n_total")
    return top_n_per_key(
        cells, ["disease"], [share.desc(), "city"], per_disease, "hotspot_rank"
    ).select(
        "disease",
        "hotspot_rank",
        "city",
        observed.alias("observed"),
        expected.alias("expected"),
        (observed / expected).alias("ratio"),
    )


def _compute_cell_counts(current_records: DataFrame) -> DataFrame:
    return materialize(
        current_records.groupBy("city", "disease").agg(count("*").alias("n"))
    )


def _with_totals(cells: DataFrame) -> DataFrame:
    """Add ``n_city``, ``n_disease`` and ``n_total`` to each cell."""
    result = cells.withColumn("n_total", cells.agg(F.sum("n")).scalar())
    for name in ("city", "disease"):
        totals = cells.groupBy(name).agg(F.sum("n").alias(f"n_{name}"))
        result = lookup_join(result, totals, [name], nulls_match=True)
    return result
