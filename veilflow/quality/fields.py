"""Field-level profiling of exported records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    length,
    lit,
    to_date,
    trim,
    unix_date,
    when,
)

from veilflow import patients
from veilflow.functions.hashing import draw
from veilflow.operators.joins import lookup_join
from veilflow.operators.latest import top_n_per_key
from veilflow.operators.skew import commonest_values


def profile_fields(
    records: DataFrame, fields: Sequence[str] = tuple(patients.COLUMN_TO_FIELD)
) -> DataFrame:
    """Compute completeness and uniqueness metrics for each field. The output contains no field values."""
    value, n = col("value"), col("n")
    value_counts = (
        patients.deduplicate_records(records, *fields)
        .select(*(col(name).cast("string") for name in fields))
        .unpivot([], list(fields), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("*").alias("n"))
    )
    # Ensure that an empty input still produces a row of zeros for every field.
    placeholder_rows = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))).alias("field_name")
    )
    metrics = {
        "n_null": F.sum(when(value.isNull(), n)),
        "n_blank": F.sum(when(trim(value) == "", n)),
        "n_distinct": count(value),
        "n_single": count_if(value.isNotNull() & (n == 1)),
        "top_count": F.max(when(value.isNotNull(), n)),
        "max_length": F.max(length(value)),
    }
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *(coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items())
        )
    )


def find_frequent_values(
    records: DataFrame,
    fields: Sequence[str],
    support: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Return every value with a relative frequency of at least ``support``, and none below ``support - error``."""
    summary = commonest_values(
        records,
        {name: col(name).cast("string") for name in fields},
        count=int(1 / (support - error)) + 1,
        sketch_size=int(8 / error),
    )
    candidates = summary.unpivot("n_rows", list(fields), "field_name", "items").select(
        "n_rows", "field_name", inline("items").alias("field_value", "estimated_rows")
    )
    is_frequent = col("estimated_rows") >= col("n_rows") * (support - error / 2)
    return candidates.where(col("field_value").isNotNull() & is_frequent).drop("n_rows")


def estimate_distinct_patients(
    masked_records: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct patients per region by day, by trailing week and to date; the standard error is below 1%.

    The records are scanned once to build a HyperLogLog sketch per region and day. Sketches are merged for longer periods.
    """
    daily_sketches = masked_records.groupBy(
        "region", to_date("recorded_at").alias("record_day")
    ).agg(hll_sketch_agg("patient_id", precision_bits).alias("sketch"))
    region_window = Window.partitionBy("region").orderBy(unix_date("record_day"))
    sketches = {
        "patients_day": col("sketch"),
        "patients_week": hll_union_agg("sketch").over(
            region_window.rangeBetween(-6, 0)
        ),
        "patients_to_date": hll_union_agg("sketch").over(region_window),
    }
    # Union each sketch with itself: until it has been merged, its estimate depends on insertion order.
    estimates = [
        hll_sketch_estimate(hll_union(name, name)).alias(name) for name in sketches
    ]
    return daily_sketches.withColumns(sketches).select(
        "region", "record_day", *estimates
    )


def stratified_sample(
    masked_records: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample uniformly without replacement from each region and day, and add ``stratum_size``.

    Sampling runs on ids only, and the sampled ids are then joined back to the full records.
    """
    stratum_cols = ["region", "day"]
    ids = patients.deduplicate_records(
        masked_records, "region", to_date("recorded_at").alias("day")
    )
    stratum_sizes = ids.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    sampled_ids = top_n_per_key(
        ids,
        stratum_cols,
        [draw(seed, "sample", col("record_id")), "record_id"],
        per_stratum,
    )
    sample_with_sizes = sampled_ids.join(stratum_sizes, stratum_cols).select(
        "record_id", "stratum_size"
    )
    return lookup_join(
        masked_records.select(*patients.MASKED_COLUMNS),
        sample_with_sizes,
        ["record_id"],
        "inner",
    ).distinct()
