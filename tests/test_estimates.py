"""Check that approximate aggregates stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, when

from tests import plain_python as plain
from tests.helpers import read_table_rows
from veilflow.quality.fields import estimate_distinct_patients, find_frequent_values
from veilflow.queries import quality


def test_approx_distinct_patients(spark, data_dir):
    patient_ids = defaultdict(set)
    for row in plain.masked(read_table_rows(data_dir, "patient_records")):
        patient_ids[row["region"], row["recorded_at"].date()].add(row["patient_id"])

    result = quality.approx_distinct_patients(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(patient_ids)
    for region, day, *estimates in result:
        for n_days, estimate in zip((1, 7, 366), estimates):
            exact = len(
                set().union(
                    *(
                        patient_ids.get((region, day - timedelta(lag)), ())
                        for lag in range(n_days)
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_high_cardinality_estimates_are_accurate_and_order_independent(spark):
    def estimate(ids_df):
        df = ids_df.selectExpr(
            "id AS patient_id",
            "'North' AS region",
            "timestamp_ntz '2025-05-01' AS recorded_at",
        )
        return estimate_distinct_patients(df).first()[2:]

    baseline = estimate(spark.range(200_000, numPartitions=1))
    assert (
        baseline
        == estimate(spark.range(199_999, -1, -1, 1))
        == estimate(spark.range(200_000, numPartitions=7))
    )
    assert all(abs(value - 200_000) <= 10_000 for value in baseline)


def test_approx_message_sizes(spark, data_dir):
    sizes_by_day = defaultdict(list)
    for row in read_table_rows(data_dir, "topic_messages"):
        if row["value"] is not None:
            sizes_by_day[row["sent_at"].date()].append(len(row["value"]))

    result = quality.approx_message_sizes(spark, data_dir).collect()
    assert sorted(row[:4] for row in result) == sorted(
        (day, len(sizes), sum(sizes), max(sizes)) for day, sizes in sizes_by_day.items()
    )
    for row in result:
        sizes = sizes_by_day[row.sent_day]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            assert estimate in sizes
            assert (
                sum(size < estimate for size in sizes) / len(sizes) <= quantile + 0.002
            )
            assert (
                sum(size <= estimate for size in sizes) / len(sizes) >= quantile - 0.002
            )


def test_approx_frequent_values(spark, data_dir):
    records = read_table_rows(data_dir, "patient_records")
    exact = Counter(
        (column, str(row[column]))
        for row in records
        for column in ("patient_id", "city", "post_code")
        if row[column] is not None
    )

    estimates = {
        row[:2]: row.estimated_rows
        for row in quality.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        value for value, count in exact.items() if count >= 0.005 * len(records)
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact[value] >= 0.004 * len(records)
        assert abs(estimate - exact[value]) <= 0.001 * len(records)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 50, "just frequent")
        .when(bucket < 89, "just too rare")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(1_000_000, numPartitions=20).select(value.alias("value"))
    ((_, frequent_value, estimate),) = find_frequent_values(df, ["value"]).collect()
    assert frequent_value == "just frequent" and abs(estimate - 5_000) <= 1_000
