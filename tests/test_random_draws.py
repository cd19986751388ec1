import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import desc

from tests import plain_python as plain
from tests.helpers import row_multiset, read_table_rows
from veilflow import patients
from veilflow.plans import synthetic
from veilflow.quality.fields import stratified_sample
from veilflow.queries import exchange, quality, steps
from veilflow.sources.dataset import Dataset


def assert_uniform_distribution(samples: list, population: list):
    observed = Counter(samples)
    weights = Counter(population)
    assert observed.keys() <= weights.keys()
    for value, weight in weights.items():
        expected = len(samples) * weight / len(population)
        assert abs(observed[value] - expected) <= 6 * math.sqrt(expected) + 6


@pytest.mark.parametrize(
    ("query", "per_lookup"),
    [(exchange.generate_patient_files, 10), (steps.generated_patients, 1)],
)
def test_generated_patients(spark, data_dir, query, per_lookup):
    responses = read_table_rows(data_dir, "location_responses")
    locations = [
        (result["city"], result["postcode"])
        for result in plain.eligible(responses).values()
    ]
    generated = query(spark, data_dir).collect()

    assert sorted(row.PatientId for row in generated) == list(
        range(1, per_lookup * len(responses) + 1)
    )
    assert all(row.PatientName for row in generated)
    assert_uniform_distribution(
        [(row.City, row.PostCode) for row in generated], locations
    )
    assert_uniform_distribution(
        [row.Disease for row in generated], plain.COMMON_DISEASES
    )
    city_disease_pairs = [
        (city, disease) for city, _ in locations for disease in plain.COMMON_DISEASES
    ]
    assert_uniform_distribution(
        [(row.City, row.Disease) for row in generated], city_disease_pairs
    )


def test_random_locations(spark, data_dir):
    lookups = plain.eligible(read_table_rows(data_dir, "location_responses"))
    records = plain.deduplicate_records(read_table_rows(data_dir, "patient_records"))
    relocated = exchange.assign_random_locations(spark, data_dir).collect()

    assert row_multiset(row[:3] for row in relocated) == row_multiset(
        (row["record_id"], row["patient_id"], row["disease"]) for row in records
    )
    assert all(
        row[4:] == (lookups[row.lookup_id]["city"], lookups[row.lookup_id]["postcode"])
        for row in relocated
    )
    assert_uniform_distribution([row.lookup_id for row in relocated], list(lookups))
    assert_uniform_distribution(
        [row.city for row in relocated], [result["city"] for result in lookups.values()]
    )


def test_stratified_sample(spark, data_dir):
    strata = defaultdict(list)
    records = plain.deduplicate_records(
        plain.masked(read_table_rows(data_dir, "patient_records"))
    )
    for row in sorted(records, key=lambda row: row["record_id"]):
        strata[row["region"], row["recorded_at"].date()].append(
            tuple(row[name] for name in patients.MASKED_COLUMNS)
        )

    sample = quality.review_sample(spark, data_dir).collect()
    assert len({row.record_id for row in sample}) == len(sample)
    assert Counter((row.region, row.recorded_at.date()) for row in sample) == {
        key: min(10, len(rows)) for key, rows in strata.items()
    }
    ranks = []
    for row in sample:
        stratum = strata[row.region, row.recorded_at.date()]
        assert row.stratum_size == len(stratum)
        ranks.append((stratum.index(row[:-1]) + 0.5) / len(stratum))
    assert not ranks or abs(mean(ranks) - 0.5) <= 2 / math.sqrt(len(ranks))


@pytest.mark.parametrize(
    "job",
    [
        lambda records_df, locations_df, seed: synthetic.generate_patients(
            locations_df, 200, seed
        ),
        synthetic.relocate,
        lambda records_df, locations_df, seed: stratified_sample(
            patients.masked(records_df), seed=seed
        ),
    ],
    ids=["generate", "relocate", "sample"],
)
def test_result_depends_on_seed_not_partitioning_or_row_order(spark, awkward_dir, job):
    inputs = Dataset(spark, awkward_dir).records(), exchange.eligible_locations(
        spark, awkward_dir
    )
    repartitioned_inputs = [
        df.repartition(5).sortWithinPartitions(desc("city")) for df in inputs
    ]
    assert (
        row_multiset(job(*inputs, 1))
        == row_multiset(job(*repartitioned_inputs, 1))
        != row_multiset(job(*inputs, 2))
    )


def test_sampling_requires_an_eligible_location(spark, awkward_dir, empty_dir):
    empty_locations_df = exchange.eligible_locations(spark, empty_dir)
    with pytest.raises(ValueError, match="eligible"):
        synthetic.generate_patients(empty_locations_df)
    with pytest.raises(ValueError, match="eligible"):
        synthetic.relocate(Dataset(spark, awkward_dir).records(), empty_locations_df)
