"""Check the edit-distance queries against a brute-force pairwise comparison."""

import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from tests import plain_python as plain
from tests.helpers import row_multiset, read_table_rows
from veilflow.quality import identity
from veilflow.quality.identity import find_matching_blocks
from veilflow.queries import quality


def similar_pairs(records: list[dict]) -> dict[tuple[int, int], int]:
    identities_by_postcode = defaultdict(set)
    pairs = {}
    for row in records:
        postcode = plain.normalize_postcode(row["post_code"])
        name = plain.normalize_name(row["patient_name"])
        if row["patient_id"] is not None and postcode and name:
            identities_by_postcode[postcode].add((row["patient_id"], name))
    for identities in identities_by_postcode.values():
        for (low_id, name), (high_id, other_name) in itertools.combinations(
            sorted(identities), 2
        ):
            if (
                low_id != high_id
                and abs(len(name) - len(other_name)) <= 1
                and plain.edit_distance(name, other_name) <= 1
            ):
                pairs[low_id, high_id] = min(
                    int(name != other_name), pairs.get((low_id, high_id), 1)
                )
    return pairs


def test_similar_pairs(spark, data_dir, monkeypatch):
    monkeypatch.setattr("veilflow.quality.identity._IDS_PER_BLOCK", 2)
    expected = similar_pairs(read_table_rows(data_dir, "patient_records"))
    assert row_multiset(quality.similar_patient_pairs(spark, data_dir)) == row_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_duplicate_and_incomplete_records_add_no_pairs(spark):
    # All patient records are synthetic.
    similar = [
        (1, "Ada Example", "QA1 2BC"),
        (2, " ADA  example", "qa12bc"),
        (3, "Ida Example", "QA1-2BC"),
    ]
    edge_cases = [
        (3, "Idas Example", "QA1 2BC"),
        (None, "Ada Example", "QA1 2BC"),
        *(
            (patient_id, name, "QA1 2BC")
            for patient_id in (4, 5)
            for name in (None, "", " ")
        ),
        *(
            (patient_id, "Ada Example", postcode)
            for patient_id in (6, 7)
            for postcode in (None, "", "-")
        ),
    ]
    df = spark.createDataFrame(
        2 * similar + edge_cases,
        "patient_id long, patient_name string, post_code string",
    )
    assert row_multiset(identity.find_similar_pairs(df)) == row_multiset(
        [(1, 2, 0), (1, 3, 1), (2, 3, 1)]
    )


def test_pair_generation_for_skewed_name_is_distributed_across_tasks(spark):
    identities_df = spark.range(6_000).selectExpr(
        "id AS patient_id", "'QZ999ZZ' AS code", "'ada example' AS name"
    )
    blocks_by_partition = find_matching_blocks(identities_df).groupBy(
        spark_partition_id()
    )
    pair_counts = [
        count
        for _, count in blocks_by_partition.agg(
            F.sum(size("ids") * size("other_ids"))
        ).collect()
    ]
    assert (
        sum(pair_counts) >= 6_000 * 5_999 / 2
        and max(pair_counts) < sum(pair_counts) / 3
    )


def test_identity_clusters(spark, data_dir):
    records = read_table_rows(data_dir, "patient_records")
    cluster_by_id = plain.label_connected_components(
        {row["patient_id"] for row in records} - {None}, list(similar_pairs(records))
    )
    cluster_sizes = Counter(cluster_by_id.values())
    expected = (
        (patient_id, cluster, cluster_sizes[cluster])
        for patient_id, cluster in cluster_by_id.items()
    )
    assert row_multiset(
        quality.patient_identity_clusters(spark, data_dir)
    ) == row_multiset(expected)


def test_unmapped_cities(spark, data_dir):
    entries = [
        entry
        for entry in read_table_rows(data_dir, "region_lists")
        if entry["list_member"] is not None
    ]
    counts = Counter(
        row["city"]
        for row in plain.deduplicate_records(
            read_table_rows(data_dir, "patient_records")
        )
    )

    def find_closest_match(city: str) -> tuple:
        normalized_city = city.lower().strip(" ")
        candidates = [
            (
                plain.edit_distance(normalized_city, member),
                entry["entry_id"],
                entry["list_member"],
                entry["list_label"],
            )
            for entry in entries
            if abs(
                len(member := entry["list_member"].lower().strip(" "))
                - len(normalized_city)
            )
            <= 2
        ]
        distance, _, member, label = min(candidates, default=(3, 0, None, None))
        return (member, label, distance) if distance <= 2 else (None, None, None)

    unmapped = counts.keys() - {None, *(entry["list_member"] for entry in entries)}
    assert row_multiset(quality.unmapped_cities(spark, data_dir)) == row_multiset(
        (city, counts[city], *find_closest_match(city)) for city in unmapped
    )
