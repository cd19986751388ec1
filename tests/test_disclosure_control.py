import itertools
import math
import random
from collections import Counter, defaultdict
from statistics import mean

from tests import plain_python as plain
from tests.helpers import row_multiset, read_table_rows
from veilflow import patients
from veilflow.privacy import statistics
from veilflow.queries import exchange, privacy
from veilflow.sources.dataset import Dataset


def true_table(cells: Counter) -> Counter:
    """Return the unsuppressed cell counts and totals, keyed by (grain, city, disease)."""
    table = Counter()
    for (city, disease), n in cells.items():
        table["city_disease", city, disease] += n
        table["city", city, None] += n
        table["disease", None, disease] += n
        table["total", None, None] += n
    return table


def has_alternative_solution(target: tuple, blanks: dict[tuple, int]) -> bool:
    """Return whether the target can differ in a table of positive counts with the same sums and published cells.

    Every cell appears in two sum constraints, and changing it by one violates both. The search looks for a
    cycle of compensating changes through the other suppressed cells.
    """

    def get_constraints(grain, city, disease):
        row = ("row", city) if "city" in grain else "row of totals"
        column = ("column", disease) if "disease" in grain else "column of totals"
        return (row, column) if grain in ("city_disease", "total") else (column, row)

    adjacency = defaultdict(set)
    for key, n in blanks.items():
        if key != target:
            src, dst = get_constraints(*key)
            adjacency[src].add(dst)
            adjacency[dst].update([src] * (n > 1))

    def has_path(start, end):
        visited, frontier = set(), {start}
        while frontier and end not in visited:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        return end in visited

    src, dst = get_constraints(*target)
    return has_path(dst, src) or (blanks[target] > 1 and has_path(src, dst))


def is_safe(blanks: dict[tuple, int]) -> bool:
    return all(
        has_alternative_solution(key, blanks) for key, n in blanks.items() if n < 5
    )


def assert_protected(result_df, data_dir) -> dict[tuple, int]:
    table = true_table(
        Counter(
            (row["city"], row["disease"])
            for row in plain.current(read_table_rows(data_dir, "patient_records"))
        )
    )
    rows = result_df.collect()
    assert row_multiset(row[:3] for row in rows) == row_multiset(table)
    assert all(
        row.n_patients is None or row.n_patients == table[row[:3]] >= 5 for row in rows
    )
    suppressed = {row[:3]: table[row[:3]] for row in rows if row.n_patients is None}
    assert is_safe(suppressed)
    return suppressed


def test_safety_check_detects_insufficient_suppression():
    table = true_table(
        Counter({("a", "x"): 2, ("a", "y"): 9, ("b", "x"): 9, ("b", "y"): 9})
    )
    cells = {key: n for key, n in table.items() if key[0] == "city_disease"}
    assert is_safe(cells)
    assert not is_safe(dict(list(cells.items())[:3]))
    # Two suppressed cells that sum to 2 must both be 1.
    assert not is_safe(
        cells | {("city_disease", "a", "x"): 1, ("city_disease", "a", "y"): 1}
    )


def test_small_counts_cannot_be_reconstructed(spark, data_dir):
    assert_protected(privacy.complementary_suppression(spark, data_dir), data_dir)


def compute_suppressed_cells(
    spark, tables: list[Counter], n_partitions: int = 1
) -> list[dict[tuple, int]]:
    """Return the suppressed cells and their true counts for each input table."""
    rows = [
        (table_id, *cell)
        for table_id, cells in enumerate(tables)
        for cell in cells.elements()
    ]
    current_df = spark.createDataFrame(
        rows, "number int, city string, disease string"
    ).repartition(n_partitions)
    suppressed = [{} for _ in tables]
    true_counts = list(map(true_table, tables))
    for row in (
        statistics.build_protected_table(current_df, by=["number"])
        .where("n_patients IS NULL")
        .collect()
    ):
        suppressed[row.number][row[1:4]] = true_counts[row.number][row[1:4]]
    return suppressed


def random_tables(
    n_tables: int, cities: str, diseases: str, counts: list[int]
) -> list[Counter]:
    rng = random.Random(1)
    pairs = list(itertools.product(cities, diseases))
    return [
        +Counter({pair: rng.choice(counts) for pair in pairs}) for _ in range(n_tables)
    ]


def test_sparse_tables_and_bridge_cells_are_protected_regardless_of_partitioning(
    spark, request
):
    # Two safe 2x2 blocks of suppressed cells, connected by a bridge cell that can be derived from their sums.
    bridged = Counter(
        dict.fromkeys(
            [
                *itertools.product("ab", "wx"),
                *itertools.product("cd", "yz"),
                ("b", "y"),
            ],
            3,
        )
    )
    tables = [bridged, *random_tables(30, "abcdef", "vwxyz", [0, 0, 0, 1, 1, 2, 9, 20])]
    suppressed = compute_suppressed_cells(spark, tables)
    assert all(map(is_safe, suppressed))
    request.getfixturevalue("without_coalescing")
    assert compute_suppressed_cells(spark, tables[:4], n_partitions=5) == suppressed[:4]


def test_secondary_suppression_is_close_to_brute_force_optimum(spark):
    tables = random_tables(40, "abcd", "xyz", [0, 1, 3, 6, 9, 20, 50])
    n_secondary = 0
    n_optimal = 0
    for table, suppressed in zip(
        map(true_table, tables), compute_suppressed_cells(spark, tables)
    ):
        assert is_safe(suppressed)
        primary = {key: n for key, n in table.items() if n < 5}
        eligible = [(key, n) for key, n in table.items() if n >= 5]
        candidates = (
            subset
            for size in range(len(eligible) + 1)
            for subset in itertools.combinations(eligible, size)
        )
        n_optimal += len(
            next(subset for subset in candidates if is_safe(primary | dict(subset)))
        )
        n_secondary += len(suppressed) - len(primary)
    assert n_secondary <= 1.15 * n_optimal


def test_adds_unit_scale_laplace_noise_to_every_public_cell(spark, data_dir):
    cities = {
        result["city"]
        for result in plain.eligible(
            read_table_rows(data_dir, "location_responses")
        ).values()
    } - {None}
    exact = Counter(
        (row["city"], row["disease"])
        for row in plain.current(read_table_rows(data_dir, "patient_records"))
    )

    release = privacy.noisy_disease_counts(spark, data_dir).collect()
    assert row_multiset(row[:2] for row in release) == row_multiset(
        itertools.product(cities, plain.COMMON_DISEASES)
    )
    errors = [row.noisy_count - exact[row[:2]] for row in release]
    if errors:
        assert max(map(abs, errors)) < 25
        assert abs(mean(map(abs, errors)) - 1) <= 6 / math.sqrt(len(errors))
        assert abs(mean(errors)) <= 9 / math.sqrt(len(errors))


def test_noise_is_sampled_once_per_release(spark, awkward_dir, tmp_path):
    current_df = patients.current(
        patients.filter_complete(Dataset(spark, awkward_dir).records()),
        "city",
        "disease",
    )
    locations_df = exchange.eligible_locations(spark, awkward_dir)
    first_release, rerun, second_release = (
        row_multiset(
            statistics.release_noisy_counts(
                current_df, locations_df, f"{tmp_path}/{name}"
            )
        )
        for name in "aab"
    )
    assert first_release == rerun != second_release
