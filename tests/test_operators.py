"""Check that the scalable operators return the same results as their naive equivalents."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.helpers import (
    LARGE_TABLE_CONF,
    row_multiset,
    physical_plan,
    session_settings,
)
from tests.plain_python import edit_distance, label_connected_components
from veilflow.operators import ordering
from veilflow.operators.components import connected_components
from veilflow.operators.joins import (
    BROADCAST_BYTES_CONF,
    join_to_counts,
    lookup_join,
    micro_batch_join,
)
from veilflow.operators.latest import top_n_per_key
from veilflow.operators.mappings import resolve_root_labels
from veilflow.operators.ordering import OrderedGroups
from veilflow.operators.similarity import (
    deletion_stems,
    join_within_distance,
    one_edit_pairs,
    prefilter_similar_texts,
)
from veilflow.operators.skew import TASK_BYTES_CONF, find_hot_keys
from veilflow.storage.versioned import VersionedTable
from veilflow.storage.workspace import materialize_with_stats

WORDS = [
    "".join(letters)
    for length in range(5)
    for letters in itertools.product("aé𠄇", repeat=length)
]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 and the null key each hold a third of the rows."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 50 + 1)
    return spark.range(3_000, numPartitions=8).select(
        "id", key.alias("key"), (F.hash("id") % 1_000).alias("value")
    )


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_keys_are_detected_only_above_size_threshold(request, skewed):
    assert not find_hot_keys(skewed, ["key"])
    request.getfixturevalue("as_if_huge")
    assert row_multiset(
        skewed.where(find_hot_keys(skewed, ["key"]).matches()).select("key").distinct()
    ) == row_multiset([(0,), (None,)])


def test_small_lookup_is_broadcast(spark, skewed):
    plan = physical_plan(lookup_join(skewed, spark.range(10).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_join_matches_plain_join_without_broadcast(
    spark, skewed, as_if_huge, how, nulls_match
):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d"), (99, "e")], "key int, label string"
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    condition = (
        skewed.key.eqNullSafe(renamed_df.other)
        if nulls_match
        else skewed.key == renamed_df.other
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, nulls_match)
    assert "Broadcast" not in physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        skewed.join(renamed_df, condition, how).drop("other")
    )


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_huge, without_coalescing
):
    single_key_df = spark.range(4_000, numPartitions=8).select(
        (col("id") * 0).alias("key")
    )
    assert (
        largest_partition_share(
            lookup_join(single_key_df, spark.range(5).toDF("key"), ["key"])
        )
        <= 0.5
    )


@pytest.mark.parametrize("cut", ["hot keys", "ranges"])
def test_running_values_match_window_functions(skewed, as_if_huge, cut):
    value = col("value")

    def add_running_columns(groups):
        return groups.with_running(
            before=ordering.lag(value),
            after=ordering.lead(value),
            high=ordering.preceding_max(value),
            place=ordering.row_index(),
            size=ordering.group_size(),
        ).rows

    if cut == "ranges":
        running_df = add_running_columns(
            OrderedGroups.in_ranges(skewed, "key", ["id"], width=100)
        )
    else:
        running_df = ordering.apply_to_ordered_groups(
            skewed.union(skewed), "key", ["id"], add_running_columns, distinct=True
        )
    window = Window.partitionBy("key").orderBy("id")
    assert row_multiset(running_df) == row_multiset(
        skewed.select(
            "*",
            lag(value).over(window),
            lead(value).over(window),
            F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            row_number().over(window) - 1,
            count("*").over(Window.partitionBy("key")),
        )
    )


@pytest.mark.parametrize("n_rows, n_keys", [(2_000, 500), (12_000, 3_000), (12_000, 1)])
def test_ordering_scales_partition_count_with_input_size(
    spark, without_coalescing, n_rows, n_keys
):
    def add_row_index(groups):
        return groups.with_running(place=ordering.row_index()).rows

    df = spark.range(n_rows).withColumn("key", col("id") % n_keys)
    with session_settings(spark, {TASK_BYTES_CONF: "12000"}):
        indexed_df = ordering.apply_to_ordered_groups(df, "key", ["id"], add_row_index)
    assert row_multiset(indexed_df) == row_multiset(
        (row_id, row_id % n_keys, row_id // n_keys) for row_id in range(n_rows)
    )
    assert largest_partition_share(indexed_df.where("place >= 0")) <= (
        0.5 if n_keys == 1 else 750 / n_rows
    )


def test_duplicate_rows_are_split_into_blocks(spark, as_if_huge):
    duplicates_df = spark.range(4_000, numPartitions=8).select(
        (col("id") * 0).alias("key"), (col("id") * 0).alias("time")
    )
    groups = OrderedGroups.in_even_blocks(duplicates_df, "key", ["time"])
    assert max(row_multiset(groups.table).values()) <= 1_500
    assert row_multiset(
        groups.with_running(place=ordering.row_index()).rows.select("place")
    ) == row_multiset(zip(range(4_000)))


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    numberings = [
        dict(
            ordering.number_rows(
                materialize_with_stats(spark.range(-9_000, 9_000, 3, n_partitions)),
                "id",
                "number",
            ).rows.collect()
        )
        for n_partitions in (1, 7)
    ]
    assert numberings[0] == numberings[1]
    assert sorted(numberings[0].values()) == list(range(6_000))


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    plan = physical_plan(top_n_per_key(skewed, ["key"], ["id"], 10))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_one_edit_pairs_are_exactly_those_at_distance_one(spark):
    df = spark.createDataFrame(
        [(0, word) for word in WORDS] + [(1, "a"), (2, "aa")], "area int, word string"
    )
    actual = {
        frozenset((row.key, row.other_key))
        for row in one_edit_pairs(df, ["area"], "word").collect()
    }
    assert actual == {
        frozenset(pair)
        for pair in itertools.combinations(WORDS, 2)
        if edit_distance(*pair) == 1
    }


@pytest.mark.parametrize("largest_compared", [0, 1_000])
def test_small_and_large_group_strategies_return_same_pairs(
    spark, monkeypatch, largest_compared
):
    monkeypatch.setattr(
        "veilflow.operators.similarity._LARGEST_COMPARED_GROUP", largest_compared
    )
    long_word, longer_word = "é" * 24, "é" * 25
    edge_cases = [
        (0, None),
        (0, "a"),
        (None, "a"),
        (None, "b"),
        (1, long_word),
        (1, longer_word),
    ]
    df = spark.createDataFrame(
        [(0, word) for word in WORDS] + edge_cases, "area int, word string"
    )
    sorted_words = sorted(WORDS, key=lambda word: (len(word), word))
    expected = {
        (0, *pair)
        for pair in itertools.combinations(sorted_words, 2)
        if edit_distance(*pair) == 1
    }
    expected.add((1, long_word, hashlib.sha256(longer_word.encode()).hexdigest()))
    assert set(row_multiset(one_edit_pairs(df, ["area"], "word"))) == expected
    assert row_multiset(
        one_edit_pairs(df.distinct(), ["area"], "word")
    ) == row_multiset(expected)
    assert one_edit_pairs(df.limit(0), ["area"], "word").isEmpty()


def test_deletion_stems_are_generated_only_for_large_groups(spark, monkeypatch):
    stemmed_areas = []

    def deletion_stems_spy(df, text):
        stemmed_areas.extend(row.area for row in df.collect())
        return deletion_stems(df, text)

    monkeypatch.setattr(
        "veilflow.operators.similarity.deletion_stems", deletion_stems_spy
    )
    df = spark.range(1_000).selectExpr(
        "if(id < 200, 0, id div 10) AS area", "string(id) AS word"
    )
    assert one_edit_pairs(df, ["area"], "word").where("area > 0").count() == 80 * 45
    assert stemmed_areas == [0] * 200


def test_prefilter_keeps_both_texts_of_every_similar_pair(spark):
    words = ["abcdéfgh𠄇jk"[:length] for length in range(12)]
    similar_pairs = [
        (word, word[:position] + letter + word[position + 1 :])
        for word in words
        for position in range(len(word) + 1)
        for letter in ("", "x")
    ]
    expected = [
        (area, side, word)
        for area, pair in enumerate(similar_pairs)
        for side, word in enumerate(pair)
    ]
    df = spark.createDataFrame(
        [*expected, (-1, 0, "anna lee"), (-1, 1, "bert lee")],
        "area int, side int, word string",
    )
    assert row_multiset(prefilter_similar_texts(df, ["area"], "word")) == row_multiset(
        expected
    )


def test_prefilter_shuffles_unskewed_groups_once_and_scales_partition_count(spark):
    partition_counts = []
    for n_rows in (2_000, 6_000):
        df = spark.range(n_rows).selectExpr("id div 10 AS area", "string(id) AS word")
        with session_settings(
            spark,
            {TASK_BYTES_CONF: str(70_000 // spark.sparkContext.defaultParallelism)},
        ):
            filtered_df = prefilter_similar_texts(df, ["area"], "word")
        plan = physical_plan(filtered_df)
        assert (
            plan.count("Exchange") == 1
            and "Generate" not in plan[plan.index("Exchange") :]
        )
        partition_counts.append(filtered_df.rdd.getNumPartitions())
    assert partition_counts[1] >= 2 * partition_counts[0]


@pytest.mark.parametrize("settings", [{}, LARGE_TABLE_CONF])
def test_prefilter_keeps_same_rows_for_skewed_and_unskewed_groups(spark, settings):
    expected = [
        (area, word)
        for area in (0, 1, None)
        for word in ("anna lee", "anne lee", "", "a", None)
    ]
    unmatched_rows = [
        (area, chr(0x4E00 + offset) * 6) for area in (0, None) for offset in range(100)
    ]
    df = spark.createDataFrame(
        [*expected, *unmatched_rows, (2, "anna lee")], "area int, word string"
    )
    with session_settings(spark, settings):
        assert row_multiset(
            prefilter_similar_texts(df, ["area"], "word")
        ) == row_multiset(expected)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_join_within_distance_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    words = sorted(
        {
            *WORDS[:40],
            *("".join(rng.choices("ab𠄇", k=rng.randint(4, 9))) for _ in range(150)),
        }
    )
    df = spark.createDataFrame(zip(words), "word string")
    actual = set(
        row_multiset(
            join_within_distance(df, "word", df.toDF("choice"), "choice", limit)
        )
    )
    distances = (
        (*pair, edit_distance(*pair)) for pair in itertools.product(words, repeat=2)
    )
    assert actual == {triple for triple in distances if triple[2] <= limit}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(-60, 60)]
    star = [(1_000, node) for node in range(1_001, 1_060)]
    random_edges = [tuple(rng.sample(range(2_000, 2_150), 2)) for _ in range(90)]
    edges = chain + star + random_edges + star
    components_df = connected_components(
        spark.createDataFrame([*edges, (5_000, 5_000)], "a long, b long")
    ).rows
    min_node_df = components_df.select(
        "node", F.min("node").over(Window.partitionBy("component"))
    )
    assert row_multiset(min_node_df) == row_multiset(
        label_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_resolve_root_labels_handles_deep_hierarchy_and_flags_cycles(spark):
    chain = [(f"n{depth - 1}", f"n{depth}") for depth in range(1, 131)]
    cycle_with_tail = [(f"r{(i + 1) % 7}", f"r{i}") for i in range(7)] + [
        ("r0", "tail")
    ]
    entries = [
        (entry_id, *entry) for entry_id, entry in enumerate(chain + cycle_with_tail)
    ]
    roots_df = resolve_root_labels(
        spark.createDataFrame(
            entries, "entry_id long, list_label string, list_member string"
        )
    ).rows
    assert row_multiset(roots_df.where("is_top")) == row_multiset(
        (f"n{depth}", "n0", depth, True) for depth in range(1, 131)
    )
    assert roots_df.where("NOT is_top").count() == len(cycle_with_tail)


def test_join_to_counts_spreads_hot_key_across_partitions(
    spark, as_if_huge, without_coalescing
):
    df = spark.range(4_000, numPartitions=8).select(
        greatest(col("id") - 3_990, lit(0)).alias("key")
    )
    joined_df = join_to_counts(
        df, df.groupBy("key").count().where("count > 1"), ["key"], "inner"
    )
    assert row_multiset(joined_df) == {(0, 3_991): 3_991}
    assert largest_partition_share(joined_df) <= 0.5


def test_micro_batch_join_prunes_large_lookup_to_batch_keys(spark):
    lookup = materialize_with_stats(
        spark.range(100_000).select(col("id").alias("key"), (-col("id")).alias("value"))
    )
    batch_df = spark.createDataFrame(
        [(1, 7), (2, 7), (3, None), (4, -1)], "id long, key long"
    )
    with session_settings(spark, {BROADCAST_BYTES_CONF: "10000"}):
        joined_df, unmatched_df = (
            micro_batch_join(batch_df, lookup, "key", how) for how in ("left", "anti")
        )
    assert row_multiset(joined_df) == row_multiset(
        [(1, 7, -7), (2, 7, -7), (3, None, None), (4, -1, None)]
    )
    assert row_multiset(unmatched_df) == row_multiset([(3, None), (4, -1)])
    assert not set(joined_df.inputFiles()) & set(lookup.rows.inputFiles())
    assert "hashpartitioning" not in physical_plan(joined_df)


def test_semi_join_on_merged_table_is_pushed_below_shuffle(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"])
    for n_rows in (10_000, 3):
        table.merge(
            spark.range(n_rows).select(
                col("id").alias("key"), lit(n_rows).alias("value")
            )
        )
    plan = physical_plan(
        lookup_join(
            table.read(), spark.range(5).toDF("key"), ["key"], "semi", nulls_match=True
        )
    )
    assert plan.index("hashpartitioning") < plan.index("LeftSemi")
