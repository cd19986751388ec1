import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_multiset, read_table_rows
from tests.llm import plain_python as plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from veilflow.llm import hyperminhash, near_duplicates, queries
from veilflow.llm.arrays import lengths_to_offsets
from veilflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = rng.choice(["the", *words(rng, 1)])
    return edited


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of clusters with and without their original, a chain, shared boilerplate, and borderline pairs."""
    rng, texts = random.Random(1), []
    for has_original in (True, False):
        original = words(rng, 120)
        texts += [original] * has_original + [
            apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(110)
        ]
    texts += [
        (chain := words(rng, 400))[:100],
        *(chain[start : start + 100] for start in range(10, 300, 10)),
    ]
    boilerplate = words(rng, 40)
    texts += [boilerplate + words(rng, rng.randint(1, 40)) for _ in range(150)]
    for n_shingles in (4, 8, 40, 400):
        for n_shared in (n_shingles * 3 // 4, n_shingles * 3 // 4 - 1):
            doc_words = words(rng, n_shingles + 4)
            texts += [doc_words, doc_words[: n_shared + 4]]
    texts = [
        *map(" ".join, texts),
        *[generate_text(7, 50)] * 200,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -50))


def collect_groups(docs, *args):
    return row_multiset(group_near_duplicates(docs, *args).drop("text_hash"))


def build_sketches(hash_sets: list[np.ndarray]) -> np.ndarray:
    return hyperminhash.compute_registers(
        np.concatenate(list(map(np.sort, hash_sets))),
        lengths_to_offsets(list(map(len, hash_sets))),
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert row_multiset(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == row_multiset(plain.near_duplicate_groups(docs))


def test_large_clusters_and_edge_cases_match_brute_force(spark):
    docs = make_near_duplicate_corpus()
    assert collect_groups(
        with_conflicting_columns(make_df(spark, docs))
    ) == row_multiset(plain.near_duplicate_groups(docs))


def test_small_tiles_and_shuffle_joins_match_brute_force(spark, as_if_huge):
    docs = make_near_duplicate_corpus()
    small_tile_config = SimilarityConfig(crowd=2, block_shingles=5_000)
    assert collect_groups(make_df(spark, docs), small_tile_config) == row_multiset(
        plain.near_duplicate_groups(docs)
    )


def test_large_clusters_and_boilerplate_mostly_skip_tiling(spark, monkeypatch):
    rng = random.Random(2)
    make_tiles = near_duplicates._tiles
    tiled_node_counts = []
    original = words(rng, 150)
    boilerplate = words(rng, 60)
    cluster = [
        original,
        *(apply_random_edits(rng, original, 1 + i % 3) for i in range(1_500)),
    ]
    texts = [*cluster, *(boilerplate + words(rng, 40) for _ in range(1_500))]

    def spy_on_tiles(*args):
        tiles = make_tiles(*args)
        tiled_node_counts.append(tiles.agg(F.sum(F.size("nodes"))).first()[0] or 0)
        return tiles

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    groups_df = group_near_duplicates(make_df(spark, enumerate(map(" ".join, texts))))
    assert groups_df.where("kept").count() == 1 + 1_500
    assert tiled_node_counts[0] < len(texts) / 10


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third, fourth = (generate_text(seed, 40) for seed in range(4))
    expected = [(1, first), (3, second), (3, third), (None, fourth), (8, None), (9, "")]
    rows = [
        *expected,
        (1, first),
        (2, first.upper()),
        (None, second),
        (4, third + " more"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows))
    )
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        expected
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError):
        SimilarityConfig(min_percent=40)


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 5 << 56 | 0b0001_1010000011 << 42
    registers = build_sketches(
        [np.array([min_hash, min_hash + (1 << 55)], dtype=np.uint64)]
    )[0]
    assert np.flatnonzero(registers).tolist() == [5]
    assert divmod(int(registers[5]), 1 << 10) == (3 + 1, 0b1010000011)


@pytest.mark.parametrize("size", [4, 40, 400, 4_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(size):
    rng, estimates = np.random.default_rng(size), []
    unions = rng.integers(2**64, size=(300, size), dtype=np.uint64)
    hash_sets = [
        hashes for union in unions for hashes in (union, union[: size * 3 // 4])
    ]
    registers = build_sketches(hash_sets)
    keys = hyperminhash.band_keys(registers)
    sketches = hyperminhash.Sketches(registers, np.array(list(map(len, hash_sets))))
    for i in range(0, len(hash_sets), 2):
        assert (keys[i] == keys[i + 1]).any() and not (keys[i] == keys[i - 1]).any()
        assert len(sketches.plausible(i, np.array([i + 1]), 0.75))
        estimates.append(sketches.similarity(i, np.array([i + 1]))[0])
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_bias_correction_matches_collision_rate_of_unrelated_sets():
    hash_sets = list(
        np.random.default_rng(0).integers(2**64, size=(200, 3_000), dtype=np.uint64)
    )
    registers = build_sketches(hash_sets)
    collision_rate = np.mean(
        [(registers[i] == registers[j]).mean() for i in range(200) for j in range(i)]
    )
    (self_similarity,), _ = hyperminhash.Sketches(
        registers, np.full(200, 3_000)
    ).similarity(0, np.array([0]))
    assert 1 - self_similarity == pytest.approx(collision_rate, rel=0.15)
