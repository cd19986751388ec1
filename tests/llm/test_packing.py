from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr

from tests.helpers import row_multiset, physical_plan, read_table_rows
from tests.llm import plain_python as plain
from tests.llm.made_up import make_df, make_edge_case_rows, with_conflicting_columns
from veilflow.llm import queries
from veilflow.llm.packing import (
    Piece,
    assemble_sequences,
    pack_harmonic_bins,
    pack_documents,
    piece_lengths,
)
from veilflow.llm.tokenizing import SharedTokenizer, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer(spark, tokenizer_file(VOCABULARY), end_id=0)


def expected_token_ids(text: str | None) -> list[int]:
    return [*plain.token_ids(VOCABULARY, text), 0]


def check_contiguous_lengths(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, int]:
    """Assert that the pieces of each document or sequence are contiguous, and return the total length of each."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] + piece.length for piece in group] == list(
            accumulate(piece.length for piece in group)
        )
    return {key: sum(piece.length for piece in group) for key, group in groups.items()}


def test_packs_all_sample_tokens_with_little_padding_and_no_shuffle(spark, sample_dir):
    ids_by_doc = {
        row["doc_id"]: expected_token_ids(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.packed_sequences(spark, sample_dir)
    pieces = result.collect()
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            plain.ids_crc32(token_ids[piece.start :][: piece.length]),
        )
    lengths = check_contiguous_lengths(pieces, "sequence_id", "offset").values()
    assert max(lengths) <= 1_024 and sum(lengths) > 0.99 * 1_024 * len(lengths)
    assert "Exchange" not in physical_plan(result)


def test_harmonic_bins_hold_fixed_piece_count_per_size_class():
    pieces = [
        Piece(0, 0, length, length, b"")
        for length in (40, 26, 60, 33, 50, 30, 34, 20, 33, 16, 9)
    ]
    bins = [
        [piece.length for piece in sequence]
        for sequence in pack_harmonic_bins(pieces, 100)
    ]
    assert bins == [[60], [40, 50], [26, 33, 30], [34, 33, 20, 9], [16]]


def test_splits_remainder_only_when_padding_exceeds_limit():
    assert piece_lengths(2_048 + 1_000, 1_024, 0.02) == [1_024, 1_024, 1_000]
    assert piece_lengths(700, 1_024, 0.02) == [512, 170, 18]
    assert piece_lengths(700, 1_024, 1.0) == [700]
    assert all(
        sum(piece_lengths(n_tokens, 64, 0.0)) == n_tokens for n_tokens in range(1, 300)
    )


def test_packs_and_assembles_edge_case_rows_regardless_of_input_order(spark, tokenizer):
    packed_df, packed_reversed_df = (
        pack_documents(
            with_conflicting_columns(make_df(spark, rows)).coalesce(1),
            tokenizer,
            capacity=100,
        )
        for rows in (make_edge_case_rows(), make_edge_case_rows()[::-1])
    )
    pieces = packed_df.collect()
    assert pieces == packed_reversed_df.collect()
    assert row_multiset(
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ) == row_multiset(
        (doc_id, len(expected_token_ids(text)))
        for doc_id, text in make_edge_case_rows()
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 100, pad_id=7).collect()
    }
    assert {
        key: row.n_tokens for key, row in sequences.items()
    } == check_contiguous_lengths(pieces, "sequence_id", "offset")
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == plain.id_bytes([7] * n_padding)


def test_sequence_ids_are_unique_across_partitions(spark, tokenizer):
    docs = spark.range(300, numPartitions=5).select(
        col("id").alias("doc_id"), expr("repeat('a ', id) AS text")
    )
    assert (
        max(
            check_contiguous_lengths(
                pack_documents(docs, tokenizer).collect(), "sequence_id", "offset"
            ).values()
        )
        <= 1_024
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert (
        assemble_sequences(pack_documents(make_df(spark, []), tokenizer)).collect()
        == []
    )
