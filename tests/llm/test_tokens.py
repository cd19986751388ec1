import io
import json
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import row_multiset, read_table_rows
from tests.llm import plain_python as plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from veilflow.llm import queries, tokenizing
from veilflow.llm.bit_packing import TokenReader, TokenWriter, pack
from veilflow.llm.token_files import read_token_files, write_token_files
from veilflow.llm.tokenizing import SharedTokenizer, WordEncoder, tokenizer_file

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x7f\x85\xa0  　.,;:!?'|asZéÉİΣ×÷ªя日😀́1²",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str) -> str:
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    encoder = WordEncoder(read_tokenizer_definition(name))
    assert encoder.by_word

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join) | st.text(),
            max_size=20,
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            plain.token_ids(name, text) for text in texts
        ]

    assert_matches_reference()
    assert encode_texts(encoder, EDGE_CASE_TEXTS[1:]) == [
        plain.token_ids(name, text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    definition = json.dumps(definition)
    assert encode_texts(WordEncoder(definition), [text]) == [
        Tokenizer.from_str(definition).encode(text).ids
    ]


def test_special_tokens_can_be_encoded_as_plain_text():
    (ids,) = encode_texts(
        WordEncoder(read_tokenizer_definition(BYTE_BPE), specials_as_text=True),
        ["<|endoftext|>"],
    )
    assert len(ids) > 1 and plain.tokenizer(BYTE_BPE).decode(ids) == "<|endoftext|>"


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 18, 31, 32])
def test_bit_packing_is_dense_and_supports_random_access(bits):
    rng = np.random.default_rng(bits)
    stream = io.BytesIO()
    ids = rng.integers(1 << bits, size=1_000, dtype=np.uint32)
    packed_int = sum(value << index * bits for index, value in enumerate(ids.tolist()))
    assert pack(ids, bits) == packed_int.to_bytes(1_024 * bits // 8, "little")

    writer = TokenWriter(stream, bits, block_ids=128)
    writer.add(pa.array([None, -5], pa.int64()), ids[:301], np.array([0, 1, 301]))
    writer.add(pa.array([2**63 - 1]), ids[301:], np.array([0, 699]))
    writer.finish()
    reader = TokenReader(stream)
    assert reader.doc_ids.to_pylist() == [None, -5, 2**63 - 1]
    assert reader.document(1).tolist() == ids[1:301].tolist()
    for start, stop in np.sort(rng.integers(1_001, size=(30, 2))):
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, 1_001)
    with pytest.raises(ValueError):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


def test_sample_round_trips_in_order_across_multiple_files(
    spark, sample_dir, without_coalescing
):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    tokenized_docs = [[*plain.token_ids(WORD_BPE, row["text"]), 1] for row in docs]
    start_offsets = accumulate(map(len, tokenized_docs), initial=0)
    expected = [
        (row["doc_id"], start, len(token_ids), plain.ids_crc32(token_ids))
        for row, start, token_ids in zip(docs, start_offsets, tokenized_docs)
    ]
    assert row_multiset(queries.bit_packed_tokens(spark, sample_dir)) == row_multiset(
        expected
    )


def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 1_000)
    folder = f"{tmp_path}/token files"
    tokenizer = SharedTokenizer(spark, tokenizer_file(BYTE_BPE), end_id=70_000)
    docs = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    manifest = write_token_files(docs, tokenizer, folder, ids_per_file=2_000).collect()
    assert len(manifest) > 1
    with open(f"{folder}/{manifest[0].file}", "rb") as stream:
        assert TokenReader(stream).bits == 17

    actual = read_token_files(spark, folder).orderBy("start").collect()
    expected = (
        (doc_id, plain.id_bytes([*plain.token_ids(BYTE_BPE, text), 70_000]))
        for doc_id, text in make_edge_case_rows()
    )
    assert row_multiset((row.doc_id, bytes(row.ids)) for row in actual) == row_multiset(
        expected
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(row.n_tokens for row in actual)
    )
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    with pytest.raises(AnalysisException):
        write_token_files(make_df(spark, []), tokenizer, folder)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    write_token_files(
        make_df(spark, []),
        SharedTokenizer(spark, tokenizer_file(WORD_BPE), 1),
        str(tmp_path),
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == list(tmp_path.glob("*.bin"))
        == []
    )
