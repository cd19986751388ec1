import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import row_multiset, read_table_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from veilflow.llm import queries
from veilflow.llm.line_chunks import ChunkingConfig, remove_repeated_chunks


def deduplicate_chunks_sequentially(docs: list[tuple[int, str]]) -> list[tuple]:
    """Reference implementation: scan documents in id order and keep only the first occurrence of each chunk."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        for start, count, _ in sorted(ChunkingConfig().chunks(text.encode())):
            content = tuple(lines[start : start + count])
            if content in seen:
                removed_indices.update(range(start, start + count))
            seen.add(content)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, cleaned_text, len(removed_indices), len(text) - len(cleaned_text))
        )
    return results


def make_docs_with_shared_blocks() -> list[tuple[int, str]]:
    rng = random.Random(1)
    blocks = [generate_text(-seed, 12 * seed) for seed in range(2, 12)]
    return [
        (
            doc_id,
            "\n".join(
                [
                    generate_text(doc_id, rng.randrange(60)),
                    *rng.choices(blocks, k=2),
                    f"own {doc_id}",
                ]
            ),
        )
        for doc_id in range(100, 200)
    ]


def test_sample_data_matches_sequential_deduplication(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert row_multiset(
        queries.deduplicated_line_chunks(spark, sample_dir)
    ) == row_multiset(deduplicate_chunks_sequentially(docs))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, as_if_huge):
    class ConstantHashConfig(ChunkingConfig):
        def chunks(self, text):
            return ((start, count, 0) for start, count, _ in super().chunks(text))

    docs = make_docs_with_shared_blocks()
    cleaned_rows = remove_repeated_chunks(
        make_df(spark, docs), ConstantHashConfig()
    ).collect()
    assert row_multiset(cleaned_rows) == row_multiset(
        deduplicate_chunks_sequentially(docs)
    )
    assert {line for row in cleaned_rows for line in row.text.split("\n")} == {
        line for _, text in docs for line in text.split("\n")
    }


def test_removes_duplicate_block_at_any_offset_and_keeps_surrounding_lines(spark):
    block = generate_text(1, 12 * 40)
    passage = generate_text(2, 51, per_line=51)
    footer = "All rights reserved by whoever made this up."
    docs = [
        (
            doc_id,
            "\n".join([generate_text(doc_id, 12 * doc_id), block, f"own {doc_id}"]),
        )
        for doc_id in range(3, 23)
    ]
    docs += [
        (
            doc_id,
            "\n".join([generate_text(doc_id, 30), passage, f"own {doc_id}", footer]),
        )
        for doc_id in (30, 31)
    ]
    cleaned_by_id = {
        row.doc_id: row
        for row in remove_repeated_chunks(make_df(spark, docs)).collect()
    }
    assert cleaned_by_id[3].n_removed_lines == cleaned_by_id[30].n_removed_lines == 0
    assert cleaned_by_id[31].text == "\n".join(
        [generate_text(31, 30), "own 31", footer]
    )
    for doc_id in range(4, 23):
        assert (
            cleaned_by_id[doc_id].text
            == f"{generate_text(doc_id, 12 * doc_id)}\nown {doc_id}"
        )


def test_removes_short_duplicate_blocks_without_chunk_boundaries(spark):
    def find_unsplit_block(n_lines, seeds):
        blocks = (generate_text(seed, 5 * n_lines, per_line=5) for seed in seeds)
        return next(
            block
            for block in blocks
            if not any(ChunkingConfig()._cuts_above(block.encode().split(b"\n")))
        )

    header = find_unsplit_block(2, range(100, 200))
    footer = find_unsplit_block(2, range(200, 300))
    two_lines = find_unsplit_block(2, range(300, 400))
    three_lines = find_unsplit_block(3, range(400, 500))
    docs = [
        (
            n,
            f"{header}\nfirst {n}\n{two_lines}\nsecond {n}\n{three_lines}\nthird {n}\n{footer}",
        )
        for n in range(12)
    ]
    expected = [
        docs[0],
        *((n, f"first {n}\nsecond {n}\nthird {n}") for n in range(1, 12)),
    ]
    assert row_multiset(
        remove_repeated_chunks(make_df(spark, docs)).select("doc_id", "text")
    ) == row_multiset(expected)


@given(
    st.integers(0, 10_000),
    st.integers(51, 120),
    st.integers(1, 60),
    st.sampled_from(["\n", "\n\n"]),
)
def test_duplicate_chunks_exactly_cover_shared_passage_for_any_line_wrapping(
    seed, n_words, per_line, line_break
):
    passage = generate_text(seed, n_words, per_line).replace("\n", line_break)
    first_doc, second_doc = (
        f"{generate_text(seed + offset, 30)}\n{passage}\n{generate_text(seed + offset + 1, 30)}"
        for offset in (1, 3)
    )
    seen_hashes = {
        chunk_hash for _, _, chunk_hash in ChunkingConfig().chunks(first_doc.encode())
    }
    duplicate_chunks = [
        (start, count)
        for start, count, chunk_hash in ChunkingConfig().chunks(second_doc.encode())
        if chunk_hash in seen_hashes
    ]
    covered_lines = {
        line
        for start, count in duplicate_chunks
        for line in second_doc.split("\n")[start : start + count]
    }
    assert covered_lines - {""} == set(passage.split(line_break))


@pytest.mark.parametrize("is_huge", [False, True])
def test_shared_chunks_are_kept_in_revisions_but_removed_from_quoting_documents(
    spark, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    footer = generate_text(1, 60)
    quote = generate_text(2, 54, per_line=27)
    body = generate_text(3, 600)
    article = f"{quote}\n{body}"
    cases = [
        (f"{generate_text(4, 200)}\n{footer}",) * 2,
        (f"{article}\n{footer}\n{quote}", article),
        (f"{article}\n{footer}\n{quote}", article),
        (f"{article}\nrevised\n{footer}", f"{article}\nrevised"),
        (
            f"{generate_text(5, 100)}\n{quote}\nindeed",
            f"{generate_text(5, 100)}\nindeed",
        ),
        (None, None),
    ]
    texts, expected_texts = zip(*cases)
    cleaned_df = remove_repeated_chunks(
        make_df(spark, enumerate(texts)), revision_percent=70
    )
    assert row_multiset(cleaned_df.select("doc_id", "text")) == row_multiset(
        enumerate(expected_texts)
    )


def test_preserves_edge_case_rows_and_empties_later_duplicates(spark):
    duplicate_text = generate_text(9, 60)
    rows = [
        *make_edge_case_rows()[:-6],
        (300, duplicate_text),
        (300, duplicate_text),
        (None, None),
        (None, generate_text(8, 60)),
    ]
    cleaned_df = remove_repeated_chunks(
        with_conflicting_columns(
            make_df(
                spark,
                [
                    *rows,
                    (301, duplicate_text),
                    (301, duplicate_text),
                    (None, duplicate_text),
                ],
            )
        )
    )
    assert row_multiset(cleaned_df.select("doc_id", "text")) == row_multiset(
        [*rows, (301, ""), (301, ""), (None, "")]
    )
    assert_conflicting_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_df(spark, [])).collect() == []
