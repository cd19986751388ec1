import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import row_multiset
from tests.llm import plain_python as plain
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from veilflow.storage.workspace import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, texts: list[tuple], benchmark_texts: list[str]) -> str:
    rows = [
        (doc_id, text, "latin" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_conflicting_columns(make_df(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_block = generate_text(10, 12 * 20)
    benchmark_text = generate_text(11, 30, per_line=30)
    original = generate_text(12, 48, per_line=48)
    clean_rows = [
        (1, generate_text(21, 20_000)),
        (2, f"{generate_text(22, 60)}\n{shared_block}"),
        (5, original),
        (None, generate_text(25, 30)),
    ]
    texts = [
        *clean_rows,
        (3, f"{shared_block}\n{generate_text(23, 200)}"),
        (4, clean_rows[1][1]),
        *(
            (doc_id, f"{generate_text(doc_id, 200)}\n{shared_block}")
            for doc_id in (30, 31, 32)
        ),
        (5, original),
        (6, original + " again"),
        (7, f"{generate_text(24, 100)} {benchmark_text}"),
        (8, "404 !!!"),
        (9, None),
    ]
    folder = write_tables(spark, tmp_path, texts, [benchmark_text])
    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), dropped_ids in zip(
        filters, [(8, 9), (), (4, 5, 6), (7,)], strict=True
    ):
        ids_before, docs = row_multiset(docs.select("doc_id")), materialize(
            stage(spark, docs, folder)
        )
        assert docs.dtypes == source_df.dtypes and ids_before - row_multiset(
            docs.select("doc_id")
        ) == row_multiset(zip(dropped_ids)), name
    assert_conflicting_columns_preserved(docs)

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [(doc_id, rows_by_id[doc_id].text) for doc_id, _ in clean_rows] == clean_rows
    assert (
        rows_by_id[3].n_chars
        == len(rows_by_id[3].text)
        < len(generate_text(23, 200)) + len(shared_block) / 2
    )
    expected_token_counts = row_multiset(
        (doc_id, len(plain.token_ids("byte_bpe_50k.json", row.text)) + 1)
        for doc_id, row in rows_by_id.items()
    )
    for pieces in (pack(spark, docs, folder), corpus_pipeline.run(spark, folder)):
        assert (
            row_multiset(pieces.groupBy("doc_id").agg(F.sum("length")))
            == expected_token_counts
        )


def test_duplicate_text_is_removed_at_line_or_document_level(spark):
    def make_line(seed, n_words):
        return generate_text(seed, n_words, per_line=n_words)

    licence = make_line(1, 600)
    expected_text_by_doc = {
        # The first pair shares 148 of 200 shingles; the second shares exactly 75% of 2,000.
        (
            1,
            f"{make_line(2, 152)}\n{make_line(3, 26)}",
        ): f"{make_line(2, 152)}\n{make_line(3, 26)}",
        (2, f"{make_line(2, 152)}\n{make_line(4, 26)}"): make_line(4, 26),
        (
            3,
            f"{make_line(5, 1504)}\n{make_line(6, 250)}",
        ): f"{make_line(5, 1504)}\n{make_line(6, 250)}",
        (4, f"{make_line(5, 1504)}\n{make_line(7, 250)}"): None,
        # Documents 6 and 7 are no longer near-duplicates once the licence is removed.
        (5, f"{licence}\n{make_line(8, 600)}"): f"{licence}\n{make_line(8, 600)}",
        (
            6,
            f"{licence}\n{make_line(9, 60)}\n{make_line(10, 30)}",
        ): f"{make_line(9, 60)}\n{make_line(10, 30)}",
        (7, f"{licence}\n{make_line(9, 60)}\n{make_line(11, 30)}"): make_line(11, 30),
        # Near-duplicates with the same doc_id are both retained, and either may keep the shared line.
        (8, f"{make_line(12, 200)}\none"): "one",
        (8, f"{make_line(12, 200)}\ntwo"): "two",
    }
    line_deduplicated_df = materialize(
        corpus_pipeline.remove_repeated_lines(
            spark, make_df(spark, expected_text_by_doc), ""
        )
    )
    deduplicated_rows = corpus_pipeline.keep_one_of_each_group(
        spark, line_deduplicated_df, ""
    ).collect()
    assert sum(make_line(12, 200) in text for _, text in deduplicated_rows) == 1
    expected = [
        (doc_id, expected_text)
        for (doc_id, _), expected_text in expected_text_by_doc.items()
        if expected_text
    ]
    assert row_multiset(
        (doc_id, text.removeprefix(f"{make_line(12, 200)}\n"))
        for doc_id, text in deduplicated_rows
    ) == row_multiset(expected)


@pytest.mark.parametrize("texts", [[], [(None, None)]])
def test_empty_or_null_input_returns_no_pieces(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts, [])).collect()
        == []
    )
