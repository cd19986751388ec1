import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.helpers import row_multiset, physical_plan, read_table_rows
from tests.llm import plain_python as plain
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from veilflow.llm import queries
from veilflow.llm.repetition import score_repetition, measure_repetition


def assert_repetition_metrics(row, text: str | None) -> None:
    expected = plain.repetition_metrics(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_sample_metrics_match_reference_in_single_pass(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.repetition_coverage(spark, sample_dir)
    plan = physical_plan(result.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    rows = result.collect()
    assert row_multiset(row[:1] for row in rows) == row_multiset(zip(texts))
    for row in rows:
        assert_repetition_metrics(row, texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.exceeded is None)


def test_overlapping_repeats_are_counted_once_and_never_across_texts():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "é# ", "a\n", "\n"], k=rng.randrange(80)))
        for _ in range(300)
    ]
    for batch in (texts, [""], ["", " "], ["a"]):
        for text, row in zip(
            batch, measure_repetition(pa.array(batch)).to_pylist(), strict=True
        ):
            assert_repetition_metrics(row, text)


def test_flags_each_repetition_type(spark):
    clean_text = generate_text(1, 120)
    repeated_short_phrase = " ".join(
        f"{word} click here now" for word in generate_text(2, 20).split()
    )
    repeated_long_phrase = " ".join(
        f"{generate_text(seed, 11)} {generate_text(0, 6)}" for seed in range(3, 9)
    )
    expected_by_text = {
        clean_text: (False, None, True),
        generate_text(1, 19): (True, None, False),
        clean_text
        + "\nsubscribe-to-our-newsletter-today-and-never-miss-a-thing"
        * 7: (False, "dup_line_share", False),
        repeated_short_phrase: (False, "top_2gram_share", False),
        repeated_long_phrase: (False, "dup_5gram_share", False),
        f"{clean_text}\n{clean_text}": (True, "dup_line_share", False),
    }
    limits = {"dup_line_share": 0.2, "top_2gram_share": 0.2, "dup_5gram_share": 0.15}
    scored_rows = score_repetition(
        make_df(spark, enumerate(expected_by_text)), limits=limits
    ).collect()
    assert {
        row.text: (row.base_failed, row.exceeded, row.kept) for row in scored_rows
    } == expected_by_text


def test_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(make_df(spark, make_edge_case_rows())).withColumns(
        {"kept": lit(0), "N_Words": lit("")}
    )
    scored_df = score_repetition(docs)
    assert row_multiset(scored_df.select("doc_id", "text")) == row_multiset(
        make_edge_case_rows()
    )
    for row in scored_df.collect():
        assert_repetition_metrics(row, row.text)
        assert row.kept is (row.doc_id in (12, 100, 101, None) and row.text is not None)
    assert_conflicting_columns_preserved(scored_df)
    assert score_repetition(make_df(spark, [])).collect() == []
