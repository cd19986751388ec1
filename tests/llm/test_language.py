"""Tests for language identification. The small corpora use synthetic languages, each defined by an alphabet."""

import random
import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import row_multiset, physical_plan, read_table_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from veilflow.llm import language, queries
from veilflow.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)

ALPHABETS = {"north": "abcdefghij", "south": "defghijklm", "east": "абвгдежз"}
SCHEMA = "text string, lang string"


def generate_language_text(lang: str, n_words: int, seed: int) -> str:
    return " ".join(words(random.Random(f"{lang}{seed}"), n_words, ALPHABETS[lang]))


def labelled_rows() -> list[tuple]:
    counts = {"north": 2_000, "south": 300, "east": 20}
    rows = [
        (generate_language_text(lang, 30, seed), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    return [*rows, (None, "void"), ("123", "digits"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(make_df(spark, labelled_rows(), SCHEMA)),
        sample_rows=900,
    )


def test_identifies_held_out_documents_in_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in labels
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out) > 0.98
    )
    assert mean(row.rejected for row in rows) < 0.01 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(spark, model):
    held_out_rows = [
        (generate_language_text(lang, 1, -seed), lang)
        for lang in ("north", "south")
        for seed in range(1, 1_500)
    ]
    rows = identify_language(make_df(spark, held_out_rows, SCHEMA), model).collect()
    accuracy = mean(row.lang_pred == row.lang for row in rows)
    assert mean(row.score for row in rows) == pytest.approx(accuracy, abs=0.04)
    assert (
        mean(row.lang_pred == row.lang for row in rows if row.rejected) < accuracy - 0.2
    )


def test_scores_full_text_and_rejects_unknown_script(spark, model):
    mixed_text = (
        generate_language_text("north", 3_000, 1)
        + " "
        + generate_language_text("south", 30_000, 1)
    )
    texts = [mixed_text, generate_language_text("east", 9, -1).upper(), "αβγ"]
    rows = (
        identify_language(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [None if row.rejected else row.lang_pred for row in rows] == [
        "south",
        "east",
        None,
    ]


def test_unambiguous_texts_are_accepted_despite_label_noise(spark):
    rows = [
        (generate_language_text(lang, 30, seed), lang)
        for lang in ALPHABETS
        for seed in range(200)
    ]
    noisy_rows = [
        (text, rows[i - 200][1] if i % 7 == 0 else lang)
        for i, (text, lang) in enumerate(rows)
    ]
    held_out_df = make_df(
        spark,
        [
            (generate_language_text(lang, 50, -seed), lang)
            for lang in ALPHABETS
            for seed in range(1, 30)
        ],
        SCHEMA,
    )
    assert row_multiset(
        drop_unidentified(
            held_out_df, train_language_model(make_df(spark, noisy_rows, SCHEMA))
        )
    ) == row_multiset(held_out_df)


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        make_df(spark, make_edge_case_rows())
    ).withColumn("score", lit("old"))
    predictions_df = identify_language(docs_df, model)
    rows = predictions_df.collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in ALPHABETS
            if has_letter
            else (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        )
    assert_conflicting_columns_preserved(predictions_df)

    accepted_df = drop_unidentified(docs_df, model)
    assert (
        accepted_df.dtypes == docs_df.dtypes
        and physical_plan(accepted_df).count("ArrowEvalPython") == 1
    )
    assert row_multiset(accepted_df.select("doc_id", "text")) == row_multiset(
        row[:2] for row in rows if not row.rejected
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(
    spark, model, as_if_huge
):
    shuffled_df = make_df(spark, labelled_rows()[::-1], SCHEMA).repartition(3)
    counts = row_multiset(
        (row.lang,) for row in language._sample_training_rows(shuffled_df, 300, seed=0)
    )
    assert (
        counts.total() <= 300
        and counts["east",] == 20
        and min(counts["north",], counts["south",]) > 70
    )
    assert np.array_equal(
        train_language_model(shuffled_df, sample_rows=900).embeddings, model.embeddings
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("abc", "north")], ("north", 1.0, False))],
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = train_language_model(make_df(spark, rows, SCHEMA))
    assert (
        identify_language(make_df(spark, [(1, "abc")]), model).first()[2:] == expected
    )
    assert identify_language(make_df(spark, []), model).collect() == []
