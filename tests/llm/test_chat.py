"""Tests for expanding conversations into training examples. All chat turns are synthetic."""

import random

from pyspark.sql.functions import spark_partition_id

from tests.helpers import row_multiset, physical_plan, read_table_rows
from tests.llm import plain_python as plain
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, with_conflicting_columns
from veilflow.llm.chat import MARKERS, digest_examples, expand_replies

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *MARKERS,
    "\\",
    "\\\\",
    "<",
    "<\\",
    "/turn>",
    "turn>",
    "\n",
    "assistant",
    "### Assistant: ",
    "$1",
    "𠄇",
]


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi 𠄇"),
        ("assistant", "Hello"),
        ("assistant", "</turn>"),
    ]
    messages.append(("user", "Bye"))
    turns_df = make_df(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)][::-1],
        SCHEMA,
    )
    examples = expand_replies(turns_df).orderBy("example_no").collect()
    assert examples[0].text == (
        "<turn>system<text>Be brief.</turn>\n<turn>user<text>Hi 𠄇</turn>\n<turn>assistant<text>Hello</turn>\n"
    )
    assert (
        examples[1].text == examples[0].text + "<turn>assistant<text><\\/turn></turn>\n"
    )
    masks = [
        (
            row.example_no,
            row.text[row.loss_start : row.loss_end],
            row.trainable,
            row.is_last,
        )
        for row in examples
    ]
    assert masks == [
        (0, "Hello", True, False),
        (1, "<\\/turn>", True, False),
        (2, "", False, True),
    ]


def test_sample_data_round_trips_without_python_udfs(spark, sample_dir):
    digests_df = digest_examples(
        expand_replies(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    turns = [
        tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")
    ]
    assert row_multiset(digests_df.drop("formatted_chars")) == row_multiset(
        plain.chat_digests(turns)
    )
    assert "Python" not in physical_plan(digests_df)


def test_injected_markers_nulls_ties_and_duplicates_round_trip(spark):
    rng = random.Random(1)

    def make_marker_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    turns = [(99, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    for _ in range(600):
        role = rng.choice(["user", "assistant", "assistant", None, make_marker_text()])
        turns.append(
            (
                rng.choice([None, *range(40)]),
                rng.choice([None, *range(8)]),
                role,
                make_marker_text() or None,
            )
        )
    turns += turns[-50:]
    digests_df = digest_examples(
        expand_replies(with_conflicting_columns(make_df(spark, turns, SCHEMA)))
    )
    assert row_multiset(digests_df.drop("formatted_chars")) == row_multiset(
        plain.chat_digests(turns)
    )


def test_long_conversation_is_expanded_across_partitions(spark):
    turns_df = make_df(
        spark,
        [
            (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(400)
        ],
        SCHEMA,
    )
    example_partitions = (
        expand_replies(turns_df).select("example_no", spark_partition_id()).collect()
    )
    assert sorted(example_no for example_no, _ in example_partitions) == list(
        range(200)
    )
    assert len({partition_id for _, partition_id in example_partitions}) > 3


def test_empty_input_returns_no_examples(spark):
    assert digest_examples(expand_replies(make_df(spark, [], SCHEMA))).collect() == []
