"""Convert conversations to training examples: one per reply, with all preceding turns as context.

A turn is rendered as ``<turn>role<text>content</turn>`` and a newline. Roles and texts are escaped by doubling
backslashes and inserting a backslash after each marker's ``<``. This leaves no markers, preventing turn injection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from veilflow.llm.corpus import sanitized_text
from veilflow.operators.skew import shuffle_partitions

TURN_START, TEXT_START, TURN_END = MARKERS = ("<turn>", "<text>", "</turn>")

_TURN_SUFFIX = TURN_END + "\n"
_EXAMPLES_PER_TASK = 16


def expand_replies(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Build one example per turn of ``trained_role``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, a zero-based ``example_no``, and the conversation's ``text`` up to and including the
    reply. The loss mask covers only the reply's content: code points ``[loss_start, loss_end)``. A conversation
    that doesn't end with a reply gets an extra row with its full text and ``trainable`` set to false, so the
    ``is_last`` row always contains every turn. Examples of long conversations are repartitioned across tasks.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces no examples. Other columns are ignored.
    """
    conversations = _render_conversations(turns, trained_role)
    is_long = size("cuts") > _EXAMPLES_PER_TASK
    chunks = (
        conversations.where(is_long)
        .withColumn(
            "first", explode(sequence(lit(1), size("cuts"), lit(_EXAMPLES_PER_TASK)))
        )
        .withColumn("cuts", F.slice("cuts", col("first"), _EXAMPLES_PER_TASK))
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "first")
    )
    examples = (
        conversations.where(~is_long)
        .unionByName(chunks.drop("first"))
        .select("conv_id", "text", inline("cuts"))
    )
    prefix = left("text", "end").alias("text")
    return examples.select(
        "conv_id",
        "example_no",
        prefix,
        "loss_start",
        "loss_end",
        "trainable",
        "is_last",
    )


def digest_examples(examples: DataFrame) -> DataFrame:
    """Aggregate examples into counts and checksums per ``conv_id``, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` cover the role and text of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover all trainable text in order. ``formatted_chars`` covers all examples.
    """
    turns = col("turns")
    transcript = array_join(
        transform(turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    parsed_df = examples.select(
        "conv_id",
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        struct("example_no", trainable_text().alias("text")).alias("reply"),
        length("text").alias("n_chars"),
    )
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max(array_size(turns)).cast("long").alias("n_turns"),
        F.max(sha2(transcript, 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        content = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(array_remove(split(text, _TURN_SUFFIX), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def escape(text: Column) -> Column:
    text = replace(text, lit("\\"), lit("\\\\"))
    for marker in MARKERS:
        text = replace(text, lit(marker), lit("<\\" + marker[1:]))
    return text


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _render_conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    """Compute each conversation's full ``text`` and example boundaries (``cuts``) with a single shuffle."""
    role = col("role")
    content = col("said")
    end = col("end")
    turn_window = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), role, "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trainable = role == trained_role
    rendered_turns = (
        turns.select(
            "conv_id",
            "turn",
            sanitized_text("role").alias("role"),
            sanitized_text().alias("text"),
        )
        .repartition("conv_id")
        .withColumn("said", escape(col("text")))
        .withColumn(
            "written",
            concat(
                lit(TURN_START),
                escape(role),
                lit(TEXT_START),
                content,
                lit(_TURN_SUFFIX),
            ),
        )
        .withColumns(
            {
                "end": F.sum(length("written")).over(cumulative_window).cast("int"),
                "example_no": F.sum(trainable.cast("int")).over(cumulative_window)
                - trainable.cast("int"),
                "is_last": lead(role).over(turn_window).isNull(),
            }
        )
    )
    loss_end = end - len(_TURN_SUFFIX)
    loss_start = loss_end - when(trainable, length(content)).otherwise(0)
    loss_cols = (
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        trainable.alias("trainable"),
    )
    boundary = when(
        trainable | col("is_last"), struct("example_no", end, *loss_cols, "is_last")
    )
    return rendered_turns.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct(end, "written")))["written"], ""
        ).alias("text"),
        sort_array(collect_list(boundary)).alias("cuts"),
    )
