"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

DATA contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is materialized as Parquet in the
shared directory and read back by the next, so losing an executor only requires recomputing its partitions of one stage.

Nulls, duplicate rows and empty tables are handled as documented by each stage's operator. Every stage except the last
preserves its input columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from veilflow.llm.corpus import read_table, restore_columns, row_struct
from veilflow.llm.decontamination import drop_contaminated
from veilflow.llm.language import drop_unidentified, train_language_model
from veilflow.llm.line_chunks import remove_repeated_chunks
from veilflow.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from veilflow.llm.queries import packed_pieces, piece_digests
from veilflow.session import build_session
from veilflow.storage.workspace import materialize_with_cleanup

# Reuse the near-duplicate threshold so that only documents the next stage drops can keep their repeated lines.
REVISION_PERCENT = SimilarityConfig().min_percent


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents it cannot confidently classify.

    Documents with no letters are always dropped. If no document has a ``lang`` label, the result is empty.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate blocks of lines across documents, keeping each block in the first document that contains it.

    Updates ``n_chars`` if present and drops documents left blank by the removal. Near duplicates keep the blocks they
    share with their original so that the next stage can still detect them and drop them entirely.
    """
    texts_df = docs.select("doc_id", "text", row_struct(docs).alias("row"))
    cleaned_df = remove_repeated_chunks(texts_df, revision_percent=REVISION_PERCENT)
    is_unchanged = col("n_removed_lines") == 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return restore_columns(
        cleaned_df.where(is_unchanged | col("text").rlike(r"\S")), column_updates
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a packed sequence."""
    return piece_digests(packed_pieces(docs))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is deleted once the next one's is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialize_with_cleanup(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(PIPELINE_STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
