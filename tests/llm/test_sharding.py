import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, greatest, lit, when

from tests.helpers import row_multiset, read_table_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from veilflow.llm import queries
from veilflow.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert all(
        0 <= counts[shard] - len(rows) // n_shards <= 1 for shard in range(n_shards)
    )
    expected_positions = (
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    )
    assert row_multiset((row.shard, row.slot) for row in rows) == row_multiset(
        expected_positions
    )


def assert_same_source_distribution(subset: list, all_rows: list) -> None:
    subset_counts = Counter(row.source for row in subset)
    for source, count in Counter(row.source for row in all_rows).items():
        assert abs(subset_counts[source] - count * len(subset) / len(all_rows)) <= 2.5


def test_sample_shards_are_balanced_and_stratified(spark, sample_dir):
    rows = queries.stratified_shards(spark, sample_dir).collect()
    encoded_docs = (
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(sample_dir, "documents")
    )
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    )
    assert_balanced_and_contiguous(rows, 24)
    for shard in range(24):
        assert_same_source_distribution(
            [row for row in rows if row.shard == shard], rows
        )


@pytest.mark.parametrize("texts", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_written_shards_match_input_and_report(spark, tmp_path, monkeypatch, texts):
    make_df(spark, texts).withColumn("source", lit("web")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(queries, "new_folder", lambda *_: f"{tmp_path}/shards")
    report = queries.stratified_shards(spark, str(tmp_path)).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
    stored_rows = [
        (
            row["doc_id"],
            (row["text"] or "").encode(),
            int(file.parent.name.removeprefix("shard=")),
            row["slot"],
        )
        for file in tmp_path.glob("shards/shard=*/*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert row_multiset(row[:2] for row in stored_rows) == row_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in texts
    )
    assert row_multiset(report) == row_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text), *position)
        for doc_id, text, *position in stored_rows
    )


def test_slot_ranges_preserve_skewed_distribution_and_seed_determines_order(
    spark, as_if_huge
):
    source = when(col("id") < 1_500, "web").when(
        col("id") < 2_700, (col("id") % 3).cast("string")
    )
    docs = spark.range(3_001).select(col("id").alias("doc_id"), source.alias("source"))
    rows = assign_shards(docs, 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        assert_same_source_distribution(
            [row for row in rows if row.shard == shard and 100 <= row.slot < 150], rows
        )
    assert (
        row_multiset(rows)
        == row_multiset(assign_shards(docs.repartition(3), 7))
        != row_multiset(assign_shards(docs, 7, seed=1))
    )


def test_single_row_sources_are_distributed_across_all_shards(spark):
    docs = spark.range(2_000).select(
        col("id").alias("doc_id"), greatest("id", lit(999)).alias("source")
    )
    counts = (
        assign_shards(docs, 4).where("source > 999").groupBy("shard").count().collect()
    )
    assert len(counts) == 4 and all(200 < count < 300 for _, count in counts)


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(make_df(spark, make_edge_case_rows())).withColumns(
        {"source": col("doc_id") % 2, "slot": lit("old")}
    )
    write_shards(docs, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert row_multiset(written_df.select("doc_id", "text")) == row_multiset(
        make_edge_case_rows()
    )
    assert_balanced_and_contiguous(written_df.collect(), 3)
    assert_conflicting_columns_preserved(written_df)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(7))


def test_fewer_rows_than_shards(spark):
    for rows in ([], [(1, "a"), (1, "a")]):
        sharded_rows = assign_shards(
            make_df(spark, rows, "doc_id long, source string"), 24
        ).collect()
        assert len(sharded_rows) == len(rows)
        assert_balanced_and_contiguous(sharded_rows, 24)
