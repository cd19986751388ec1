import pytest
from pyspark.sql.functions import col, xxhash64

from tests.helpers import LARGE_TABLE_CONF, row_multiset, session_settings
from tests.llm.made_up import make_df, make_edge_case_rows, with_conflicting_columns
from veilflow.llm import corpus, screens
from veilflow.llm.corpus import DOCUMENT_KEY, join_by_document, with_document_key
from veilflow.storage.workspace import materialize_with_stats


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(20_000)
    matched_df, unmatched_df = (
        screens.prefilter_by_hash(df, keys_df, xxhash64("id"), how)
        for how in ("semi", "anti")
    )
    matched_ids = {row.id for row in matched_df.collect()}
    assert matched_ids >= set(range(20_000)) and len(matched_ids) < 20_200
    assert unmatched_df.count() == 200_000 - len(matched_ids)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_by_document_is_consistent_across_join_strategies(spark, monkeypatch, how):
    docs_df = with_document_key(
        with_conflicting_columns(
            make_df(
                spark,
                [
                    *make_edge_case_rows(),
                    *((doc_id, "plain") for doc_id in range(200, 300)),
                ],
            )
        )
    )
    keys_df = (
        docs_df.where("doc_id IS NULL OR doc_id % 4 = 0")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    findings = materialize_with_stats(
        keys_df.withColumn("finding", col("text_hash") % 7)
    )
    broadcast_rows = row_multiset(join_by_document(docs_df, findings, how))
    # A single-cell prefilter produces many false positives.
    monkeypatch.setattr(screens, "_CELLS", 1)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert row_multiset(join_by_document(docs_df, findings, how)) == broadcast_rows
        monkeypatch.setattr(corpus, "SCREEN_BITS", 0)
        assert row_multiset(join_by_document(docs_df, findings, how)) == broadcast_rows
