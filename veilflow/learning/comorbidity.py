"""Disease co-occurrence analysis."""

from __future__ import annotations

from collections.abc import Callable
from operator import gt, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from veilflow import patients
from veilflow.operators.joins import join_to_counts, lookup_join
from veilflow.storage.workspace import materialize, materialize_with_stats

_DISEASES_PER_BLOCK = 256


def disease_pairs(records_df: DataFrame, k: int = 5) -> DataFrame:
    """Return disease pairs shared by at least ``k`` patients, with ``lift`` and how often each was recorded first.

    To limit skew, the ``k - 1`` patients with the most diseases (hot keys, such as the placeholder id) are excluded
    from the self-join and added to the pair counts afterwards. No pair is lost: one shared by ``k`` patients always
    has at least one patient who was not excluded.
    """
    complete_df = patients.filter_complete(records_df).dropna(subset="disease")
    diagnoses_df = materialize(
        complete_df.groupBy("patient_id", "disease").agg(
            F.min("recorded_at").alias("since")
        )
    )
    frequent_diseases_df = (
        diagnoses_df.groupBy("disease").count().where(col("count") >= k)
    )
    filtered_df = materialize(
        join_to_counts(diagnoses_df, frequent_diseases_df, ["disease"], "semi")
    )
    diagnosis_counts_df = materialize(
        filtered_df.groupBy("patient_id").count().where("count > 1")
    )
    hot_patients = (
        diagnosis_counts_df.orderBy(desc("count"), "patient_id").limit(k - 1).collect()
    )
    is_hot_key = col("patient_id").isin([row.patient_id for row in hot_patients])

    hot_key_map = map_from_entries(
        collect_list(when(is_hot_key, struct("patient_id", "since")))
    )
    disease_stats = materialize_with_stats(
        filtered_df.groupBy("disease").agg(
            count("*").alias("n"), hot_key_map.alias("heavy")
        )
    )
    pairs_df = _count_pairs(
        join_to_counts(
            filtered_df.where(~is_hot_key), diagnosis_counts_df, ["patient_id"], "inner"
        )
    )
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in disease_stats.rows.columns}
        pairs_df = lookup_join(
            pairs_df, disease_stats.renamed(**renames), [renames["disease"]]
        )

    def add_hot_key_count(
        count_col: str, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        matches = map_values(
            map_zip_with(
                "heavy_a", "heavy_b", lambda _, ts_a, ts_b: predicate(ts_a, ts_b)
            )
        )
        return col(count_col) + size(F.filter(matches, lambda is_match: is_match))

    n_both = add_hot_key_count(
        "n_both", lambda ts_a, ts_b: ts_a.isNotNull() & ts_b.isNotNull()
    )
    n_patients = diagnoses_df.agg(count_distinct("patient_id")).scalar()
    return pairs_df.where(n_both >= k).select(
        "disease_a",
        "disease_b",
        "n_a",
        "n_b",
        n_both.alias("n_both"),
        (n_both / col("n_a") * n_patients / col("n_b")).alias("lift"),
        add_hot_key_count("n_a_first", lt).alias("n_a_first"),
        add_hot_key_count("n_b_first", gt).alias("n_b_first"),
    )


def _count_pairs(diagnoses_df: DataFrame) -> DataFrame:
    """Count patients per disease pair with a self-join.

    Patients with a large disease ``count`` are split into blocks to limit skew.
    """
    n_blocks = ceil(col("count") / _DISEASES_PER_BLOCK)

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return diagnoses_df.select(
            "patient_id",
            col("disease").alias(f"disease_{side}"),
            col("since").alias(f"since_{side}"),
            pmod(xxhash64("disease"), n_blocks).alias(f"block_{side}"),
            explode(sequence(lit(0), n_blocks - 1)).alias(f"block_{other_side}"),
        )

    return (
        build_join_side("a", "b")
        .join(
            build_join_side("b", "a").hint("merge"),
            ["patient_id", "block_a", "block_b"],
        )
        .where("disease_a < disease_b")
        .groupBy("disease_a", "disease_b")
        .agg(
            count("*").alias("n_both"),
            count_if(col("since_a") < col("since_b")).alias("n_a_first"),
            count_if(col("since_a") > col("since_b")).alias("n_b_first"),
        )
    )
