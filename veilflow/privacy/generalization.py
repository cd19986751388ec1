"""Generalize locations to achieve k-anonymity. The input has one row per patient."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    left,
    lit,
    posexplode,
    struct,
    when,
)

from veilflow.operators.joins import make_hot_key_finder, lookup_join
from veilflow.storage.plain import replace_table
from veilflow.storage.workspace import (
    materialize,
    materialize_with_stats,
    scratch_scope,
)

log = logging.getLogger(__name__)

SUPPRESSED_VALUE = "*"

# Location columns retained at each generalization level, from most to least specific.
_RELEASE_LEVELS = (["region", "city", "post_code"], ["region", "city"], ["region"])


def compare_generalization_levels(current_patients: DataFrame, k: int = 5) -> DataFrame:
    """Compute the information ``loss`` for each pair of city and postcode levels, flagging the lowest as ``is_best``.

    Loss is the discernibility metric: a patient in an equivalence class of at least ``k`` costs the class size, and
    a suppressed one costs the total patient count. Levels are evaluated on pre-aggregated counts, not patient rows.
    """
    post_code = col("post_code")
    size = col("size")
    city_levels = array("city", "region", lit(SUPPRESSED_VALUE))
    postcode_levels = array(
        post_code,
        left(post_code, lit(3)),
        left(post_code, lit(2)),
        lit(SUPPRESSED_VALUE),
    )
    # Add a zero-size class so every pair of levels appears even when the input is empty.
    empty_class = current_patients.sparkSession.range(1, numPartitions=1).toDF("size")
    equivalence_classes = (
        current_patients.groupBy("city", "region", "post_code")
        .agg(count("*").alias("size"))
        .unionByName(empty_class, allowMissingColumns=True)
        .select("*", posexplode(city_levels).alias("city_level", "shown_city"))
        .select(
            "*", posexplode(postcode_levels).alias("postcode_level", "shown_postcode")
        )
        .groupBy("city_level", "postcode_level", "shown_city", "shown_postcode")
        .agg(F.sum(size).alias("size"))
    )
    n_suppressed = F.sum(when(size < k, size).otherwise(0))
    level_metrics = equivalence_classes.groupBy("city_level", "postcode_level").agg(
        count_if(size > 0).alias("n_classes"),
        n_suppressed.alias("n_suppressed"),
        (
            F.sum(when(size >= k, size * size).otherwise(0))
            + n_suppressed * F.sum(size)
        ).alias("loss"),
    )
    sort_key = struct("loss", "city_level", "postcode_level")
    summary = level_metrics.agg(
        collect_list(struct("*")).alias("options"), F.min(sort_key).alias("best")
    )
    return (
        summary.select("best", inline("options"))
        .withColumn("is_best", sort_key == col("best"))
        .drop("best")
    )


def write_release(current_patients: DataFrame, path: str, k: int = 5) -> int:
    """Write a release that is k-anonymous on location and return the number of suppressed patients.

    Patients in equivalence classes smaller than ``k`` are regrouped by region and city, then by region alone;
    ``release_round`` is the level at which a patient is released. Only the first round counts patient rows;
    later rounds sum the counts of the undersized classes.
    """
    with scratch_scope(current_patients.sparkSession):
        all_patients = materialize(current_patients)
        pending_df, assigned_df = all_patients.withColumn(
            "size", lit(1)
        ), all_patients.withColumn("release_round", lit(0))
        for level, quasi_identifiers in enumerate(_RELEASE_LEVELS):
            small_classes = materialize_with_stats(
                pending_df.groupBy(*quasi_identifiers)
                .agg(F.sum("size").alias("size"))
                .where(col("size") < k)
            )
            is_deferred = (col("release_round") == level) & col("size").isNotNull()
            assigned_df = lookup_join(
                assigned_df,
                small_classes,
                quasi_identifiers,
                nulls_match=True,
                find_hot=make_hot_key_finder(all_patients),
            )
            assigned_df = assigned_df.withColumn(
                "release_round", col("release_round") + is_deferred.cast("int")
            ).drop("size")
            pending_df = small_classes.rows

        level, suppression_metrics = col("release_round"), Observation()
        is_released = level < len(_RELEASE_LEVELS)
        observed_df = assigned_df.observe(
            suppression_metrics, count_if(~is_released).alias("patients")
        )
        release_df = observed_df.where(is_released).select(
            "patient_id",
            level,
            "region",
            when(level <= 1, col("city")).otherwise(SUPPRESSED_VALUE).alias("city"),
            when(level == 0, col("post_code"))
            .otherwise(SUPPRESSED_VALUE)
            .alias("post_code"),
            "disease",
        )
        replace_table(release_df, path)
    log.info(
        "Withheld %d patients from the release at %s",
        suppression_metrics.get["patients"],
        path,
    )
    return suppression_metrics.get["patients"]
