"""Measure how well a disease can be predicted from the location fields left visible after masking.

The model shrinks the disease distribution of each (city, postcode) class towards the city distribution, and that
towards the global distribution. Prior weights are selected by leave-one-out likelihood on the training counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    zip_with,
)

from veilflow import patients
from veilflow.operators.joins import make_hot_key_finder, lookup_join
from veilflow.operators.records import filter_in_list
from veilflow.storage.workspace import materialize, materialize_with_stats

log = logging.getLogger(__name__)

_DISEASES = sorted(patients.COMMON_DISEASES)

# Candidate prior weights, as pseudocounts of patients following the parent level's distribution.
_PRIOR_WEIGHTS = [1.0, 4.0, 16.0, 64.0, 256.0, 1024.0]


@dataclass(frozen=True)
class DiseasePredictions:
    rows: DataFrame
    accuracy: float | None
    commonest_disease_accuracy: float | None


def predict_diseases(
    patients_df: DataFrame, holdout_modulus: int = 5
) -> DiseasePredictions:
    """Train on patients with a common disease, and predict the disease and ``confidence`` for a holdout set."""
    eligible_df = materialize(filter_in_list(patients_df, "disease", _DISEASES))
    is_held_out = col("patient_id") % holdout_modulus == 0

    totals = Observation()
    disease_counts = array(
        *(count_if(col("disease") == disease) for disease in _DISEASES)
    )
    by_class = (
        eligible_df.where(~is_held_out)
        .groupBy("city", "post_code")
        .agg(disease_counts.alias("in_class"))
    )
    class_counts = materialize_with_stats(
        by_class.observe(totals, _sum_elementwise("in_class").alias("counts"))
    )
    city_counts = materialize_with_stats(
        class_counts.rows.groupBy("city").agg(
            _sum_elementwise("in_class").alias("in_city")
        )
    )
    counts = list(totals.get["counts"])
    global_prior = lit([(n + 1) / (sum(counts) + len(counts)) for n in counts])

    city_weight, class_weight = _select_prior_weights(
        lookup_join(class_counts.rows, city_counts, ["city"], nulls_match=True),
        global_prior,
    )
    holdout_df = lookup_join(
        eligible_df.where(is_held_out), city_counts, ["city"], nulls_match=True
    )
    probs, metrics = col("shares"), Observation()
    predictions_df = (
        lookup_join(
            holdout_df,
            class_counts,
            ["city", "post_code"],
            nulls_match=True,
            find_hot=make_hot_key_finder(eligible_df),
        )
        .withColumn(
            "shares",
            _shrink_to_prior(
                "in_class",
                class_weight,
                _shrink_to_prior("in_city", city_weight, global_prior),
            ),
        )
        .select(
            "patient_id",
            "disease",
            lit(_DISEASES)[array_position(probs, array_max(probs)) - 1].alias(
                "predicted_disease"
            ),
            greatest(array_max(probs), lit(1 / len(_DISEASES))).alias("confidence"),
        )
        .observe(
            metrics,
            _disease_share(col("predicted_disease")).alias("accuracy"),
            _disease_share(lit(_DISEASES[counts.index(max(counts))])).alias(
                "commonest_disease_accuracy"
            ),
        )
    )
    result = DiseasePredictions(materialize(predictions_df), **metrics.get)
    log.info(
        "Held-out accuracy %(accuracy)s; by the commonest disease %(commonest_disease_accuracy)s",
        metrics.get,
    )
    return result


def _select_prior_weights(
    counts_df: DataFrame, global_prior: Column
) -> tuple[float, float]:
    """Return the city and class prior weights that maximize the leave-one-out likelihood of the training data."""
    n, index = col("n"), col("index")
    city_weight = col("city_weight")
    class_weight = col("class_weight")
    city_prob = (col("in_city")[index] - 1 + city_weight * global_prior[index]) / (
        col("city_size") - 1 + city_weight
    )
    class_prob = (n - 1 + class_weight * city_prob) / (
        col("class_size") - 1 + class_weight
    )
    best = (
        counts_df.withColumns(
            {
                "city_size": _total_count("in_city"),
                "class_size": _total_count("in_class"),
            }
        )
        .select("*", posexplode("in_class").alias("index", "n"))
        .where(n > 0)
        .withColumn("city_weight", explode(lit(_PRIOR_WEIGHTS)))
        .withColumn("class_weight", explode(lit(_PRIOR_WEIGHTS)))
        .groupBy(city_weight, class_weight)
        # Decimal sums are order-independent, so the selected weights don't depend on partitioning.
        .agg(F.sum((n * F.log(class_prob)).cast("decimal(24,8)")).alias("likelihood"))
        .orderBy(desc("likelihood"), city_weight, class_weight.desc())
        .first()
    )
    return (
        (best.city_weight, best.class_weight)
        if best
        else (_PRIOR_WEIGHTS[0], _PRIOR_WEIGHTS[-1])
    )


def _shrink_to_prior(counts_col: str, weight: float, prior: Column) -> Column:
    smoothed = zip_with(
        counts_col,
        prior,
        lambda n, prob: (n + weight * prob) / (_total_count(counts_col) + weight),
    )
    return coalesce(smoothed, prior)


def _total_count(counts_col: str) -> Column:
    return sum(col(counts_col)[index] for index in range(len(_DISEASES)))


def _sum_elementwise(counts_col: str) -> Column:
    return array(
        *(
            coalesce(F.sum(col(counts_col)[index]), lit(0))
            for index in range(len(_DISEASES))
        )
    )


def _disease_share(disease: Column) -> Column:
    return avg((col("disease") == disease).cast("double"))
