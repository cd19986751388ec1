"""Predict missing cities from postcodes."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from veilflow import patients
from veilflow.functions import text
from veilflow.operators.joins import make_hot_key_finder, lookup_join
from veilflow.storage.workspace import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

log = logging.getLogger(__name__)

# A single record may have the wrong city, so a full-postcode prediction requires two records that agree.
_MIN_SUPPORT = {"full": 2, "outward": 1, "section": 1, "anywhere": 1}


@dataclass(frozen=True)
class CityPredictions:
    rows: DataFrame
    test_accuracy: float | None


def _postcode_features(post_code: Column) -> dict[str, Column]:
    """Return the postcode features by level, from most to least specific."""
    return {
        "full": text.null_if_empty(text.normalize_postcode(post_code)),
        "outward": text.outward_code(post_code),
        "section": substring_index(post_code, " ", 1),
        "anywhere": lit(""),
    }


def fit(training_df: DataFrame) -> MaterializedTable:
    """Find the most frequent city (``guess``) for each ``level`` and feature value (``clue``).

    Ties are broken by city name in ascending order.
    """
    features = [
        struct(lit(level), feature)
        for level, feature in _postcode_features(col("post_code")).items()
    ]
    counts_df = (
        training_df.groupBy("post_code", "city")
        .count()
        .select("city", "count", inline(array(*features)).alias("level", "clue"))
        .where(col("clue").isNotNull())
        .groupBy("level", "clue", "city")
        .agg(F.sum("count").alias("votes"))
    )
    top_city = min_by("city", struct(-col("votes"), "city"))
    return materialize_with_stats(
        counts_df.groupBy("level", "clue").agg(
            top_city.alias("guess"), F.max("votes").alias("support")
        )
    )


def predict(df: DataFrame, model: MaterializedTable) -> DataFrame:
    """Add ``predicted_city`` using the most specific postcode feature with enough support in the model."""
    result_df = df
    for level, feature in _postcode_features(col("post_code")).items():
        lookup = model.where(
            (col("level") == level) & (col("support") >= _MIN_SUPPORT[level]),
            "clue",
            "guess",
        )
        if level == "anywhere":
            result_df = result_df.withColumn(
                level, lookup.rows.agg(F.min("guess")).scalar()
            )
        else:
            hot_key_finder = make_hot_key_finder(df.withColumn("clue", feature))
            joined_df = lookup_join(
                result_df.withColumn("clue", feature),
                lookup,
                ["clue"],
                find_hot=hot_key_finder,
            )
            result_df = joined_df.withColumnRenamed("guess", level)
    return result_df.select(
        *df.columns, coalesce(*_MIN_SUPPORT).alias("predicted_city")
    )


def predict_missing_cities(
    records_df: DataFrame, holdout_modulus: int = 5
) -> CityPredictions:
    """Predict the city for records without one (``missing``) and for a holdout set (``test``)."""
    split_name = (
        when(coalesce("city", lit("")) == "", "missing")
        .when(col("record_id") % holdout_modulus == 0, "test")
        .otherwise("training")
    )
    split_df = patients.deduplicate_records(records_df, "post_code", "city").withColumn(
        "split_name", split_name
    )
    predictions_df = predict(
        split_df.where("split_name != 'training'"),
        fit(split_df.where("split_name = 'training'")),
    )
    metrics = Observation()
    is_correct = when(
        col("split_name") == "test",
        col("predicted_city").eqNullSafe(col("city")).cast("double"),
    )
    result_df = materialize(
        predictions_df.observe(metrics, avg(is_correct).alias("accuracy")).select(
            "record_id", "split_name", "predicted_city"
        )
    )
    log.info(
        "Accuracy of the predicted cities on test records: %s", metrics.get["accuracy"]
    )
    return CityPredictions(result_df, metrics.get["accuracy"])
