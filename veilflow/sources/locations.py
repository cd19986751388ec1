"""Fetch postcode lookup responses (``lookup_id``, ``status`` and ``body``) and parse them into locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now
from pyspark.sql.types import DoubleType, StringType

from veilflow.functions.times import to_utc
from veilflow.operators.records import extract_json_paths, filter_in_list
from veilflow.sources.remote import with_responses
from veilflow.sources.transports import RequestSender, Transport

ELIGIBLE_COUNTRIES = ("England", "Wales")

# Maps each output column to its JSON path in the response body and its data type.
_LOCATION_JSON_PATHS = {
    "country": ("result.country", StringType()),
    "city": ("result.admin_district", StringType()),
    "post_code": ("result.postcode", StringType()),
}
_COORDINATE_JSON_PATHS = {
    "latitude": ("result.latitude", DoubleType()),
    "longitude": ("result.longitude", DoubleType()),
}


def request_lookups(
    spark: SparkSession, url: str, n: int, transport: Transport, connections: int = 4
) -> DataFrame:
    """Request ``n`` random postcodes. The responses are non-deterministic, so materialize them once."""
    lookups_df = spark.range(1, n + 1).select(
        col("id").alias("lookup_id"), to_utc(now()).alias("asked_at")
    )
    return with_responses(
        lookups_df, RequestSender(transport, "GET", {}, connections), lit(url)
    )


def parse_locations(
    responses_df: DataFrame, with_coordinates: bool = False
) -> DataFrame:
    """Parse country, city and postcode from each HTTP 200 response. Malformed bodies yield nulls.

    If ``with_coordinates`` is set, coordinates that are neither numeric nor null also make a body malformed.
    """
    successful_df = responses_df.where(col("status") == 200).select("lookup_id", "body")
    return extract_json_paths(
        successful_df,
        "body",
        (
            _LOCATION_JSON_PATHS | _COORDINATE_JSON_PATHS
            if with_coordinates
            else _LOCATION_JSON_PATHS
        ),
    )


def parse_eligible_locations(
    responses_df: DataFrame, with_coordinates: bool = False
) -> DataFrame:
    """Parse locations and filter to England and Wales. Duplicates are preserved."""
    return filter_in_list(
        parse_locations(responses_df, with_coordinates), "country", ELIGIBLE_COUNTRIES
    )
