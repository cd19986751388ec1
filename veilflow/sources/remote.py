"""Send one request per row from the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from veilflow.session import register_pickle_by_value
from veilflow.sources.transports import RequestSender


def with_responses(
    df: DataFrame,
    sender: RequestSender,
    url: Column,
    request_id: Column | None = None,
    body: Column | None = None,
) -> DataFrame:
    """Add the response ``status`` and ``body`` to each row. Both are null if no response was received.

    The result is lazy and every action resends the requests, so materialize it before reuse.
    """
    register_pickle_by_value(RequestSender.__module__)
    request_cols = {"url": url, "request_id": request_id, "request_body": body}
    requests_df = df.withColumns(
        {name: lit(col).cast("string") for name, col in request_cols.items()}
    ).drop("body")
    schema = (
        StructType(list(df.drop("body").schema))
        .add("status", "integer")
        .add("body", "string")
    )
    return requests_df.mapInArrow(lambda batches: sender(batches), schema)
