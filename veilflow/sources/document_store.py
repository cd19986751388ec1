"""Client for a remote JSON document store. Requests are sent from the executors."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, replace, url_encode, when
from pyspark.sql.types import VariantType

from veilflow.config import required, resolve_secret
from veilflow.functions.json_text import variant_as
from veilflow.operators.envelopes import RECORD_PATH
from veilflow.operators.records import extract_json_paths
from veilflow.sources.remote import with_responses
from veilflow.sources.transports import HttpTransport, RequestSender, Transport
from veilflow.storage.workspace import materialize_with_stats

# Store API: the access key header and the status codes of a successful POST.
_KEY_HEADER = "X-Master-Key"
_STORED_STATUSES = (200, 201)


@dataclass(frozen=True)
class DocumentStore:
    """Client that posts documents to ``url`` and fetches them from ``url/<id>/latest``.

    ``record_paths`` are the JSON paths to the records in a fetched document, and ``connections`` is the number
    of concurrent requests per task. ``fetch`` and ``post`` are lazy: every action on their result resends the
    requests, so write the result once and read it back. A retried task resends its POST requests with the
    same request IDs.
    """

    url: str
    access_key: str = field(default="", repr=False)
    transport: Transport = field(default_factory=HttpTransport)
    record_paths: tuple[str, ...] = (RECORD_PATH,)
    key_header: str = _KEY_HEADER
    connections: int = 8
    fetches_per_task: int = 2_000

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> DocumentStore:
        return cls(
            required(config, "url", "The document store"),
            resolve_secret(required(config, "access_key", "The document store")),
            HttpTransport(**_select_config_keys(config, "timeout_seconds", "retries")),
            tuple(config.get("record_paths", [RECORD_PATH])),
            **_select_config_keys(
                config, "key_header", "connections", "fetches_per_task"
            ),
        )

    def fetch(self, doc_ids_df: DataFrame) -> DataFrame:
        """Fetch the latest version of each distinct document, returning ``doc_id``, ``status`` and ``body``."""
        # IDs are much smaller than their documents, so derive the task count from row count rather than input size.
        materialized_ids = materialize_with_stats(
            doc_ids_df.select("doc_id").dropna().distinct()
        )
        n_cores = doc_ids_df.sparkSession.sparkContext.defaultParallelism
        requests_df = materialized_ids.rows.repartition(
            max(n_cores, math.ceil(materialized_ids.n_rows / self.fetches_per_task))
        )
        url = concat(
            lit(self.url.rstrip("/") + "/"), _url_encode(col("doc_id")), lit("/latest")
        )
        return with_responses(requests_df, self._sender("GET", {}), url)

    def post(self, rows: DataFrame, request_id: Column) -> DataFrame:
        """Post each non-null ``body`` and replace it with the response ``status`` and the new ``doc_id``, if any."""
        body = col("body")
        sender = self._sender("POST", {"Content-Type": "application/json"})
        url = when(body.isNotNull(), self.url)
        responses_df = with_responses(
            rows, sender, url, _url_encode(request_id.cast("string")), body
        )
        receipts_df = extract_json_paths(
            responses_df, "body", {"doc_id": ("metadata.id", VariantType())}
        )
        doc_id = variant_as(col("doc_id"), "STRING", "string")
        return receipts_df.withColumn(
            "doc_id", when(col("status").isin(*_STORED_STATUSES), doc_id)
        )

    def _sender(self, method: str, headers: dict[str, str]) -> RequestSender:
        return RequestSender(
            self.transport,
            method,
            {self.key_header: self.access_key, **headers},
            self.connections,
        )


def _select_config_keys(config: Mapping[str, Any], *names: str) -> dict[str, Any]:
    return {name: config[name] for name in names if name in config}


def _url_encode(text: Column) -> Column:
    return replace(url_encode(text), lit("+"), lit("%20"))
