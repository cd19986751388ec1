"""Request transports for the document store and the postcode lookup. This module runs on the executors."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa

# Requests are processed in groups of this size to limit the response bodies a task holds in memory.
_GROUP_SIZE = 64


@dataclass(frozen=True)
class Request:
    """An HTTP request. ``content`` is the optional body, as text or UTF-8 bytes."""

    method: str
    url: str
    headers: Mapping[str, str] = field(repr=False)
    content: str | bytes | pa.Buffer | None = field(default=None, repr=False)

    @property
    def data(self) -> bytes | pa.Buffer | None:
        """The body as UTF-8 bytes, ready to send."""
        return (
            self.content.encode("utf-8")
            if isinstance(self.content, str)
            else self.content
        )

    @property
    def body(self) -> str | None:
        """The body as text, which takes up to four times the memory of ``data``."""
        return None if self.content is None else str(self.data, "utf-8")


@dataclass(frozen=True)
class Response:
    """An HTTP response. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = field(default=None, repr=False)


# Any picklable callable that maps a request to a response. It raises OSError if no response is received.
Transport = Callable[[Request], Response]

REQUEST_ID_HEADER = "Idempotency-Key"


class HttpTransport:
    """HTTP transport with a timeout and keep-alive. Only GET requests are retried, as they have no side effects."""

    def __init__(self, timeout_seconds: float = 30, retries: int = 2):
        self.timeout_seconds = timeout_seconds
        self.retries = retries
        self._threads = threading.local()

    def __reduce__(self):
        return type(self), (self.timeout_seconds, self.retries)

    def __call__(self, request: Request) -> Response:
        if not hasattr(self._threads, "session"):
            self._threads.session = self.open_session()
        # Disable redirects to avoid leaking the access key to another host.
        response = self._threads.session.request(
            request.method,
            request.url,
            headers=request.headers,
            data=None if request.content is None else bytes(request.data),
            timeout=self.timeout_seconds,
            allow_redirects=False,
        )
        return Response(
            response.status_code, response.content.decode("utf-8", "replace")
        )

    def open_session(self):
        import requests
        from requests.adapters import HTTPAdapter, Retry

        retry = Retry(
            total=self.retries,
            allowed_methods=["GET"],
            status_forcelist=[429, 502, 503, 504],
            backoff_factor=0.5,
            raise_on_status=False,
        )
        session = requests.Session()
        for scheme in ("http://", "https://"):
            session.mount(scheme, HTTPAdapter(max_retries=retry))
        return session


@dataclass(frozen=True)
class RequestSender:
    """Sends concurrent requests, one per row of each Arrow batch.

    The columns ``url``, ``request_id`` and ``request_body`` are replaced by ``status`` and ``body``. Rows
    with a null URL pass through without a request.
    """

    transport: Transport
    method: str
    headers: Mapping[str, str] = field(repr=False)
    connections: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_cols = ["url", "request_id", "request_body"]
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _GROUP_SIZE):
                    group = batch.slice(start, _GROUP_SIZE)
                    urls, request_ids, bodies = (group[name] for name in request_cols)
                    responses = list(
                        pool.map(
                            self._send,
                            urls.to_pylist(),
                            request_ids.to_pylist(),
                            _get_utf8_buffers(bodies),
                        )
                    )
                    yield (
                        group.drop_columns(request_cols)
                        .append_column(
                            "status",
                            pa.array(
                                [response.status for response in responses], pa.int32()
                            ),
                        )
                        .append_column(
                            "body",
                            pa.array(
                                [response.body for response in responses],
                                group["url"].type,
                            ),
                        )
                    )

    def _send(
        self, url: str | None, request_id: str | None, body: pa.Buffer | None
    ) -> Response:
        if url is None:
            return Response()
        headers = (
            self.headers
            if request_id is None
            else {**self.headers, REQUEST_ID_HEADER: request_id}
        )
        try:
            return self.transport(Request(self.method, url, headers, body))
        except OSError:
            return Response()


def _get_utf8_buffers(strings: pa.Array) -> list[pa.Buffer | None]:
    """Return a zero-copy view of each string's bytes. Indexing the array would copy them."""
    _, offsets, data = strings.buffers()
    offset_type = pa.int64() if pa.types.is_large_string(strings.type) else pa.int32()
    bounds = pa.Array.from_buffers(
        offset_type, len(strings) + 1, [None, offsets], offset=strings.offset
    ).to_pylist()
    spans = zip(strings.is_valid().to_pylist(), bounds, bounds[1:])
    return [data[start:stop] if is_valid else None for is_valid, start, stop in spans]
