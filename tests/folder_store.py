"""A fake document store backed by a local directory."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from veilflow.sources.transports import Response, Request, Transport


def make_folder_transport(store_dir: Path) -> Transport:
    """Create a transport that stores every POST body and serves it back wrapped in an extra ``record`` field."""
    store_dir.mkdir()

    def handle_request(request: Request) -> Response:
        if request.method == "POST":
            doc_id = uuid.uuid4().hex
            (store_dir / doc_id).write_text(request.body, encoding="utf-8")
            return Response(201, json.dumps({"metadata": {"id": doc_id}}))
        return Response(
            200,
            '{"record":'
            + (store_dir / request.url.split("/")[-2]).read_text(encoding="utf-8")
            + "}",
        )

    return handle_request
