"""Pure-Python reference implementations of the library's rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from decimal import Decimal

COMMON_DISEASES = ["Cancer", "Depression", "Diabetes", "Hypertension", "Schizophrenia"]


def parse_strict_json(text: str | None) -> object:
    """Parse exactly one JSON value, or return None if invalid. Floats are parsed as Decimal to preserve precision."""

    def reject_constant(token: str):
        raise ValueError(token)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def same_json(value: object) -> str:
    """Serialize a JSON value to a canonical string for comparison, keeping 1, 1.0 and true distinct."""
    return json.dumps(
        value,
        sort_keys=True,
        default=lambda number: {"fraction": number.as_integer_ratio()},
    )


def array_at(text: str | None, *path: str) -> list | None:
    value = parse_strict_json(text)
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, list) else None


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def label_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def region(city: str | None) -> str:
    if city in ("Liverpool", "Manchester", "Birmingham"):
        return "North England"
    return (
        "Mid-West England"
        if city in ("Oxford", "Cambridge", "York")
        else "South England & Wales"
    )


def postcode_first_section(post_code: str | None) -> str | None:
    return post_code and (post_code.split(" ")[0] or post_code)


def normalize_postcode(text: str | None) -> str:
    return re.sub("[^A-Za-z0-9]", "", text or "").upper()


def normalize_name(name: str | None) -> str:
    return re.sub(" +", " ", (name or "").lower().strip(" "))


def masked(records: list[dict]) -> list[dict]:
    return [
        row
        | {
            "patient_name": "XXXXX",
            "post_code": postcode_first_section(row["post_code"]),
            "region": region(row["city"]),
        }
        for row in records
        if row["patient_id"] is not None and row["patient_name"] is not None
    ]


def deduplicate_records(records: list[dict]) -> list[dict]:
    return list({row["record_id"]: row for row in records}.values())


def current(records: list[dict]) -> list[dict]:
    sorted_records = sorted(
        masked(records), key=lambda row: (row["recorded_at"], row["record_id"])
    )
    return list({row["patient_id"]: row for row in sorted_records}.values())


def eligible(responses: list[dict]) -> dict[int, dict]:
    """Return the results of eligible lookups, keyed and ordered by lookup_id."""
    results = {}
    for row in sorted(responses, key=lambda row: row["lookup_id"]):
        body = parse_strict_json(row["body"]) if row["status"] == 200 else None
        result = body.get("result") if isinstance(body, dict) else None
        if isinstance(result, dict) and result.get("country") in ("England", "Wales"):
            district = result.get("admin_district")
            results[row["lookup_id"]] = result | {
                "city": None if district is None else str(district)
            }
    return results
