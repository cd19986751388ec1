"""Small raw tables covering edge cases: ties, duplicates, nulls, hot keys and malformed JSON.

All people, places and payloads are synthetic test data, and the malformed text is intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from veilflow.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

LONG_NAME = "Wol" * 30
NAMES = [
    *(
        "Ana Lee",
        "ana  lee ",
        "Ana Le",
        "Ana Lea",
        "Anna Lee",
        "Naa Lee",
        "Bo",
        "B",
        "Zoë Wu",
        "Zoë Wu",
    ),
    *("ЮЛЯ", "юля", "𠄇𠄷", "𠄇𠅒", "", "  ", None, LONG_NAME, LONG_NAME + "f"),
]
CITIES = [
    *["York"] * 3,
    "Oxford",
    "Birmingham",
    "Sheffield",
    "york",
    " York",
    "Yrok",
    "Tŷ Du",
    "Ana Lee",
    "",
    None,
]
POSTCODES = [
    *(
        "QA1 2BC",
        "QA1 2BC",
        "QA1 2BC",
        "QA1 9ZZ",
        "qa12bc",
        "QB22 3DE",
        "QB22  3DE",
        " QB22 3DE",
        "QC3\t4FG",
    ),
    *("QC3 4FG", "QC3", "A B C", "--", " ", "", None),
]
DISEASES = [
    *(
        "Cancer",
        "Cancer",
        "Diabetes",
        "Depression",
        "Hypertension",
        "Schizophrenia",
        " cancer",
        "Gout",
        "",
        None,
    ),
    'Seen "ANA LEE" of qa1-2bc?\nback\\slash',
]
# Dates around the cutoffs where the queries split their input, plus the start of UK daylight saving time.
DAYS = [
    datetime(2025, month, day)
    for month, day in [(3, 30), (5, 31), (6, 1), (6, 7), (6, 8), (6, 15), (6, 25)]
]


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every raw table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, ddl.split(", "))
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _TestDataGenerator(seed)
    return {table: getattr(generator, table)() for table in SCHEMAS}


class _TestDataGenerator(random.Random):
    def time(self) -> datetime:
        return self.choice(DAYS) + timedelta(
            minutes=5 * self.randrange(40), microseconds=self.choice([0, 0, 0, 1])
        )

    def patient_id(self) -> int | None:
        return self.choice(
            [
                0,
                self.randrange(-5, 200),
                self.choice([*range(20), None, 2**31 - 1, 2**31]),
            ]
        )

    def values(self) -> tuple:
        name = self.choice([self.choice(NAMES), f"Kim {self.randrange(10_000)}"])
        return (
            self.patient_id(),
            name,
            self.choice(CITIES),
            self.choice(POSTCODES),
            self.choice(DISEASES),
        )

    def record(self) -> object:
        valid = dict(
            zip(
                ["PatientId", "PatientName", "City", "PostCode", "Disease"],
                self.values(),
            )
        )
        if self.random() < 0.7:
            return valid
        overrides = [
            *(
                {"PatientId": "7"},
                {"PatientId": 7.0},
                {"PatientName": 42},
                {"PatientName": {"x": [1, None]}},
            ),
            *(
                {"Disease": ["a", "b"]},
                {"City": False},
                {"Age": 40},
                {"Age": "40"},
                {"Carer": {"PatientId": 3}},
            ),
        ]
        return self.choice(
            [
                *(valid | override for override in overrides),
                None,
                {},
                "record",
                json.dumps(valid),
                [valid],
                12,
            ]
        )

    def records(self) -> list:
        return [self.record() for _ in range(self.choice([0, 1, 3, 12]))]

    def status(self) -> int | None:
        return self.choice([200] * 9 + [201, 203, 500, None])

    def text(self, value: object) -> str | None:
        """Serialize the value as JSON, occasionally returning malformed text or None."""
        valid = json.dumps(
            value, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        return self.choice(
            [valid] * 20
            + [f" {valid}\r\n", valid[:-2], f"{valid} EOF", "", "<html></html>", None]
        )

    def payload(self) -> bytes | None:
        malformed = [
            b"{'PatientId': 3, 'PatientName': 'Bo'}",
            b'{"PatientId": 3, "PatientName": "J\xfcl", "City": "York"}',
            b'{"PatientId": 3, "PatientId": "3", "PatientName": "Bo", "City": 1, "City": "York"}',
        ]
        duplicate = b'{"PatientId": 0, "PatientName": "Bo", "City": "Oxford", "PostCode": "QX1 1AA", "Disease": null}'
        text = self.text(self.record())
        return self.choices(
            [
                self.choice(malformed),
                duplicate,
                None if text is None else text.encode(),
            ],
            [1, 7, 12],
        )[0]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def patient_records(self) -> list[tuple]:
        ids = self.sample(range(-100, 5_000), 600)
        return self.with_copies(
            [
                (
                    row_id,
                    self.choice([3, self.randrange(-2, 9)]),
                    self.time(),
                    *self.values(),
                )
                for row_id in ids
            ]
        )

    def topic_messages(self) -> list[tuple]:
        offsets = self.sample(range(65_000, 66_000), 700)
        return [
            (row_id, self.choice([0, 0, 1, 5]), offset, self.time(), self.payload())
            for row_id, offset in enumerate(offsets)
        ]

    def array_files(self) -> list[tuple]:
        contents = [
            self.text(self.choice([self.records()] * 9 + [self.record()]))
            for _ in range(60)
        ]
        return [
            (row_id, "same/name.json", self.time(), content)
            for row_id, content in enumerate(contents + contents[:3], -2)
        ]

    def store_documents(self) -> list[tuple]:
        def make_body() -> object:
            valid = {"record": self.records(), "metadata": {"id": "x"}}
            return self.choice(
                [valid] * 9
                + [
                    {"record": valid},
                    {"record": {"note": ""}},
                    {"record": "[]"},
                    {"Record": []},
                    [valid],
                ]
            )

        doc_ids = ["hot"] * 10 + ["a/b c+é?", "", *map(str, range(20))]
        return [
            (
                row_id,
                self.choice(doc_ids),
                self.time(),
                self.status(),
                self.text(make_body()),
            )
            for row_id in range(120)
        ]

    def post_responses(self) -> list[tuple]:
        def make_body(row_id: int) -> object:
            return {
                "metadata": self.choice(
                    [{"id": f"doc{row_id}"}] * 4
                    + [{"id": ""}, {"id": 5}, {}, None, "id"]
                )
            }

        return [
            (
                row_id,
                self.choice([0, self.randrange(70), self.randrange(70)]),
                self.status(),
                self.text(make_body(row_id)),
            )
            for row_id in range(150)
        ]

    def location_responses(self) -> list[tuple]:
        def make_body() -> object:
            result = {
                "codes": {"admin_district": "Q1"},
                "postcode": self.choice(
                    [self.choice(POSTCODES), f"QA1 {self.randrange(60)}XY"]
                ),
                "country": self.choice(
                    [
                        "England",
                        "England",
                        "Wales",
                        "Wales",
                        "Scotland",
                        "england",
                        None,
                    ]
                ),
                "admin_district": self.choice([*CITIES, 7]),
                "latitude": self.choice([self.uniform(50, 55)] * 6 + [52, "52", None]),
                "longitude": self.uniform(-4, 1),
            }
            return {
                "status": 404,
                "country": "England",
                "result": self.choice([result] * 15 + [None, [result]]),
            }

        return [
            (row_id, self.time(), self.status(), self.text(make_body()))
            for row_id in range(300)
        ]

    def opt_outs(self) -> list[tuple]:
        return self.with_copies(
            [(row_id, self.patient_id(), self.time()) for row_id in range(30)]
        )

    def region_lists(self) -> list[tuple]:
        chain = [(f"level {depth + 1}", f"level {depth}") for depth in range(9)]
        entries = [
            *(
                ("level 0", "York"),
                ("Other", "York"),
                ("level 0", "York"),
                ("Loop A", "Oxford"),
                ("Loop B", "Loop A"),
            ),
            *(
                ("Loop A", "Loop B"),
                ("Sheffield", "Sheffield"),
                ("Blank", ""),
                ("Nothing", None),
                ("West", " TŶ DU"),
            ),
        ]
        return [
            (row_id, label, member)
            for row_id, (label, member) in enumerate(entries + chain)
        ]
