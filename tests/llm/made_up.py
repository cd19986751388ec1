"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names used internally by the operators and their helpers, plus two that need quoting.
CONFLICTING_COLUMNS = """
    row result text_hash key node pivot rank size count lines removed words template found_0 end said digest
    _salt _origin _block _lookup_doc_id odd.name odd`name
""".split()


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    random_words = words(random.Random(seed), n_words)
    return "\n".join(
        " ".join(random_words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One\ttwo  THREE\n",
    "one two three",
    "É é İ ß ΑΣ. 𠄇 😀 é a   b  c\u0085 d\x1c e ×, ÷. 日本語。 \x00",
    "it's  a.'s \n\nThe <|endoftext|> end... 3.14, 1,000!? \r\n",
    "1234 5678 !!! ...",
    "x" * 30_000,
    "la " * 5_000,
    generate_text(1_000, 40_000),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, which is much faster to rescan than one backed by a Python list."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_edge_case_rows() -> list[tuple]:
    """Return one row per edge-case text, followed by a duplicate row, a duplicate id and rows with null ids."""
    duplicate_id_rows = [
        (100, generate_text(1, 30)),
        (100, generate_text(1, 30)),
        (101, generate_text(2, 30)),
        (101, generate_text(3, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, generate_text(4, 30)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
