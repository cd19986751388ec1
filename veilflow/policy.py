"""Record schema, validation rules and masking transforms."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    length,
    lit,
    transform,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructType

from veilflow.config import ConfigError, read_config, required
from veilflow.functions import json_text
from veilflow.functions.text import column
from veilflow.operators.chain import TransformChain
from veilflow.operators.records import all_not_null, filter_required, parse_records

POLICY_FOLDER = Path(__file__).parent / "policies"
STANDARD_SCHEMA = POLICY_FOLDER / "schema.json"
STANDARD_TRANSFORMS = POLICY_FOLDER / "transforms.json"

_FIELD_TYPES = {"IntegerType": IntegerType(), "StringType": StringType()}
_REQUIRED_FIELDS = ("PatientId", "PatientName")
_MISSING_FIELD_REASONS = {"PatientId": "no_id", "PatientName": "no_name"}


def schema_from_config(config: Mapping[str, Any]) -> StructType:
    """Build a Spark schema from a config of the form ``{"fields": [{"name", "type", "nullable"}, ...]}``."""
    schema = StructType()
    for entry in required(config, "fields", "A schema"):
        name = required(entry, "name", "A field")
        type_name = entry.get("type")
        if type_name not in _FIELD_TYPES:
            raise ConfigError(
                f"The field {name} has the type {type_name!r}; known: {sorted(_FIELD_TYPES)}"
            )
        if name.lower() in map(str.lower, schema.names):
            raise ConfigError(f"The field {name} is declared twice")
        schema.add(name, _FIELD_TYPES[type_name], entry.get("nullable", True))
    return schema


@dataclass(frozen=True)
class Policy:
    """A record schema with its required fields and masking transforms.

    Only ``required_fields`` enforces non-null values: parsing can leave any field null, regardless of
    its nullability in the schema.
    """

    schema: StructType
    mask: TransformChain
    required_fields: tuple[str, ...] = _REQUIRED_FIELDS

    def __post_init__(self) -> None:
        undeclared = [
            name for name in self.required_fields if name not in self.schema.names
        ]
        if undeclared:
            raise ConfigError(f"The required fields {undeclared} are not in the schema")
        if not self.required_fields:
            raise ConfigError(
                "At least one field must be required, or unreadable messages would be accepted"
            )

    @classmethod
    def load(
        cls,
        schema_file: str | Path = STANDARD_SCHEMA,
        transforms_file: str | Path = STANDARD_TRANSFORMS,
    ) -> Policy:
        """Load a policy from its schema and transforms files. Defaults to the standard policy."""
        config = read_config(schema_file)
        required_fields = tuple(config.get("required", _REQUIRED_FIELDS))
        return cls(
            schema_from_config(config),
            TransformChain.load(transforms_file),
            required_fields,
        )

    def required_only(self) -> Policy:
        """Return a faster policy that accepts the same messages but parses only the required fields."""
        return replace(
            self,
            schema=StructType([self.schema[name] for name in self.required_fields]),
        )

    def parse(
        self, messages: DataFrame, *keep_columns: str, source: str = "value"
    ) -> DataFrame:
        """Parse the record in the ``source`` column (UTF-8 bytes or text), passing ``keep_columns`` through."""
        return parse_records(
            messages, col(source).cast("string"), self.schema, keep_columns
        )

    def accept(
        self, messages: DataFrame, *keep_columns: str, source: str = "value"
    ) -> DataFrame:
        """Parse messages and drop records that are missing a required field."""
        return filter_required(
            self.parse(messages, *keep_columns, source=source), self.required_fields
        )

    def deidentify(self, messages: DataFrame, *keep_columns: str) -> DataFrame:
        """Parse messages, drop incomplete records and mask the rest in a single pass with no shuffle."""
        return self.mask(self.accept(messages, *keep_columns))

    def judge(self, messages: DataFrame, *keep_columns: str) -> DataFrame:
        """Parse messages and add a rejection ``reason`` column, which is null for accepted messages.

        The reasons are ``empty``, ``unreadable`` (all fields are null), ``no_id``, ``no_name``, and
        ``no_<field>`` for any other required field.
        """
        has_any_field = coalesce(
            *(column(name).cast("string") for name in self.schema.names)
        ).isNotNull()
        reason = when(all_not_null(map(column, self.required_fields)), None)
        reason = reason.when(col("_is_empty"), "empty").when(
            ~has_any_field, "unreadable"
        )
        for name in self.required_fields:
            reason = reason.when(
                column(name).isNull(), _MISSING_FIELD_REASONS.get(name, f"no_{name}")
            )
        flagged_messages = messages.withColumn(
            "_is_empty", coalesce(length("value"), lit(0)) == 0
        )
        return (
            self.parse(flagged_messages, *keep_columns, "_is_empty")
            .withColumn("reason", reason)
            .drop("_is_empty")
        )

    def count_accepted(self, json_strings: Column) -> Column:
        """Count the JSON strings in an array column that this policy would accept."""
        schema = self.required_only().schema

        def is_accepted(record: Column) -> Column:
            return all_not_null(record[name] for name in schema.names)

        records = transform(
            json_strings, lambda text: json_text.parse_record(text, schema)
        )
        return array_size(F.filter(records, is_accepted))
