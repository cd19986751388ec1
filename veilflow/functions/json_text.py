"""Column expressions for parsing and serializing JSON.

Spark's ``from_json`` is permissive: it ignores trailing content, returns partial results after an error,
and drops the quotes that distinguish ``"1"`` from ``1``. These expressions are stricter, for jobs that must
validate JSON or pass values through unchanged. Malformed input returns null and never raises an error.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    make_valid_utf8,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Internal field names and markers. The last two are randomized per process so that input data cannot spoof them.
_CORRUPT_RECORD_COLUMN = "veilflow:broken"
_END_SENTINEL = f"s{secrets.token_hex(8)}"
_NUMBER_MARKER = f"n{secrets.token_hex(8)}"

_RECORD_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_STRICT_OPTIONS = _RECORD_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Captures everything (including strings and integers) before the next number with a fraction or an exponent,
# then the number itself.
_NEXT_DECIMAL_PATTERN = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*+:)"
)

_STRING_ARRAY_TYPE = ArrayType(StringType())


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, avoiding the multiple JVM calls per element that ``lit`` would make."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def decode_payload(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def encode_record(*fields: Column | str) -> Column:
    """Serialize the fields as one JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse the JSON object at the start of ``text``, or return null. Integer fields accept only in-range integers.

    Single quotes, bare NaN and trailing content are tolerated. Spark also flags a record as corrupt on a field type
    mismatch, so only flagged records are reparsed, with no data fields, to check whether they are well-formed.
    """

    def parse(fields: Iterable[StructField]) -> Column:
        return from_json(
            text,
            StructType(list(fields)).add(_CORRUPT_RECORD_COLUMN, "string"),
            _RECORD_OPTIONS,
        )

    return _evaluate_once(
        parse(schema),
        lambda parsed: when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | parse([])[_CORRUPT_RECORD_COLUMN].isNull(),
            parsed,
        ),
    )


def variant_as(value: Column, variant_type: str, result_type: str) -> Column:
    """Cast a variant to ``result_type``, or return null if its type is not ``variant_type`` (e.g. ``BIGINT``)."""
    return when(
        schema_of_variant(value) == variant_type,
        try_variant_get(value, "$", result_type),
    )


def parse_json_strict(
    text: Column, data_type: StructType | ArrayType | MapType
) -> Column:
    """Parse ``text`` if it is exactly one valid JSON value of ``data_type``; otherwise return null.

    Arrays and maps must hold strings. The input is wrapped in an array with a sentinel as its second element.
    The sentinel is only parsed at that position if the input has no trailing content.
    """
    sentinel_json, sentinel_key = f'{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}', lit(
        _END_SENTINEL
    )
    if isinstance(data_type, ArrayType):
        sentinel_json, sentinel_key = f'["{_END_SENTINEL}"]', lit(1)
    elif isinstance(data_type, StructType):
        data_type = StructType(
            [*data_type.fields, StructField(_END_SENTINEL, StringType())]
        )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_END_SENTINEL]
        last = get(items, 1)
        sentinel = (
            last[_END_SENTINEL]
            if isinstance(data_type, StructType)
            else try_element_at(last, sentinel_key)
        )
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & (sentinel == _END_SENTINEL),
            get(items, 0),
        )

    wrapped_json = concat(
        lit(f'{{"{_END_SENTINEL}":['), text, lit(f",{sentinel_json}]}}")
    )
    schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(data_type))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    return _evaluate_once(from_json(wrapped_json, schema, _STRICT_OPTIONS), unwrap)


def is_json_object(text: Column) -> Column:
    return parse_json_strict(text, StructType()).isNotNull()


def array_length(text: Column) -> Column:
    """Return the number of elements, or null if ``text`` is not exactly one valid JSON array."""
    return array_size(parse_json_strict(text, _STRING_ARRAY_TYPE))


def array_elements(text: Column, path: str = "") -> Column:
    """Return the elements of the array at a dotted path as JSON strings. An empty path selects the root.

    Returns null unless the whole input is valid JSON with an array at that path. Values of any type are preserved,
    but whitespace is not. Decimals are quoted during parsing because Spark would round them to doubles.
    """

    def unquote_decimals(element: Column) -> Column:
        unquoted = regexp_replace(element, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
        return when(element.contains(_NUMBER_MARKER), unquoted).otherwise(element)

    field_path = path.split(".") if path else []
    quoted_text = regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return transform(
        _evaluate_once(quoted_text, lambda doc: _extract_elements(doc, field_path)),
        unquote_decimals,
    )


def _extract_elements(text: Column, field_path: Sequence[str]) -> Column:
    elements = _get_nested_field(
        parse_json_strict(text, _build_nested_type(field_path, _STRING_ARRAY_TYPE)),
        field_path,
    )
    marked_path = [" " + name for name in field_path]
    marked_elements = _get_nested_field(
        from_json(
            _mark_strings(text), _build_nested_type(marked_path, _STRING_ARRAY_TYPE)
        ),
        marked_path,
    )

    def requote(element: Column, marked: Column) -> Column:
        return (
            when(element.isNull(), "null")
            .when(marked.startswith(" "), _to_json_string(element))
            .otherwise(element)
        )

    def serialize_elements(values: Column) -> Column:
        # Fast path: most arrays contain only objects and no strings that look like objects, so skip the second parse.
        only_objects = forall(
            values, lambda value: coalesce(value.startswith("{"), lit(False))
        )
        skip_reparse = only_objects & ~text.contains('"{') & ~text.contains('"\\u007')
        return when(skip_reparse, values).when(
            values.isNotNull(), zip_with(values, marked_elements, requote)
        )

    return _evaluate_once(elements, serialize_elements)


def object_members(text: Column) -> Column:
    """Return the top-level members, or null if ``text`` is not exactly one valid JSON object.

    Duplicate keys keep their last value. Read a member's ``key`` with ``member_name`` and its
    ``value`` with ``member_type``.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys = map_keys(members)
        entries = map_entries(members)

        def is_last(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        return when(
            size(array_distinct(keys)) < size(keys), F.filter(entries, is_last)
        ).otherwise(entries)

    return _evaluate_once(
        parse_json_strict(_mark_strings(text), MapType(StringType(), StringType())),
        deduplicate_keys,
    )


def member_name(key: Column) -> Column:
    return replace(substr(key, lit(2)), lit('" '), lit('"'))


def member_type(value: Column) -> Column:
    """Return ``null``, ``string``, ``object``, ``array``, ``boolean``, ``integer`` (of any size) or ``decimal``."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)


def _mark_strings(text: Column) -> Column:
    """Insert a space after every double quote so that strings can be identified after parsing.

    The space is ignored after a closing quote, but becomes part of the string after an opening quote.
    Strings are then the only parsed values with a leading space.
    """
    marked_with_escapes = regexp_replace(text, r'"|(?<!\\)(?:\\\\)*+\\u0022', "$0 ")
    return when(text.contains("\\u0022"), marked_with_escapes).otherwise(
        replace(text, lit('"'), lit('" '))
    )


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text)), lit("[]"))


def _build_nested_type(field_path: Sequence[str], leaf_type: DataType) -> DataType:
    return reduce(
        lambda inner, name: StructType().add(name, inner),
        reversed(field_path),
        leaf_type,
    )


def _get_nested_field(value: Column, field_path: Sequence[str]) -> Column:
    return reduce(lambda outer, name: outer[name], field_path, value)
