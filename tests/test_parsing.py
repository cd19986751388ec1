"""Tests for JSON parsing. All payloads are synthetic, and some are intentionally malformed."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, transform

from tests.helpers import row_multiset, make_messages_df, record, read_table_rows
from tests.plain_python import array_at, same_json, parse_strict_json
from veilflow.config import ConfigError
from veilflow.functions import json_text
from veilflow.operators.records import filter_required, flatten_struct
from veilflow.policy import Policy, schema_from_config
from veilflow.queries import steps

NULL_RECORD = (None, None, None)
PAYLOADS = {
    b'{"PatientId":1,"PatientName":"a"}': (1, "a", None),
    b' \n{"PatientId":-0,"PatientName":"","Extra":[1]} trailing': (0, "", None),
    b"{'PatientId':1,'PatientName':'a'}": (1, "a", None),
    b'{"PatientId":-2147483648,"PatientName":42,"City":{"x": [1, true]}}': (
        -(2**31),
        "42",
        '{"x":[1,true]}',
    ),
    b'{"PatientId":1,"PatientId":2,"City":"a","City":null}': (2, None, None),
    b'{"PatientId":1,"PatientId":"1","PatientName":"a"}': (1, "a", None),
    b'{"PatientId":{"a":1,"a":2},"PatientName":"n","City":"York"}': (None, "n", "York"),
    b'{"PatientId":NaN,"PatientName":NaN,"Extra":-Infinity}': (None, '"NaN"', None),
    b'{"PatientId":"1","PatientName":"a","City":"Yo': NULL_RECORD,
    b'{"PatientId":"1","PatientName":"a"}': (None, "a", None),
    b'{"PatientId":"","PatientName":"a"}': (None, "a", None),
    b'{"PatientId":1.0,"PatientName":"a"}': (None, "a", None),
    b'{"PatientId":1e2,"PatientName":"a"}': (None, "a", None),
    b'{"PatientId":2147483648,"PatientName":"a"}': (None, "a", None),
    b'{"PatientId":[1],"PatientName":"a"}': (None, "a", None),
    b'{"PatientId":true,"PatientName":"a"}': (None, "a", None),
    b'{"PatientId":1,"PatientName":"J\xfcl \\u00e9\\n"}': (1, "J�l é\n", None),
    b'{"Carer":{"PatientId":1},"patientname":"a"}': NULL_RECORD,
    b'{"PatientId":1,"PatientName":"a"': NULL_RECORD,
    b'{"PatientId":1,"PatientName":"a","City":"\\x}"': NULL_RECORD,
    b'{"PatientId":1,"PatientName":"a",}': NULL_RECORD,
    b'[{"PatientId":1,"PatientName":"a"}]': NULL_RECORD,
    b'"record"': NULL_RECORD,
    b"null": NULL_RECORD,
    b"": NULL_RECORD,
    None: NULL_RECORD,
}

MALFORMED_JSON = [
    "[1] x",
    "[1],",
    "[1]]",
    "[1],[2]",
    "[1]]}",
    "[1,]",
    "[1",
    "[NaN]",
    "['a']",
    "[01]",
    '["a\nb"]',
    "",
    None,
]
MALFORMED_JSON += ['[{"PatientId":9}],["veilflow:seal"]']
MALFORMED_JSON += [
    "[01.5]",
    "[1.]",
    "[.5]",
    "[1.5e]",
    "[1.5.5]",
    "[{1.5 :2}]",
    "[--1.5]",
]
ARRAYS = [
    '[0.12345678901234567890123,9007199254740993.0,1e400,{"a":[-1.10E-400]},"1.50","\\" 2.50"]',
    "[]",
    " [ ]\r\n",
    '[{"a":1},"{\\"a\\":1}"]',
    '[{"a":1},"\\u007b}"]',
    '["1",1,1.0,"null",null,"true",true]',
    '["[a]"," b ","",[]]',
    '[{"a":1,"a":2},"x"]',
    '["\\u0022 \\\\u0022 \\\\\\""]',
    "[1e2,12345678901234567890123]",
    '[{"record":[1]}]',
]
OBJECTS = [
    "{}",
    '{"record":[1,"a"]}',
    '{"record":[1]} x',
    '{"record":[1],"m":{"cut',
    '{"record":"[1]"}',
    '{"record":""}',
    '{"Record":[1]}',
    '{"record":null}',
    '{"record":{"record":["a",{}]}}',
    '{"a":1,"b":[],"a":"1"}',
    '{"\\u0022 a\\" ":-0,"":1E2}',
]

NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
NAMES = st.text('"\\ ab') | st.just("record")
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text('{["\\ 1aé𠄇\n'),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(NAMES, children, max_size=4),
    max_leaves=8,
)
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    Decimal: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


def test_payloads_parse_to_expected_records(spark, policy):
    parsed_rows = (
        policy.parse(make_messages_df(spark, PAYLOADS), "message_id")
        .orderBy("message_id")
        .collect()
    )
    assert dict(zip(PAYLOADS, [row[1:4] for row in parsed_rows])) == PAYLOADS


def test_rejections_report_first_matching_reason(spark, policy):
    payloads = [
        None,
        b"",
        b" ",
        {},
        {"City": "York"},
        record(name=None),
        record(name=""),
    ]
    validated_df = policy.judge(
        make_messages_df(spark, payloads), "message_id"
    ).orderBy("message_id")
    reasons = [row.reason for row in validated_df.collect()]
    assert reasons == [
        "empty",
        "empty",
        "unreadable",
        "unreadable",
        "no_id",
        "no_name",
        None,
    ]


def assert_parsing_matches_python(spark, texts):
    def get_name_and_type(member):
        return array(
            json_text.member_name(member["key"]), json_text.member_type(member["value"])
        )

    text_col = col("text")
    paths = [(), ("record",), ("record", "record")]
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(
        text_col,
        json_text.array_length(text_col),
        json_text.is_json_object(text_col),
        transform(json_text.object_members(text_col), get_name_and_type),
        *(json_text.array_elements(text_col, ".".join(path)) for path in paths),
    )
    for text, length, is_object, members, *arrays in parsed_df.collect():
        value = parse_strict_json(text)
        assert length == (len(value) if isinstance(value, list) else None), text
        assert is_object == isinstance(value, dict), text
        expected_members = (
            [(name, JSON_TYPES[type(member)]) for name, member in value.items()]
            if is_object
            else []
        )
        assert row_multiset(members or []) == row_multiset(expected_members), text
        for path, elements in zip(paths, arrays):
            actual = elements and [
                json.loads(element, parse_float=Decimal) for element in elements
            ]
            assert same_json(actual) == same_json(array_at(text, *path)), text


def test_json_edge_cases_match_strict_parser(spark):
    assert_parsing_matches_python(
        spark, [*MALFORMED_JSON, *ARRAYS, *OBJECTS, " ", "null", '"[1]"']
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(JSON_VALUES, min_size=40, max_size=60),
    indent=st.sampled_from([None, 1]),
)
def test_arbitrary_json_values_match_strict_parser(spark, values, indent):
    documents = [*values, values, {"record": values}]
    texts = [
        json.dumps(document, indent=indent, ensure_ascii=bool(indent))
        for document in documents
    ]
    assert_parsing_matches_python(spark, texts + [text[:-1] for text in texts])


def test_document_elements_preserve_json_values(spark, data_dir):
    expected = [
        (row["version_id"], position, same_json(element))
        for row in read_table_rows(data_dir, "store_documents")
        if row["status"] == 200
        for position, element in enumerate(array_at(row["body"], "record") or [])
    ]
    actual = steps.document_elements(spark, data_dir).collect()
    assert row_multiset(
        (version, position, same_json(parse_strict_json(text)))
        for version, position, text in actual
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "fields",
    [
        [{"name": "PatientId", "type": "LongType"}],
        [{"name": "PatientId"}],
        [{"type": "StringType"}],
        [
            {"name": "City", "type": "StringType"},
            {"name": "city", "type": "StringType"},
        ],
    ],
)
def test_invalid_schemas_are_rejected(fields):
    with pytest.raises(ConfigError):
        schema_from_config({"fields": fields})


def test_required_fields_must_be_declared(policy):
    with pytest.raises(ConfigError, match="Ward"):
        Policy(policy.schema, policy.mask, ("Ward",))


def test_filter_required_treats_only_null_as_missing(spark):
    df = spark.createDataFrame(
        [(float("nan"), ""), (None, "a"), (1.0, None)], "a double, b string"
    )
    assert filter_required(df, ["a", "b"]).count() == 1


def test_flatten_struct_flattens_only_one_level(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b.c', 1, 'd', named_struct('e', 2)) AS a, 3 AS f"
    )
    assert flatten_struct(nested_df, "a").dtypes == [
        ("f", "int"),
        ("b.c", "int"),
        ("d", "struct<e:int>"),
    ]
