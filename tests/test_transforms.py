import hmac

import pytest
from pyspark.sql.functions import concat, lit, substring

from tests.helpers import row_multiset, make_messages_df, record
from veilflow import patients
from veilflow.config import ConfigError
from veilflow.operators import transforms
from veilflow.operators.chain import TransformChain, register_transform
from veilflow.policy import POLICY_FOLDER, Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.sources.dataset import SCHEMAS, Dataset
from veilflow.streaming.consumer import load_new_messages

SOUTH = "South England & Wales"


def build_chain(*entries, **config) -> TransformChain:
    return TransformChain.from_config({"transforms": list(entries), **config})


def transform_values(spark, chain, source_col, target_col, values) -> dict:
    df = spark.createDataFrame(
        [(value, value) for value in values], f"original string, `{source_col}` string"
    )
    return {row.original: row[target_col] for row in chain(df).collect()}


def test_default_policy_masks_records(spark, policy):
    messages_df = make_messages_df(
        spark,
        [
            record(1, city="London", post_code="OX3 1AB"),
            record(2, city="Oxford", post_code="WC1H 8EF"),
        ],
    )
    assert row_multiset(policy.deidentify(messages_df)) == row_multiset(
        [
            (1, "XXXXX", "London", "OX3", "Cancer", SOUTH),
            (2, "XXXXX", "Oxford", "WC1H", "Cancer", "Mid-West England"),
        ]
    )


def test_invalid_records_are_dropped_before_masking(spark, policy):
    assert policy.deidentify(
        make_messages_df(spark, [record(name=None), record("1")])
    ).isEmpty()


def test_region_mapping_requires_exact_match(spark, policy):
    expected = {"Liverpool": "North England", "York": "Mid-West England"}
    expected |= dict.fromkeys(["Cardiff", "London", "oxford", "York ", "", None], SOUTH)
    assert (
        transform_values(spark, policy.mask.only("Region"), "City", "Region", expected)
        == expected
    )


def test_rollup_uses_first_match_and_defaults_to_last_label(spark):
    chain = build_chain(
        {
            "name": "a.b",
            "type": "Rollup",
            "source": "a.b",
            "mapping": {"A": ["x"], "B": ["x", "y"], "C": []},
        }
    )
    expected = {"x": "A", "y": "B", "z": "C", None: "C"}
    assert transform_values(spark, chain, "a.b", "a.b", expected) == expected


def test_rollup_reads_mapping_from_table(spark, tmp_path):
    entries = [(2, "B", "x"), (1, "A", "x"), (3, "C", None)]
    spark.createDataFrame(entries, SCHEMAS["region_lists"]).write.parquet(
        f"{tmp_path}/lists"
    )
    chain = build_chain(
        {"name": "Region", "type": "Rollup", "table": f"{tmp_path}/lists"}
    )
    assert transform_values(spark, chain, "City", "Region", ["x", "y", None]) == {
        "x": "A",
        "y": "C",
        None: "C",
    }


def test_postcodes_are_truncated_to_first_section(spark, policy):
    expected = {"AB1 2CD": "AB1", "AB1 ": "AB1", "AB1  2CD": "AB1", "A B C": "A"}
    expected |= {
        value: value
        for value in ["AB12CD", " AB1 2CD", "AB1\t2CD", "AB1 2CD", " ", "", None]
    }
    assert (
        transform_values(
            spark, policy.mask.only("PostCode"), "PostCode", "PostCode", expected
        )
        == expected
    )


def test_outward_code_uses_only_ascii_alphanumerics(spark):
    expected = {
        "qa12bc": "QA1",
        " WC1H-8EF": "WC1H",
        "Qé1٣": "Q1",
        "QA12": "QA12",
        "QA1 2B C": "QA1",
    }
    expected |= dict.fromkeys(["Unknown", "QA1 2BC UK", "ß1", "", None])
    chain = build_chain({"name": "PostCode", "type": "OutwardCode"})
    assert transform_values(spark, chain, "PostCode", "PostCode", expected) == expected


def test_mask_constant_creates_missing_column(spark):
    assert row_multiset(
        transforms.mask_constant(spark.range(1), "PatientName", "XXXXX")
    ) == row_multiset([(0, "XXXXX")])


def test_type_is_optional_for_standard_entries(spark):
    chain = build_chain({"name": "PatientName", "new_value": "-"})
    assert transform_values(
        spark, chain, "PatientName", "PatientName", ["a", None]
    ) == {"a": "-", None: "-"}


def test_empty_chain_is_noop(spark):
    df = spark.range(3)
    assert build_chain()(df) is df


@pytest.mark.parametrize(
    "entry",
    [
        {"name": "PatientName", "type": "Scramble"},
        {"name": "PatientNmae", "new_value": "-"},
        {"name": "PatientName", "type": "Replace"},
        {"name": "PatientName", "type": "Replace", "new_value": "-", "colour": "red"},
        {"type": "Trim"},
    ],
)
def test_invalid_entries_are_rejected_on_load(entry):
    with pytest.raises(ConfigError):
        build_chain(entry)


@pytest.mark.parametrize(
    "entry",
    [
        {"name": "PatientNmae", "type": "Replace", "new_value": "-"},
        {"name": "Region", "type": "Rollup", "source": "Town", "mapping": {"A": []}},
        {"name": "Region", "type": "Rollup"},
        {"name": "Region", "type": "Rollup", "mapping": {"A": "York"}},
    ],
)
def test_inapplicable_entries_are_rejected_before_reading_data(spark, policy, entry):
    with pytest.raises(ConfigError):
        build_chain(entry)(spark.createDataFrame([], policy.schema))


def test_masking_is_idempotent(spark, awkward_dir):
    masked_df = patients.masked(Dataset(spark, awkward_dir).records())
    assert row_multiset(patients.masked(masked_df)) == row_multiset(masked_df)


@pytest.mark.parametrize(
    "transforms_file", ["coarse.json", "pseudonymous.json", "repairing.json"]
)
def test_streaming_output_matches_batch_output(
    spark, awkward_dir, tmp_path, transforms_file
):
    policy = Policy.load(transforms_file=POLICY_FOLDER / transforms_file)
    topic = Dataset(spark, awkward_dir).topic()
    output = OutputTable.local(str(tmp_path))
    load_new_messages(spark, topic, policy, output)
    assert row_multiset(output.read(spark)) == row_multiset(
        policy.deidentify(topic.replay(spark))
    )


def test_registered_transform_receives_configured_parameters(spark):
    @register_transform("Initial")
    def add_initial(df, name, source, suffix):
        return df.withColumn(name, concat(substring(source, 1, 1), lit(suffix)))

    chain = build_chain(
        {"name": "Initial", "type": "Initial", "source": "City", "suffix": "."}
    )
    assert transform_values(spark, chain, "City", "Initial", ["York"]) == {"York": "Y."}
    with pytest.raises(ConfigError, match="already"):
        register_transform("Replace")(add_initial)


# Dummy keys for testing only.
@pytest.mark.parametrize("key", ["made-up-kéy", "long" * 40])
def test_pseudonyms_match_hmac_and_do_not_leak_key(spark, monkeypatch, key):
    monkeypatch.setenv("PSEUDONYM_KEY", key)
    for setting in (key, {"env": "PSEUDONYM_KEY"}):
        entry = {
            "name": "pseudonym",
            "type": "Pseudonym",
            "source": "id",
            "key": setting,
        }
        chain = build_chain(entry, modules=["veilflow.operators.pseudonyms"])
        result_df = chain(spark.range(-1, 2))
        assert row_multiset(result_df) == row_multiset(
            (hmac.new(key.encode(), b"%d" % number, "sha256").hexdigest(),)
            for number in (-1, 0, 1)
        )

        debug_output = repr(chain) + result_df._jdf.queryExecution().toString()
        encoded_keys = [
            bytes(byte ^ pad for byte in key.encode()).hex().upper()
            for pad in (0, 0x36, 0x5C)
        ]
        assert not any(
            secret in debug_output for secret in [key, *encoded_keys, "36363636"]
        )
