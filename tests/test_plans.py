"""Tests for the physical plans that most affect performance at scale."""

import re

import pytest

from tests.helpers import physical_plan
from veilflow import patients
from veilflow.plans import patient_tables, uploading
from veilflow.queries import exchange, masking
from veilflow.sources.dataset import Dataset


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def count_json_parses(plan: str) -> int:
    """Count ``from_json`` calls per valid message. Calls after ``OR`` are excluded, as they only run on malformed input."""
    return plan.count("from_json(") - plan.count("OR isnull(from_json(")


def test_masking_messages_parses_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(masking.deidentify_messages(spark, sample_dir))
    assert count_json_parses(plan) == 1
    assert "ReadSchema: struct<value:binary>" in plan
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_pseudonymization_needs_no_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(masking.custom_pseudonym_transform(spark, sample_dir))
    assert "IsNotNull(patient_id), IsNotNull(patient_name)" in plan
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_eligible_locations_pushes_down_status_filter_and_parses_once(
    spark, sample_dir
):
    plan = physical_plan(exchange.eligible_locations(spark, sample_dir))
    assert "EqualTo(status,200)" in plan and plan.count("from_json") == 1


def test_envelopes_and_history_shuffle_once_without_hot_keys(data):
    assert (
        count_shuffles(physical_plan(uploading.build_record_envelopes(data.records())))
        == 1
    )
    assert (
        count_shuffles(
            physical_plan(patient_tables.history(patients.masked(data.records())))
        )
        == 1
    )


def test_parse_messages_does_not_shuffle_small_input(spark, sample_dir):
    assert count_shuffles(physical_plan(masking.parse_messages(spark, sample_dir))) == 0
