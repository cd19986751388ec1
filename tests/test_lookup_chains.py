"""A job with several lookups that are too large to broadcast must run each of its joins only once."""

import pytest

from tests.helpers import physical_plan
from veilflow.operators import skew
from veilflow.operators.skew import commonest_values
from veilflow.queries import learning, privacy


@pytest.mark.parametrize(
    "query",
    [
        privacy.k_anonymous_release,
        privacy.privacy_class_report,
        learning.learn_missing_cities,
        learning.disease_inference_risk,
    ],
)
def test_hot_key_detection_does_not_recompute_lookup_joins(
    spark, awkward_dir, as_if_huge, monkeypatch, query
):
    captured_plans = []

    def capture_plan(df, *args):
        captured_plans.append(physical_plan(df))
        return commonest_values(df, *args)

    monkeypatch.setattr(skew, "commonest_values", capture_plan)
    query(spark, awkward_dir).collect()
    assert len(captured_plans) > 1 and not any(
        "_lookup_" in plan for plan in captured_plans
    )
