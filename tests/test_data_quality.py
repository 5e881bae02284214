"""Baseline constraints, the checks against them and PSI, on rows whose results are worked out by hand."""

import math
from datetime import datetime

from payguard.operators import drift, quality

SCHEMA = ("age int, gender string, location string, subscription_type string, tenure_months int, income_bracket string, "
          "event_created_at_ts double, transaction_value double, channel_type string, captured_at timestamp")


def captures(spark, *rows):
    """Captures made up for the test: (age, gender, location, transaction_value)."""
    return spark.createDataFrame([(age, gender, place, "FREE", 5, "LOW", 1.0, value, "ONLINE", datetime(2024, 1, 1, 5, 30)) for age, gender, place, value in rows], SCHEMA)


def test_constraints_and_checks(spark):
    baseline = captures(spark, (20, "male", "7", 1.0), (40, "female", "8", 9.0), (None, "male", None, 5.0))
    constraints = quality.baseline_constraints(baseline)
    found = {r.feature: r for r in constraints.collect()}
    assert math.isclose(found["age"].completeness, 2 / 3) and (found["age"].min, found["age"].max) == (20, 40)
    assert found["location"].type == "integral" and found["location"].allowed is None
    assert found["gender"].type == "string" and found["gender"].allowed == ["female", "male"]

    # A line break after the digits makes a location no integer.
    current = captures(spark, (41, "other", "7\n", 9.0), (20, None, "x", 0.5))
    assert {r.feature: r.mistyped for r in quality.check_types(current, constraints).collect() if r.violated} == {"location": 2}
    assert {r.feature: r.outside for r in quality.check_ranges(current, constraints).collect()} == {"age": 1, "transaction_value": 1}
    assert [tuple(r) for r in quality.check_categories(current, constraints).collect()] == [("gender", "other", 1)]
    assert {r.feature for r in quality.check_completeness(current, constraints).collect() if r.violated} == {"gender"}
    hourly = {(r.check, r.feature): r.observed for r in quality.hourly_data_quality(current, constraints).collect()}
    assert hourly == {("completeness", "gender"): 0.5, ("type", "location"): 2, ("range", "age"): 1, ("range", "transaction_value"): 1, ("category", "gender"): 1}


def test_psi_of_a_shifted_share(spark):
    rows = lambda males: [(30, "male" if i < males else "female", "7", 1.0) for i in range(10)]
    found = {r.feature: (r.psi, r.status) for r in drift.psi_drift(captures(spark, *rows(5)), captures(spark, *rows(8))).collect()}
    assert math.isclose(found["gender"][0], 0.3 * math.log(8 / 5) - 0.3 * math.log(2 / 5)) and found["gender"][1] == "alarm"
    assert math.isclose(found["age"][0], 0, abs_tol=1e-12) and found["age"][1] == "ok"
