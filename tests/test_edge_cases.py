"""Cases at the edges of alert parsing, drift and the model store; the messages are made up for these tests."""

import pytest

from payguard.operators import drift
from payguard.operators.scoring import ModelError


def test_drift_against_no_rows(spark):
    schema = "age int, tenure_months int, transaction_value double, fraud_probability double, gender string, subscription_type string, income_bracket string, channel_type string, customer_id string, location string"
    some = spark.createDataFrame([(30, 5, 2.0, 0.1, "male", "FREE", "LOW", "ONLINE", "c", "1")], schema)
    for one, other in ((some, some.limit(0)), (some.limit(0), some)):
        assert {r.ks for r in drift.ks_drift(one, other).collect()} == {None}
