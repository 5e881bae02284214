"""Validation rules of scoring requests, including the reference's rejection cases."""

from payguard.operators.requests import validate_requests

COLS = ("transaction_id bigint, customer_id string, age string, gender string, location string, subscription_type string, "
        "tenure_months string, income_bracket string, event_created_at_ts timestamp, transaction_value double, channel_type string")


def _errors(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return {r["transaction_id"]: list(r["errors"]) for r in validate_requests(df).collect()}


def test_reference_cases(spark):
    # Made-up request values for the test.
    ok = ("cust-001", "35", "male", "42", "PREMIUM", "24", "HIGH", None, 250.0, "ONLINE")
    rows = [
        (1, *ok),
        (2, *ok[:4], "GOLD", *ok[5:]),
        (3, *ok[:9], "DRIVE-THRU"),
        (4, *ok[:8], -10.0, ok[9]),
        (5, None, *ok[1:]),
        (6, *ok[:9], "IN-STORE"),
        (7, "test-customer", None, None, None, None, None, None, None, None, None),
    ]
    e = _errors(spark, rows)
    assert e == {1: [], 2: ["subscription_type"], 3: ["channel_type"], 4: ["transaction_value"], 5: ["customer_id"], 6: [], 7: []}


def test_edge_values(spark):
    base = ("c", None, None, None, None, None, None, None, None, None)
    def row(i, **kw):
        vals = dict(zip(["customer_id", "age", "gender", "location", "subscription_type", "tenure_months", "income_bracket",
                         "event_created_at_ts", "transaction_value", "channel_type"], base))
        vals.update(kw)
        return (i, *vals.values())
    rows = [row(1, age="-1"), row(2, age="0"), row(3, age="120"), row(4, age="121"), row(5, age=" 35 "), row(6, age="35.5"),
            row(7, transaction_value=0.0), row(8, transaction_value=float("nan")), row(9, subscription_type="free"),
            row(10, age=""), row(11, tenure_months="-1"), row(12, customer_id="12345")]
    e = _errors(spark, rows)
    assert e[1] == ["age"] and e[2] == [] and e[3] == [] and e[4] == ["age"] and e[5] == [] and e[6] == ["age"]
    assert e[7] == [] and e[8] == ["transaction_value"] and e[9] == ["subscription_type"] and e[10] == ["age"]
    assert e[11] == ["tenure_months"] and e[12] == []
