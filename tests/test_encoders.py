"""Encoder cases: case, white space, unknown values, missing values."""

from pyspark.sql import functions as F

from payguard.functions import encoders as enc


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_gender(spark):
    got = _one(spark, ["male", "MALE", "  male  ", "\tmale\n", "female", "Female", "unknown", "other", "", None, "ＭＡＬＥ", "male "], enc.encode_gender)
    assert got == [1.0, 1.0, 1.0, 1.0, 2.0, 2.0, 0.0, 0.0, 0.0, None, 0.0, 1.0]


def test_subscription_income_channel(spark):
    codes = _one(spark, ["FREE", "free", " Free", "STANDARD", "PREMIUM", "GOLD", "", None], lambda c: enc.encode_subscription(c)[0])
    known = _one(spark, ["FREE", "free", " Free", "STANDARD", "PREMIUM", "GOLD", "", None], lambda c: enc.encode_subscription(c)[1])
    assert codes == [0.0, 0.0, 0.0, 1.0, 2.0, None, None, None]
    assert known == [True, True, True, True, True, False, False, True]
    assert _one(spark, ["LOW", "MED", "HIGH", "ULTRA"], lambda c: enc.encode_income(c)[0]) == [0.0, 1.0, 2.0, None]
    assert _one(spark, ["ONLINE", "IN-STORE", "MOBILE", "online\t"], lambda c: enc.encode_channel(c)[0]) == [0.0, 1.0, None, 0.0]


def test_location(spark):
    got = _one(spark, ["42", " 42", "+7", "-3", "1_000", "4.2", "1e3", "Sydney", "Melbourne", "", None, "٣", "1__0"], enc.encode_location)
    assert got == [42.0, 42.0, 7.0, -3.0, 1000.0, None, None, None, None, None, None, None, None]


def test_event_time_and_numeric(spark):
    df = spark.createDataFrame([("2024-07-03 10:00:00",)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    assert df.select(enc.event_seconds("t", df.schema["t"].dataType)).first()[0] == 1720000800.0
    nums = _one(spark, [1720000000.0, None, float("nan")], lambda c: enc.event_seconds(c, df.schema["t"].dataType.__class__()) if False else enc.encode_numeric(c), "double")
    assert nums[1] is None and nums[2] is None
    assert nums[0] == float(__import__("numpy").float32(1720000000.0))
