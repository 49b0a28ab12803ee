"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import (
    cast_numeric,
    duration_minutes,
    epoch_nanos_to_timestamp,
    payment_type_description,
    round_numeric,
    safe_cast_integer,
    strict_whole_long,
    surrogate_key,
    trunc_month,
)


def test_safe_cast_integer_text(spark):
    values = ["1", " 2", "1.0", "x", "", "+3", "-4 ", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(safe_cast_integer(F.col("s"), T.StringType())).collect()]
    assert got == [1, 2, None, None, None, 3, -4, None, None]


def test_safe_cast_integer_doubles_round_half_away(spark):
    df = spark.createDataFrame([(2.5,), (2.7,), (-2.5,), (float("nan"),), (None,)], "d double")
    got = [r[0] for r in df.select(safe_cast_integer(F.col("d"), T.DoubleType())).collect()]
    assert got == [3, 3, -3, None, None]


def test_epoch_nanos_round_to_millisecond(spark):
    df = spark.createDataFrame([(1611187199999600000,), (1611187199999400000,), (-1500000,)],
                               "n long")
    got = [r[0] for r in df.select(epoch_nanos_to_timestamp(F.col("n"))).collect()]
    assert got[0] == dt.datetime(2021, 1, 21, 0, 0, 0)
    assert got[1] == dt.datetime(2021, 1, 20, 23, 59, 59, 999000)
    assert got[2] == dt.datetime(1969, 12, 31, 23, 59, 59, 998000)


def test_cast_numeric_and_failure(spark):
    df = spark.createDataFrame([(12.3456,)], "d double")
    assert df.select(cast_numeric(F.col("d"))).first()[0] == Decimal("12.345600000")
    bad = spark.createDataFrame([("x",)], "s string")
    with pytest.raises(Exception):
        bad.select(cast_numeric(F.col("s"))).collect()


def test_surrogate_key_distinguishes_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert keys[0] != keys[1]
    assert all(len(k) == 32 for k in keys)


def test_payment_type_description(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 4, 5, 6, 7, None]], "p long")
    got = [r[0] for r in df.select(payment_type_description(F.col("p"))).collect()]
    assert got == ["EMPTY", "Credit card", "Cash", "No charge", "Dispute", "Unknown",
                   "Voided trip", "EMPTY", "EMPTY"]


def test_duration_minutes_signed_and_rounded(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1, 10, 0, 0), dt.datetime(2022, 1, 1, 10, 1, 30)),
         (dt.datetime(2022, 1, 1, 10, 0, 0), dt.datetime(2022, 1, 1, 9, 59, 59, 700000)),
         (dt.datetime(2022, 1, 1, 10, 0, 0), dt.datetime(2022, 1, 1, 10, 0, 0, 300000))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(round_numeric(duration_minutes(F.col("a"), F.col("b")))).collect()]
    assert got == [Decimal("1.50"), Decimal("-0.01"), Decimal("0.01")]


def test_trunc_month_is_zone_less_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 3, 31, 23, 59, 59),)], "t timestamp_ntz")
    out = df.select(trunc_month(F.col("t")).alias("m"))
    assert out.schema["m"].dataType == T.TimestampNTZType()
    assert out.first()[0] == dt.datetime(2022, 3, 1)


def test_strict_whole_long(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(strict_whole_long(F.col("s"), "s")).collect()] == [3, 3, None, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("3.5",)], "s string").select(
            strict_whole_long(F.col("s"), "s")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("12.000000001",)], "s string").select(
            strict_whole_long(F.col("s"), "s")).collect()


def test_conform_schema_fails_on_fractional_id(spark):
    from farelake.operators.projection import conform_schema
    schema = T.StructType([T.StructField("id", T.LongType())])
    ok = spark.createDataFrame([("12.0",), (None,)], "id string")
    assert [r.id for r in conform_schema(ok, schema).collect()] == [12, None]
    with pytest.raises(Exception):
        conform_schema(spark.createDataFrame([(12.5,)], "id double"), schema).collect()
    with pytest.raises(ValueError):
        conform_schema(spark.createDataFrame([(1,)], "other long"), schema)


def test_timestamps_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1647138600000000000,)], "n long")  # 2022-03-13 02:30 UTC wall
        got = df.select(epoch_nanos_to_timestamp(F.col("n")).alias("t"),
                        trunc_month(epoch_nanos_to_timestamp(F.col("n"))).alias("m")).first()
        assert got.t == dt.datetime(2022, 3, 13, 2, 30)
        assert got.m == dt.datetime(2022, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
