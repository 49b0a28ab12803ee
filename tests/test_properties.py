"""Column rules against plain-Python statements of the same rules, on many
generated values evaluated in one Spark job per test."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import epoch_nanos_to_timestamp, safe_cast_integer, surrogate_key

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

INTEGER_TEXT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def expected_integer(text):
    if text is None:
        return None
    m = INTEGER_TEXT.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**63 <= v < 2**63 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t0123456789+-.xe", max_size=8),
    st.integers(-10**20, 10**20).map(str),
    st.integers(-999, 999).map(lambda i: f" {i} "),
)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=200))
def test_integer_text_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(safe_cast_integer(F.col("s"), T.StringType())).collect()]
    assert got == [expected_integer(v) for v in values]


def expected_round(x):
    if x is None:
        return None
    return int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False),
                          st.integers(-1000, 1000).map(lambda i: i + 0.5)),
                min_size=1, max_size=200))
def test_double_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(safe_cast_integer(F.col("d"), T.DoubleType())).collect()]
    assert got == [expected_round(v) for v in values]


def expected_epoch(n):
    millis = (abs(n) + 500_000) // 1_000_000 * (1 if n >= 0 else -1)
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)


@SETTINGS
@given(st.lists(st.integers(-2 * 10**18, 4 * 10**18), min_size=1, max_size=200))
def test_epoch_nanos_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r[0] for r in df.select(epoch_nanos_to_timestamp(F.col("n"))).collect()]
    assert got == [expected_epoch(v) for v in values]


def expected_key(a, b):
    parts = ["_dbt_utils_surrogate_key_null_" if p is None else p for p in (a, b)]
    return hashlib.md5("-".join(parts).encode()).hexdigest()


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=6)),
                          st.one_of(st.none(), st.text(max_size=6))),
                min_size=1, max_size=100))
def test_surrogate_key_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()]
    assert got == [expected_key(a, b) for a, b in pairs]


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


trip_values = st.tuples(
    st.sampled_from([1, 2]),                                  # VendorID
    st.integers(0, 3),                                        # pickup second (repeats keys)
    st.one_of(st.none(), st.integers(1, 4)),                  # PULocationID
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.5, 2.5])),  # passenger_count
    st.one_of(st.none(), st.sampled_from([5.0, 5.25, -3.0])),  # fare_amount
    st.one_of(st.none(), st.sampled_from([0.0, 1.1, 2.2])),   # tip_amount
)


@SETTINGS
@given(st.lists(trip_values, min_size=1, max_size=80))
def test_staging_dedup_matches_brute_force(spark, values):
    from tests import rows
    from farelake.plans import staging
    base = rows.T0
    built = [rows.green_row(VendorID=v, lpep_pickup_datetime=base + dt.timedelta(seconds=s),
                            PULocationID=pu, passenger_count=pc, fare_amount=fa, tip_amount=tp)
             for v, s, pu, pc, fa, tp in values]
    picks = {}
    for v, s, pu, pc, fa, tp in values:
        key = (v, s)
        typed = (pu, expected_round(pc), None if fa is None else Decimal(repr(fa)).normalize(),
                 None if tp is None else Decimal(repr(tp)).normalize())
        order = tuple(_nulls_last(x) for x in typed)
        if key not in picks or order < picks[key][0]:
            picks[key] = (order, typed)
    expected = sorted(((k[0], k[1]) + p[1] for k, p in picks.items()), key=str)
    for parts in (1, 5):
        df = rows.green(spark, built).repartition(parts)
        got = staging.stg_green_tripdata(df).select(
            "vendorid", F.second("pickup_datetime"), "pickup_locationid", "passenger_count",
            "fare_amount", "tip_amount").collect()
        got = sorted((tuple(x.normalize() if isinstance(x, Decimal) else x for x in r)
                      for r in got), key=str)
        assert got == expected
