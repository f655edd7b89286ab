"""Tests for the rounding and date column functions."""

from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skyledger.functions.dates import calendar_day, seconds_between, utc_literal
from skyledger.functions.rounding import hundredths
from tests.compare import listed
from tests.rows import make_df


def round_with_decimal(value: float) -> float:
    pre_rounded = Decimal(repr(value)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
    return float(pre_rounded.quantize(Decimal("0.01"), ROUND_HALF_UP))


near_rounding_ties = st.builds(
    lambda cents, noise: (cents + 0.5) / 100 + noise,
    st.integers(-(10**9), 10**9),
    st.sampled_from([0, 1e-13, -1e-13, 4e-10, -4e-10, 6e-10, -6e-10]),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        near_rounding_ties | st.floats(-1e15, 1e15), min_size=100, max_size=100
    )
)
def test_rounding_matches_decimal_arithmetic(spark, values):
    rounded_df = make_df([{"x": value} for value in values], "x DOUBLE").withColumn(
        "y", hundredths("x")
    )
    assert listed(rounded_df, "x", "y") == [
        (value, round_with_decimal(value)) for value in sorted(values)
    ]


def test_rounding_preserves_nulls_and_large_values_and_avoids_negative_zero(spark):
    values = [
        lit(value).cast("double") for value in (None, 1e300, -0.001, 1.005, -1.005)
    ]
    assert (
        repr(tuple(spark.range(1).select(*map(hundredths, values)).first()))
        == "(None, 1e+300, 0.0, 1.01, -1.01)"
    )


def test_timestamp_functions_ignore_session_time_zone_and_dst(spark):
    dst_gap_time = datetime(2026, 9, 27, 2, 30, 0, 250)
    tz_aware_time = dst_gap_time.replace(tzinfo=UTC).astimezone(
        timezone(timedelta(hours=-7))
    )
    elapsed_seconds = seconds_between(
        utc_literal(datetime(2026, 9, 27)), utc_literal(datetime(2026, 9, 28))
    )
    row = (
        spark.range(1)
        .select(utc_literal(dst_gap_time), utc_literal(tz_aware_time), elapsed_seconds)
        .first()
    )
    assert tuple(row) == (dst_gap_time, dst_gap_time, 86400)


def test_calendar_day_uses_leap_year_numbering(spark):
    dates = [
        lit(text).cast("date")
        for text in ("2025-02-28", "2024-02-29", "2025-03-01", "2025-12-31")
    ]
    assert tuple(spark.range(1).select(*map(calendar_day, dates)).first()) == (
        59,
        60,
        61,
        366,
    )
