"""Edge-case tests for the scalar SQL expression helpers."""

from datetime import date, datetime
from decimal import Decimal

from ladderbook import functions as rules


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_cents_handles_float_error_and_rounds_half_away_from_zero(spark):
    doubles = ["0.1D + 0.2D", "0.125D", "-0.125D", "-20599.670000000002D"]
    amounts = [*doubles, "9999999999999999.99", "NULL"]
    expected = [30, 13, -13, -2059967, 999999999999999999, None]
    assert evaluate(spark, *map(rules.cents, amounts)) == expected


def test_dollars_preserves_precision_for_largest_amount(spark):
    (actual,) = evaluate(spark, rules.dollars("-999999999999999999"))
    assert actual == Decimal("-9999999999999999.99")


def test_pro_rata_rounds_positive_and_negative_amounts_to_nearest_cent(spark):
    cases = [
        ("182", "1"),
        ("183", "1"),
        ("-183", "1"),
        ("36500", "366"),
        ("100", "-200"),
    ]
    assert evaluate(spark, *(rules.pro_rata(*case) for case in cases)) == [
        0,
        1,
        -1,
        36600,
        -55,
    ]


def test_ratio_preserves_precision_and_returns_null_for_zero_denominator(spark):
    one = "CAST(1 AS DECIMAL(38,2))"
    three = "CAST(3 AS DECIMAL(38,2))"
    assert evaluate(spark, rules.ratio(one, three), rules.ratio(one, "0")) == [
        1 / 3,
        None,
    ]


def test_leap_day_anniversary_is_feb_29_only_in_leap_years(spark):
    actual = evaluate(
        spark, *(rules.anniversary("DATE'2020-02-29'", years) for years in "14")
    )
    assert actual == [date(2021, 2, 28), date(2024, 2, 29)]


def test_to_utc_handles_ambiguous_dst_hour_in_session_time_zone(spark):
    timestamps = [f"TIMESTAMP'2025-11-02 0{hour}:30:00.000001Z'" for hour in (5, 6)]
    expected = [datetime(2025, 11, 2, hour, 30, 0, 1) for hour in (5, 6)]
    assert evaluate(spark, *map(rules.to_utc, timestamps)) == expected


def test_month_index_is_continuous_across_year_boundary(spark):
    next_month = rules.month_index("DATE'2024-12-31'") + " + 1"
    assert evaluate(spark, rules.month_start(next_month)) == [date(2025, 1, 1)]


def test_literals_round_trip(spark):
    values = ["it's a \\ backslash", 3, 1e-7, date(2025, 12, 31)]
    assert evaluate(spark, *map(rules.literal, values)) == values
