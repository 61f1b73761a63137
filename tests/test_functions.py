import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopline.functions import (
    clean_text,
    is_valid_email,
    net_amount,
    parse_money,
    parse_quantity,
    safe_boolean,
    safe_date,
    safe_timestamp_ntz,
    title_case,
)


def one_column(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_strips_spaces_only_and_maps_null_tokens(spark):
    got = one_column(spark, ["  a ", "\ta\t", "", "   ", "NULL", " null ", "Null", None], clean_text)
    assert got == ["a", "\ta\t", None, None, None, None, "Null", None]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("jean-luc", "Jean-Luc"),
        ("d'arvel", "D'arvel"),
        ("KANUTOR", "Kanutor"),
        ("saint-xami sur   mer", "Saint-Xami Sur   Mer"),
        ("éCORLOYUL", "Écorloyul"),
        ("o.brien", "O.Brien"),
        ("2nd avenue", "2nd Avenue"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, raw, expected):
    assert one_column(spark, [raw], title_case) == [expected]


def test_safe_boolean_words(spark):
    values = ["True", "t", "YES", "y", "on", "1", "FALSE", "f", "No", "n", "OFF", "0", "maybe", "2", None]
    assert one_column(spark, values, safe_boolean) == [True] * 6 + [False] * 6 + [None] * 3


def test_safe_date_real_iso_days_only(spark):
    values = ["2026-01-05", "2026-02-30", "2026-2-1", "2026/01/05", "20260105", "2026-01-05 10:00", "n/a", None]
    assert one_column(spark, values, safe_date) == [dt.date(2026, 1, 5)] + [None] * 7


def test_money_parsing_rounds_half_up_and_rejects_other_text(spark):
    values = ["56.69", "12", "1.005", "-2.345", "7,25", "n/a", "123456789.00", "99999999.99", "99999999.995", "1e3", None]
    expected = [
        Decimal("56.69"),
        Decimal("12.00"),
        Decimal("1.01"),
        Decimal("-2.35"),
        None,
        None,
        None,
        Decimal("99999999.99"),
        None,
        None,
        None,
    ]
    assert one_column(spark, values, parse_money) == expected


def test_quantity_parsing(spark):
    values = ["1", "2.5", "1.0", "-1", "0", "two", "3.", ".5", None]
    expected = [Decimal(1), Decimal(3), Decimal(1), Decimal(-1), Decimal(0), None, None, None, None]
    assert one_column(spark, values, parse_quantity) == expected


def test_text_ending_in_a_line_break_is_no_date_number_or_time(spark):
    assert one_column(spark, ["2026-01-05\n"], safe_date) == [None]
    assert one_column(spark, ["12.40\n"], parse_money) == [None]
    assert one_column(spark, ["3\n"], parse_quantity) == [None]
    assert one_column(spark, ["2026-01-05T10:00:00\n"], safe_timestamp_ntz) == [None]


def test_email_pattern(spark):
    values = [
        "a.b@example.com",
        "A.B@EXAMPLE.COM",
        "no-at-sign.com",
        "a@@b.com",
        "a@b",
        "a@b.c",
        "a@b.com\n",
        None,
    ]
    assert one_column(spark, values, is_valid_email) == [True, True, False, False, False, False, False, None]


def test_timestamps_keep_local_time_and_drop_zone(spark):
    values = [
        "2026-01-05T10:00:01",
        "2026-01-05 10:00:01",
        "2026-01-05T10:00:01Z",
        "2026-01-05T10:00:01+01:00",
        "2026-01-05T10:00:01.123",
        "2026-02-30T10:00:00",
        "garbage",
        "",
        None,
    ]
    got = one_column(spark, values, safe_timestamp_ntz)
    base = dt.datetime(2026, 1, 5, 10, 0, 1)
    assert got == [base, base, base, base, base.replace(microsecond=123000), None, None, None, None]


def test_net_amount_is_floored_at_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("5.00")), (None, Decimal("2.00"))],
        "g decimal(38,2), d decimal(10,2)",
    )
    got = [r[0] for r in df.select(net_amount("g", "d")).collect()]
    assert got == [Decimal("7.00"), Decimal("0.00"), Decimal("0.00")]
