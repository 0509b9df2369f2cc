"""Typing of fixed-width field text: hand-derived cases, file date 2025-11-18."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clearfee.functions import text as T

FILE_DATE = dt.date(2025, 11, 18)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string").withColumn(
        "fd", F.lit(FILE_DATE))
    return [r[0] for r in df.select(fn(F.col("v"), F.col("fd"))).collect()]


def test_clean_string_strips_and_keeps_one_space_for_blank(spark):
    assert _apply(spark, [" AB ", "   ", "\tA\xa0"], lambda c, fd: T.clean_string(c)) == \
        ["AB", " ", "A"]


def test_strip_removes_spaces_mixed_with_other_white_space(spark):
    assert _apply(spark, [" \t A B \xa0 ", "  \t ", "", None], lambda c, fd: T.strip(c)) == \
        ["A B", "", "", None]


def test_clean_integer(spark):
    assert _apply(spark, ["0012", "12X", "   ", " -7 "], lambda c, fd: T.clean_integer(c)) == \
        [12, None, None, -7]


def test_long_numbers_are_read_as_far_as_the_type_holds_them(spark):
    values = ["1" * 18, "1" * 19, "1" * 20, "0" * 18 + "12", "9223372036854775808"]
    assert _apply(spark, values, lambda c, fd: T.clean_integer(c)) == [
        int("1" * 18), int("1" * 19), None, 12, None]
    assert _apply(spark, values[:4], lambda c, fd: T.clean_zoned_decimal(c, 2)) == [
        Decimal("1" * 16 + ".11"), None, None, Decimal("0.12")]


def test_zoned_decimal_overpunch_is_unsigned(spark):
    got = _apply(spark, ["0001234{", "0001234A", "0001234J", "00012-34", "   "],
                 lambda c, fd: T.clean_zoned_decimal(c, 2))
    assert got == [Decimal("123.40"), Decimal("123.41"), Decimal("123.41"), None, None]


def test_month_day_dates_take_the_file_year_or_the_one_before(spark):
    got = _apply(spark, ["1118", "1119", "0229", "0000"], T.parse_mmdd)
    assert got == [dt.date(2025, 11, 18), dt.date(2024, 11, 19), None, None]


def test_year_digit_day_of_year_dates(spark):
    got = _apply(spark, ["5322", "5323", "8100", "5000"], T.parse_yddd)
    assert got == [dt.date(2025, 11, 18), dt.date(2015, 11, 19), dt.date(2018, 4, 9), None]


def test_full_year_day_of_year_dates(spark):
    got = _apply(spark, ["2025309", "2025366", "2025367", "0000100"],
                 lambda c, fd: T.parse_yyyyddd(c))
    assert got == [dt.date(2025, 11, 5), dt.date(2026, 1, 1), None, None]


def test_strftime_dates(spark):
    got = _apply(spark, ["20251119", "20250230", "2025111"],
                 lambda c, fd: T.parse_strftime(c, "%Y%m%d"))
    assert got == [dt.date(2025, 11, 19), None, None]


def test_card_key_reads_masked_digits_as_zero(spark):
    # Card numbers made up for the test.
    got = _apply(spark, ["4000**1234567890", "ABCDEFGHIJ", "12345", " "],
                 lambda c, fd: T.card_key(c))
    assert got == [400000123, None, 12345, None]


def test_first_non_blank_treats_one_space_as_blank(spark):
    df = spark.createDataFrame([(" ", "B", "C"), (" ", " ", None)], "a string, b string, c string")
    got = [r[0] for r in df.select(T.first_non_blank(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["B", None]


def test_signed_zoned_decimals_apply_the_overpunch_sign(spark):
    got = _apply(spark, ["0001234{", "0001234}", "0001234J"],
                 lambda c, fd: T.clean_zoned_decimal(c, 2, signed=True))
    assert got == [Decimal("123.40"), Decimal("-123.40"), Decimal("-123.41")]
