"""The Column-level criterion tests, on the hand-derived cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from clearfee.functions import criteria as C
from clearfee.sources import masterdata as MD


def _list(spark, cell, values, space_preserving=False):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    p = C.parse_cell(F.lit(cell), "list")
    v = C.list_value(F.col("v"), space_preserving)
    return [r[0] for r in df.select(C.list_test(p, v, C.integer_of(v))).collect()]


def test_list_tokens_ranges_and_negation(spark):
    assert _list(spark, "01-05", ["03", "3"]) == [False, True]
    assert _list(spark, "NOT:A,B", ["A", "B", "C"]) == [False, True, False]
    assert _list(spark, "NOT:A,NOT:B", ["A", "C", None]) == [False, True, True]
    assert _list(spark, "SPACE", [" "], space_preserving=True) == [True]
    assert _list(spark, "BLANK", [" "]) == [True]


def test_numeric_and_amount_tests(spark):
    df = spark.createDataFrame([(2.0,), (31.0,), (None,)], "x double")
    p = C.parse_cell(F.lit("BETWEEN 3 AND 30"), "numeric")
    assert [r[0] for r in df.select(C.numeric_test(p, F.col("x"))).collect()] == \
        [False, False, False]
    p = C.parse_cell(F.lit("!=5"), "numeric")
    assert [r[0] for r in df.select(C.numeric_test(p, F.col("x"))).collect()] == \
        [True, True, True]
    tx = spark.createDataFrame([(Decimal("80.00"),), (Decimal("81.00"),)], "a decimal(18,2)")
    rates = F.create_map(F.lit("USD"), F.lit(Decimal("1.25")).cast("decimal(18,9)"))
    p = C.parse_cell(F.lit("usd, <= 100"), "amount")
    got = [r[0] for r in tx.select(C.amount_test(p, F.col("a"), F.lit("EUR"), rates)).collect()]
    assert got == [True, False]


def test_select_rows_filters_and_projects(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "k string, n int")
    out = MD.select_rows(df, ["n"], {"k": "B"})
    assert [r[0] for r in out.collect()] == [2]
