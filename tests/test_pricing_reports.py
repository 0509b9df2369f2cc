"""Pricing reports equal the same totals computed row by row from the priced
transactions."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from clearfee.plans import pricing
from clearfee.plans.context import Landing

from conftest import data_dir

SMALL = data_dir("sf0.001")


def _priced_rows(spark):
    land = Landing(spark, SMALL)
    for family in ("draft", "sms"):
        for r in land.priced(family).select(
                "client_id", "file_processing_date", "jurisdiction", "jurisdiction_assigned",
                "source_currency_code_alphabetic", "source_amount", "interchange_rule_id",
                "interchange_fee_amount").collect():
            yield family, r


def _add(a, b):
    return b if a is None else (a if b is None else a + b)


def test_fee_by_jurisdiction_matches_row_by_row_totals(spark):
    expected = defaultdict(lambda: [0, 0, None, None])
    for family, r in _priced_rows(spark):
        key = (r["client_id"], r["file_processing_date"], family, r["jurisdiction"],
               r["source_currency_code_alphabetic"])
        e = expected[key]
        e[0] += 1
        e[1] += r["interchange_rule_id"] != -1
        e[2] = _add(e[2], r["source_amount"])
        e[3] = _add(e[3], r["interchange_fee_amount"])
    got = {(r["client_id"], r["file_processing_date"], r["family"], r["jurisdiction"],
            r["source_currency"]): [r["transactions"], r["priced"], r["source_amount_total"],
                                    r["fee_amount_total"]]
           for r in pricing.fee_by_jurisdiction(spark, SMALL).collect()}
    assert got == {k: v for k, v in expected.items()}


def test_daily_fee_summary_matches_row_by_row_totals(spark):
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for family, r in _priced_rows(spark):
        key = (r["client_id"], r["file_processing_date"], family, r["jurisdiction_assigned"],
               r["interchange_rule_id"], r["source_currency_code_alphabetic"])
        e = expected[key]
        e[0] += 1
        e[1] += r["source_amount"] or 0
        e[2] += r["interchange_fee_amount"] or 0
    got = {(r["client_id"], r["file_processing_date"], r["family"], r["region_country_code"],
            r["rule_id"], r["source_currency"]): [r["transactions"],
                                                   r["source_amount_total"] or Decimal(0),
                                                   r["fee_amount_total"] or Decimal(0)]
           for r in pricing.daily_fee_summary(spark, SMALL).collect()}
    assert got == dict(expected)


def test_unpriced_and_hit_counts_agree_with_matches(spark):
    matches = pricing.match_fee_rules(spark, SMALL).collect()
    unpriced = pricing.unpriced_transactions(spark, SMALL).count()
    assert unpriced == sum(1 for r in matches if r["rule_id"] == -1)
    hits = pricing.rule_hit_counts(spark, SMALL).collect()
    assert sum(r["hits"] for r in hits) == len(matches)
