"""Approximate reports stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from clearfee.plans import transactions
from clearfee.plans.context import Landing

from conftest import data_dir


def test_distinct_card_estimates_within_eight_percent(spark):
    root = data_dir("sf0.01")
    est = {(r[0], r[1]): r[2] for r in transactions.approx_distinct_cards(spark, root).collect()}
    exact = {(r[0], r[1]): r[2] for r in transactions.exact_card_counts(
        transactions._cards(Landing(spark, root))).collect()}
    assert est.keys() >= exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.08 * n, (key, est[key], n)


def test_amount_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = {r["merchant_category_code"]: r for r in
           transactions.approx_amount_quantiles(spark, root).collect()}
    drafts = Landing(spark, root).typed("draft").where(
        F.col("source_amount").isNotNull() & F.col("merchant_category_code").isNotNull())
    amounts = {}
    for r in drafts.select("merchant_category_code", "source_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for mcc, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[mcc]["drafts"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            target = q * n
            lo = sum(1 for v in values if v < got[mcc][col])
            hi = sum(1 for v in values if v <= got[mcc][col])
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (mcc, col)
