"""Fee quotes: what a planned transaction would cost, from a description of it.

A request names its rule code (``region_country_code``), ``source_currency``,
``transaction_amount`` and any other criteria of the rule sheet as columns of the same
names.  A criterion without a column or value is unknown: it passes only negated tokens
and ``!=``.  Rules are matched as for landed transactions, so a quote is the fee that
pricing would charge.  Of several versions of the winning rule with one start date, the
dearest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearfee.operators import fees as FEES
from clearfee.operators import rules as RULES
from clearfee.sources.tables import broadcast_if_bounded

MATCH = (f"{RULES.in_force_sql('file_processing_date')} "
         f"AND forall(r.crits, c -> {RULES.CRITERION_TEST_SQL})")

# Matching versions of the first matching rule.
WINNERS_SQL = (f"filter(rules, r -> r.rule_id = rules[first_match - 1].rule_id "
               f"AND r.valid_from = rules[first_match - 1].valid_from AND {MATCH})")


def rule_fee(rule: Column, amount: Column, source: Column, rates: Column) -> Column:
    """Fee of ``rule`` on ``amount`` in the currency ``source``."""
    rate = FEES.conversion_rate(source, rule["fee_currency"], rates)
    terms = FEES.converted_terms(rule["fee_fixed"], rule["fee_min"], rule["fee_cap"], rate)
    return FEES.fee_amount(amount, rule["fee_variable"], *terms)


def quote_fees(requests: DataFrame, rules: DataFrame, rule_bound: int, rate_maps: DataFrame,
               rate_bound: int, date: Column) -> DataFrame:
    """``requests`` with ``rule_id`` and ``fee_amount`` (in the source currency) under the
    rules and exchange rates of ``date``; without a matching rule -1 and 0.

    ``rule_bound`` and ``rate_bound`` are the most rows that the two side tables can have.
    Requests are neither shuffled nor paired with rules.
    """
    unknown = {c: F.lit(None).cast("string") for c in RULES.EVALUATED_CRITERIA if c not in requests.columns}
    asked = requests.select(F.struct(*requests.columns).alias("request"), "*").withColumns(unknown | {
        "file_processing_date": date, "source_amount": F.col("transaction_amount"),
        "source_currency_code_alphabetic": F.col("source_currency")})
    priced = FEES.attach_rates(asked, rate_maps, rate_bound).select(
        "request", "file_processing_date", "source_amount", "source_currency_code_alphabetic", "rates",
        RULES.value_array(asked, RULES.DESCRIBED).alias("vals"))
    sets = RULES.rule_sets(rules.where("rule_id IS NOT NULL"), RULES.DESCRIBED)
    side = broadcast_if_bounded(sets, rule_bound)
    matched = priced.join(side, F.col("request.region_country_code") == F.col("region_country_code"), "left") \
        .withColumn("first_match", F.expr(RULES.first_match_sql("file_processing_date"))) \
        .withColumn("winners", F.when(F.col("first_match") > 0, F.expr(WINNERS_SQL)))
    fees = F.transform("winners", lambda rule: rule_fee(
        rule, F.col("source_amount"), F.col("source_currency_code_alphabetic"), F.col("rates")))
    found = F.col("winners").isNotNull()
    return matched.select(
        "request.*",
        F.when(found, F.col("winners")[0]["rule_id"]).otherwise(-1).cast("int").alias("rule_id"),
        F.when(found, F.array_max(fees)).otherwise(0).cast(FEES.FEE_DECIMAL).alias("fee_amount"))
