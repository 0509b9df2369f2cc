"""Fee programs that transactions nearly qualified for.

A transaction that meets none of its code's special rules falls to the code's default
rule.  Of the rules before it that would have been cheaper, the one with the fewest failed
criteria is the nearest; on a tie the cheapest, then the first.  Rules that no transaction
of the family can meet (a malformed cell, or a criterion on a column it lacks) don't count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearfee.operators import rules as RULES
from clearfee.operators.quotes import rule_fee

MEETABLE_SQL = ("forall(r.crits, c -> vals[c.idx].known AND coalesce("
                "CASE c.kind WHEN 'list' THEN c.l.ok WHEN 'numeric' THEN c.n.ok ELSE c.a.ok END, false))")


def earlier_rules_sql(family: str) -> str:
    """Each rule in force before the matched one, with the names of its failed criteria."""
    names = ", ".join(f"'{criterion}'" for criterion, _ in RULES.bindings(family))
    return ("transform("
            f"filter(rules, r -> r.ord < matched_rule.ord AND {RULES.in_force_sql('file_processing_date')} "
            f"AND {MEETABLE_SQL}), r -> struct(r AS rule, transform(filter(r.crits, "
            f"c -> NOT coalesce({RULES.CRITERION_TEST_SQL}, false)), c -> array({names})[c.idx]) AS failed))")


def nearest_missed_rule(matched: DataFrame, family: str) -> DataFrame:
    """Add ``fee_amount``, the matched rule's fee, and ``missed``: the nearest cheaper rule's
    failed criteria (``failed_criteria``), fee, id and descriptor; null if none is cheaper.

    ``matched`` comes from ``assign_fee_rule`` with its rules kept.
    """
    money = F.col("source_amount"), F.col("source_currency_code_alphabetic"), F.col("rates")
    options = F.transform(F.expr(earlier_rules_sql(family)), lambda option: F.struct(
        F.size(option["failed"]).alias("failures"),
        rule_fee(option["rule"], *money).alias("fee_amount"),
        option["rule"]["ord"].alias("ord"),
        option["rule"]["rule_id"].alias("rule_id"),
        option["rule"]["fee_descriptor"].alias("fee_descriptor"),
        option["failed"].alias("failed_criteria")))
    return matched.withColumn("fee_amount", rule_fee(F.col("matched_rule"), *money)).withColumn(
        "missed", F.array_min(F.filter(options, lambda o: o["fee_amount"] < F.col("fee_amount"))))
