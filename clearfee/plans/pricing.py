"""Fee-rule and pricing jobs: active rules, normalised criteria, malformed
cells, the rule index of a batch, rule assignment, the fee grid, missing
rates, the end-to-end priced families and the reports built on them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.operators import fees as FEES
from clearfee.operators import missed_programs as MISSED
from clearfee.operators import quotes as QUOTES
from clearfee.operators import rules as RULES
from clearfee.plans.context import Landing
from clearfee.sources.masterdata import RATE_BRAND
from clearfee.sources.tables import broadcast_if_bounded

FAMILIES = ("draft", "sms")
RECORD_KEY = ("client_id", "file_id", "record")

# Stand-in transaction of the fee grid: processing date and amount.
GRID_DATE = _dt.date(2025, 11, 18)
GRID_AMOUNT = "100"
GRID_AMOUNT_DECIMAL = "decimal(18,4)"

UNMATCHED_RULE_ID = -1

# Dates whose rules are compared by default: before and after a year's releases.
SHEET_DATES = (_dt.date(2025, 3, 31), _dt.date(2026, 4, 1))

# Rules that a change is compared with by default: those after the spring release.
CHANGED_RULES_DATE = _dt.date(2026, 4, 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- rules

def active_fee_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule versions in force per file date and rule code, ranked by rule id."""
    land = Landing(spark, root)
    return RULES.active_fee_rules(land.table("fee_rule"), land.dates, land.control_rows).select(
        "file_processing_date", "region_country_code", "rule_id", "valid_from", "rule_rank")


def normalize_rule_criteria(spark: SparkSession, root: str) -> DataFrame:
    """One row per rule row and non-wildcard criterion, normalised."""
    return RULES.normalize_rule_criteria(Landing(spark, root).table("fee_rule"))


def report_malformed_rule_cells(spark: SparkSession, root: str) -> DataFrame:
    """Criteria cells no matching form accepts."""
    return RULES.report_malformed_rule_cells(Landing(spark, root).table("fee_rule"))


def unevaluable_rule_criteria(spark: SparkSession, root: str) -> DataFrame:
    """Criteria that test a column the transactions do not have, per family.

    Their rules never match, so each row is a rule to correct before pricing.
    """
    land = Landing(spark, root)
    return _union([
        RULES.unevaluable_criteria(land.table("fee_rule"), f, land.calculated(f).columns)
        for f in FAMILIES
    ])


def shadowed_fee_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules that can never win, because a rule with a lower id matches
    everything they match, per file date."""
    land = Landing(spark, root)
    return RULES.shadowed_fee_rules(land.table("fee_rule"), land.dates, land.control_rows)


def rule_sheet_changes(spark: SparkSession, root: str, before: _dt.date = SHEET_DATES[0],
                       after: _dt.date = SHEET_DATES[1]) -> DataFrame:
    """Rules added, rules ended and every changed cell between two dates."""
    return RULES.rule_sheet_changes(Landing(spark, root).table("fee_rule"), F.lit(before), F.lit(after))


def rebuild_rule_index(spark: SparkSession, root: str) -> DataFrame:
    """Criteria of the rule codes a batch uses, bound to each family's
    transaction columns: family, region_country_code, rule_id, valid_from,
    criterion, transaction_column, cell, kind.

    Codes absent from the batch's transactions are pruned by a semi join;
    criteria a family does not evaluate are left out.
    """
    land = Landing(spark, root)
    cells = RULES.normalize_rule_criteria(land.table("fee_rule"))
    parts = []
    for f in FAMILIES:
        codes = land.calculated(f, ["jurisdiction_assigned"]).select(
            F.col("jurisdiction_assigned").alias("region_country_code")).distinct()
        binding = spark.createDataFrame(
            RULES.bindings(f), "criterion string, transaction_column string")
        parts.append(
            cells.join(codes, "region_country_code", "left_semi")
            .join(F.broadcast(binding), "criterion")
            .select(F.lit(f).alias("family"), "region_country_code", "rule_id", "valid_from",
                    "criterion", "transaction_column", "cell", "kind"))
    return _union(parts)


# ---------------------------------------------------------------- rates

def missing_rate_report(spark: SparkSession, root: str) -> DataFrame:
    """(file date, source currency, fee currency) that pricing may need and
    that has no rate of the scheme's brand on that exact date."""
    land = Landing(spark, root)
    active = RULES.active_fee_rules(land.table("fee_rule"), land.dates, land.control_rows)
    fee_ccys = active.where(F.col("fee_currency").isNotNull()).select(
        "file_processing_date", F.col("fee_currency").alias("currency_to")).distinct()
    sources = F.broadcast(land.table("currency").select(
        F.col("currency_alphabetic_code").alias("currency_from")).distinct())
    # Every (date, fee currency) with every source currency: both sides come
    # from fixed-size master tables, and this product is the set to check.
    needed = fee_ccys.crossJoin(sources).where(F.col("currency_from") != F.col("currency_to"))
    have = land.rates.where(F.col("brand") == RATE_BRAND).select(
        F.col("rate_date").alias("file_processing_date"), "currency_from", "currency_to")
    return needed.join(have, ["file_processing_date", "currency_from", "currency_to"],
                       "left_anti").select("file_processing_date", "currency_from", "currency_to")


def rule_fee_grid(spark: SparkSession, root: str, date: _dt.date = GRID_DATE,
                  amount: str = GRID_AMOUNT) -> DataFrame:
    """Fee every rule active on ``date`` charges on ``amount`` in each source
    currency, with the fee terms converted at that day's rate."""
    land = Landing(spark, root)
    rules = RULES.distinct_rules(land.table("fee_rule")).where(
        F.col("valid_from").isNotNull() & (F.col("valid_from") <= F.lit(date))
        & (F.col("valid_until").isNull() | (F.col("valid_until") >= F.lit(date))))
    sources = F.broadcast(land.table("currency").select(
        F.col("currency_alphabetic_code").alias("source_currency")).distinct())
    day_rates = FEES.scheme_rates_on(land.rates, date)
    # The grid is by definition every active rule row with every currency;
    # both are fixed-size master tables (about 1,100 rules and 40 currencies).
    grid = rules.crossJoin(sources).join(
        F.broadcast(day_rates),
        (F.col("source_currency") == F.col("r_from")) & (F.col("fee_currency") == F.col("r_to")),
        "left")
    rate = F.when(F.col("source_currency") == F.col("fee_currency"),
                  F.lit(1).cast(FEES.RATE_DECIMAL)).otherwise(F.col("r_value"))
    amt = F.lit(amount).cast(GRID_AMOUNT_DECIMAL)
    terms = FEES.converted_terms(F.col("fee_fixed"), F.col("fee_min"), F.col("fee_cap"), rate)
    return grid.select(
        "region_country_code", "rule_id", "valid_from", "source_currency",
        rate.cast(FEES.RATE_DECIMAL).alias("exchange_value"),
        FEES.fee_amount(amt, F.col("fee_variable"), *terms).alias("fee_amount"),
    )


def quote_fees(spark: SparkSession, root: str, requests: DataFrame, date: _dt.date) -> DataFrame:
    """What planned transactions would cost on ``date``, before any file has landed.

    ``requests`` describes each of them by criteria of the rule sheet (see
    ``clearfee.operators.quotes``); each comes back with its ``rule_id`` and ``fee_amount``.
    """
    land = Landing(spark, root)
    return QUOTES.quote_fees(requests, land.table("fee_rule"), land.rule_rows, land.rate_maps,
                             land.rate_rows, F.lit(date))


# ---------------------------------------------------------------- priced families

def price_draft_files(spark: SparkSession, root: str) -> DataFrame:
    """Drafts end to end: typed, enriched, matched and priced."""
    return Landing(spark, root).priced("draft")


def price_sms_files(spark: SparkSession, root: str) -> DataFrame:
    """Single messages end to end: typed, enriched, matched and priced."""
    return Landing(spark, root).priced("sms")


def _priced_both(land: Landing, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = ("file_processing_date", "jurisdiction_assigned", "source_amount",
            "source_currency_code_alphabetic", *FEES.FEE_COLUMNS, *extra)
    return _union([
        land.priced(f).select(F.lit(f).alias("family"), *RECORD_KEY, *cols) for f in FAMILIES
    ])


def match_fee_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule each transaction takes (-1 when none matches)."""
    land = Landing(spark, root)
    return _union([
        land.priced(f).select(
            F.lit(f).alias("family"), *RECORD_KEY, "file_processing_date",
            "jurisdiction_assigned", F.col("interchange_rule_id").alias("rule_id"),
            F.col("interchange_fee_descriptor").alias("fee_descriptor"))
        for f in FAMILIES
    ])


def daily_fee_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, amounts and fees per client, date, family, rule code,
    rule and source currency (fees are in the source currency)."""
    land = Landing(spark, root)
    return _priced_both(land).groupBy(
        "client_id", "file_processing_date", "family",
        F.col("jurisdiction_assigned").alias("region_country_code"),
        F.col("interchange_rule_id").alias("rule_id"),
        F.col("source_currency_code_alphabetic").alias("source_currency"),
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("source_amount").alias("source_amount_total"),
        F.sum("interchange_fee_amount").alias("fee_amount_total"),
    )


def fee_by_jurisdiction(spark: SparkSession, root: str) -> DataFrame:
    """Interchange by jurisdiction class for billing review: per client,
    processing date, family, class (on-us, off-us, intraregional,
    interregional) and source currency, the transactions, how many a rule
    priced, and the amount and fee totals (fees are in the source currency)."""
    land = Landing(spark, root)
    rows = _priced_both(land, ("jurisdiction",))
    return rows.groupBy(
        "client_id", "file_processing_date", "family", "jurisdiction",
        F.col("source_currency_code_alphabetic").alias("source_currency"),
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("interchange_rule_id") != UNMATCHED_RULE_ID).alias("priced"),
        F.sum("source_amount").alias("source_amount_total"),
        F.sum("interchange_fee_amount").alias("fee_amount_total"),
    )


def rule_change_impact(spark: SparkSession, root: str, date: _dt.date = CHANGED_RULES_DATE,
                       since: _dt.date | None = None, until: _dt.date | None = None) -> DataFrame:
    """What each client's transactions would cost under the fee rules of ``date``.

    Every transaction of a file processed from ``since`` to ``until`` (default:
    all registered files) is matched to the rules of its own date and to those of
    ``date`` in one pass; both fees use the exchange rates of its own date.  One
    row per client and source currency: transactions, how many take another rule
    (``changed_rules``), lose theirs (``unpriced``) or cost something else
    (``changed_fees``), and the fee totals before and after.
    """
    land = Landing(spark, root)
    day = F.col("file_processing_date")
    period = day.isNotNull()
    if since:
        period &= day >= F.lit(since)
    if until:
        period &= day <= F.lit(until)
    parts = []
    for family in FAMILIES:
        rows = land.matched(family, {"rule_now": "file_processing_date",
                                     "rule_then": f"DATE '{date.isoformat()}'"})
        rows = rows.where(period).select(
            "client_id", "file_processing_date", "source_amount", "source_currency_code_alphabetic",
            "rates", "rule_now", "rule_then")
        for rule, fee in (("rule_now", "before"), ("rule_then", "after")):
            priced = land.price(rows, rule)
            rows = priced.withColumnsRenamed({
                "interchange_rule_id": f"rule_{fee}", "interchange_fee_amount": f"fee_{fee}",
            }).drop(*FEES.FEE_COLUMNS)
        parts.append(rows)
    other_rule = ~F.col("rule_before").eqNullSafe(F.col("rule_after"))
    return _union(parts).groupBy(
        "client_id", F.col("source_currency_code_alphabetic").alias("source_currency")).agg(
        F.count("*").alias("transactions"),
        F.count_if(other_rule).alias("changed_rules"),
        F.count_if(other_rule & (F.col("rule_after") == UNMATCHED_RULE_ID)).alias("unpriced"),
        F.count_if(~F.col("fee_before").eqNullSafe(F.col("fee_after"))).alias("changed_fees"),
        F.sum("fee_before").alias("fee_before"), F.sum("fee_after").alias("fee_after"),
    ).withColumn("fee_change", F.col("fee_after") - F.col("fee_before"))


def missed_fee_programs(spark: SparkSession, root: str) -> DataFrame:
    """What transactions priced by their code's default rule missed.

    One row per such transaction: the rule and fee it took, the nearest cheaper rule
    (``missed_rule_id``, ``missed_fee_descriptor``), the criteria it failed there, that
    rule's fee and the ``extra_cost`` of missing it, all in the source currency.  The
    columns on the missed rule are null where no other rule would have been cheaper.
    """
    land = Landing(spark, root)
    version = ["region_country_code", "rule_id", "valid_from"]
    defaults = broadcast_if_bounded(
        land.table("fee_rule").where("program_default = 'Y'").select(*version).distinct(), land.rule_rows)
    parts = []
    for family in FAMILIES:
        matched = land.match(land.calculated(family), family, keep_rules=True)
        fallen = matched.select("*", *[F.col("matched_rule")[c].alias(c) for c in version]).join(
            defaults, version, "left_semi")
        missed = F.col("missed")
        parts.append(MISSED.nearest_missed_rule(fallen, family).select(
            F.lit(family).alias("family"), *RECORD_KEY, "file_processing_date", "region_country_code", "rule_id",
            F.col("source_currency_code_alphabetic").alias("source_currency"), "source_amount", "fee_amount",
            missed["rule_id"].alias("missed_rule_id"), missed["fee_descriptor"].alias("missed_fee_descriptor"),
            missed["failed_criteria"].alias("failed_criteria"), missed["fee_amount"].alias("missed_fee_amount"),
            (F.col("fee_amount") - missed["fee_amount"]).cast(FEES.FEE_DECIMAL).alias("extra_cost")))
    return _union(parts)


def unpriced_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions no rule matched, with the rule code they were priced by."""
    land = Landing(spark, root)
    return _priced_both(land).where(F.col("interchange_rule_id") == UNMATCHED_RULE_ID).select(
        "family", *RECORD_KEY, "file_processing_date", "jurisdiction_assigned",
        "source_amount", "source_currency_code_alphabetic")


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions each active rule won per date and family; active rules
    that won nothing appear with zero hits, unmatched transactions as -1."""
    land = Landing(spark, root)
    hits = _priced_both(land).groupBy(
        "file_processing_date", F.col("jurisdiction_assigned").alias("region_country_code"),
        F.col("interchange_rule_id").alias("rule_id"),
    ).agg(
        F.count_if(F.col("family") == "draft").alias("draft_hits"),
        F.count_if(F.col("family") == "sms").alias("sms_hits"),
    )
    active = RULES.active_fee_rules(land.table("fee_rule"), land.dates, land.control_rows).select(
        "file_processing_date", "region_country_code", "rule_id").distinct()
    active = broadcast_if_bounded(active, land.rule_rows * max(land.control_rows, 1))
    out = hits.join(active, ["file_processing_date", "region_country_code", "rule_id"], "full")
    return out.select(
        "file_processing_date", "region_country_code", "rule_id",
        F.coalesce("draft_hits", F.lit(0)).alias("draft_hits"),
        F.coalesce("sms_hits", F.lit(0)).alias("sms_hits"),
        (F.coalesce("draft_hits", F.lit(0)) + F.coalesce("sms_hits", F.lit(0))).alias("hits"),
    )

