"""Exchange rates for pricing and the fee formula.

Rates are a fixed-size master table.  For each (date, source currency) the
day's rates are folded into one map from target currency to rate, so a
transaction finds any conversion it needs with one broadcast join on its file
date and source currency.

Fee, for the matched rule (rate = source currency -> fee currency, 1 when they
are the same):

    fee = min(max(amount * variable + fixed * rate, min * rate), cap * rate)

Zero fixed, minimum and cap values are unset and stored as null; an unset
fixed term adds 0, unset bounds do not apply and the cap wins over the
minimum.  Without a rate the fixed term, minimum and cap are all dropped.  A
transaction no rule matched has rule id -1 and fee 0; a null amount gives a
null fee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearfee.sources.masterdata import scheme_rates
from clearfee.sources.tables import broadcast_if_bounded

FEE_DECIMAL = "decimal(38,15)"
RATE_DECIMAL = "decimal(18,9)"

FEE_COLUMNS = (
    "interchange_region_country_code", "interchange_rule_id", "interchange_fee_descriptor",
    "interchange_fee_currency", "interchange_fee_variable", "interchange_fee_fixed",
    "interchange_fee_min", "interchange_fee_cap", "interchange_exchange_value",
    "interchange_fee_fixed_source", "interchange_fee_min_source", "interchange_fee_cap_source",
    "interchange_fee_amount",
)


def rate_maps(rates: DataFrame) -> DataFrame:
    """(rate_date, currency_from) -> map of currency_to to exchange_value."""
    return scheme_rates(rates).groupBy("rate_date", "currency_from").agg(
        F.map_from_entries(F.collect_list(F.struct("currency_to", "exchange_value"))).alias("rates"))


def attach_rates(tx: DataFrame, maps: DataFrame, rate_bound: int) -> DataFrame:
    """Add ``rates`` for each transaction's file date and source currency."""
    side = broadcast_if_bounded(maps, rate_bound)
    cond = ((F.col("file_processing_date") == F.col("rate_date"))
            & (F.col("source_currency_code_alphabetic") == F.col("currency_from")))
    return tx.join(side, cond, "left").drop("rate_date", "currency_from")


def conversion_rate(source_ccy: Column, target_ccy: Column, rates: Column) -> Column:
    """Rate from the source to the target currency; 1 for the same currency."""
    return F.when(source_ccy == target_ccy, F.lit(1).cast(RATE_DECIMAL)).otherwise(
        F.try_element_at(rates, target_ccy)).cast(RATE_DECIMAL)


def scheme_rates_on(rates: DataFrame, date) -> DataFrame:
    """The scheme's rates of one day: r_from, r_to, r_value."""
    return scheme_rates(rates).where(F.col("rate_date") == F.lit(date)).select(
        F.col("currency_from").alias("r_from"), F.col("currency_to").alias("r_to"),
        F.col("exchange_value").alias("r_value"))


def unset_zero(term: Column) -> Column:
    """A fee term with zero read as unset (null)."""
    return F.when(term != 0, term)


def converted_terms(fixed: Column, fmin: Column, fcap: Column,
                    rate: Column) -> tuple[Column, Column, Column]:
    """Fixed fee, minimum and cap in the source currency; unset (zero) terms
    and every term without a rate are null."""
    return tuple(unset_zero(t) * rate for t in (fixed, fmin, fcap))


def fee_amount(amount: Column, variable: Column, fixed_source: Column,
               min_source: Column, cap_source: Column) -> Column:
    """The fee formula; unset (null) bounds do not apply."""
    base = amount * F.coalesce(variable, F.lit(0).cast("decimal(9,8)")) + F.coalesce(
        fixed_source, F.lit(0).cast("decimal(33,15)"))
    raised = F.greatest(base, min_source)
    return F.when(amount.isNotNull(), F.least(raised, cap_source)).cast(FEE_DECIMAL)


# How fee terms (fixed, minimum, cap) in the fee currency are converted to the
# source currency: by the source-to-fee rate (the established default) or by
# the fee-to-source rate.
FEE_FX_SOURCE_TO_FEE = "source_to_fee"
FEE_FX_FEE_TO_SOURCE = "fee_to_source"


def attach_fee_currency_rates(tx: DataFrame, maps: DataFrame, rate_bound: int,
                              matched: str = "matched_rule") -> DataFrame:
    """Add ``fee_rates``: the day's rates from the matched rule's fee currency."""
    side = broadcast_if_bounded(maps.select(
        F.col("rate_date").alias("fr_date"), F.col("currency_from").alias("fr_from"),
        F.col("rates").alias("fee_rates")), rate_bound)
    cond = ((F.col("file_processing_date") == F.col("fr_date"))
            & (F.col(matched)["fee_currency"] == F.col("fr_from")))
    return tx.join(side, cond, "left").drop("fr_date", "fr_from")


def price(tx: DataFrame, matched: str = "matched_rule",
          fee_fx: str = FEE_FX_SOURCE_TO_FEE) -> DataFrame:
    """Fee columns from the matched rule, the source amount and ``rates``
    (and ``fee_rates`` when terms convert at the fee-to-source rate)."""
    m = F.col(matched)
    source, fee_ccy = F.col("source_currency_code_alphabetic"), F.coalesce(m["fee_currency"], F.lit(""))
    if fee_fx == FEE_FX_SOURCE_TO_FEE:
        rate = conversion_rate(source, fee_ccy, F.col("rates"))
    elif fee_fx == FEE_FX_FEE_TO_SOURCE:
        rate = F.when(source == fee_ccy, F.lit(1).cast(RATE_DECIMAL)).otherwise(
            F.try_element_at(F.col("fee_rates"), source)).cast(RATE_DECIMAL)
    else:
        raise ValueError(f"unknown fee conversion {fee_fx!r}")

    fixed, fmin, fcap = (unset_zero(m[t]) for t in ("fee_fixed", "fee_min", "fee_cap"))
    fixed_s, min_s, cap_s = converted_terms(m["fee_fixed"], m["fee_min"], m["fee_cap"], rate)
    return tx.withColumns({
        "interchange_region_country_code": F.coalesce(m["region_country_code"], F.lit("")),
        "interchange_rule_id": F.coalesce(m["rule_id"], F.lit(-1)).cast("int"),
        "interchange_fee_descriptor": F.coalesce(m["fee_descriptor"], F.lit("")),
        "interchange_fee_currency": F.coalesce(m["fee_currency"], F.lit("")),
        "interchange_fee_variable": F.coalesce(m["fee_variable"], F.lit(0).cast("decimal(9,8)")),
        "interchange_fee_fixed": fixed,
        "interchange_fee_min": fmin,
        "interchange_fee_cap": fcap,
        "interchange_exchange_value": F.when(m.isNotNull(), rate),
        "interchange_fee_fixed_source": fixed_s,
        "interchange_fee_min_source": min_s,
        "interchange_fee_cap_source": cap_s,
        "interchange_fee_amount": fee_amount(F.col("source_amount"), m["fee_variable"],
                                             fixed_s, min_s, cap_s),
    }).drop(matched, *(["fee_rates"] if "fee_rates" in tx.columns else []))
