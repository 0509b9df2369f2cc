"""Calculated transaction fields (card attributes, jurisdiction, types, codes).

Enrichment first attaches the lookups every field reads, each with one join:
the card's account range (bucketed range join), the merchant's and the card
country's regions, the source currency's alphabetic code, the client's BIN
lists and the business type's class.  The master tables behind these lookups
keep a fixed size at every scale and are broadcast; transactions are never
shuffled for them.  Then every calculated field is a column expression built
by a function registered in ``DRAFT_FIELDS`` / ``SMS_FIELDS`` (the extension
point: add a builder to compute a new field).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearfee.functions.text import card_digits, card_key, first_non_blank
from clearfee.operators.ranges import RANGE_ATTRIBUTES, join_account_range
from clearfee.sources.tables import col

# Draft codes by direction: forward ones are the client's own side of the
# transaction, the second group the opposite side.
FORWARD_DRAFT_CODES = ("05", "25", "06", "26", "07", "27")
OPPOSITE_DRAFT_CODES = ("15", "35", "16", "36", "17", "37")
REVERSAL_DRAFT_CODES = ("25", "26", "27", "35", "36", "37")
PURCHASE_CODES = ("05", "15", "25", "35")
CREDIT_CODES = ("06", "16", "26", "36")
CASH_CODES = ("07", "17", "27", "37")

# Merchant categories classified apart from other purchases.
QUASI_CASH_MCCS = (4829, 6051, 7995)

# Message types that carry a financial transaction, and the reversal ones.
SMS_FINANCIAL_TYPES = ("0200", "0220", "0400", "0420")
SMS_REVERSAL_TYPES = ("0400", "0420")
SMS_EXCLUDED_CONDITIONS = ("13", "51")
SMS_SPECIAL_MCCS = (4815, 6010, 6011)

# Business types of approved single messages: processing-code prefix, merchant
# group, point-of-service condition and type.
SMS_APPROVED_TYPES = (
    ("00", "general", "usual", 1), ("01", "manual cash", "usual", 21), ("01", "ATM", "usual", 22),
    ("10", "general", "usual", 30), ("11", "general", "usual", 3), ("19", "general", "usual", 115),
    ("20", "general", "usual", 19), ("22", "general", "13", 20), ("26", "general", "usual", 25),
    ("29", "general", "usual", 200), ("30", "ATM", "usual", 247), ("40", "ATM", "usual", 250),
    ("50", "general", "usual", 27),
)
SMS_DECLINED_TYPE, SMS_DECLINED_ATM_TYPE = 236, 249

# Authorisation codes that are placeholders: last five characters.
PLACEHOLDER_AUTH_TAILS = (" ", "0000", "00000", "0000n", "0000p", "0000y")

# Draft-style transaction codes of single messages by class; reversals add 20.
CLASS_CODES = (("PUR", "05", "25"), ("CRD", "06", "26"), ("CSH", "07", "27"))

# Names of the card-attribute fields and the range column each reads.
RANGE_FIELDS = (("ardef_country", "ardef_country"), ("b2b_program_id", "b2b_program_id"),
                ("fast_funds", "fast_funds"), ("funding_source", "account_funding_source"),
                ("issuer_country", "country"), ("issuer_region", "region"),
                ("nnss_indicator", "nnss_indicator"), ("product_id", "product_id"),
                ("product_subtype", "product_subtype"),
                ("technology_indicator", "technology_indicator"),
                ("travel_indicator", "travel_indicator"))

CARD_COLUMN = {"draft": "account_number", "sms": "card_number"}
MERCHANT_COUNTRY = {"draft": "merchant_country_code", "sms": "card_acceptor_country"}
AUTH_CODE = {"draft": "authorization_code", "sms": "authorization_id_resp._code"}
SOURCE_CURRENCY = {"draft": "source_currency_code", "sms": "draft_currency_code"}

# Helper columns the lookups add; dropped once the fields are computed.
RANGE_PREFIX = "rng_"
LOOKUP_COLUMNS = ("card_key", "low_key_for_range", "table_key", "m_country_key", "m_region",
                  "a_region", "ccy_alpha",
                  "bins_issuing_6", "bins_issuing_8", "bins_acquiring")


# ---------------------------------------------------------------- lookups

def attach_lookups(tx: DataFrame, family: str, *, range_periods: DataFrame,
                   bucket_bound: int, country: DataFrame, currency: DataFrame,
                   client_bins: DataFrame) -> DataFrame:
    """Attach range attributes and master-data lookups to typed transactions.

    ``tx`` needs client_id, file_id, record, file_processing_date and the
    family's typed fields.
    """
    keyed = tx.withColumn("card_key", card_key(col(CARD_COLUMN[family])))
    ranged = join_account_range(keyed, range_periods.select(
        "since", "until", "low_key_for_range", "table_key",
        *[F.col(a).alias(RANGE_PREFIX + a) for a in RANGE_ATTRIBUTES]),
        bucket_bound, attributes=tuple(RANGE_PREFIX + a for a in RANGE_ATTRIBUTES))
    regions = country.select("country_code", "visa_region_code")
    merchant = F.broadcast(regions.select(
        F.col("country_code").alias("m_country_key"), F.col("visa_region_code").alias("m_region")))
    card_country = F.broadcast(regions.select(
        F.col("country_code").alias("a_country_key"), F.col("visa_region_code").alias("a_region")))
    ccy = F.broadcast(currency.select(
        F.col("currency_numeric_code").alias("ccy_numeric"),
        F.col("currency_alphabetic_code").alias("ccy_alpha")))
    out = (
        ranged
        .join(merchant, col(MERCHANT_COUNTRY[family]) == F.col("m_country_key"), "left")
        .join(card_country, F.col(RANGE_PREFIX + "ardef_country") == F.col("a_country_key"), "left")
        .join(ccy, col(SOURCE_CURRENCY[family]) == F.col("ccy_numeric"), "left")
        .join(F.broadcast(client_bins), "client_id", "left")
    )
    return out.drop("a_country_key", "ccy_numeric")


def attach_transaction_class(tx: DataFrame, transaction_type: DataFrame) -> DataFrame:
    """Class (PUR, CRD, CSH, UNK) of ``business_transaction_type``."""
    types = F.broadcast(transaction_type.select(
        F.col("business_transaction_type_id").alias("btt_id"),
        F.col("transaction_type_id").alias("transaction_class")))
    return tx.join(types, F.col("business_transaction_type").cast("string") == F.col("btt_id"),
                   "left").drop("btt_id")


# ---------------------------------------------------------------- field builders

def _rng(name: str) -> Column:
    return F.col(RANGE_PREFIX + name)


def _same_country(family: str) -> Column:
    # Drafts compare the transaction's own merchant country, messages the
    # country key found in the country table.
    merchant = col(MERCHANT_COUNTRY[family]) if family == "draft" else F.col("m_country_key")
    return F.coalesce(merchant == _rng("ardef_country"), F.lit(False))


def _same_region() -> Column:
    return F.coalesce(F.col("m_region") == F.col("a_region"), F.lit(False))


def _in(arr: Column, value: Column) -> Column:
    return F.coalesce(F.array_contains(arr, value), F.lit(False))


def _pad6(value: Column) -> Column:
    text = value.cast("string")
    return F.when(F.length(text) < 6, F.lpad(text, 6, "0")).otherwise(text)


def _issuing_bin_hit(family: str) -> Column:
    card = card_digits(col(CARD_COLUMN[family]))
    return (_in(F.col("bins_issuing_6"), F.substring(card, 1, 6))
            | _in(F.col("bins_issuing_8"), F.substring(card, 1, 8)))


def on_us(family: str) -> Column:
    """Domestic transaction where the client is on both sides."""
    same = _same_country(family)
    if family == "draft":
        collection = F.coalesce(F.col("collection_only_flag") == "C", F.lit(False))
        acq = _in(F.col("bins_acquiring"),
                  _pad6(F.col("account_reference_number_acquiring_identifier")))
        out_side = F.coalesce(F.col("file_type") == "OUT", F.lit(False))
        in_side = F.coalesce(F.col("file_type") == "IN", F.lit(False))
        return same & ((out_side & (collection | _issuing_bin_hit(family)))
                       | (in_side & (collection | acq)))
    ind = F.col("issuer_acquirer_indicator")
    acq = _in(F.col("bins_acquiring"), _pad6(F.col("acquiring_institution_id_1")))
    return same & ((F.coalesce(ind == "A", F.lit(False)) & _issuing_bin_hit(family))
                   | (F.coalesce(ind == "I", F.lit(False)) & acq))


def jurisdiction(family: str) -> Column:
    same = _same_country(family)
    return (F.when(on_us(family), "on-us").when(same, "off-us")
            .when(_same_region(), "intraregional").otherwise("interregional"))


def jurisdiction_assigned(family: str) -> Column:
    """Rule code: the country if domestic, the region if intraregional, else 9."""
    merchant = col(MERCHANT_COUNTRY[family]) if family == "draft" else F.col("m_country_key")
    return (F.when(_same_country(family), merchant)
            .when(_same_region(), F.col("a_region")).otherwise(F.lit("9")))


def authorization_code_valid(family: str) -> Column:
    code = col(AUTH_CODE[family])
    invalid = F.coalesce(code.endswith("x"), F.lit(False)) | F.coalesce(
        F.right(code, F.lit(5)).isin(*PLACEHOLDER_AUTH_TAILS), F.lit(False))
    return F.when(invalid, "INVALID").otherwise("VALID")


def business_mode(family: str) -> Column:
    if family == "draft":
        code, ftype = F.col("draft_code"), F.col("file_type")
        fwd, opp = code.isin(*FORWARD_DRAFT_CODES), code.isin(*OPPOSITE_DRAFT_CODES)
        return (F.when(fwd & (ftype == "OUT"), "Acquiring").when(opp & (ftype == "OUT"), "Issuing")
                .when(fwd & (ftype == "IN"), "Issuing").when(opp & (ftype == "IN"), "Acquiring")
                .otherwise(""))
    ind = F.col("issuer_acquirer_indicator")
    return F.when(ind == "A", "Acquiring").when(ind == "I", "Issuing").otherwise("")


def draft_transaction_type(specific_first: bool = False) -> Column:
    """Business type of a draft; first matching row of the decision table.

    With ``specific_first`` the credit sub-types 20 (special condition 7 or 8)
    and 25 (qualifier 2) are tested before the general credit type 19.
    """
    code, mcc = F.col("draft_code"), F.col("merchant_category_code")
    quasi = F.coalesce(mcc.isin(*QUASI_CASH_MCCS), F.lit(False))
    credit = code.isin(*CREDIT_CODES) & F.coalesce(F.col("usage_code") == 1, F.lit(False))
    rule = F.when(code.isin(*PURCHASE_CODES) & ~quasi, 1).when(code.isin(*PURCHASE_CODES) & quasi, 3)
    if specific_first:
        special = F.col("special_condition_indicator_merchant_draft_indicator").isin("7", "8")
        rule = (rule.when(credit & F.coalesce(special, F.lit(False)), 20)
                .when(credit & F.coalesce(F.col("draft_code_qualifier_0") == 2, F.lit(False)), 25))
    rule = (rule.when(credit, 19)
            .when(code.isin(*CASH_CODES) & F.coalesce(mcc == 6010, F.lit(False)), 21)
            .when(code.isin(*CASH_CODES) & F.coalesce(mcc == 6011, F.lit(False)), 22))
    return rule.otherwise(255).cast("int")


def sms_transaction_type() -> Column:
    """Business type of a single message (null for non-financial messages)."""
    def holds(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    merchant, condition = F.col("merchant's_type"), F.col("pos_condition_code")
    merchants = {"general": ~holds(merchant.isin(*SMS_SPECIAL_MCCS)),
                 "manual cash": merchant == 6010, "ATM": merchant == 6011}
    conditions = {"usual": ~holds(condition.isin(*SMS_EXCLUDED_CONDITIONS)), "13": condition == "13"}
    prefix = F.substring(F.col("processing_code"), 1, 2)
    approved = F.coalesce(*[
        F.when((prefix == code) & merchants[group] & conditions[at], business_type)
        for code, group, at, business_type in SMS_APPROVED_TYPES])
    declined = F.when(merchants["ATM"], SMS_DECLINED_ATM_TYPE).otherwise(SMS_DECLINED_TYPE)
    response = F.col("response_code")
    return F.when(F.col("request_message_type").isin(*SMS_FINANCIAL_TYPES),
                  F.when(response == "00", approved).when(response != "00", declined)).cast("int")


def reversal_indicator(family: str) -> Column:
    if family == "draft":
        return F.when(F.col("draft_code").isin(*REVERSAL_DRAFT_CODES), 1).otherwise(0)
    rev = F.col("request_message_type").isin(*SMS_REVERSAL_TYPES) & (F.col("response_code") == "00")
    return F.when(F.coalesce(rev, F.lit(False)), 1).otherwise(0)


def timeliness(family: str) -> Column:
    if family == "draft":
        return F.datediff(F.col("central_processing_date"), F.col("purchase_date"))
    return F.datediff(F.col("settlement_date_sms"), F.col("local_draft_date"))


def transaction_code_sms(transaction_class: Column, reversal: Column) -> Column:
    rule = F.when(F.lit(False), F.lit(None))
    for cls, plain, reversed_code in CLASS_CODES:
        rule = rule.when((transaction_class == cls) & (reversal == 0), plain)
        rule = rule.when((transaction_class == cls) & (reversal == 1), reversed_code)
    return rule.otherwise("")


FieldBuilder = Callable[[str], Column]


def _range_builder(attr: str) -> FieldBuilder:
    return lambda family: _rng(attr)


COMMON_FIELDS: dict[str, FieldBuilder] = {
    **{name: _range_builder(attr) for name, attr in RANGE_FIELDS},
    "authorization_code_valid": authorization_code_valid,
    "business_mode": business_mode,
    "issuer_bin_8": lambda family: F.substring(card_digits(col(CARD_COLUMN[family])), 1, 8),
    "jurisdiction": jurisdiction,
    "jurisdiction_assigned": jurisdiction_assigned,
    "jurisdiction_country": lambda family: col(MERCHANT_COUNTRY[family]),
    "jurisdiction_region": lambda family: F.col("m_region"),
    "reversal_indicator": reversal_indicator,
    "source_currency_code_alphabetic": lambda family: F.col("ccy_alpha"),
    "timeliness": timeliness,
}

DRAFT_FIELDS: dict[str, FieldBuilder] = {
    **COMMON_FIELDS,
    "business_application_id": lambda f: first_non_blank(
        *[col(f"business_application_id_{m}") for m in ("fl", "cr", "ft")]),
    "business_format_code": lambda f: first_non_blank(
        *[col(f"business_format_code_{m}") for m in ("cr", "fl", "ft", "df", "pd", "sd", "sp")]),
    "business_transaction_type": lambda f: draft_transaction_type(),
    "message_reason_code": lambda f: first_non_blank(
        *[col(f"message_reason_code_{m}") for m in ("df", "sd", "sp")]),
    "network_identification_code": lambda f: first_non_blank(
        *[col(f"network_identification_code_{m}") for m in ("df", "sd", "sp")]),
    "surcharge_amount": lambda f: F.greatest(
        *[col(f"surcharge_amount_{m}") for m in ("df", "sd", "sp")]),
    "type_of_purchase": lambda f: first_non_blank(
        *[col(f"type_of_purchase_{m}") for m in ("fl", "ft")]),
}

SMS_FIELDS: dict[str, FieldBuilder] = {
    **COMMON_FIELDS,
    "acquirer_bin": lambda f: F.substring(F.col("retrieval_reference_number"), 1, 6),
    "business_transaction_type": lambda f: sms_transaction_type(),
    "processing_code_transaction_type": lambda f: F.substring(F.col("processing_code"), 1, 2),
    "source_amount": lambda f: F.col("draft_amount"),
}

FIELDS = {"draft": DRAFT_FIELDS, "sms": SMS_FIELDS}


def with_calculated_fields(tx: DataFrame, family: str, names: list[str] | None = None,
                           transaction_type: DataFrame | None = None,
                           clash_suffix: str | None = None) -> DataFrame:
    """Add calculated fields to looked-up transactions of ``family``.

    ``names`` selects fields (all by default).  Messages also get
    ``transaction_code_sms``, which needs ``transaction_type``.  A typed column
    whose name a calculated field takes is kept under ``name + clash_suffix``.
    """
    if family not in FIELDS:
        raise ValueError(f"unsupported record family {family!r}")
    builders = FIELDS[family]
    wanted = sorted(builders) if names is None else list(names)
    suffix = clash_suffix or ("_baseii" if family == "draft" else "_sms")
    for name in wanted:
        if name in tx.columns:
            tx = tx.withColumnRenamed(name, name + suffix)
    out = tx.withColumns({name: builders[name](family) for name in wanted if name in builders})
    if family == "sms" and (names is None or "transaction_code_sms" in names):
        if transaction_type is None:
            raise ValueError("transaction_code_sms needs the transaction_type table")
        if "business_transaction_type" not in out.columns:
            out = out.withColumn("business_transaction_type", sms_transaction_type())
        if "reversal_indicator" not in out.columns:
            out = out.withColumn("reversal_indicator", reversal_indicator("sms"))
        out = attach_transaction_class(out, transaction_type).withColumn(
            "transaction_code_sms",
            transaction_code_sms(F.col("transaction_class"), F.col("reversal_indicator")),
        ).drop("transaction_class")
    return out


def drop_lookups(df: DataFrame) -> DataFrame:
    """Remove the helper columns ``attach_lookups`` added."""
    extra = [c for c in df.columns if c.startswith(RANGE_PREFIX) or c in LOOKUP_COLUMNS]
    return df.drop(*extra)
