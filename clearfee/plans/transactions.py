"""Jobs over draft and single-message transactions: field extraction and
typing, the rejects of untypable fields, and the calculated fields (card
attributes, jurisdiction, business mode and type, codes, timeliness) alone or
as audits and reports.

Jobs that cover both families return one row per record with a ``family``
column (``draft`` or ``sms``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.functions.text import card_key, is_blank
from clearfee.operators import enrich as E
from clearfee.operators.ranges import join_account_range
from clearfee.plans.context import Landing
from clearfee.sources.tables import col

FAMILIES = ("draft", "sms")
RECORD_KEY = ("client_id", "file_id", "record")

# Typed columns each family's jobs read under one common name.
CARD = {"draft": "account_number", "sms": "card_number"}
MERCHANT_COUNTRY = {"draft": "merchant_country_code", "sms": "card_acceptor_country"}
AUTH_CODE = {"draft": "authorization_code", "sms": "authorization_id_resp._code"}
SOURCE_CURRENCY = {"draft": "source_currency_code", "sms": "draft_currency_code"}
AMOUNT = {"draft": "source_amount", "sms": "draft_amount"}

# Draft codes whose amount an acquirer is owed, and those whose amount it owes.
ACQUIRER_OWED_CODES = ("05", "07", "26")
ACQUIRER_OWING_CODES = ("06", "25", "27")
POSITION_DECIMAL = "decimal(28,2)"

# Range attributes the card lookup reports.
LOOKUP_ATTRIBUTES = ("ardef_country", "country", "region", "account_funding_source", "product_id")

# Calculated fields of each family, in output order.
DRAFT_CALCULATED = tuple(sorted(E.DRAFT_FIELDS))
SMS_CALCULATED = tuple(sorted([*E.SMS_FIELDS, "transaction_code_sms"]))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _layout_columns(land: Landing, family: str) -> list[str]:
    return [f.column_name for f in land.layout(family)]


# ---------------------------------------------------------------- extraction and typing

def extract_draft_fields(spark: SparkSession, root: str) -> DataFrame:
    """Draft records sliced into the text fields of the draft layout."""
    return Landing(spark, root).draft_extracted


def extract_sms_fields(spark: SparkSession, root: str) -> DataFrame:
    """Message records sliced into the text fields of the message layout."""
    return Landing(spark, root).sms_extracted


def clean_draft_fields(spark: SparkSession, root: str) -> DataFrame:
    """Draft fields typed by the layout with the file's processing date."""
    land = Landing(spark, root)
    return land.typed("draft").select(*RECORD_KEY, *[col(c) for c in _layout_columns(land, "draft")])


def clean_sms_fields(spark: SparkSession, root: str) -> DataFrame:
    """Message fields typed by the layout with the file's processing date."""
    land = Landing(spark, root)
    return land.typed("sms").select(*RECORD_KEY, *[col(c) for c in _layout_columns(land, "sms")])


def reject_bad_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank int, float and date fields that type to null, with the raw
    text: family, client_id, file_id, record, column_name, raw_value."""
    land = Landing(spark, root)
    return _union([land.rejected_values(f) for f in FAMILIES])


# ---------------------------------------------------------------- single calculated fields

def business_mode(spark: SparkSession, root: str) -> DataFrame:
    """Whether the client acted as acquirer or issuer in each record."""
    land = Landing(spark, root)
    return _union([
        land.typed(f).select(F.lit(f).alias("family"), *RECORD_KEY,
                             E.business_mode(f).alias("business_mode"))
        for f in FAMILIES
    ])


def authorization_code_check(spark: SparkSession, root: str) -> DataFrame:
    """Authorization codes flagged VALID or INVALID (placeholder codes)."""
    land = Landing(spark, root)
    return _union([
        land.typed(f).select(F.lit(f).alias("family"), *RECORD_KEY,
                             col(AUTH_CODE[f]).alias("authorization_code"),
                             E.authorization_code_valid(f).alias("authorization_code_valid"))
        for f in FAMILIES
    ])


def transaction_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Days from purchase to processing of every draft and message."""
    land = Landing(spark, root)
    return _union([
        land.typed(f).select(F.lit(f).alias("family"), *RECORD_KEY,
                             E.timeliness(f).cast("int").alias("timeliness"))
        for f in FAMILIES
    ])


def source_currency_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetic code of each record's numeric source currency."""
    land = Landing(spark, root)
    ccy = F.broadcast(land.table("currency").select(
        F.col("currency_numeric_code").alias("currency_numeric"),
        F.col("currency_alphabetic_code").alias("currency_alphabetic")))
    parts = []
    for f in FAMILIES:
        codes = land.typed(f).select(F.lit(f).alias("family"), *RECORD_KEY,
                                     col(SOURCE_CURRENCY[f]).alias("currency_numeric"))
        parts.append(codes.join(ccy, "currency_numeric", "left").select(
            "family", *RECORD_KEY, "currency_numeric", "currency_alphabetic"))
    return _union(parts)


def draft_business_fields(spark: SparkSession, root: str) -> DataFrame:
    """Marker-specific draft variants collapsed into single business fields."""
    land = Landing(spark, root)
    names = ("business_application_id", "business_format_code", "message_reason_code",
             "network_identification_code", "type_of_purchase", "surcharge_amount")
    return land.typed("draft").select(
        *RECORD_KEY, *[E.DRAFT_FIELDS[n]("draft").alias(n) for n in names])


def draft_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    """Business transaction type, its class and the reversal flag of drafts."""
    land = Landing(spark, root)
    typed = land.typed("draft").select(
        *RECORD_KEY, E.draft_transaction_type().alias("business_transaction_type"),
        E.reversal_indicator("draft").cast("int").alias("reversal_indicator"))
    return E.attach_transaction_class(typed, land.table("transaction_type")).select(
        *RECORD_KEY, "business_transaction_type", "transaction_class", "reversal_indicator")


def _coded_messages(land: Landing, *keep: Column) -> DataFrame:
    """Messages with business type, reversal flag and draft-style code, and
    the columns ``keep`` of the typed messages."""
    typed = land.typed("sms").select(
        *RECORD_KEY, *keep, E.sms_transaction_type().alias("business_transaction_type"),
        E.reversal_indicator("sms").cast("int").alias("reversal_indicator"))
    classed = E.attach_transaction_class(typed, land.table("transaction_type"))
    return classed.withColumn("transaction_code_sms", E.transaction_code_sms(
        F.col("transaction_class"), F.col("reversal_indicator"))).drop("transaction_class")


def sms_transaction_type(spark: SparkSession, root: str) -> DataFrame:
    """Business type, reversal flag and draft-style code of messages."""
    return _coded_messages(Landing(spark, root))


def net_clearing_position(spark: SparkSession, root: str) -> DataFrame:
    """What each client is owed and owes per processing date and currency.

    An acquirer is owed purchases, cash and reversed credits and owes credits,
    reversed purchases and reversed cash; for an issuer it is the other way
    round.  Records without an amount, with another code or mode, or of
    unregistered files are left out.
    """
    land = Landing(spark, root)

    def common(family: str) -> list[Column]:
        return [F.col("file_processing_date"), E.business_mode(family).alias("mode"),
                col(AMOUNT[family]).alias("amount"),
                col(SOURCE_CURRENCY[family]).alias("currency_numeric")]

    drafts = land.typed("draft").select("client_id", F.col("draft_code").alias("code"),
                                        *common("draft"))
    messages = _coded_messages(land, *common("sms")).withColumnRenamed(
        "transaction_code_sms", "code").select(*drafts.columns)
    acquirer_gains = F.col("code").isin(*ACQUIRER_OWED_CODES)
    owed = acquirer_gains == (F.col("mode") == "Acquiring")
    rows = drafts.unionByName(messages).where(
        F.col("file_processing_date").isNotNull() & F.col("amount").isNotNull()
        & F.col("mode").isin("Acquiring", "Issuing")
        & F.col("code").isin(*ACQUIRER_OWED_CODES, *ACQUIRER_OWING_CODES))
    nothing = F.lit(0).cast(POSITION_DECIMAL)
    sums = rows.groupBy("client_id", "file_processing_date", "currency_numeric").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.when(owed, F.col("amount"))).cast(POSITION_DECIMAL), nothing)
        .alias("owed_to_client"),
        F.coalesce(F.sum(F.when(~owed, F.col("amount"))).cast(POSITION_DECIMAL), nothing)
        .alias("owed_by_client"))
    return sums.withColumn("net_amount", (F.col("owed_to_client") - F.col("owed_by_client"))
                           .cast(POSITION_DECIMAL))


# ---------------------------------------------------------------- account ranges

def resolve_account_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Disjoint active account ranges per file processing date."""
    land = Landing(spark, root)
    return land.resolved_ranges.select(
        "file_processing_date", "low_key_for_range", "table_key", "effective_date",
        *LOOKUP_ATTRIBUTES)


def _card_lookup(land: Landing) -> DataFrame:
    """Every record's card key and its range (left join, one row per record)."""
    parts = []
    for f in FAMILIES:
        tx = land.typed(f).select(
            F.lit(f).alias("family"), *RECORD_KEY, "file_processing_date",
            card_key(col(CARD[f])).alias("card_key"),
            col(MERCHANT_COUNTRY[f]).alias("merchant_country"))
        parts.append(tx)
    cards = _union(parts)
    return join_account_range(
        cards, land.range_periods.select("since", "until", "low_key_for_range", "table_key",
                                         *LOOKUP_ATTRIBUTES),
        land.bucket_bound, attributes=LOOKUP_ATTRIBUTES)


def card_range_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Account-range attributes of every draft and message card."""
    land = Landing(spark, root)
    return _card_lookup(land).select(
        "family", *RECORD_KEY, "card_key", "low_key_for_range", "table_key", *LOOKUP_ATTRIBUTES)


def card_range_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Records and cards in no active range per client and file date."""
    land = Landing(spark, root)
    return _card_lookup(land).groupBy("client_id", "file_processing_date").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("table_key").isNull()).alias("unmatched"),
    ).withColumn("unmatched_share", F.col("unmatched") / F.col("records"))


def domestic_share_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Records, range-matched records and domestic records (card country
    equals merchant country) per client and family."""
    land = Landing(spark, root)
    return _card_lookup(land).groupBy("client_id", "family").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("table_key").isNotNull()).alias("matched"),
        F.count_if(F.col("table_key").isNotNull()
                   & F.coalesce(F.col("country") == F.col("merchant_country"),
                                F.lit(False))).alias("domestic"),
    )


# ---------------------------------------------------------------- calculated tables

def calculate_draft_fields(spark: SparkSession, root: str) -> DataFrame:
    """The 28 calculated draft fields per record."""
    land = Landing(spark, root)
    return land.calculated("draft").select(*RECORD_KEY, *[col(c) for c in DRAFT_CALCULATED])


def calculate_sms_fields(spark: SparkSession, root: str) -> DataFrame:
    """The 26 calculated message fields per record."""
    land = Landing(spark, root)
    return land.calculated("sms").select(*RECORD_KEY, *[col(c) for c in SMS_CALCULATED])


def assign_jurisdiction(spark: SparkSession, root: str) -> DataFrame:
    """Jurisdiction class and fee-rule code of every draft and message."""
    land = Landing(spark, root)
    names = ["jurisdiction", "jurisdiction_assigned", "jurisdiction_country",
             "jurisdiction_region"]
    return _union([
        land.calculated(f, names).select(F.lit(f).alias("family"), *RECORD_KEY,
                                         "file_processing_date", *names)
        for f in FAMILIES
    ])


def profile_calculated_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of every calculated field per family, with the number
    of records holding each: family, column_name, value, records."""
    land = Landing(spark, root)
    parts = []
    for f, names in (("draft", DRAFT_CALCULATED), ("sms", SMS_CALCULATED)):
        calc = land.calculated(f)
        stacked = calc.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), col(n).cast("string").alias("value"))
            for n in names
        ])).alias("kv")).select("kv.column_name", "kv.value")
        parts.append(stacked.groupBy("column_name", "value").count().select(
            F.lit(f).alias("family"), "column_name", "value", F.col("count").alias("records")))
    return _union(parts)


# ---------------------------------------------------------------- approximate reports

def _cards(land: Landing) -> DataFrame:
    return _union([
        land.typed(f).select("client_id", "file_processing_date", col(CARD[f]).alias("card"))
        for f in FAMILIES
    ])


def approx_distinct_cards(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cards per client and processing date (HyperLogLog++,
    merged from per-partition sketches, so no card list is ever gathered)."""
    land = Landing(spark, root)
    cards = _cards(land)
    counted = cards.groupBy("client_id", "file_processing_date").agg(
        F.approx_count_distinct(F.when(~is_blank(F.col("card")), F.col("card")), rsd)
        .alias("approx_cards"))
    return counted


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Exact draft counts and approximate median and 95th percentile of
    draft amounts per merchant category (mergeable quantile sketches)."""
    land = Landing(spark, root)
    drafts = land.typed("draft").where(
        F.col("source_amount").isNotNull() & F.col("merchant_category_code").isNotNull())
    q = F.percentile_approx("source_amount", [0.5, 0.95], accuracy)
    return drafts.groupBy("merchant_category_code").agg(
        F.count("*").alias("drafts"), q.alias("q"),
    ).select("merchant_category_code", "drafts",
             F.col("q")[0].cast("decimal(18,2)").alias("p50"),
             F.col("q")[1].cast("decimal(18,2)").alias("p95"))


def exact_card_counts(cards: DataFrame) -> DataFrame:
    """Exact distinct non-blank cards per client and date (for checking)."""
    return cards.where(~is_blank(F.col("card"))).groupBy(
        "client_id", "file_processing_date").agg(F.count_distinct("card").alias("cards"))

