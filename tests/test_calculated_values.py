"""Values of the calculated fields that are taken over or cut from one column."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearfee.operators import enrich as E
from clearfee.plans.context import Landing

from conftest import data_dir

# Calculated field, and the attribute of the card's account range that it shows.
SHOWN_ATTRIBUTES = {
    "ardef_country": "ardef_country", "b2b_program_id": "b2b_program_id", "fast_funds": "fast_funds",
    "funding_source": "account_funding_source", "issuer_country": "country", "issuer_region": "region",
    "nnss_indicator": "nnss_indicator", "product_id": "product_id", "product_subtype": "product_subtype",
    "technology_indicator": "technology_indicator", "travel_indicator": "travel_indicator",
}


@pytest.mark.parametrize("family", ["draft", "sms"])
def test_attributes_of_the_account_range(spark, family):
    row = spark.range(1).select(*[F.lit(f"value of {a}").alias(f"rng_{a}") for a in SHOWN_ATTRIBUTES.values()])
    found = E.with_calculated_fields(row, family, list(SHOWN_ATTRIBUTES)).first()
    assert {name: found[name] for name in SHOWN_ATTRIBUTES} == {
        name: f"value of {attribute}" for name, attribute in SHOWN_ATTRIBUTES.items()}


def test_parts_of_message_columns(spark):
    # An invented message.
    row = spark.createDataFrame(
        [("4111112233334444", "987654321012", "013000", Decimal("12.50"), "PE", "5")],
        "card_number string, retrieval_reference_number string, processing_code string, "
        "draft_amount decimal(18,2), card_acceptor_country string, m_region string")
    expected = {"issuer_bin_8": "41111122", "acquirer_bin": "987654", "processing_code_transaction_type": "01",
                "source_amount": Decimal("12.50"), "jurisdiction_country": "PE", "jurisdiction_region": "5"}
    assert E.with_calculated_fields(row, "sms", list(expected)).select(*expected).first().asDict() == expected


def test_typed_columns_keep_their_values_beside_calculated_ones(spark):
    row = spark.createDataFrame([("typed", "range")], "product_id string, rng_product_id string")
    for family, suffix in (("draft", "_baseii"), ("sms", "_sms")):
        found = E.with_calculated_fields(row, family, ["product_id"]).first()
        assert (found["product_id"], found[f"product_id{suffix}"]) == ("range", "typed")
    with pytest.raises(ValueError, match="unsupported record family"):
        E.with_calculated_fields(row, "settlement", ["product_id"])


def test_regions_come_from_the_country_table(spark):
    land = Landing(spark, data_dir("sf0.001"))
    regions = {r["country_code"]: r["visa_region_code"] for r in land.table("country").collect()}
    names = ["jurisdiction_country", "jurisdiction_region"]
    found = land.calculated("draft", names).select(*names).distinct().collect()
    assert any(region for _, region in found)
    assert all(region == regions.get(country) for country, region in found)
