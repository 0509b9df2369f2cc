"""Jurisdiction class and rule code on hand-built transactions (all invented)."""

from __future__ import annotations

import pytest

from clearfee.operators import enrich as E

SCHEMA = ("merchant_country_code string, card_acceptor_country string, m_country_key string, "
          "m_region string, rng_ardef_country string, a_region string, file_type string, "
          "issuer_acquirer_indicator string, collection_only_flag string, account_number string, "
          "card_number string, account_reference_number_acquiring_identifier bigint, "
          "acquiring_institution_id_1 bigint, bins_issuing_6 array<string>, "
          "bins_issuing_8 array<string>, bins_acquiring array<string>")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def classify(spark, family, merchant="PE", merchant_known=True, merchant_region="5", card="PE",
             card_region="5", acquirer=True, collection=" ", bins=((), (), ())):
    number = "4111112200000000"
    values = (merchant, merchant, merchant if merchant_known else None,
              merchant_region if merchant_known else None, card, card_region,
              "OUT" if acquirer else "IN", "A" if acquirer else "I", collection, number, number,
              12345, 12345, *map(list, bins))
    row = spark.createDataFrame([values], SCHEMA).select(
        E.jurisdiction(family), E.jurisdiction_assigned(family)).first()
    return tuple(row)


@pytest.mark.parametrize("family", ["draft", "sms"])
def test_classes_of_both_families(spark, family):
    def found(**case):
        return classify(spark, family, **case)

    assert found(bins=(["411111"], [], [])) == ("on-us", "PE")
    assert found(bins=([], ["41111122"], [])) == ("on-us", "PE")
    assert found(acquirer=False, bins=([], [], ["012345"])) == ("on-us", "PE")
    assert found(acquirer=False, bins=(["411111"], [], [])) == ("off-us", "PE")
    assert found() == ("off-us", "PE")
    assert found(card="CL") == ("intraregional", "5")
    assert found(card="US", card_region="1") == ("interregional", "9")
    assert found(card=None, card_region=None) == ("interregional", "9")


def test_collection_only_drafts_are_on_us(spark):
    assert classify(spark, "draft", collection="C") == ("on-us", "PE")


def test_a_country_missing_from_the_country_table(spark):
    case = dict(merchant="XX", merchant_known=False, card="XX", card_region=None)
    assert classify(spark, "draft", **case) == ("off-us", "XX")
    assert classify(spark, "sms", **case) == ("interregional", "9")
