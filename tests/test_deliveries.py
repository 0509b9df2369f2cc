"""Landed text files, rule sheets and rate extracts as they are delivered.

All files, rules and rates in here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from decimal import Decimal

import pytest

from clearfee.sources import delimited
from clearfee.sources.masterdata import REQUIRED_RULE_FIELDS, LoadRefused

LINE_END = re.compile(rb"\r\n|\r|\n")


def write(path: str, content: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)
    return path


def lines_of(content: bytes) -> list[bytes]:
    found = LINE_END.split(content)
    return found[:-1] if found[-1] == b"" else found


@pytest.fixture()
def small_splits(spark):
    """Files are read in splits of a few bytes, so that every border is met."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "7")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


RULE = {"REGION_COUNTRY_CODE": "XA", "RULE_ID": "7", "GUIDE_DATE": "2025-04-01", "VALID_FROM": "2025-04-01",
        "VALID_UNTIL": "", "JURISDICTION": "domestic", "FEE_PROGRAM": "P", "FPI": "1", "FEE_DESCRIPTOR": "D",
        "FEE_DESCRIPTION": '"two\nlines, ""quoted"""', "COD_HIERARCHY": "3", "FEE_VARIABLE": "0.01234567",
        "FEE_FIXED": "0.1", "FEE_MIN": "", "FEE_CAP": "5", "DYNAMIC_CURRENCY_INDICATOR": " NA ",
        "PRODUCT_ID": "nan"}


def sheet(path: str, *changes: dict[str, str]) -> str:
    rows = [RULE | change for change in changes]
    text = "\n".join(["Fee rules", "", "third title, with a comma", ",".join(RULE),
                      *[",".join(row.values()) for row in rows]])
    return write(path, text.encode())


def test_rule_sheet_is_typed_and_keeps_its_text(spark, scratch):
    path = sheet(f"{scratch}/rules.csv", {}, {}, {"VALID_FROM": "2025-02-30", "RULE_ID": "", "PRODUCT_ID": ""})
    rules = delimited.import_rule_sheet(spark, path).collect()
    assert len(rules) == 3
    rule = rules[0]
    assert rule.fee_description == 'two\nlines, "quoted"'
    assert rule.dynamic_currency_conversion_indicator == " NA "
    assert (rule.product_id, rule.rule_id, rule.valid_until) == ("nan", 7, None)
    assert (rule.fee_variable, rule.fee_min, rule.fee_cap) == (Decimal("0.01234567"), None, Decimal(5))
    odd = next(r for r in rules if r.rule_id is None)
    assert (odd.valid_from, odd.product_id) == (None, "")


def test_sheet_without_header_or_column_is_refused(spark, scratch):
    with pytest.raises(LoadRefused, match="no header"):
        delimited.import_rule_sheet(spark, write(f"{scratch}/a.csv", b"one title\n"))
    with pytest.raises(LoadRefused, match="repeated columns: B"):
        delimited.read_sheet(spark, write(f"{scratch}/b.csv", b"B,B\n1,2\n"))
    with pytest.raises(LoadRefused, match="missing column"):
        delimited.replace_rules_from_sheet(spark, write(f"{scratch}/c.csv", b"A,B\n1,2\n"), f"{scratch}/t", 0)


RATES = ("note,exchange_value,currency_to,currency_from,brand,app_processing_date,currency_to_code,"
         "currency_from_code\n")


def test_rate_extract_is_read_by_name_and_appended(spark, scratch):
    path = write(f"{scratch}/rates.csv", (
        RATES + '"any\nnote",0.123456789,eur, usd ,Visa,2025-10-26 00:00:00,978.0,36\n'
        ",1234567.5,EUR,USD,visa,2025-10-26 00:00:00,,840\n").encode())
    target = f"{scratch}/rate_table"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        delimited.append_rates_from_extract(spark, path, target)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    rows = sorted(map(tuple, spark.read.parquet(target).collect()), key=lambda r: r[4])
    day = dt.date(2025, 10, 26)
    assert rows == [("VISA", day, "USD", "EUR", Decimal("0.123456789"), "036", "978"),
                    ("VISA", day, "USD", "EUR", Decimal("1234567.500000000"), "840", None)]


@pytest.mark.parametrize("row, reason", [
    (",1.5,EUR,USD,VISA,26.10.2025,978,840", "no date"),
    (",1.5,EUR,USD,VISA,2025-02-30 00:00:00,978,840", "no date"),
    (",,EUR,USD,VISA,2025-10-26 00:00:00,978,840", "no number"),
])
def test_faulty_rate_extract_is_refused_whole(spark, scratch, row, reason):
    good = ",1.5,EUR,USD,VISA,2025-10-26 00:00:00,978,840"
    target = f"{scratch}/rate_table"
    delimited.append_rates_from_extract(spark, write(f"{scratch}/a.csv", f"{RATES}{good}".encode()), target)
    with pytest.raises(LoadRefused, match=reason):
        delimited.append_rates_from_extract(
            spark, write(f"{scratch}/b.csv", f"{RATES}{good}\n{row}".encode()), target)
    assert spark.read.parquet(target).count() == 1
