"""Delimited text as delivered by other teams: title lines above the header, line
breaks inside cells, columns in any order and everything as text.

``read_sheet`` only reads; the imports below type what they know, and the
``replace_`` and ``append_`` functions check a delivery as a whole and refuse it
before they touch the table.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.sources import masterdata as MD
from clearfee.sources import snapshots
from clearfee.sources.masterdata import LoadRefused

# Columns of the rule sheet that are not text.
RULE_DATES = ("guide_date", "valid_from", "valid_until")
RULE_INTEGERS = ("rule_id", "cod_hierarchy")
RULE_FEE_TERMS = {"fee_variable": "decimal(9,8)", "fee_fixed": "decimal(14,6)",
                  "fee_min": "decimal(14,6)", "fee_cap": "decimal(14,6)"}
RULE_TITLE_LINES = 3

RATE_COLUMNS = ("brand", "app_processing_date", "currency_from", "currency_to", "exchange_value",
                "currency_from_code", "currency_to_code")
RATE_DECIMAL = "decimal(18,9)"

# Whole rows that the reader could not split into as many cells as the header has.
BROKEN = "broken_row"


def _header(spark: SparkSession, path: str, title_lines: int, delimiter: str) -> list[str]:
    """Column names, from the first line after the title lines."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.monotonically_increasing_id().alias("id"), "value")
    found = lines.orderBy("id").limit(title_lines + 1).collect()
    if len(found) <= title_lines:
        raise LoadRefused(f"no header after {title_lines} title lines in {path}")
    names = next(csv.reader([found[-1]["value"].removeprefix("﻿")], delimiter=delimiter))
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise LoadRefused(f"repeated columns: {', '.join(repeated)}")
    return names


def read_sheet(spark: SparkSession, path: str, title_lines: int = 0, delimiter: str = ",") -> DataFrame:
    """One delimited file as text columns named by its header, and ``broken_row``: the
    text of a row with too few or too many cells, else null.

    Empty cells are null.  Cells in double quotes may hold delimiters, line breaks
    and doubled quotes; outer spaces stay.  Such a file is read by one task, since
    only its beginning tells which line breaks are inside a cell.
    """
    names = _header(spark, path, title_lines, delimiter)
    fields = ", ".join(f"`c{i}` string" for i in range(len(names)))
    rows = spark.read.csv(path, schema=f"{fields}, {BROKEN} string", sep=delimiter, quote='"', escape='"',
                          multiLine=True, header=False, columnNameOfCorruptRecord=BROKEN,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="")
    rows = rows.withColumn("id", F.monotonically_increasing_id())
    # Everything up to the header goes; blank title lines are no rows, so lines don't count.
    heads = [F.coalesce(F.ltrim(F.col("c0"), F.lit("﻿")) if i == 0 else F.col(f"c{i}"), F.lit("")) == name
             for i, name in enumerate(names)]
    is_head = heads[0]
    for head in heads[1:]:
        is_head = is_head & head
    at = rows.limit(title_lines + 1).where(is_head).agg(F.min("id").alias("head"))
    return rows.select("*", at.scalar().alias("head")).where("id > head").select(
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(names)], BROKEN)


def _count_problems(checks: dict[str, Column], rows: DataFrame) -> list[str]:
    """Names of the failed checks, with the number of rows that fail each."""
    labels = list(checks)
    counts = rows.agg(*[F.count_if(checks[c]).alias(f"n{i}") for i, c in enumerate(labels)]).first()
    return [f"{label} in {n} rows" for label, n in zip(labels, counts) if n]


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) != ""


# ---------------------------------------------------------------- rule sheet

def _rule_columns(sheet: DataFrame) -> DataFrame:
    """The sheet's columns under the names of the rule table."""
    names = {c: c.lower() for c in sheet.columns}
    names = {c: "dynamic_currency_conversion_indicator" if n == "dynamic_currency_indicator" else n
             for c, n in names.items()}
    return sheet.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])


def type_rule_sheet(sheet: DataFrame) -> DataFrame:
    """The rule table from a sheet of text: dates, fee terms and integers are typed, and
    null where the text is none; empty text cells become the empty string."""
    rules = _rule_columns(sheet).drop(BROKEN)
    types = {c: "date" for c in RULE_DATES} | {c: "int" for c in RULE_INTEGERS} | RULE_FEE_TERMS

    def typed(name: str) -> Column:
        cell = F.col(f"`{name}`")
        if types.get(name) == "date":
            return MD.iso_date(cell)
        return cell.try_cast(types[name]) if name in types else F.coalesce(cell, F.lit(""))

    return rules.select(*[typed(c).alias(c) for c in rules.columns])


def import_rule_sheet(spark: SparkSession, path: str, title_lines: int = RULE_TITLE_LINES) -> DataFrame:
    """The fee-rule sheet at ``path``, all text, as the typed rule table."""
    return type_rule_sheet(read_sheet(spark, path, title_lines))


def rule_sheet_problems(sheet: DataFrame) -> list[str]:
    """Why a rule sheet may not replace the rule table; empty if it may."""
    rules = _rule_columns(sheet)
    expected = {*MD.REQUIRED_RULE_FIELDS, *RULE_DATES, *RULE_INTEGERS, *RULE_FEE_TERMS, "region_country_code"}
    missing = sorted(expected - set(rules.columns))
    if missing:
        return [f"missing column {c}" for c in missing]
    checks = {"wrong number of cells": F.col(BROKEN).isNotNull()}
    checks |= {f"empty {c}": ~_filled(c) for c in MD.REQUIRED_RULE_FIELDS}
    checks |= {f"{c} is not a number": _filled(c) & F.col(c).try_cast(kind).isNull()
               for c, kind in {**RULE_FEE_TERMS, **dict.fromkeys(RULE_INTEGERS, "int")}.items()}
    checks |= {f"{c} is not a date": _filled(c) & MD.iso_date(F.col(c)).isNull()
               for c in RULE_DATES if c in MD.REQUIRED_RULE_FIELDS}
    return _count_problems(checks, rules)


def replace_rules_from_sheet(spark: SparkSession, path: str, target: str,
                             title_lines: int = RULE_TITLE_LINES) -> DataFrame:
    """Replace the rule table at ``target`` by the sheet at ``path`` (a new snapshot), or
    refuse the whole sheet and leave the table as it is."""
    sheet = read_sheet(spark, path, title_lines)
    problems = rule_sheet_problems(sheet)
    if problems:
        raise LoadRefused(f"rule sheet refused: {'; '.join(problems)}")
    return snapshots.read_snapshot(spark, target, snapshots.write_snapshot(type_rule_sheet(sheet), target))


# ---------------------------------------------------------------- exchange rates

def _processing_date(cell: Column) -> Column:
    """Calendar date of ``YYYY-MM-DD``, with or without a time of day; no time zone is applied."""
    return F.when(cell.rlike(r"^[0-9-]{10}([ T][0-9:.]+)?$"), MD.iso_date(F.substring(cell, 1, 10)))


def type_rate_extract(extract: DataFrame) -> DataFrame:
    """The rate table from an extract of text; columns are found by name."""
    raw = extract.select(
        "brand", _processing_date(F.col("app_processing_date")).alias("rate_date"), "currency_from", "currency_to",
        F.col("exchange_value").try_cast(RATE_DECIMAL).alias("exchange_value"),
        "currency_from_code", "currency_to_code")
    return MD.load_exchange_rates(raw)


def import_rate_extract(spark: SparkSession, path: str) -> DataFrame:
    """The daily exchange-rate extract at ``path``, all text, as the typed rate table."""
    return type_rate_extract(read_sheet(spark, path))


def rate_extract_problems(extract: DataFrame) -> list[str]:
    """Why a rate extract may not be appended to the rate table; empty if it may."""
    missing = [c for c in RATE_COLUMNS if c not in extract.columns]
    if missing:
        return [f"missing column {c}" for c in missing]
    return _count_problems({
        "wrong number of cells": F.col(BROKEN).isNotNull(),
        "no date in app_processing_date": _processing_date(F.col("app_processing_date")).isNull(),
        "no number in exchange_value": F.col("exchange_value").try_cast(RATE_DECIMAL).isNull(),
    }, extract)


def append_rates_from_extract(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Append the extract at ``path`` to the rate table at ``target``, or refuse all of it."""
    extract = read_sheet(spark, path)
    problems = rate_extract_problems(extract)
    if problems:
        raise LoadRefused(f"rate extract refused: {'; '.join(problems)}")
    rates = type_rate_extract(extract)
    MD.append_exchange_rates(rates, target)
    return rates
