"""Licence scan by canonical digests.

Texts are brought to one form: lower case, one spelling of words that licences
spell differently, no copyright statements, and only letters and digits with single
spaces between them.  A digest of that form is looked up among the digests of
known licences by a hash join.  A document's whole text is looked up, for
licence files, and each of its lines and paragraphs, for the notices that other
texts carry.

Defined cases: null and empty texts have no licence; a key that occurs in
several rows gets one row with the licences of all; other columns are ignored.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearfee.llm.licence_texts import known_texts
from clearfee.sources.tables import read_table

# Spellings that licence texts treat as equivalent.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "share-alike": "sharealike",
    "copyright owner": "copyright holder",
    "(c)": "copyright",
    "©": "copyright",
    "https:": "http:",
    "per cent": "percent",
}

# Lines that name a holder: "Copyright", with or without a sign, and a year.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*copyright[^\p{L}\p{N}\n]*(copyright[^\p{L}\p{N}\n]*)?[0-9]{4}.*$"
# Within a line, the statement ends where a licence or a notice begins, however many
# holders it names.  Without one it stays: it is matched as a group and put back, so
# that no part of a line is searched again for every statement in it.
LICENCE_START = (r"\b(?:licensed under|released under|distributed under|permission is hereby|permission to use|"
                 r"redistribution and use|spdx-license|this (?:work|project|program|library|source code form) is)\b")
STATEMENT = (r"copyright[^\p{L}\p{N}\n]*+(?:copyright[^\p{L}\p{N}\n]*+)?[0-9]{4}"
             rf"(?:(?!{LICENCE_START})[^\n])*+")
COPYRIGHT_STATEMENT = rf"{STATEMENT}(?={LICENCE_START})|({STATEMENT})"
RIGHTS_LINE = r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"

# A line without letters and digits, such as an empty one of a comment.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"


def canonical(text: Column) -> Column:
    """The form of a text whose digest is compared."""
    form = F.lower(text)
    for spelling, common in SPELLINGS.items():
        form = F.replace(form, F.lit(spelling), F.lit(common))
    form = F.regexp_replace(form, COPYRIGHT_STATEMENT, "$1")
    for line in (COPYRIGHT_LINE, RIGHTS_LINE):
        form = F.regexp_replace(form, line, "")
    return F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digests of known licence texts, one row each."""
    rows = [{"licence": licence, "text": text} for licence, text in texts or known_texts()]
    listed = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), "array<struct<licence: string, text: string>>")))
    return listed.select("licence", digest(F.col("text")).alias("digest")).distinct()


def scan_licences(documents: DataFrame, known: DataFrame, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``licences`` (sorted), ``is_licence`` (the whole text is one) and
    ``n_matches`` (known texts found) for every key.

    ``known`` is a catalogue of licences and digests, a fixed and small table.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # Single lines are looked up as lines, a single paragraph as the whole text.
    paragraphs = F.filter(F.split("text", PARAGRAPH_END), lambda p: F.contains(p, F.lit("\n")))
    units = texts.select("key", F.lit(True).alias("whole"), "text").where(
        F.contains("text", F.lit("\n"))).unionAll(
        texts.select("key", ~F.contains("text", F.lit("\n")), F.explode(F.split("text", "\n")))).unionAll(
        texts.where(F.col("text").rlike(PARAGRAPH_END)).select("key", F.lit(False), F.explode(paragraphs)))
    found = (units.withColumn("digest", digest(F.col("text")))
             .join(F.broadcast(known), "digest")
             .groupBy(F.col("key").alias("found")).agg(
                 F.sort_array(F.collect_set("licence")).alias("licences"),
                 F.max("whole").alias("is_licence"),
                 F.count("*").alias("n_matches")))
    return (texts.select("key").distinct()
            .join(found, F.col("key").eqNullSafe(F.col("found")), "left")
            .select(F.col("key").alias(key),
                    F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
                    F.coalesce("is_licence", F.lit(False)).alias("is_licence"),
                    F.coalesce("n_matches", F.lit(0)).alias("n_matches")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents of a corpus folder carry."""
    return scan_licences(read_table(spark, root, "documents"), known_digests(spark))
