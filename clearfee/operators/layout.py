"""Field extraction and typing driven by the ``field_layout`` table.

The layout is a small master table (one row per field, a fixed size at every
scale), so it is read to the driver once and turned into one ``select`` of
``substring`` expressions per family: no per-row Python anywhere.

Drafts and settlement reports take a field from ``seg_<tcsn>``; a field with a
``secondary_identifier`` exists only where its line holds that marker at the
given position.  Single messages name the line by the marker itself
(``V22210`` is line ``seg_22210``) and positions count from the start of the
whole line.  An absent line gives the empty string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearfee.functions import text as T
from clearfee.operators.records import SETTLEMENT_TYPES, SMS_KEYS
from clearfee.sources.tables import col

# Single-message layout rows with this marker describe the common header and
# are not extracted.
SMS_HEADER_MARKER = "V22000"


@dataclass(frozen=True)
class Field:
    type_record: str
    tcsn: str
    column_name: str
    position: int
    length: int
    column_type: str
    date_format: str | None
    marker: str | None
    marker_pos: int | None
    marker_len: int | None
    scale: int | None


def load_layout(field_layout: DataFrame, type_record: str) -> list[Field]:
    """Fields of one record type in extraction order (copies removed)."""
    rows = (
        field_layout.where(F.col("type_record") == type_record)
        .dropDuplicates(["type_record", "column_name"])
        .collect()
    )
    fields = [
        Field(r["type_record"], str(r["tcsn"]), r["column_name"], int(r["position"]),
              int(r["length"]), r["column_type"], r["date_format"],
              r["secondary_identifier"] or None, r["secondary_identifier_pos"],
              r["secondary_identifier_len"], r["float_decimals"])
        for r in rows
    ]
    if type_record == "sms":
        fields = [f for f in fields if f.marker != SMS_HEADER_MARKER]
        return sorted(fields, key=lambda f: (f.marker or "", f.position, f.column_name))
    return sorted(fields, key=lambda f: (f.tcsn, f.position, f.marker_len or 0, f.column_name))


def _slice(seg: Column, position: int, length: int) -> Column:
    return F.substring(seg, position, length)


def field_text(f: Field) -> Column:
    """Raw (untrimmed) text of one field from an assembled record."""
    if f.type_record == "sms":
        key = (f.marker or "")[1:]
        if key not in SMS_KEYS:
            return F.lit("")
        return _slice(F.col(f"seg_{key}"), f.position, f.length)
    seg = F.col(f"seg_{f.tcsn}")
    value = _slice(seg, f.position, f.length)
    if f.marker:
        if f.marker_pos is None:
            return F.lit("")
        # A marker without a length occupies its own number of characters.
        marker_len = int(f.marker_len) if f.marker_len is not None else len(f.marker)
        present = _slice(seg, int(f.marker_pos), marker_len) == F.lit(f.marker)
        return F.when(present, value).otherwise(F.lit(""))
    return value


def extract_fields(records: DataFrame, fields: list[Field]) -> DataFrame:
    """client_id, file_id, record and one string column per layout field."""
    return records.select(
        "client_id", "file_id", "record",
        *[field_text(f).alias(f.column_name) for f in fields],
    )


def extract_settlement_fields(records: DataFrame, layouts: dict[str, list[Field]]) -> DataFrame:
    """Settlement fields of each report type; other types' columns are null."""
    cols = []
    for t in SETTLEMENT_TYPES:
        for f in layouts.get(t, []):
            cols.append(F.when(F.col("vss_type") == t, field_text(f)).alias(f.column_name))
    return records.select("client_id", "file_id", "record", "vss_type", *cols)


def typed_value(f: Field, raw: Column, file_date: Column, signed: bool = False) -> Column:
    return T.type_field(raw, f.column_type, file_date, f.date_format, f.scale, signed)


def clean_fields(extracted: DataFrame, fields: list[Field], file_date: Column,
                 keep: tuple[str, ...] = (), signed: bool = False) -> DataFrame:
    """Type every extracted field by its layout type.

    ``file_date`` resolves partial dates; ``keep`` names extra columns of
    ``extracted`` to carry along (such as the file context); ``signed``
    applies the overpunch sign of zoned decimals.
    """
    return extracted.select(
        "client_id", "file_id", "record", *keep,
        *[typed_value(f, col(f.column_name), file_date, signed).alias(f.column_name)
          for f in fields],
    )


def rejected_values(extracted: DataFrame, fields: list[Field], file_date: Column,
                    family: str) -> DataFrame:
    """Fields whose raw text is not blank but types to null (int, float and
    date fields): family, client_id, file_id, record, column_name, raw_value."""
    checked = [f for f in fields if f.column_type in ("int", "float", "date")]
    if not checked:
        return extracted.select(
            F.lit(family).alias("family"), "client_id", "file_id", "record",
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("raw_value")).limit(0)
    candidates = F.array(*[
        F.when(~T.is_blank(col(f.column_name))
               & typed_value(f, col(f.column_name), file_date).isNull(),
               F.struct(F.lit(f.column_name).alias("column_name"),
                        col(f.column_name).alias("raw_value")))
        for f in checked
    ])
    return (
        extracted.select("client_id", "file_id", "record",
                         F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("bad"))
        .select(F.lit(family).alias("family"), "client_id", "file_id", "record",
                "bad.column_name", "bad.raw_value")
    )
