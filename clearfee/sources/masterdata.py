"""Master-data loads, checks and snapshot edits.

Each load normalises a raw extract into the table the pricing jobs read and
writes it the way the table needs: a full refresh is a new snapshot of a
snapshot table (readers take the newest, nothing is deleted), rates are
appended.  Parquet datasets do not support in-place UPDATE or DELETE, so edits
also produce a new snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearfee.functions.text import strip
from clearfee.sources import snapshots

# Values the account-range extract uses for a missing cell.  `NA` and a single
# space are real values and stay.
RANGE_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN",
                     "1.#IND", "1.#QNAN", "N/A", "NULL", "NaN", "n/a", "nan", "null")

# Fields a fee rule must carry before a sheet may replace the rule table.
REQUIRED_RULE_FIELDS = ("jurisdiction", "guide_date", "valid_from", "fee_program",
                        "rule_id", "fpi", "fee_descriptor", "fee_description",
                        "cod_hierarchy")

# Transaction-type classes and how many business types each must hold.
TRANSACTION_CLASS_COUNTS = {"PUR": 14, "CRD": 3, "CSH": 10, "UNK": 229}
TRANSACTION_TYPE_IDS = 256

# Brand name of the card scheme in the rate table.
RATE_BRAND = "VISA"


class LoadRefused(ValueError):
    """A load whose checks failed; the target table is left unchanged."""


# ---------------------------------------------------------------- account ranges

def iso_date(c: Column) -> Column:
    """The date that a text of the form ``YYYY-MM-DD`` names, else null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def load_account_ranges(raw: DataFrame) -> DataFrame:
    """Null tokens become null in every string column; the validity columns
    become dates when they hold a valid ``YYYY-MM-DD`` date, else null."""
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(~c.isin(*RANGE_NULL_TOKENS), c)
        if f.name in ("effective_date", "valid_until"):
            c = iso_date(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_account_ranges(ranges: DataFrame, path: str) -> str:
    """Full refresh of the range table: a new snapshot; returns its id."""
    return snapshots.write_snapshot(ranges, path)


def range_version_history(ranges: DataFrame) -> DataFrame:
    """Per high key: versions, deleted copies, distinct low keys, first and
    last effective date and open-ended versions."""
    return ranges.groupBy("table_key").agg(
        F.count("*").alias("versions"),
        F.count_if(~F.coalesce(F.col("delete_indicator") == " ", F.lit(False))).alias("deleted"),
        F.count_distinct("low_key_for_range").alias("distinct_low_keys"),
        F.min("effective_date").alias("first_effective"),
        F.max("effective_date").alias("last_effective"),
        F.count_if(F.col("valid_until").isNull()).alias("open_ended"),
    )


# ---------------------------------------------------------------- exchange rates

def _numeric_code(c: Column) -> Column:
    no_suffix = F.regexp_replace(c, r"\.0$", "")
    return F.when(F.length(no_suffix) < 3, F.lpad(no_suffix, 3, "0")).otherwise(no_suffix)


def load_exchange_rates(raw: DataFrame) -> DataFrame:
    """Brand and currencies trimmed and upper-cased, numeric codes without a
    trailing ``.0`` and zero-padded to three characters.  Repeats are kept."""
    return raw.select(
        F.upper(strip(F.col("brand"))).alias("brand"),
        "rate_date",
        F.upper(strip(F.col("currency_from"))).alias("currency_from"),
        F.upper(strip(F.col("currency_to"))).alias("currency_to"),
        "exchange_value",
        _numeric_code(F.col("currency_from_code")).alias("currency_from_code"),
        _numeric_code(F.col("currency_to_code")).alias("currency_to_code"),
    )


def append_exchange_rates(rates: DataFrame, path: str) -> None:
    rates.write.mode("append").parquet(path)


def scheme_rates(rates: DataFrame) -> DataFrame:
    """One rate per (date, from, to) for the card scheme's brand.

    A day loaded twice holds the same pair twice; the largest value is used so
    that a repeat never multiplies transactions.
    """
    return rates.where(F.col("brand") == RATE_BRAND).groupBy(
        "rate_date", "currency_from", "currency_to"
    ).agg(F.max("exchange_value").alias("exchange_value"))


# ---------------------------------------------------------------- fee rules

def load_fee_rules(raw: DataFrame) -> DataFrame:
    """Lower-case column names; nulls of string columns become ''."""
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    if "dynamic_currency_indicator" in lowered.columns:
        lowered = lowered.withColumnRenamed("dynamic_currency_indicator",
                                            "dynamic_currency_conversion_indicator")
    strings = [f.name for f in lowered.schema.fields if isinstance(f.dataType, T.StringType)]
    return lowered.fillna("", subset=strings)


def validate_fee_rules(raw: DataFrame) -> DataFrame:
    """Required fields with null values: column_name, null_rows."""
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    counts = lowered.agg(*[
        F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_RULE_FIELDS
    ])
    stacked = counts.unpivot([], list(REQUIRED_RULE_FIELDS), "column_name", "null_rows")
    return stacked.where(F.col("null_rows") > 0).select(
        "column_name", F.col("null_rows").cast("long").alias("null_rows"))


def replace_fee_rules(raw: DataFrame, path: str) -> DataFrame:
    """Validate the sheet, then replace the rule table (a new snapshot at
    ``path``); refuse on violations, leaving the table unchanged."""
    violations = validate_fee_rules(raw).collect()
    if violations:
        detail = ", ".join(f"{r['column_name']}={r['null_rows']}" for r in violations)
        raise LoadRefused(f"fee rule sheet has null required fields: {detail}")
    rules = load_fee_rules(raw)
    snapshots.write_snapshot(rules, path)
    return rules


# ---------------------------------------------------------------- transaction types

def transaction_class_counts(types: DataFrame) -> DataFrame:
    """Distinct business types per class: transaction_type_id, type_count."""
    return types.groupBy("transaction_type_id").agg(
        F.count_distinct("business_transaction_type_id").alias("type_count"))


def transaction_type_problems(types: DataFrame) -> DataFrame:
    """Ids 0-255 that are missing or repeated: id, occurrences."""
    ids = types.sparkSession.range(TRANSACTION_TYPE_IDS).select(
        F.col("id").cast("string").alias("business_transaction_type_id"))
    counts = types.groupBy("business_transaction_type_id").count()
    return ids.join(counts, "business_transaction_type_id", "full").select(
        "business_transaction_type_id",
        F.coalesce(F.col("count"), F.lit(0)).alias("occurrences"),
    ).where(F.col("occurrences") != 1)


def replace_transaction_types(types: DataFrame, path: str) -> DataFrame:
    """Replace the type dimension (a new snapshot at ``path``) after checking
    that ids 0-255 occur once each."""
    found = transaction_type_problems(types)
    problems = found.limit(20).collect()
    if problems:
        count = found.count()
        detail = ", ".join(f"{r[0]}x{r[1]}" for r in problems)
        more = f" and {count - len(problems)} more" if count > len(problems) else ""
        raise LoadRefused(f"{count} transaction types missing or repeated: {detail}{more}")
    snapshots.write_snapshot(types, path)
    return transaction_class_counts(types)


# ---------------------------------------------------------------- clients

BIN_LISTS = (("issuing_bins_6_digits", "issuing_6"), ("issuing_bins_8_digits", "issuing_8"),
             ("acquiring_bins", "acquiring"))


def client_bin_table(client: DataFrame) -> DataFrame:
    """One row per client, list kind and BIN: client_id, bin_kind, bin.

    Tokens are stripped, empty ones dropped, acquiring BINs shorter than six
    digits are left-padded with zeros, and repeats count once.
    """
    parts = []
    for column, kind in BIN_LISTS:
        token = F.col("token")
        if kind == "acquiring":
            token = F.when(F.length(token) < 6, F.lpad(token, 6, "0")).otherwise(token)
        parts.append(
            client.select("client_id", F.explode(F.split(F.col(column), ",")).alias("raw"))
            .select("client_id", strip(F.col("raw")).alias("token"))
            .where(F.col("token") != "")
            .select("client_id", F.lit(kind).alias("bin_kind"), token.alias("bin"))
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def client_bin_arrays(client: DataFrame) -> DataFrame:
    """Per client, the normalised BIN lists as arrays (for membership tests)."""
    bins = client_bin_table(client)
    return client.select("client_id").join(
        bins.groupBy("client_id").agg(*[
            F.collect_set(F.when(F.col("bin_kind") == kind, F.col("bin"))).alias(kind)
            for _, kind in BIN_LISTS
        ]), "client_id", "left",
    ).select("client_id", *[
        F.coalesce(F.col(kind), F.array().cast("array<string>")).alias(f"bins_{kind}")
        for _, kind in BIN_LISTS
    ])


# ---------------------------------------------------------------- key audit

def _key_text(parts: list[Column]) -> Column:
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def duplicate_keys(table_name: str, df: DataFrame, parts: list[Column]) -> DataFrame:
    """Key values occurring more than once: table_name, key_text, rows."""
    keyed = df.select(*[p.alias(f"k{i}") for i, p in enumerate(parts)])
    names = [f"k{i}" for i in range(len(parts))]
    return keyed.groupBy(*names).count().where(F.col("count") > 1).select(
        F.lit(table_name).alias("table_name"),
        _key_text([F.col(n) for n in names]).alias("key_text"),
        F.col("count").alias("rows"),
    )


def master_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Logical-key duplicates of the master tables that feed lookups."""
    def norm(name: str) -> Column:
        return F.upper(strip(F.col(name)))

    checks = [
        ("client", [F.col("client_id")]),
        ("country", [F.col("country_code")]),
        ("currency", [F.col("currency_numeric_code")]),
        ("transaction_type", [F.col("business_transaction_type_id")]),
        ("file_control", [F.col("file_id")]),
        ("fee_rule", [F.col("region_country_code"), F.col("rule_id"), F.col("valid_from")]),
        ("fx_rate", [norm("brand"), F.col("rate_date"), norm("currency_from"), norm("currency_to")]),
    ]
    parts = [duplicate_keys(name, tables[name], cols) for name, cols in checks]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- snapshot edits

def _matches(where: dict[str, object]) -> Column:
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in where.items()],
                  F.lit(True))
    return F.coalesce(cond, F.lit(False))


def select_rows(df: DataFrame, fields: list[str] | None = None,
                where: dict[str, object] | None = None) -> DataFrame:
    """Rows matching all ``where`` equalities, projected to ``fields``; the
    filters reach the Parquet scan."""
    out = df.where(_matches(where)) if where else df
    return out.select(*fields) if fields else out


def update_rows(df: DataFrame, values: dict[str, object], where: dict[str, object]) -> DataFrame:
    """New snapshot with ``values`` set on rows matching all ``where`` equalities."""
    hit = _matches(where)
    return df.withColumns({
        k: F.when(hit, F.lit(v).cast(df.schema[k].dataType)).otherwise(F.col(k))
        for k, v in values.items()
    })


def delete_rows(df: DataFrame, where: dict[str, object]) -> DataFrame:
    """New snapshot without the rows matching all ``where`` equalities."""
    return df.where(~_matches(where))


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Snapshot with ``rows`` added; columns they lack are null."""
    return df.unionByName(rows, allowMissingColumns=True)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Replace a master table's content with a new snapshot; returns its id."""
    return snapshots.write_snapshot(df, path)
