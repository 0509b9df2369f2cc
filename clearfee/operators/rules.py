"""Fee rules: activity, ranking, criteria and first-match assignment.

Every transaction takes the lowest-id rule, among the rules active on its
file's processing date whose ``region_country_code`` equals the transaction's
rule code, whose criteria all hold.  No match gives rule id -1.

The rule sheet is a master table of fixed size.  Its rows are parsed once
(each criterion cell into a typed struct) and grouped into one array per rule
code, ordered by priority.  Many rules share a criterion, so every transaction is
first tested against each different criterion of the sheet, once.  Then it joins the
small table by rule code (a broadcast hash join, which also drops codes absent from
the batch) and picks the first array element whose validity dates and criteria hold,
reading the results of these tests.  No transaction is shuffled for the assignment
and no (transaction, rule) pairs are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clearfee.functions import criteria as C
from clearfee.sources.tables import broadcast_if_bounded, col

# Criteria columns of the rule sheet that matching evaluates, in sheet order.
EVALUATED_CRITERIA = (
    "business_mode", "issuer_country", "issuer_region", "technology_indicator", "product_id",
    "fast_funds", "travel_indicator", "b2b_program_id", "account_funding_source",
    "nnss_indicator", "product_subtype", "transaction_code", "transaction_code_qualifier",
    "issuer_bin_8", "acquirer_bin", "acquirer_business_id", "transaction_amount_currency",
    "transaction_amount", "acquirer_country", "acquirer_region", "merchant_country_code",
    "merchant_country_region", "merchant_category_code", "requested_payment_service",
    "usage_code", "authorization_characteristics_indicator", "authorization_code",
    "pos_terminal_capability", "cardholder_id_method", "pos_entry_mode", "timeliness",
    "reimbursement_attribute", "special_condition_indicator", "fee_program_indicator",
    "moto_eci_indicator", "acceptance_terminal_indicator", "prepaid_card_indicator",
    "pos_environment_code", "business_format_code", "business_application_id", "type_purchase",
    "network_identification_code", "message_reason_code", "surcharge_amount",
    "authorized_amount", "authorization_response_code", "merchant_verification_value",
    "dynamic_currency_conversion_indicator", "cvv2_result_code", "national_tax_indicator",
    "merchant_vat", "summary_commodity", "processing_code_transaction_type",
    "point_of_service_condition_code",
)

# Transaction column each criterion is tested against, per family:
# (criterion, draft column, message column); None means the criterion is not
# evaluated for that family.
BINDINGS = (
    ("business_mode", "business_mode", "business_mode"),
    ("issuer_country", "issuer_country", "issuer_country"),
    ("issuer_region", "issuer_region", "issuer_region"),
    ("technology_indicator", "technology_indicator", "technology_indicator"),
    ("product_id", "product_id", "product_id"),
    ("fast_funds", "fast_funds", "fast_funds"),
    ("travel_indicator", "travel_indicator", "travel_indicator"),
    ("b2b_program_id", "b2b_program_id", "b2b_program_id"),
    ("account_funding_source", "funding_source", "funding_source"),
    ("nnss_indicator", "nnss_indicator", "nnss_indicator"),
    ("product_subtype", "product_subtype", "product_subtype"),
    ("transaction_code", "draft_code", "transaction_code_sms"),
    ("transaction_code_qualifier", "draft_code_qualifier_0", None),
    ("issuer_bin_8", "issuer_bin_8", "issuer_bin_8"),
    ("acquirer_bin", "account_reference_number_acquiring_identifier", "acquirer_bin"),
    ("acquirer_business_id", "acquirer_business_id", "acquirer_business_id_sms"),
    ("transaction_amount_currency", "transaction_amount_currency", None),
    ("transaction_amount", "source_amount", "source_amount"),
    ("acquirer_country", None, None),
    ("acquirer_region", None, None),
    ("merchant_country_code", "jurisdiction_country", "jurisdiction_country"),
    ("merchant_country_region", "jurisdiction_region", "jurisdiction_region"),
    ("merchant_category_code", "merchant_category_code", "merchant's_type"),
    ("requested_payment_service", "requested_payment_service", "requested_payment_service"),
    ("usage_code", "usage_code", "usage_code_sms"),
    ("authorization_characteristics_indicator", "authorization_characteristics_indicator",
     "authorization_characteristics_indicator_sms"),
    ("authorization_code", "authorization_code", "authorization_code_valid"),
    ("pos_terminal_capability", "pos_terminal_capacity", "pos_terminal_entry_capability"),
    ("cardholder_id_method", "cardholder_id_method", "customer_identification_method"),
    ("pos_entry_mode", "pos_entry_mode", "pos_entry_mode_sms"),
    ("timeliness", "timeliness", "timeliness"),
    ("reimbursement_attribute", "reimbursement_attribute", "reimbursement_attribute_sms"),
    ("special_condition_indicator", "special_condition_indicator_merchant_draft_indicator",
     "chargeback_special_condition_merchant_indicator"),
    ("fee_program_indicator", "fee_program_indicator", "fee_program_indicator_sms"),
    ("moto_eci_indicator", "moto_ec_indicator", "mail_telephone_or_electronic_commerce_indicator"),
    ("acceptance_terminal_indicator", "acceptance_terminal_indicator", "pos_terminal_type"),
    ("prepaid_card_indicator", "prepaid_card_indicator", None),
    ("pos_environment_code", "pos_environment", "recurring_payment_indicator_flag"),
    ("business_format_code", "business_format_code", None),
    ("business_application_id", "business_application_id", "business_application_identifier"),
    ("type_purchase", "type_of_purchase", None),
    ("network_identification_code", "network_identification_code", "network_id"),
    ("message_reason_code", "message_reason_code", "message_reason_code_sms"),
    ("surcharge_amount", "surcharge_amount", "surcharge_amount_sms"),
    ("authorized_amount", "authorized_amount", None),
    ("authorization_response_code", "authorization_response_code", "response_code"),
    ("merchant_verification_value", "merchant_verification_value", "mvv_code"),
    ("dynamic_currency_conversion_indicator", "dcc_indicator", "dcc_indicator_sms"),
    ("cvv2_result_code", "cvv_result_code", "cvv_result_code_sms"),
    ("national_tax_indicator", "national_tax_included", None),
    ("merchant_vat", "merchant_vat_registration_number", None),
    ("summary_commodity", "summary_commodity_code", None),
    ("processing_code_transaction_type", None, "processing_code_transaction_type"),
    ("point_of_service_condition_code", None, "pos_condition_code"),
)

FEE_TERMS = ("fee_variable", "fee_fixed", "fee_min", "fee_cap")
RULE_COLUMNS = ("region_country_code", "rule_id", "valid_from", "valid_until",
                "fee_descriptor", "fee_currency", *FEE_TERMS)


# Transactions described by the criteria themselves, one column per criterion.
DESCRIBED = "described"


def bindings(family: str) -> list[tuple[str, str]]:
    """(criterion, transaction column) pairs evaluated for a family."""
    if family == DESCRIBED:
        return [(c, c) for c in EVALUATED_CRITERIA]
    idx = {"draft": 1, "sms": 2}[family]
    return [(b[0], b[idx]) for b in BINDINGS if b[idx] is not None]


# ---------------------------------------------------------------- activity

def distinct_rules(rules: DataFrame) -> DataFrame:
    """Rule rows with exact repeats removed."""
    return rules.distinct()


def active_fee_rules(rules: DataFrame, dates: DataFrame, date_bound: int) -> DataFrame:
    """Rules in force per date, ranked by rule id within date and code.

    A row is active on d when valid_from <= d and valid_until is null or
    >= d.  Versions with equal rule_id share a rank.
    """
    d = broadcast_if_bounded(dates, date_bound)
    act = distinct_rules(rules).join(
        d, (F.col("valid_from") <= F.col("file_processing_date"))
        & (F.col("valid_until").isNull() | (F.col("valid_until") >= F.col("file_processing_date"))))
    w = Window.partitionBy("file_processing_date", "region_country_code").orderBy(
        F.col("rule_id").asc_nulls_last())
    return act.withColumn("rule_rank", F.dense_rank().over(w).cast("int"))


# ---------------------------------------------------------------- criteria

def normalize_rule_criteria(rules: DataFrame) -> DataFrame:
    """One row per rule row and non-wildcard criterion: region_country_code,
    rule_id, valid_from, criterion, cell (normalised), kind."""
    long = distinct_rules(rules).select(
        "region_country_code", "rule_id", "valid_from",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("criterion"), F.col(c).cast("string").alias("raw"))
            for c in EVALUATED_CRITERIA
        ])).alias("c"),
    )
    kind = F.lit("list")
    for c in C.NUMERIC_CRITERIA:
        kind = F.when(F.col("c.criterion") == c, F.lit("numeric")).otherwise(kind)
    for c in C.AMOUNT_CRITERIA:
        kind = F.when(F.col("c.criterion") == c, F.lit("amount")).otherwise(kind)
    return long.select(
        "region_country_code", "rule_id", "valid_from",
        F.col("c.criterion").alias("criterion"),
        C.normalize_cell(F.col("c.raw")).alias("cell"),
        kind.alias("kind"),
    ).where(F.col("cell").isNotNull())


def report_malformed_rule_cells(rules: DataFrame) -> DataFrame:
    """Criterion cells no matching form accepts."""
    cells = normalize_rule_criteria(rules)
    valid = (F.when(F.col("kind") == "numeric", C.cell_is_valid(F.col("cell"), "numeric"))
             .when(F.col("kind") == "amount", C.cell_is_valid(F.col("cell"), "amount"))
             .otherwise(C.cell_is_valid(F.col("cell"), "list")))
    return cells.where(~F.coalesce(valid, F.lit(False))).select(
        "region_country_code", "rule_id", "valid_from", "criterion", "cell")


def unevaluable_criteria(rules: DataFrame, family: str, columns: list[str]) -> DataFrame:
    """Criterion cells bound to a transaction column that is not among
    ``columns``.  A rule holding one never matches a transaction of the family."""
    absent = [(crit, column) for crit, column in bindings(family) if column not in columns]
    binding = rules.sparkSession.createDataFrame(
        absent, "criterion string, transaction_column string")
    return normalize_rule_criteria(rules).join(F.broadcast(binding), "criterion").select(
        F.lit(family).alias("family"), "region_country_code", "rule_id", "valid_from",
        "criterion", "transaction_column", "cell")


def shadowed_fee_rules(rules: DataFrame, dates: DataFrame, date_bound: int) -> DataFrame:
    """Rule versions that can never win on a date, with the lowest rule id that
    wins instead: file_processing_date, region_country_code, rule_id,
    valid_from, shadowed_by.

    A rule shadows another of its code when its id is lower, both are in force
    and each of its criteria is also one of the other's, with an equal cell.
    Rules are compared once for all dates on which both are in force; the sheet
    has a fixed size, and only rules of one code meet.
    """
    cells = [F.concat(F.lit(f"{c}="), C.normalize_cell(F.col(c).cast("string")))
             for c in EVALUATED_CRITERIA]
    versions = rules.where(F.col("rule_id").isNotNull() & F.col("valid_from").isNotNull()).select(
        "region_country_code", "rule_id", "valid_from", "valid_until",
        F.array_compact(F.array(*cells)).alias("criteria")).distinct()
    lower = versions.select("region_country_code", *[
        F.col(c).alias(f"lower_{c}") for c in ("rule_id", "valid_from", "valid_until", "criteria")])
    pairs = versions.join(lower, "region_country_code").where(
        (F.col("lower_rule_id") < F.col("rule_id"))
        & (F.size(F.array_except("lower_criteria", "criteria")) == 0)
    ).groupBy(
        "region_country_code", "rule_id", "valid_from",
        F.greatest("valid_from", "lower_valid_from").alias("since"),
        F.least("valid_until", "lower_valid_until").alias("until"),
    ).agg(F.min("lower_rule_id").alias("lower_rule_id"))
    date = F.col("file_processing_date")
    return pairs.join(
        broadcast_if_bounded(dates, date_bound),
        (F.col("since") <= date) & (F.col("until").isNull() | (F.col("until") >= date)),
    ).groupBy("file_processing_date", "region_country_code", "rule_id", "valid_from").agg(
        F.min("lower_rule_id").alias("shadowed_by"))


# Columns that say which version of a rule a row is, not what the rule does.
VERSION_COLUMNS = ("region_country_code", "rule_id", "guide_date", "valid_from", "valid_until")


def rule_sheet_changes(rules: DataFrame, before: Column, after: Column) -> DataFrame:
    """What changes in the rules in force between two dates: region_country_code,
    rule_id, change (``added``, ``ended`` or ``changed``), column_name, old_value, new_value.

    A rule in force on both dates has one row per column that differs.  Criteria are
    compared as pricing reads them, so their case and spaces don't matter; other
    columns as text.  Of several rows of a rule on one date, each column takes its
    largest text.  Rows without a rule id are left out.
    """
    def in_force(date: Column) -> Column:
        return (F.col("valid_from") <= date) & (F.col("valid_until").isNull() | (F.col("valid_until") >= date))

    compared = [c for c in rules.columns if c not in VERSION_COLUMNS]
    text = {c: F.coalesce(C.normalize_cell(F.col(c).cast("string")) if c in EVALUATED_CRITERIA
                          else F.col(c).cast("string"), F.lit("")) for c in compared}
    both = rules.where(F.col("rule_id").isNotNull()).select(
        "region_country_code", "rule_id", in_force(before).alias("old"), in_force(after).alias("new"),
        F.array(*text.values()).alias("cells"))
    # Column by column, since the largest texts may come from different rows.
    sides = both.groupBy("region_country_code", "rule_id").agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new"),
        *[F.array(*[F.max(F.when(F.col(side), F.get("cells", F.lit(i)))) for i in range(len(compared))])
          .alias(f"{side}_cells") for side in ("old", "new")])
    names = F.array(*[F.lit(c) for c in compared])
    changed = F.filter(F.arrays_zip(names.alias("column_name"), F.col("old_cells").alias("old_value"),
                                    F.col("new_cells").alias("new_value")),
                       lambda c: c["old_value"] != c["new_value"])
    whole = F.array(F.struct(F.lit("").alias("column_name"), F.lit("").alias("old_value"),
                             F.lit("").alias("new_value")))
    old, new = F.coalesce("old", F.lit(False)), F.coalesce("new", F.lit(False))
    return sides.where(old | new).select(
        "region_country_code", "rule_id",
        F.when(~old, "added").when(~new, "ended").otherwise("changed").alias("change"),
        F.inline(F.when(old & new, changed).otherwise(whole)))


# ---------------------------------------------------------------- rule sets

def _rule_key(df: DataFrame) -> Column:
    """Content hash of a rule row: equal rows (exact repeats) share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256)


def rule_criteria(rules: DataFrame, family: str) -> DataFrame:
    """Parsed non-wildcard criteria of each rule row for a family:
    rule_key, crits (array of idx, kind, parsed list / numeric / amount).

    ``idx`` is the criterion's position in the family's bindings, which is
    also its position in the transaction's value array.
    """
    bound = bindings(family)
    stack = ", ".join(f"{i}, '{crit}', cast(`{crit}` as string)" for i, (crit, _) in enumerate(bound))
    long = rules.select(_rule_key(rules).alias("rule_key"), *[F.col(c) for c, _ in bound]) \
        .selectExpr("rule_key", f"stack({len(bound)}, {stack}) as (idx, criterion, raw)")
    kind = F.lit("list")
    for c in C.NUMERIC_CRITERIA:
        kind = F.when(F.col("criterion") == c, F.lit("numeric")).otherwise(kind)
    for c in C.AMOUNT_CRITERIA:
        kind = F.when(F.col("criterion") == c, F.lit("amount")).otherwise(kind)
    cells = long.select("rule_key", "idx", kind.alias("kind"),
                        C.normalize_cell(F.col("raw")).alias("cell")).where(F.col("cell").isNotNull())
    parsed = cells.select("rule_key", F.struct(
        F.col("idx").cast("int").alias("idx"), "kind",
        F.when(F.col("kind") == "list", C.parse_list(F.col("cell"))).alias("l"),
        F.when(F.col("kind") == "numeric", C.parse_numeric(F.col("cell"))).alias("n"),
        F.when(F.col("kind") == "amount", C.parse_amount(F.col("cell"))).alias("a"),
    ).alias("crit"))
    return parsed.groupBy("rule_key").agg(F.collect_list("crit").alias("crits"))


def rule_sets(rules: DataFrame, family: str) -> DataFrame:
    """One row per rule code: ``rules``, the code's distinct rule rows in
    priority order (rule id, then the latest version), each with ``ord`` (its
    1-based position), validity, fee terms and its parsed criteria."""
    distinct = distinct_rules(rules)
    keyed = distinct.select(_rule_key(distinct).alias("rule_key"), *RULE_COLUMNS)
    crits = rule_criteria(distinct, family)
    empty = F.array().cast(f"array<{CRIT_TYPE}>")
    with_crits = keyed.join(crits, "rule_key", "left").withColumn(
        "crits", F.coalesce(F.col("crits"), empty))
    order = Window.partitionBy("region_country_code").orderBy(
        F.col("rule_id").asc_nulls_last(), F.col("valid_from").desc_nulls_last(),
        F.col("valid_until").desc_nulls_first(), F.col("rule_key"))
    ranked = with_crits.withColumn("ord", F.row_number().over(order))
    return ranked.groupBy("region_country_code").agg(
        F.sort_array(F.collect_list(F.struct("ord", *RULE_COLUMNS, "crits"))).alias("rules"))


CRIT_TYPE = (f"struct<idx:int,kind:string,l:{C.LIST_TYPE},n:{C.NUMERIC_TYPE},"
             f"a:{C.AMOUNT_TYPE}>")


def criterion_values(tx: DataFrame, family: str, ignore_case: bool = False) -> list[dict[str, Column]]:
    """Each bound criterion's transaction value, in binding order: v (list
    text), iv (its canonical integer), x (numeric value) and known (whether
    the transactions have the column at all).

    Rule cells are upper-cased, values are not, so by default a lower-case
    value (such as ``Acquiring``) never equals a token; ``ignore_case``
    upper-cases list values too.
    """
    present = set(tx.columns)
    items = []
    for crit, column in bindings(family):
        kind = C.criterion_kind(crit)
        known = column in present
        value = col(column) if known else F.lit(None).cast("string")
        text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
        if kind == "numeric":
            number = value.cast("double")
        elif kind == "list":
            text = C.list_value(value, column in C.SPACE_PRESERVING_COLUMNS)
            if ignore_case:
                text = F.upper(text)
        items.append({"v": text, "iv": C.integer_of(text), "x": number, "known": F.lit(known)})
    return items


def value_array(tx: DataFrame, family: str, ignore_case: bool = False) -> Column:
    """The ``criterion_values`` as an array of structs."""
    return F.array(*[F.struct(*[value.alias(name) for name, value in item.items()])
                     for item in criterion_values(tx, family, ignore_case)])


def _compare_sql(op: str, x: str, a: str, b: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN coalesce({op} = '!=', false) ELSE coalesce("
            f"CASE {op} WHEN '<' THEN {x} < {a} WHEN '<=' THEN {x} <= {a} "
            f"WHEN '>' THEN {x} > {a} WHEN '>=' THEN {x} >= {a} WHEN '==' THEN {x} = {a} "
            f"WHEN '!=' THEN {x} != {a} WHEN 'between' THEN {x} BETWEEN {a} AND {b} END, false) END")


def _in_ranges_sql(ranges: str, iv: str) -> str:
    return f"coalesce(exists({ranges}, g -> {iv} BETWEEN g.lo AND g.hi), false)"


# Test of one parsed criterion ``c`` against the transaction's value array
# ``vals``, source amount, source currency and the day's rate map.  A criterion
# on a column that the transactions lack cannot be evaluated and never holds.
CRITERION_TEST_SQL = (
    "vals[c.idx].known AND CASE c.kind WHEN 'list' THEN coalesce(c.l.ok, false) AND "
    "(size(c.l.inc) + size(c.l.inc_rng) = 0 "
    " OR coalesce(array_contains(c.l.inc, vals[c.idx].v), false) "
    f" OR {_in_ranges_sql('c.l.inc_rng', 'vals[c.idx].iv')}) "
    "AND NOT (coalesce(array_contains(c.l.exc, vals[c.idx].v), false) "
    f" OR {_in_ranges_sql('c.l.exc_rng', 'vals[c.idx].iv')}) "
    "WHEN 'numeric' THEN coalesce(c.n.ok, false) AND "
    + _compare_sql("c.n.op", "vals[c.idx].x", "c.n.a", "c.n.b")
    + " ELSE coalesce(c.a.ok, false) AND "
    + _compare_sql(
        "c.a.op",
        "CAST(source_amount * CASE WHEN source_currency_code_alphabetic = c.a.ccy "
        "THEN CAST(1 AS DECIMAL(18,9)) ELSE try_element_at(rates, c.a.ccy) END AS DOUBLE)",
        "c.a.a", "c.a.b")
    + " END"
)


def in_force_sql(date: str) -> str:
    """Whether rule ``r`` is in force on ``date``."""
    return (f"r.valid_from IS NOT NULL AND r.valid_from <= {date} "
            f"AND (r.valid_until IS NULL OR r.valid_until >= {date})")


ALL_HOLD_SQL = f"forall(r.crits, c -> {CRITERION_TEST_SQL})"


def first_match_sql(date: str, all_hold: str = ALL_HOLD_SQL) -> str:
    """Position (1-based) of the first rule in force on ``date`` whose
    criteria all hold, 0 when none does; later rules are skipped once one matched."""
    return (f"aggregate(rules, 0, (acc, r) -> CASE WHEN acc > 0 THEN acc WHEN {in_force_sql(date)} "
            f"AND {all_hold} THEN r.ord ELSE 0 END)")


# ---------------------------------------------------------------- shared criteria

def _text_sql(text: str) -> str:
    """A text literal that holds any character under every parser setting."""
    return f"CAST(X'{text.encode('utf-8').hex()}' AS STRING)"


def _listed_sql(texts: list[str], ranges: list[Row], value: str) -> str:
    """Whether a value is one of ``texts`` or lies in one of ``ranges``."""
    tests = [f"{value}_iv BETWEEN {r['lo']} AND {r['hi']}" for r in ranges]
    if texts:
        tests.append(f"{value}_v IN ({', '.join(map(_text_sql, texts))})")
    return f"coalesce({' OR '.join(tests)}, false)" if tests else "false"


def _compared_sql(form: Row, x: str) -> str:
    """Whether the number ``x`` passes a parsed comparison; null passes only ``!=``."""
    a, b = (f"CAST('{form[side]}' AS DOUBLE)" for side in ("a", "b"))
    test = f"{x} BETWEEN {a} AND {b}" if form["op"] == "between" else f"{x} {form['op']} {a}"
    return f"coalesce({test}, {'true' if form['op'] == '!=' else 'false'})"


def shared_test_sql(crit: Row, known: bool) -> str:
    """Test of one criterion of the sheet against the columns ``val_<idx>_<name>`` of its
    value, as ``CRITERION_TEST_SQL`` has it for any criterion; ``known`` tells whether the
    transactions have the column that it tests."""
    form = crit[{"list": "l", "numeric": "n", "amount": "a"}[crit["kind"]]]
    value = f"val_{crit['idx']}"
    if not (known and form and form["ok"]):
        return "false"
    if crit["kind"] == "list":
        listed = _listed_sql(form["inc"], form["inc_rng"], value) if form["inc"] or form["inc_rng"] else "true"
        return f"({listed} AND NOT {_listed_sql(form['exc'], form['exc_rng'], value)})"
    if crit["kind"] == "numeric":
        return _compared_sql(form, f"{value}_x")
    currency = _text_sql(form["ccy"])
    return _compared_sql(form, (
        f"CAST(source_amount * CASE WHEN source_currency_code_alphabetic = {currency} "
        f"THEN CAST(1 AS DECIMAL(18,9)) ELSE try_element_at(rates, {currency}) END AS DOUBLE)"))


def share_criteria(sets: DataFrame, family: str, columns: list[str]) -> tuple[DataFrame, str]:
    """Rule sets reduced to each rule's place, validity and ``tests``, the numbers of its
    criteria, and the SQL of an array with the result of each numbered test.

    The different criteria of the sheet, a few hundred, are read to build the tests.
    """
    crits = sets.select(F.explode("rules").alias("r")).select(F.explode("r.crits").alias("crit")).select(
        "crit", F.to_json("crit").alias("name")).dropDuplicates(["name"]).orderBy("name").collect()
    known = [column in columns for _, column in bindings(family)]
    tests = ", ".join(shared_test_sql(c["crit"], known[c["crit"]["idx"]]) for c in crits)
    names = F.split(F.lit("\n".join(c["name"] for c in crits)), "\n")
    numbered = F.transform("rules", lambda r: F.struct(
        *[r[c].alias(c) for c in ("ord", "valid_from", "valid_until")],
        F.transform(r["crits"], lambda c: (F.array_position(names, F.to_json(c)) - 1).cast("int")).alias("tests")))
    return sets.select("region_country_code", numbered.alias("rules")), f"CAST(array({tests}) AS ARRAY<BOOLEAN>)"


# Result column of each rule assignment, and the date whose rules it takes as SQL.
RULES_OF_FILE_DATE = {"matched_rule": "file_processing_date"}


def assign_fee_rule(tx: DataFrame, sets: DataFrame, family: str, rule_bound: int,
                    ignore_case: bool = False, dates: dict[str, str] | None = None,
                    keep_rules: bool = False) -> DataFrame:
    """Add ``matched_rule``: the first rule of the transaction's code whose
    validity and criteria hold, or null.  ``dates`` (result column to date)
    matches the rules of several dates in one pass over the transactions.

    ``tx`` needs jurisdiction_assigned, file_processing_date, source_amount,
    source_currency_code_alphabetic, ``rates`` (target currency -> rate from
    the source currency on the file date) and the bound columns.  The rule
    sets are joined by code (broadcast when their proven size allows), so
    transactions are not shuffled and no (transaction, rule) pairs are
    produced: each row walks its own code's rules in priority order.
    ``keep_rules`` keeps those ``rules`` and the tested values (``vals``).
    """
    dates = dates or RULES_OF_FILE_DATE
    code = F.col("jurisdiction_assigned")
    if keep_rules:
        side = broadcast_if_bounded(sets.withColumnRenamed("region_country_code", "set_code"), rule_bound)
        joined = tx.withColumn("vals", value_array(tx, family, ignore_case)).join(
            side, code == F.col("set_code"), "left")
        return joined.withColumns({
            f"{name}_ord": F.expr(first_match_sql(date)) for name, date in dates.items()
        }).withColumns({
            name: F.expr(f"CASE WHEN {name}_ord > 0 THEN rules[{name}_ord - 1] END") for name in dates
        }).drop("set_code", *[f"{name}_ord" for name in dates])

    shared, results = share_criteria(sets, family, tx.columns)
    values = {f"val_{i}_{name}": value for i, item in enumerate(criterion_values(tx, family, ignore_case))
              for name, value in item.items()}
    tested = tx.withColumns(values).withColumn("holds", F.expr(results)).drop(*values)
    side = broadcast_if_bounded(shared.withColumnRenamed("region_country_code", "set_code"), rule_bound)
    out = tested.join(side, code == F.col("set_code"), "left").withColumns({
        f"{name}_ord": F.expr(first_match_sql(date, "forall(r.tests, t -> holds[t])"))
        for name, date in dates.items()}).drop("set_code", "rules", "holds")
    # The winner's terms come by its place: rows never carry those of all rules.
    for name in dates:
        terms = sets.select(F.explode("rules").alias("r")).select(
            F.struct(*[F.col(f"r.{c}") for c in ("ord", *RULE_COLUMNS)]).alias(name))
        won = (code == F.col(name)["region_country_code"]) & (F.col(f"{name}_ord") == F.col(name)["ord"])
        out = out.join(broadcast_if_bounded(terms, rule_bound), won, "left").drop(f"{name}_ord")
    return out
