"""Rule criteria, first-match assignment and the fee formula on hand-built
rules and transactions (all invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearfee.operators import fees as FEES
from clearfee.operators import rules as RULES

D = dt.date(2025, 11, 18)

RULE_FIELDS = [
    T.StructField("region_country_code", T.StringType()),
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_until", T.DateType()),
    T.StructField("fee_descriptor", T.StringType()),
    T.StructField("fee_currency", T.StringType()),
    T.StructField("fee_variable", T.DecimalType(9, 8)),
    T.StructField("fee_fixed", T.DecimalType(14, 6)),
    T.StructField("fee_min", T.DecimalType(14, 6)),
    T.StructField("fee_cap", T.DecimalType(14, 6)),
] + [T.StructField(c, T.StringType()) for c in RULES.EVALUATED_CRITERIA]
RULE_SCHEMA = T.StructType(RULE_FIELDS)


def rule(rule_id, code="9", currency="USD", variable="0.015", fixed="0.10", fmin="0",
         cap="0", valid_from=dt.date(2025, 1, 1), valid_until=None, **criteria):
    row = {f.name: None for f in RULE_FIELDS}
    row.update(region_country_code=code, rule_id=rule_id, valid_from=valid_from,
               valid_until=valid_until, fee_descriptor=f"R{rule_id}", fee_currency=currency,
               fee_variable=Decimal(variable), fee_fixed=Decimal(fixed), fee_min=Decimal(fmin),
               fee_cap=Decimal(cap))
    row.update(criteria)
    return tuple(row[f.name] for f in RULE_FIELDS)


TX_SCHEMA = ("id int, jurisdiction_assigned string, file_processing_date date, "
             "source_amount decimal(18,2), source_currency_code_alphabetic string, "
             "rates map<string,decimal(18,9)>, merchant_category_code bigint, "
             "nnss_indicator string, pos_entry_mode string, draft_code string, timeliness int")


def tx(id_, amount="100.00", ccy="USD", rates=None, mcc=5411, nnss="1", pos="01", code="05",
       timeliness=2, jurisdiction="9", date=D):
    return (id_, jurisdiction, date, Decimal(amount), ccy, rates or {}, mcc, nnss, pos, code,
            timeliness)


def assign(spark, rules, txs):
    sets = RULES.rule_sets(spark.createDataFrame(rules, RULE_SCHEMA), "draft")
    df = spark.createDataFrame(txs, TX_SCHEMA)
    matched = RULES.assign_fee_rule(df, sets, "draft", 10)
    priced = FEES.price(matched)
    return {r["id"]: r for r in priced.collect()}


def test_lowest_rule_id_wins_and_no_match_gives_minus_one(spark):
    rules = [rule(10, merchant_category_code="5411"), rule(2, merchant_category_code="5411,5412")]
    out = assign(spark, rules, [tx(1), tx(2, mcc=7995)])
    assert out[1]["interchange_rule_id"] == 2
    assert out[2]["interchange_rule_id"] == -1
    assert out[2]["interchange_fee_amount"] == 0


def test_integer_ranges_compare_unpadded_text(spark):
    rules = [rule(1, transaction_code="01-05")]
    out = assign(spark, rules, [tx(1, code="03"), tx(2, code="3")])
    assert out[1]["interchange_rule_id"] == -1
    assert out[2]["interchange_rule_id"] == 1


def test_not_negates_one_token(spark):
    rules = [rule(1, transaction_code="NOT:A,B")]
    out = assign(spark, rules, [tx(1, code="A"), tx(2, code="B"), tx(3, code="C")])
    assert [out[i]["interchange_rule_id"] for i in (1, 2, 3)] == [-1, 1, -1]


def test_a_malformed_list_cell_never_matches(spark):
    rules = [rule(1, transaction_code="NOT:"), rule(2, transaction_code="05,")]
    out = assign(spark, rules, [tx(1, code="05"), tx(2, code="7")])
    assert [out[i]["interchange_rule_id"] for i in (1, 2)] == [-1, -1]


def test_a_criterion_without_a_transaction_column_never_matches(spark):
    rules = [rule(1, usage_code="1"), rule(2, usage_code="NOT:1"), rule(3, surcharge_amount="!=5"),
             rule(4, merchant_category_code="5411")]
    assert assign(spark, rules, [tx(1)])[1]["interchange_rule_id"] == 4
    columns = spark.createDataFrame([tx(1)], TX_SCHEMA).columns
    found = RULES.unevaluable_criteria(spark.createDataFrame(rules, RULE_SCHEMA), "draft", columns)
    assert sorted((r["rule_id"], r["transaction_column"]) for r in found.collect()) == [
        (1, "usage_code"), (2, "usage_code"), (3, "surcharge_amount")]


def test_a_rule_is_shadowed_by_the_lowest_id_that_matches_all_it_matches(spark):
    rules = [rule(1, usage_code="1", valid_until=dt.date(2025, 6, 30)), rule(2, usage_code="1"),
             rule(3, usage_code="1", pos_entry_mode="01"), rule(4, pos_entry_mode="01"),
             rule(5, code="PE", usage_code="1")]
    dates = spark.createDataFrame([(D,)], "file_processing_date date")
    found = RULES.shadowed_fee_rules(spark.createDataFrame(rules, RULE_SCHEMA), dates, 1)
    assert [(r["rule_id"], r["shadowed_by"]) for r in found.collect()] == [(3, 2)]


def test_negative_tokens_pass_null_values(spark):
    rules = [rule(1, transaction_code="NOT:A,NOT:B")]
    out = assign(spark, rules, [tx(1, code="A"), tx(2, code="C"), tx(3, code=None)])
    assert [out[i]["interchange_rule_id"] for i in (1, 2, 3)] == [-1, 1, 1]


def test_space_and_blank_tokens(spark):
    rules = [rule(1, nnss_indicator="SPACE"), rule(2, pos_entry_mode="BLANK")]
    out = assign(spark, rules, [tx(1, nnss=" ", pos="01"), tx(2, nnss="1", pos=" ")])
    assert out[1]["interchange_rule_id"] == 1
    assert out[2]["interchange_rule_id"] == 2


def test_numeric_criteria(spark):
    rules = [rule(1, timeliness="<=2"), rule(2, timeliness="BETWEEN 3 AND 30"),
             rule(3, timeliness="=31")]
    out = assign(spark, rules, [tx(1, timeliness=2), tx(2, timeliness=30), tx(3, timeliness=31),
                                tx(4, timeliness=None)])
    assert [out[i]["interchange_rule_id"] for i in (1, 2, 3, 4)] == [1, 2, 3, -1]


def test_amount_criteria_convert_at_the_days_rate(spark):
    rules = [rule(1, transaction_amount="USD,<=100")]
    rates = {"USD": Decimal("1.25")}
    out = assign(spark, rules, [tx(1, amount="80.00", ccy="EUR", rates=rates),
                                tx(2, amount="81.00", ccy="EUR", rates=rates),
                                tx(3, amount="80.00", ccy="GBP")])
    assert [out[i]["interchange_rule_id"] for i in (1, 2, 3)] == [1, -1, -1]


def test_rules_in_force_only_within_their_dates(spark):
    rules = [rule(1, valid_until=dt.date(2025, 6, 30)), rule(2, valid_from=None),
             rule(3, valid_from=dt.date(2025, 7, 1))]
    out = assign(spark, rules, [tx(1)])
    assert out[1]["interchange_rule_id"] == 3


def _fee(spark, ccy="USD", rates=None, fmin="0", cap="0"):
    out = assign(spark, [rule(1, fmin=fmin, cap=cap)], [tx(1, ccy=ccy, rates=rates)])
    return out[1]["interchange_fee_amount"]


def test_fee_formula(spark):
    assert _fee(spark) == Decimal("1.60")
    assert _fee(spark, fmin="2") == Decimal("2.00")
    assert _fee(spark, cap="1") == Decimal("1.00")
    assert _fee(spark, fmin="3", cap="2") == Decimal("2.00")


def test_fee_terms_convert_at_the_source_to_fee_rate(spark):
    assert _fee(spark, ccy="EUR", rates={"USD": Decimal("1.25")}) == Decimal("1.625")


def test_missing_rate_drops_fixed_minimum_and_cap(spark):
    assert _fee(spark, ccy="EUR", fmin="2") == Decimal("1.50")


def test_malformed_cells_are_reported(spark):
    rules = [rule(1, timeliness="=5"), rule(2, timeliness="A-B"),
             rule(3, transaction_amount="100"), rule(4, merchant_category_code="NOT:"),
             rule(5, merchant_category_code="A-B")]
    bad = RULES.report_malformed_rule_cells(spark.createDataFrame(rules, RULE_SCHEMA))
    assert sorted((r["rule_id"], r["criterion"]) for r in bad.collect()) == [
        (2, "timeliness"), (3, "transaction_amount"), (4, "merchant_category_code")]


def test_rule_matching_plan_has_no_python_and_no_nested_loop(spark):
    sets = RULES.rule_sets(spark.createDataFrame([rule(1)], RULE_SCHEMA), "draft")
    df = spark.createDataFrame([tx(1)], TX_SCHEMA)
    plan = RULES.assign_fee_rule(df, sets, "draft", 10)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_case_of_list_values_matters_unless_ignored(spark):
    rules = [rule(1, pos_entry_mode="ab")]
    sets = RULES.rule_sets(spark.createDataFrame(rules, RULE_SCHEMA), "draft")
    df = spark.createDataFrame([tx(1, pos="ab")], TX_SCHEMA)
    exact = RULES.assign_fee_rule(df, sets, "draft", 10).collect()[0]["matched_rule"]
    loose = RULES.assign_fee_rule(df, sets, "draft", 10, ignore_case=True).collect()[0]
    assert exact is None
    assert loose["matched_rule"]["rule_id"] == 1


def test_fee_terms_can_convert_at_the_fee_to_source_rate(spark):
    sets = RULES.rule_sets(spark.createDataFrame([rule(1)], RULE_SCHEMA), "draft")
    df = spark.createDataFrame([tx(1, ccy="EUR", rates={"USD": Decimal("1.25")})], TX_SCHEMA)
    matched = RULES.assign_fee_rule(df, sets, "draft", 10).withColumn(
        "fee_rates", F.create_map(F.lit("EUR"), F.lit(Decimal("0.8")).cast("decimal(18,9)")))
    out = FEES.price(matched, fee_fx=FEES.FEE_FX_FEE_TO_SOURCE).collect()[0]
    assert out["interchange_fee_amount"] == Decimal("1.58")
    assert "fee_rates" not in out.asDict()


def test_shared_criteria_agree_with_a_walk_through_each_rule(spark):
    rules = [rule(1, merchant_category_code="5000-5100,NOT:5050"), rule(2, nnss_indicator="SPACE,O'N\\"),
             rule(3, timeliness="!=2"), rule(4, timeliness="BETWEEN3AND5", pos_entry_mode="NOT:01"),
             rule(5, transaction_amount="EUR,>=50"), rule(6, transaction_amount="100"),
             rule(7, transaction_code="05"), rule(8)]
    txs = [tx(1, mcc=5050), tx(2, mcc=5051), tx(3, nnss=" "), tx(4, nnss="O'N\\"), tx(5, timeliness=None),
           tx(6, code="06"), tx(7, ccy="EUR"), tx(8, rates={"EUR": Decimal("0.4")}), tx(9, jurisdiction="XX"),
           tx(10, mcc=None), tx(11, timeliness=4, pos="02", code="06")]
    sets = RULES.rule_sets(spark.createDataFrame(rules, RULE_SCHEMA), "draft")
    df = spark.createDataFrame(txs, TX_SCHEMA)
    shared = RULES.assign_fee_rule(df, sets, "draft", 10)
    walked = RULES.assign_fee_rule(df, sets, "draft", 10, keep_rules=True)
    found, expected = ({r["id"]: r["rule_id"] for r in rows.select("id", "matched_rule.rule_id").collect()}
                       for rows in (shared, walked))
    assert found == expected
    assert found[2] == 1 and found[3] == found[4] == 2 and found[5] == 3 and found[7] == 5 and found[9] is None
    # Rows would otherwise be as long as the criteria of all rules of their code.
    assert "crits" not in shared.schema["matched_rule"].dataType.names


def test_rules_without_criteria_match_everything(spark):
    assert assign(spark, [rule(1)], [tx(1)])[1]["interchange_rule_id"] == 1
