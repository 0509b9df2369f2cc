"""Fee-rule criteria: parsing cells and testing transaction values.

A rule row carries one text cell per criterion; the cells of a row are ANDed.
After removing spaces and upper-casing, an empty cell, ``NAN`` or ``NONE``
matches anything.  Three cell kinds exist:

``list``
    Comma-separated tokens.  ``NOT:`` negates one token; ``lo-hi`` with
    integer bounds is every integer in the inclusive range, written without
    leading zeros; ``SPACE`` stands for one space and ``BLANK`` for an empty
    value.  A value matches when some positive token holds (or there is none)
    and no negative token holds.  A null value fails positive tokens and
    passes negative ones.
``numeric``
    ``<n``, ``<=n``, ``>n``, ``>=n``, ``==n``, ``!=n``, ``=n``, a bare unsigned
    number (equality) or ``BETWEEN a AND b``.  A null value passes only ``!=``.
``amount``
    ``CCY,<numeric form>``: the amount converted to currency ``CCY`` at the
    day's rate is tested; the same currency converts at 1 and a missing rate
    leaves no value.

Cells are parsed once per rule by a Spark job into structs, and the tests are
plain column expressions, so matching stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clearfee.functions.text import strip

# Criteria tested as numbers and as converted amounts; all others are lists.
NUMERIC_CRITERIA = ("timeliness", "surcharge_amount")
AMOUNT_CRITERIA = ("transaction_amount",)

# Transaction columns whose values are compared with their spaces kept; on
# every other column a value is stripped and an empty one reads as BLANK.
SPACE_PRESERVING_COLUMNS = ("nnss_indicator", "cardholder_id_method", "moto_eci_indicator",
                            "acceptance_terminal_indicator", "merchant_vat")

WILDCARDS = ("", "NAN", "NONE")

_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_UNSIGNED = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
COMPARISON_RE = rf"^(<=|>=|==|!=|<|>|=)({_NUM})$"
BETWEEN_RE = rf"^BETWEEN({_NUM})AND({_NUM})$"
BARE_RE = rf"^({_UNSIGNED})$"
AMOUNT_RE = r"^([A-Z]{3}),(.*)$"
RANGE_RE = r"^\+?[0-9]+-[+-]?[0-9]+$"

LIST_TYPE = ("struct<inc:array<string>,inc_rng:array<struct<lo:bigint,hi:bigint>>,"
             "exc:array<string>,exc_rng:array<struct<lo:bigint,hi:bigint>>,ok:boolean>")
NUMERIC_TYPE = "struct<op:string,a:double,b:double,ok:boolean>"
AMOUNT_TYPE = "struct<ccy:string,op:string,a:double,b:double,ok:boolean>"


def criterion_kind(criterion: str) -> str:
    if criterion in NUMERIC_CRITERIA:
        return "numeric"
    if criterion in AMOUNT_CRITERIA:
        return "amount"
    return "list"


def normalize_cell(cell: Column) -> Column:
    """Spaces removed and upper-cased; null for a wildcard cell."""
    n = F.upper(F.replace(cell, F.lit(" "), F.lit("")))
    return F.when(cell.isNotNull() & ~n.isin(*WILDCARDS), n)


# ---------------------------------------------------------------- parsing

def _numeric_struct(form: Column) -> Column:
    """Parse a numeric form (already normalised) into op, a, b, ok."""
    cmp_op = F.regexp_extract(form, COMPARISON_RE, 1)
    cmp_a = F.regexp_extract(form, COMPARISON_RE, 2)
    btw_a = F.regexp_extract(form, BETWEEN_RE, 1)
    btw_b = F.regexp_extract(form, BETWEEN_RE, 2)
    is_cmp = form.rlike(COMPARISON_RE)
    is_btw = form.rlike(BETWEEN_RE)
    is_bare = form.rlike(BARE_RE)
    op = (F.when(is_cmp, F.when(cmp_op == "=", F.lit("==")).otherwise(cmp_op))
          .when(is_btw, F.lit("between")).when(is_bare, F.lit("==")))
    a = (F.when(is_cmp, cmp_a).when(is_btw, btw_a).when(is_bare, form)).cast("double")
    b = F.when(is_btw, btw_b).cast("double")
    return F.struct(op.alias("op"), a.alias("a"), b.alias("b"),
                    F.coalesce(is_cmp | is_btw | is_bare, F.lit(False)).alias("ok"))


def parse_numeric(cell_n: Column) -> Column:
    return F.when(cell_n.isNotNull(), _numeric_struct(cell_n)).cast(NUMERIC_TYPE)


def parse_amount(cell_n: Column) -> Column:
    ccy = F.regexp_extract(cell_n, AMOUNT_RE, 1)
    form = F.regexp_extract(cell_n, AMOUNT_RE, 2)
    num = _numeric_struct(form)
    ok = cell_n.rlike(AMOUNT_RE) & num["ok"]
    return F.when(cell_n.isNotNull(), F.struct(
        ccy.alias("ccy"), num["op"].alias("op"), num["a"].alias("a"), num["b"].alias("b"),
        F.coalesce(ok, F.lit(False)).alias("ok"))).cast(AMOUNT_TYPE)


def _tokens(cell_n: Column) -> Column:
    return F.split(F.replace(cell_n, F.lit("SPACE"), F.lit(" ")), ",")


def parse_list(cell_n: Column) -> Column:
    """Parse a list cell into include / exclude literal sets and ranges."""
    toks = F.transform(_tokens(cell_n), lambda t: F.struct(
        t.contains("NOT:").alias("neg"),
        F.replace(t, F.lit("NOT:"), F.lit("")).alias("v")))

    def is_range(x):
        v = x["v"]
        lo = F.substring_index(v, "-", 1).try_cast("long")
        return F.coalesce(v.rlike(RANGE_RE) & (lo <= _range_hi(v)), F.lit(False))

    def rng(x):
        v = x["v"]
        return F.struct(F.substring_index(v, "-", 1).try_cast("long").alias("lo"),
                        _range_hi(v).alias("hi"))

    inc = F.transform(F.filter(toks, lambda x: ~x["neg"] & ~is_range(x)), lambda x: x["v"])
    exc = F.transform(F.filter(toks, lambda x: x["neg"] & ~is_range(x)), lambda x: x["v"])
    inc_rng = F.transform(F.filter(toks, lambda x: ~x["neg"] & is_range(x)), rng)
    exc_rng = F.transform(F.filter(toks, lambda x: x["neg"] & is_range(x)), rng)
    ok = ~F.exists(toks, lambda x: x["v"] == "")
    return F.when(cell_n.isNotNull(), F.struct(
        inc.alias("inc"), inc_rng.alias("inc_rng"), exc.alias("exc"),
        exc_rng.alias("exc_rng"), ok.alias("ok"))).cast(LIST_TYPE)


def _range_hi(v: Column) -> Column:
    """Upper bound of a ``lo-hi`` token (text after the first dash)."""
    return F.regexp_extract(v, r"^[^-]*-(.*)$", 1).try_cast("long")


def parse_cell(cell: Column, kind: str) -> Column:
    """Normalise and parse one criterion cell; null for a wildcard."""
    n = normalize_cell(cell)
    if kind == "numeric":
        return parse_numeric(n)
    if kind == "amount":
        return parse_amount(n)
    return parse_list(n)


def cell_is_valid(cell_n: Column, kind: str) -> Column:
    """True when a normalised non-wildcard cell has a form the matcher reads."""
    if kind == "numeric":
        return _numeric_struct(cell_n)["ok"]
    if kind == "amount":
        return parse_amount(cell_n)["ok"]
    return parse_list(cell_n)["ok"]


# ---------------------------------------------------------------- values

def list_value(value: Column, space_preserving: bool) -> Column:
    """A transaction value as the text list tokens are compared with."""
    text = value.cast("string")
    if space_preserving:
        return text
    s = strip(text)
    return F.when(s == "", F.lit("BLANK")).otherwise(s)


def integer_of(text: Column) -> Column:
    """The integer a canonical integer text spells (no sign, no leading zero)."""
    return F.when(text.rlike(r"^(0|[1-9][0-9]*)$"), text.try_cast("long"))


# ---------------------------------------------------------------- tests

def list_test(p: Column, v: Column, iv: Column) -> Column:
    """List criterion ``p`` against normalised text ``v`` and its integer ``iv``."""
    def in_set(arr: Column) -> Column:
        return F.coalesce(F.array_contains(arr, v), F.lit(False))

    def in_rng(arr: Column) -> Column:
        return F.coalesce(F.exists(arr, lambda r: iv.between(r["lo"], r["hi"])), F.lit(False))

    no_positive = (F.size(p["inc"]) == 0) & (F.size(p["inc_rng"]) == 0)
    positive = no_positive | in_set(p["inc"]) | in_rng(p["inc_rng"])
    negative = in_set(p["exc"]) | in_rng(p["exc_rng"])
    return positive & ~negative


def compare(op: Column, x: Column, a: Column, b: Column) -> Column:
    """Numeric comparison with null values passing only ``!=``."""
    result = (
        F.when(op == "<", x < a).when(op == "<=", x <= a).when(op == ">", x > a)
        .when(op == ">=", x >= a).when(op == "==", x == a).when(op == "!=", x != a)
        .when(op == "between", x.between(a, b))
    )
    return F.when(x.isNull(), op == "!=").otherwise(F.coalesce(result, F.lit(False)))


def numeric_test(p: Column, x: Column) -> Column:
    return p["ok"] & compare(p["op"], x, p["a"], p["b"])


def amount_test(p: Column, amount: Column, source_ccy: Column, rates: Column) -> Column:
    """Amount criterion: ``amount`` in ``source_ccy`` converted to ``p.ccy``.

    ``rates`` maps target currencies to the day's rate from ``source_ccy``.
    """
    rate = F.when(source_ccy == p["ccy"], F.lit(1).cast("decimal(18,9)")).otherwise(
        F.try_element_at(rates, p["ccy"]))
    converted = (amount * rate).cast("double")
    return p["ok"] & compare(p["op"], converted, p["a"], p["b"])
