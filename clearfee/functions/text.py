"""Typing of fixed-width field text as native Spark column expressions.

Every function maps a string ``Column`` to a typed ``Column`` and never raises
on bad input: text that cannot be typed becomes null, so one dirty field does
not stop a file.  All work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes from Latin-1 text: ASCII white space,
# the four information separators, NEL and the no-break space.
WHITESPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"

# Zoned-decimal overpunch characters and the digit each stands for.  The sign
# they carry is not applied: `{` `A`-`I` are positive, `}` `J`-`R` negative.
ZONED_CHARS = "{}ABCDEFGHIJKLMNOPQR"
ZONED_DIGITS = "00123456789123456789"

# Python strftime tokens accepted in layout date formats, with their Spark
# datetime-pattern equivalents.
STRFTIME_TO_SPARK = {
    "%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss",
    "%j": "DDD",
}


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (as Python ``str.strip``).

    Padding is mostly spaces; a plain trim removes them without looking up each
    character in a set."""
    return F.btrim(F.trim(c), F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def clean_string(c: Column) -> Column:
    """Stripped text; an empty result becomes one space."""
    s = strip(c)
    return F.when(s == F.lit(""), F.lit(" ")).otherwise(s)


def clean_integer(c: Column) -> Column:
    """Stripped text read as an integer that fits 64 bits; anything else is null."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))


# Overpunch characters that mark a negative zoned decimal.
NEGATIVE_ZONES = "}JKLMNOPQR"


def clean_zoned_decimal(c: Column, scale: int, signed: bool = False) -> Column:
    """Zoned decimal with ``scale`` implied decimals as ``decimal(18, scale)``.

    Overpunch characters become digits wherever they occur; the remaining text
    must be all digits and fit the type, else the value is null.  By default the sign the
    overpunch carries is not applied (every value is positive); with
    ``signed`` a ``}`` or ``J``-``R`` makes the value negative.
    """
    if scale is None or scale <= 0:
        raise ValueError("a zoned decimal field needs a positive scale")
    digits = strip(F.translate(c, ZONED_CHARS, ZONED_DIGITS))
    whole = F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("decimal(18,0)"))
    value = (whole / F.lit(10 ** scale)).cast(f"decimal(18,{scale})")
    if signed:
        negative = c.rlike("[" + NEGATIVE_ZONES + "]")
        value = F.when(negative, -value).otherwise(value)
    return value


def _from_yy(yy: Column) -> Column:
    """Four-digit year of a two-digit year, pivoting as Python's ``%y``."""
    return F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)


def _day_of_year(year: Column, ddd: Column) -> Column:
    """1 January of ``year`` plus ``ddd - 1`` days, for ``ddd`` in 1-366 and
    years 1-9999."""
    ok = ddd.between(1, 366) & year.between(1, 9999)
    start = F.make_date(F.when(ok, year), F.lit(1), F.lit(1))
    return F.when(ok, F.date_add(start, (ddd - 1).cast("int")))


def parse_strftime(c: Column, fmt: str) -> Column:
    """Date written in a Python strftime format; impossible dates are null."""
    pattern = fmt
    for token, spark_token in STRFTIME_TO_SPARK.items():
        pattern = pattern.replace(token, spark_token)
    if "%" in pattern:
        raise ValueError(f"unsupported date format {fmt!r}")
    s = strip(c)
    width = len(pattern.replace("'", ""))
    return F.when(
        s.rlike("^[0-9]{%d}$" % width) if pattern.isalpha() else F.lit(True),
        F.try_to_date(s, pattern),
    )


def parse_mmdd(c: Column, file_date: Column) -> Column:
    """``!MMDD``: month and day in the file date's year, a year earlier if later."""
    s = strip(c)
    d = F.when(
        s.rlike(r"^[0-9]{4}$"),
        F.try_to_date(F.concat(F.year(file_date).cast("string"), s), "yyyyMMdd"),
    )
    return F.when(d > file_date, F.add_months(d, -12)).otherwise(d)


def parse_yddd(c: Column, file_date: Column) -> Column:
    """``!YDDD``: last year digit in the file date's decade plus day of year.

    The date moves ten years back when it falls after the file date.
    """
    s = strip(c)
    ok = s.rlike(r"^[0-9]{4}$")
    decade_digit = F.floor((F.year(file_date) % 100) / 10)
    yy = decade_digit * 10 + F.substring(s, 1, 1).cast("int")
    d = F.when(ok, _day_of_year(_from_yy(yy), F.substring(s, 2, 3).cast("int")))
    return F.when(d > file_date, F.add_months(d, -120)).otherwise(d)


def parse_yyyyddd(c: Column) -> Column:
    """``!YYYYDDD``: 1 January of the year plus day-of-year minus one."""
    s = strip(c)
    ok = s.rlike(r"^[0-9]{5,7}$")
    year = F.substring(s, 1, 4).cast("int")
    ddd = F.substring(s, 5, 3).cast("int")
    return F.when(ok, _day_of_year(year, ddd))


def parse_layout_date(c: Column, fmt: str, file_date: Column) -> Column:
    """Dispatch on a layout ``date_format``."""
    if fmt is None or fmt == "":
        raise ValueError("a date field needs a date format")
    if fmt.startswith("%"):
        return parse_strftime(c, fmt)
    if fmt == "!MMDD":
        return parse_mmdd(c, file_date)
    if fmt == "!YDDD":
        return parse_yddd(c, file_date)
    if fmt == "!YYYYDDD":
        return parse_yyyyddd(c)
    raise ValueError(f"unsupported date format {fmt!r}")


def type_field(c: Column, column_type: str, file_date: Column,
               date_format: str | None = None, scale: int | None = None,
               signed: bool = False) -> Column:
    """Type one extracted field by its layout ``column_type``; ``signed``
    applies the overpunch sign of zoned decimals."""
    if column_type == "str":
        return clean_string(c)
    if column_type == "int":
        return clean_integer(c)
    if column_type == "float":
        return clean_zoned_decimal(c, scale, signed)
    if column_type == "date":
        return parse_layout_date(c, date_format, file_date)
    raise ValueError(f"unsupported column type {column_type!r}")


def first_non_blank(*cols: Column) -> Column:
    """First value that is not blank after stripping, else null."""
    return F.coalesce(*[F.when(~is_blank(c), strip(c)) for c in cols])


def card_digits(card: Column) -> Column:
    """Card number with masking ``*`` read as ``0``."""
    return F.translate(card, "*", "0")


def card_key(card: Column) -> Column:
    """First nine card characters as an integer; non-numeric keys are null."""
    head = F.substring(card_digits(card), 1, 9)
    return F.when(head.rlike(r"^[0-9]+$"), head.cast("long"))
