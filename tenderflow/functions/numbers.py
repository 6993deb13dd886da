"""Amount parsing and rendering as built-in column expressions (null on bad input)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSIGNED = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_SIGNED = rf"^[+-]?{_UNSIGNED}$"
_FLOAT = rf"^\s*[+-]?{_UNSIGNED}([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_euro_amount(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """'1.234,56 €' as 1234.56: drop the euro sign, white space and thousands dots,
    read the comma as the decimal point. Anything else is null."""
    t = F.regexp_replace(_col(text), r"[€\s .]", "")
    t = F.replace(t, F.lit(","), F.lit("."))
    return F.when(t.rlike(rf"^{_UNSIGNED}$"), t.try_cast(f"decimal({precision},{scale})"))


def parse_decimal_comma(text: str | Column) -> Column:
    """Amount that may use a comma as decimal point, as a double; null when not a number."""
    t = F.trim(F.replace(_col(text), F.lit(","), F.lit(".")))
    return F.when(t.rlike(_SIGNED), t.try_cast("double"))


def parse_decimal_comma_exact(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """As :func:`parse_decimal_comma`, but as an exact decimal (cents kept)."""
    t = F.trim(F.replace(_col(text), F.lit(","), F.lit(".")))
    return F.when(t.rlike(_SIGNED), t.try_cast(f"decimal({precision},{scale})"))


def shortest_decimal_text(amount: str | Column) -> Column:
    """A double as plain decimal text with the fewest digits that read back the
    same number and at least one digit after the point ('1200.0')."""
    exact = _col(amount).cast("string").try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(exact, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def one_decimal_text(amount: str | Column) -> Column:
    """A double rounded half up to one decimal and written with exactly one."""
    dec = _col(amount).cast("string").try_cast("decimal(38,18)")
    return F.round(dec, 1).cast("decimal(38,1)").cast("string")


def number_to_text(amount: str | Column, one_decimal: bool = False) -> Column:
    """One-element text array of an amount, for text export; null stays null."""
    a = _col(amount)
    text = one_decimal_text(a) if one_decimal else shortest_decimal_text(a)
    return F.when(a.isNotNull(), F.array(text))


_ITEM = rf"""'[^']*'|"[^"]*"|[+-]?{_UNSIGNED}([eE][+-]?[0-9]+)?"""
_LIST = rf"""^\[\s*(({_ITEM})(\s*,\s*({_ITEM}))*\s*,?)?\s*\]$"""


def first_number(text: str | Column) -> Column:
    """A number from a scalar text, or from the first element of a list literal.

    A text shaped like a list of quoted strings or numbers gives its first
    element read as a number (null when empty or not numeric); any other text
    is read whole; anything else is null.
    """
    t = _col(text)
    first = F.regexp_extract(t, rf"""^\[\s*({_ITEM})""", 1)
    unquoted = F.regexp_replace(first, r"""^['"]|['"]$""", "")

    def num(x: Column) -> Column:
        return F.when(x.rlike(_FLOAT), F.trim(x).try_cast("double"))

    is_list = t.startswith("[") & t.endswith("]")
    return F.when(is_list & t.rlike(_LIST), num(unquoted)).otherwise(num(t))
