"""Text column functions: URL authority, match keys, list-shaped text, code lists."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object with nothing after it.

    The parser stops at the end of a first document. Inside a list, and as a
    member's value, any text that follows makes the whole invalid.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull())
    return text.isNotNull() & F.ltrim(text).startswith("{") & alone


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_authority(text: str | Column) -> Column:
    """What follows '://' up to the next '/', '?' or '#' (case and port kept).

    Text without '://' gives ''; null gives null.
    """
    return F.regexp_extract(_col(text), r"://([^/?#]*)", 1)


def publisher_domain(profile: str | Column, legal: str | Column) -> Column:
    """Authority of the buyer profile URL, else of the legal document URL.

    A profile without an authority still wins (giving ''); only a null
    profile falls back.
    """
    profile, legal = _col(profile), _col(legal)
    return F.when(profile.isNotNull(), url_authority(profile)).otherwise(url_authority(legal))


def match_key(title: str | Column, file_no: str | Column, region: str | Column,
              buyer: str | Column, width: int = 50, null_title_matches: bool = True) -> Column:
    """Key linking a regional lot to a feed contract.

    Title start, file number, region code and buyer start joined by '&' and
    lower-cased; a null part is ''. With ``null_title_matches=False`` a null
    title gives a null key, which never joins.
    """
    title = _col(title)
    parts = [F.coalesce(F.substring(title, 1, width), F.lit("")),
             F.coalesce(_col(file_no), F.lit("")),
             F.coalesce(_col(region), F.lit("")),
             F.coalesce(F.substring(_col(buyer), 1, width), F.lit(""))]
    key = F.lower(F.concat_ws("&", *parts))
    return key if null_title_matches else F.when(title.isNotNull(), key)


def code_list_text(text: str | Column, sep: str = "||") -> Column:
    """Product codes joined by commas instead of the double bar."""
    return F.replace(_col(text), F.lit(sep), F.lit(","))


def code_list(text: str | Column, sep: str = "||") -> Column:
    """Product codes as an array, split on the double bar and kept as written."""
    return F.split(_col(text), re.escape(sep), -1)


def unwrap_url(text: str | Column) -> Column:
    """The ``url`` member of a dictionary literal (single or double quotes); other text unchanged."""
    t = _col(text)
    dict_like = t.rlike(r"^\s*\{.*\}\s*$")
    member = F.regexp_extract(t, r"""['"]url['"]\s*:\s*(['"])(.*?)\1""", 2)
    has = t.rlike(r"""['"]url['"]\s*:\s*(['"])(.*?)\1""")
    return F.when(dict_like & has, member).otherwise(t)


def strip_list_text(text: str | Column) -> Column:
    """Clean list-shaped text: drop brackets and single quotes, outer double
    quotes, and the '.0' of whole numbers."""
    t = F.regexp_replace(_col(text), r"[\[\]']", "")
    t = F.regexp_replace(t, r'^"+|"+$', "")
    return F.regexp_replace(t, r"([0-9]+)\.0(?=\W|$)", "$1")


def list_literal(values: str | Column, null_text: str = "nan") -> Column:
    """Render a text array as a Python-style list literal, nulls unquoted."""
    items = F.transform(_col(values), lambda v: F.coalesce(F.concat(F.lit("'"), v, F.lit("'")),
                                                           F.lit(null_text)))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def blank(c: str | Column) -> Column:
    """True when null, empty or made only of white space (including no-break spaces)."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"[\s\u00A0\u2007\u202F\uFEFF]", "") == "")


@cache
def _accented() -> tuple[str, str]:
    """Lower-case letters of the Latin, Greek and Cyrillic scripts that carry marks, and the same without."""
    plain = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x2000))
             if c.islower() and unicodedata.combining(unicodedata.normalize("NFD", c)[-1])}
    return "".join(plain), "".join(plain.values())


def plain_words(text: str | Column) -> Column:
    """The words of a text in lower case and without accents, split at all but letters and digits; null gives none."""
    lower = F.lower(F.coalesce(_col(text), F.lit("")))
    letters = F.regexp_replace(F.translate(lower, *_accented()), r"\p{M}+", "")
    return F.filter(F.split(letters, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
