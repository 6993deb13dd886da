"""Date and time column functions, all built-in expressions (null on bad input)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive names end in _YYYY.zip or _YYYYMM.zip.
ARCHIVE_PERIOD_PATTERN = r"_([0-9]{4})([0-9]{2})?\.zip$"

# Dataset kind by archive name prefix.
KIND_PREFIXES = {
    "plataformas_agregadas": "outsiders",
    "perfiles_completo": "insiders",
    "menores_perfiles": "minors",
}

# Before any archive is loaded, loading starts after this month.
FIRST_HIGH_WATER = "2017-12-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_period(name: str | Column) -> Column:
    """First day of the month an archive stands for; a bare year means its December."""
    name = _col(name)
    year = F.regexp_extract(name, ARCHIVE_PERIOD_PATTERN, 1)
    month = F.regexp_extract(name, ARCHIVE_PERIOD_PATTERN, 2)
    month = F.when(month == "", F.lit("12")).otherwise(month)
    return F.when(year != "", F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd"))


def archive_span_start(name: str | Column) -> Column:
    """First day covered by an archive: its month, or January of a bare year."""
    name = _col(name)
    year = F.regexp_extract(name, ARCHIVE_PERIOD_PATTERN, 1)
    month = F.regexp_extract(name, ARCHIVE_PERIOD_PATTERN, 2)
    month = F.when(month == "", F.lit("01")).otherwise(month)
    return F.when(year != "", F.try_to_date(F.concat_ws("-", year, month, F.lit("01")), "yyyy-MM-dd"))


def archive_kind(name: str | Column) -> Column:
    """Dataset kind from the archive name prefix, null when unknown."""
    name = _col(name)
    out = F.lit(None).cast("string")
    for prefix, kind in reversed(list(KIND_PREFIXES.items())):
        out = F.when(name.startswith(prefix), F.lit(kind)).otherwise(out)
    return out


def deadline_timestamp(end_date: str | Column, end_time: str | Column) -> Column:
    """Date and time texts read as yyyy-MM-dd HH:mm:ss and labelled UTC, no shift."""
    text = F.concat(_col(end_date), F.lit(" "), _col(end_time))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def utc_timestamp(text: str | Column) -> Column:
    """Mixed ISO date-time text as UTC.

    A wall time without offset is taken as UTC (the session zone), an offset
    or ``Z`` is converted, fractions are kept to the microsecond, and a bare
    ``yyyy-MM-dd`` is midnight. Anything else is null.
    """
    t = _col(text)
    iso = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
    return F.when(t.rlike(iso), F.try_to_timestamp(t))


def normalize_date(text: str | Column, allow_space: bool = False) -> Column:
    """Date from the first format that fits the whole text.

    Formats, in order: d/M/yyyy, d/M/yy (69-99 are 19xx, 00-68 are 20xx),
    yyyy-MM-ddTHH:mm:ss and yyyy-MM-dd. A date-time keeps only its date;
    impossible dates and other texts give null. With ``allow_space`` the
    date-time may also use a space instead of 'T' (spreadsheet exports).
    """
    t = _col(text)
    dmy4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dmy2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    yy = F.regexp_extract(t, dmy2, 3).try_cast("int")
    century = F.when(yy >= 69, F.lit("19")).otherwise(F.lit("20"))
    sep = "[T ]" if allow_space else "T"
    return (F.when(t.rlike(dmy4), F.try_to_date(t, "d/M/yyyy"))
            .when(t.rlike(dmy2), F.try_to_date(
                F.concat(F.regexp_extract(t, dmy2, 1), F.lit("/"), F.regexp_extract(t, dmy2, 2),
                         F.lit("/"), century, F.regexp_extract(t, dmy2, 3)), "d/M/yyyy"))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + sep + r"[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.to_date(F.try_to_timestamp(F.regexp_replace(t, " ", "T"),
                                               F.lit("yyyy-MM-dd'T'HH:mm:ss"))))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")))


def duration_days(text: str | Column, years: str = "anys", months: str = "mesos",
                  days: str = "dies") -> Column:
    """Contract duration in days.

    ``N anys N mesos N dies`` counts 365, 30 and 1 days per unit (only these
    exact unit words count; the last number before a unit wins, and reading
    stops at the first number before a unit that is not whole); ``d/m/Y a
    d/m/Y`` is the day difference; a lone ``yyyy-MM-dd HH:mm:ss`` is 0;
    anything else, and more days than an integer holds, is null.
    """
    t = _col(text)
    units = {years: 365, months: 30, days: 1}
    words = F.split(t, r"\s+")
    # Every unit word with the word just before it (null for the first word).
    marks = F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))),
                    lambda i: F.struct(F.element_at(words, i).alias("unit"),
                                       F.when(i > 1, F.element_at(words, i - 1)).alias("num"))),
        lambda m: m["unit"].isin(*units.keys()))
    # Reading stops at the first unit whose number is not whole.
    bad = F.array_position(
        F.transform(marks, lambda m: ~F.coalesce(m["num"].rlike(r"^[0-9]+$"), F.lit(False))), True)
    kept = F.when(bad > 0, F.slice(marks, 1, bad - 1)).otherwise(marks)
    total = None
    for unit, factor in units.items():
        found = F.filter(kept, lambda m: m["unit"] == F.lit(unit))
        number = F.when(F.size(found) == 0, 0).otherwise(F.try_element_at(found, F.lit(-1))["num"].try_cast("long"))
        part = F.try_multiply(number, F.lit(factor).cast("long"))
        total = part if total is None else F.try_add(total, part)
    has_unit = t.contains(years) | t.contains(months) | t.contains(days)
    rng = r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s+a\s+([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$"
    start = F.try_to_date(F.regexp_extract(t, rng, 1), "d/M/yyyy")
    end = F.try_to_date(F.regexp_extract(t, rng, 2), "d/M/yyyy")
    stamp = F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))
    return (F.when(has_unit, total.try_cast("int"))
            .when(t.contains(" a "), F.datediff(end, start))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & stamp.isNotNull(),
                  F.lit(0)))
