"""Column expressions for words and word windows, run inside Spark's own engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every element."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_hashes(items: Column) -> Column:
    return F.transform(items, lambda w: F.xxhash64(w))


def windows(hashes: Column, size: int) -> Column:
    """A hash of each ``size`` neighbouring word hashes; of all if there are fewer; none of none."""
    def each(h: Column) -> Column:
        last = F.greatest(F.size(h) - size, F.lit(0))
        found = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))
        return F.when(F.size(h) > 0, found).otherwise(F.array().cast("array<bigint>"))
    return let(hashes, each)


def shingles(text: Column, size: int) -> Column:
    """A hash of each ``size`` neighbouring words of a text."""
    return windows(word_hashes(words(text)), size)
