"""Recoding labels to feed codes through a code table, and three-valued flags.

The code table is a small, fixed DataFrame ``(scheme, label, code)`` (a few
dozen labels per scheme). :func:`recode_all` folds it into one row holding a
map from (scheme, label) to code and attaches that row to the data with a
single broadcast, so any number of recodes cost one tiny aggregate and no
shuffle of the data. :func:`recode` is the join form for one column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scheme_table(code_labels: DataFrame, scheme: str) -> DataFrame:
    """``(label, code)`` of one scheme, one row per label."""
    return (code_labels.filter(F.col("scheme") == scheme)
            .groupBy("label").agg(F.min("code").alias("code")))


def recode(df: DataFrame, code_labels: DataFrame, column: str | Column, scheme: str,
           out: str, keep_unknown: bool) -> DataFrame:
    """Add ``out`` with the scheme's code for the exact label in ``column``.

    Unknown labels become null, or stay as they are with ``keep_unknown``;
    null stays null.
    """
    src = F.col(column) if isinstance(column, str) else column
    tmp = f"__label_{out}"
    table = scheme_table(code_labels, scheme).withColumnRenamed("label", tmp) \
        .withColumnRenamed("code", f"__code_{out}")
    joined = df.withColumn(tmp, src).join(table, tmp, "left")
    value = F.coalesce(F.col(f"__code_{out}"), F.col(tmp)) if keep_unknown else F.col(f"__code_{out}")
    return joined.withColumn(out, value).drop(tmp, f"__code_{out}")


def code_map(code_labels: DataFrame) -> DataFrame:
    """One row: the map from scheme and label (joined by a NUL character) to code; copies collapse."""
    key = F.concat_ws("\u0000", "scheme", "label")
    return code_labels.agg(F.map_from_entries(F.array_sort(F.collect_set(
        F.struct(key.alias("k"), F.col("code").alias("v"))))).alias("__codes"))


def recode_all(df: DataFrame, code_labels: DataFrame,
               lookups: list[tuple[str | Column, str, str, bool]]) -> DataFrame:
    """Add one recoded column per ``(column, scheme, out, keep_unknown)``.

    A label matching exactly gives its code; an unknown label becomes null,
    or stays as it is with ``keep_unknown``; null stays null. The code map is
    one row whose size is bounded by the code table, broadcast to the data.
    """
    out = df.crossJoin(F.broadcast(code_map(code_labels)))
    for column, scheme, name, keep_unknown in lookups:
        src = F.col(column) if isinstance(column, str) else column
        code = F.try_element_at("__codes", F.concat(F.lit(scheme + "\u0000"), src))
        out = out.withColumn(name, F.coalesce(code, src) if keep_unknown else code)
    return out.drop("__codes")


def sme_flag(text: str | Column) -> Column:
    """Exactly 'SI' is true, exactly 'NO' is false, anything else unknown."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t == "SI", F.lit(True)).when(t == "NO", F.lit(False)).otherwise(F.lit(None).cast("boolean"))
