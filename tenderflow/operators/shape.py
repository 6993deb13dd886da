"""Reshaping tables: nesting path-named columns, flattening them back, and
appending tables whose columns, nesting or types differ.

All of it is projection work decided from schemas: no data moves between
tasks, and only schema-sized information is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructType)

VALUE_FIELD = "_VALUE"
PATH_SEP = "/"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nest_columns(df: DataFrame, paths: list[str], keep: list[str], sep: str = PATH_SEP) -> DataFrame:
    """Path-named flat columns as nested records.

    ``paths`` are column names whose levels are joined by ``sep``; columns in
    ``keep`` stay at the top. A leaf that is also a parent is stored in the
    child record's ``_VALUE`` field.
    """
    tree: dict = {}
    for p in paths:
        node = tree
        parts = p.split(sep)
        for part in parts[:-1]:
            child = node.setdefault(part, {})
            if not isinstance(child, dict):
                child = node[part] = {VALUE_FIELD: child}
            node = child
        leaf = parts[-1]
        if isinstance(node.get(leaf), dict):
            node[leaf][VALUE_FIELD] = p
        else:
            node[leaf] = p

    def build(node) -> Column:
        return F.struct(*[(build(v) if isinstance(v, dict) else F.col(_q(v))).alias(k)
                          for k, v in node.items()])

    return df.select(*[F.col(_q(k)) for k in keep], *[build(v).alias(k) if isinstance(v, dict)
                                                       else F.col(_q(v)).alias(k) for k, v in tree.items()])


def flatten_columns(df: DataFrame, sep: str = " - ", keep: list[str] = ()) -> DataFrame:
    """Nested records as flat columns named by their levels joined with ``sep``.

    ``_VALUE`` levels are skipped, so nesting then flattening with the
    nesting separator gives back the original names.
    """
    cols: list[Column] = []

    def walk(dtype: DataType, col: Column, names: list[str]) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f.dataType, col.getField(f.name), names + ([] if f.name == VALUE_FIELD else [f.name]))
        else:
            cols.append(col.alias(sep.join(n for n in names if n)))

    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(_q(f.name)))
        else:
            walk(f.dataType, F.col(_q(f.name)), [f.name])
    return df.select(*cols)


def stack_tables(frames: list[DataFrame]) -> DataFrame:
    """Append tables whose columns and nesting depth differ; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


_NUMERIC = (IntegerType, LongType, DoubleType, FloatType, DecimalType)


def common_type(types: list[DataType]) -> DataType:
    """The type every side can be cast to: arrays over scalars, text over numbers."""
    if any(isinstance(t, ArrayType) for t in types):
        elems = [t.elementType if isinstance(t, ArrayType) else t for t in types]
        return ArrayType(common_type(elems))
    distinct = {t.simpleString() for t in types}
    if len(distinct) == 1:
        return types[0]
    if all(isinstance(t, _NUMERIC) for t in types):
        if any(isinstance(t, (DoubleType, FloatType)) for t in types):
            return DoubleType()
        return DecimalType(38, 2) if any(isinstance(t, DecimalType) for t in types) else LongType()
    return StringType()


def _as_text(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        trimmed = F.regexp_replace(col.cast("string").try_cast("decimal(38,18)").cast("string"), r"0+$", "")
        return F.regexp_replace(trimmed, r"\.$", ".0")
    return col.cast("string")


def _cast(col: Column, src: DataType, dst: DataType) -> Column:
    if src.simpleString() == dst.simpleString():
        return col
    if isinstance(dst, ArrayType):
        if isinstance(src, ArrayType):
            return F.transform(col, lambda x: _cast(x, src.elementType, dst.elementType))
        return F.when(col.isNotNull(), F.array(_cast(col, src, dst.elementType)))
    if isinstance(dst, StringType):
        return _as_text(col, src)
    return col.cast(dst)


def union_harmonized(frames: list[DataFrame]) -> DataFrame:
    """Append tables whose column types conflict by casting each to the common type first."""
    types: dict[str, list[DataType]] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, []).append(fld.dataType)
    target = {name: common_type(ts) for name, ts in types.items()}
    cast = []
    for f in frames:
        present = {fld.name: fld.dataType for fld in f.schema.fields}
        cast.append(f.select(*[_cast(F.col(_q(n)), present[n], target[n]).alias(n) for n in present]))
    return stack_tables(cast)
