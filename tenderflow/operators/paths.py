"""Per-path statistics of the flattened feed and the type each path gets.

The statistics are computed inside each entry row first (distinct paths, how
many values each has, whether all are numeric), so the only shuffle is a
small aggregate by path with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value is numeric when, trimmed of spaces, it is an optional sign, digits
# and an optional point with digits.
NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Path names whose values stay text whatever they look like.
TEXT_NAME_SUFFIXES = ("ID", "Code", "IDschemeName")
TEXT_NAMES = ("PostalZone",)


def is_numeric(value: Column) -> Column:
    return F.trim(value).rlike(NUMERIC_PATTERN)


def text_by_name(path: Column) -> Column:
    """Ids, codes and postal zones are text by their last path name."""
    last = F.element_at(F.split(path, "/"), -1)
    cond = last.isin(*TEXT_NAMES)
    for suffix in TEXT_NAME_SUFFIXES:
        cond = cond | last.endswith(suffix)
    return cond


def value_type(all_numeric: Column) -> Column:
    """'double' for a path whose values are all numeric if its name allows it, else 'string'."""
    return F.when(~text_by_name(F.col("path")) & all_numeric, F.lit("double")).otherwise(F.lit("string"))


def path_stats(entry_rows: DataFrame, *keys: str) -> DataFrame:
    """One row per path: entries having it, values, the most values in one entry, numeric or not.

    Inside each entry the paths are sorted once, so a path's count is the
    distance between its first and last position, and the paths holding a
    non-numeric value are found in one pass over the values. Each path gets a
    row before it is looked up in these arrays: there the lookups are compiled,
    while inside a lambda they are interpreted. The only shuffle is the small
    aggregate by path, combined map-side. ``keys`` are columns, such as the
    archive, to tell apart: then there is a row for each of their values and path.
    """
    prepared = entry_rows.select(
        *keys,
        F.sort_array("fields.path").alias("ordered"),
        F.array_distinct(F.filter("fields", lambda f: ~is_numeric(f["value"]))["path"]).alias("text_paths"))
    prepared = prepared.withColumn("backwards", F.reverse("ordered"))

    first = F.array_position("ordered", F.col("path"))
    last = F.size("ordered") - F.array_position("backwards", F.col("path")) + 1
    per_entry = prepared.select("*", F.explode(F.array_distinct("ordered")).alias("path")).select(
        *keys, "path", (last - first + 1).cast("int").alias("n"),
        (~F.array_contains("text_paths", F.col("path"))).alias("numeric"))
    return (per_entry.groupBy(*keys, "path")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("n").alias("n_values"),
                 F.max("n").cast("bigint").alias("max_per_entry"),
                 F.bool_and("numeric").alias("all_numeric")))


def path_profile(stats: DataFrame) -> DataFrame:
    return stats.select("path", "entries", "max_per_entry",
                        (F.col("max_per_entry") > 1).alias("multivalued"),
                        (F.size(F.split("path", "/")) - 1).alias("depth"))


def infer_types(stats: DataFrame) -> DataFrame:
    """Scalar paths: 'double' when every value is numeric and the name allows it, else 'string'."""
    return (stats.filter(F.col("max_per_entry") <= 1)
            .select("path",
                    value_type(F.col("all_numeric")).alias("type"),
                    F.col("n_values").cast("bigint").alias("n_values")))


def array_common_type(stats: DataFrame) -> DataFrame:
    """Repeated paths: one element type for every element of every entry."""
    return (stats.filter(F.col("max_per_entry") > 1)
            .select("path",
                    value_type(F.col("all_numeric")).alias("element_type"),
                    F.col("n_values").cast("bigint").alias("n_values"),
                    F.col("entries").alias("n_entries")))


def select_paths(stats: DataFrame, substring: str) -> DataFrame:
    """Paths with a level containing ``substring`` (case-sensitive) and where it first occurs."""
    hit = F.transform(F.split("path", "/"), lambda name: name.contains(substring))
    return (stats.filter(F.exists(F.split("path", "/"), lambda name: name.contains(substring)))
            .select("path", (F.array_position(hit, True) - 1).cast("int").alias("level"),
                    F.col("n_values").cast("bigint").alias("values")))
