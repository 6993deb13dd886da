"""The snapshot as a typed wide table, nested records, flat columns and a stack of kinds.

The wide schema depends on the data: one column per path, typed once for the
whole table. Parsed entries are therefore checkpointed (written below the
shared checkpoint folder) so that typing and widening read them instead of
parsing twice; only schema-sized facts (paths, their types and readable
names) reach the driver to build the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates
from tenderflow.operators import paths as path_ops
from tenderflow.operators import shape
from tenderflow.operators import snapshot as snap
from tenderflow.session import checkpointed, scratch_dir
from tenderflow.sources import feed
from tenderflow.tables import read_table

KEEP = ["id", "kind", "deleted_on"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed members, written once to the checkpoint folder."""
    return checkpointed(feed.parse_members(read_table(spark, data_dir, "feed_members")))


def _winners(entries: DataFrame, tombs: DataFrame) -> DataFrame:
    latest = (entries.filter(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(F.struct("archive", "fields"), snap.version_order()).alias("w"))
              .select("id", dates.archive_kind("w.archive").alias("kind"), F.col("w.fields").alias("fields")))
    return latest.join(snap.earliest_tombstone(tombs).select("id", "deleted_on"), "id", "left")


def _typed(path: str, multivalued: bool, typ: str) -> Column:
    if multivalued:
        vals = feed.field_values(path)
        return vals if typ == "string" else F.transform(vals, lambda v: F.trim(v).cast(typ))
    v = feed.field(path)
    return v if typ == "string" else F.trim(v).cast(typ)


def path_types(entries: DataFrame) -> list[tuple[str, bool, str]]:
    """(path, multivalued, type) of every path, decided once over all entries."""
    stats = path_ops.path_stats(entries)
    scalar = path_ops.infer_types(stats).select("path", F.lit(False).alias("multi"), "type")
    arrays = path_ops.array_common_type(stats).select(
        "path", F.lit(True).alias("multi"), F.col("element_type").alias("type"))
    return sorted((r.path, r.multi, r.type) for r in scalar.unionByName(arrays).collect())


def _wide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    parsed = _parsed(spark, data_dir)
    entries = feed.entries(parsed).select("id", "updated", "archive", "member", "entry_no", "fields")
    # The 'id' path is the contract key, already kept as a column.
    types = [t for t in path_types(entries) if t[0] not in KEEP]
    winners = _winners(entries, feed.tombstones(parsed))
    cols = [_typed(p, multi, t).alias(p) for p, multi, t in types]
    return entries, winners.select(*KEEP, *cols), [p for p, _, _ in types]


def wide_flat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The snapshot with one typed column per path (named by the path)."""
    _, wide, paths = _wide(spark, data_dir)
    return wide, paths


def readable_names(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Readable column name of each listed path; a later name wins when two share a path."""
    scheme = (read_table(spark, data_dir, "naming_scheme")
              .select(F.array_join("path", "/").alias("path"), "name", "ord")
              .groupBy("path").agg(F.max_by("name", "ord").alias("name")))
    return {r.path: r.name for r in scheme.collect()}


def wide_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed wide snapshot with readable names and read it back.

    Unlisted paths keep their levels joined by ' - '. Repeated paths are
    arrays in every row (null when absent, never a one-element null).
    """
    wide, paths = wide_flat(spark, data_dir)
    names = readable_names(spark, data_dir)
    used: set[str] = set(KEEP)
    out = []
    for p in paths:
        name = names.get(p) or p.replace("/", " - ")
        if name in used:
            name = p.replace("/", " - ")
        used.add(name)
        out.append(F.col(shape._q(p)).alias(name))
    target = scratch_dir(spark, "wide-snapshot")
    wide.select(*KEEP, *out).write.parquet(target)
    return spark.read.parquet(target)


def nest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per contract built from its path-named columns."""
    wide, paths = wide_flat(spark, data_dir)
    return shape.nest_columns(wide, paths, KEEP)


def flatten_columns(spark: SparkSession, data_dir: str, sep: str = " - ") -> DataFrame:
    """The nested snapshot flattened again, levels joined by ``sep``."""
    return shape.flatten_columns(nest_columns(spark, data_dir), sep=sep, keep=KEEP)


def stack_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested snapshots of the three dataset kinds appended into one table.

    Each kind keeps only the paths its own contracts carry, so the kinds'
    columns and nesting differ; missing fields come out null.
    """
    entries, wide, paths = _wide(spark, data_dir)
    present = F.array_distinct(F.transform("fields", lambda f: f["path"]))
    kind_paths = (entries.select(dates.archive_kind("archive").alias("kind"), F.explode(present).alias("path"))
                  .distinct().collect())
    by_kind: dict[str, set[str]] = {}
    for r in kind_paths:
        if r.kind is not None:
            by_kind.setdefault(r.kind, set()).add(r.path)
    frames = [shape.nest_columns(wide.filter(F.col("kind") == k), sorted(ps & set(paths)), KEEP)
              for k, ps in sorted(by_kind.items())]
    return shape.stack_tables(frames)
