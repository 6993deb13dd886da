"""What changes in the feed over time: the values of contracts, and the paths and types that readers rely on.

Path statistics are stored per archive, below a folder with published versions
like those of the snapshot store. They can be merged, so new archives are
profiled alone and the members of earlier ones aren't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderflow.functions import dates
from tenderflow.operators import paths
from tenderflow.plans import snapshot_store
from tenderflow.plans.feed_jobs import feed_entries
from tenderflow.session import scratch_dir
from tenderflow.sources import feed

PATH_STATISTICS = "archive string, path string, max_per_entry bigint, all_numeric boolean"


def _marks(fields: str) -> Column:
    """Each value of an entry as one text, led by its path; equal marks mean equal values in equal order."""
    return F.transform(fields, lambda f: F.concat_ws("\n", f["path"], F.array_join(f["pos"], "."), f["value"]))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version of a contract and path: the values before and after, where they differ.

    Each version is compared with the one before it, by update time and
    provenance. A contract's first version and repeated versions give no rows.
    """
    entries = feed_entries(spark, data_dir).where("id IS NOT NULL").select("id", "updated", "archive", "member", "entry_no", "fields")
    before = F.lag("fields").over(Window.partitionBy("id").orderBy("updated", "archive", "member", "entry_no"))
    pairs = (entries.withColumn("before", before).where("before IS NOT NULL AND before <> fields")
             .withColumns({"new": _marks("fields"), "old": _marks("before")}))
    # only paths with a mark on one side can differ, so only these are compared in full
    touched = F.array_union(F.array_except("new", "old"), F.array_except("old", "new"))
    touched = F.array_distinct(F.transform(touched, lambda m: F.substring_index(m, "\n", 1)))
    changes = (pairs.select("id", "member", "entry_no", "updated", "fields", "before", F.explode(touched).alias("path")))

    def values(fields: str) -> Column:
        found = F.transform(F.filter(fields, lambda f: f["path"] == F.col("path")), lambda f: f["value"])
        return F.when(F.size(found) > 0, found)

    return (changes.select("id", "member", "entry_no", "updated", "path", values("before").alias("old_values"), values("fields").alias("new_values"))
            .where(~F.col("old_values").eqNullSafe(F.col("new_values"))))


def _statistics(spark: SparkSession, store: str) -> DataFrame:
    found = [f"{v.folder}/paths" for v in snapshot_store.published_versions(spark, store)]
    return spark.read.schema(PATH_STATISTICS).parquet(*found) if found else spark.createDataFrame([], PATH_STATISTICS)


def profile_archives(spark: SparkSession, store: str, members: DataFrame, partitions: int | None = None) -> int | None:
    """Store the path statistics of those archives of ``members`` that ``store`` doesn't have yet.

    Returns the number of the published version, or None if no archive is new.
    An archive has to be complete when it is profiled. Only archive names reach
    the driver.
    """
    store = store.rstrip("/")
    known = _statistics(spark, store).select("archive").distinct()
    new = [row.archive for row in members.select("archive").distinct().join(known, "archive", "left_anti").collect()]
    if not new:
        return None
    parsed = feed.parse_members(members.where(F.col("archive").isin(new)), partitions)
    found = paths.path_stats(feed.entries(parsed), "archive")
    # an archive without any entry has a row too, so that it isn't read again
    listed = spark.createDataFrame([(name,) for name in new], "archive string")
    with snapshot_store.new_folder(store, snapshot_store.DELTAS) as folder:
        listed.join(found, "archive", "left").select("archive", "path", "max_per_entry", "all_numeric").write.parquet(f"{folder}/paths")
        return snapshot_store.publish_next(spark, store, folder, 0, None)


def path_changes(spark: SparkSession, store: str) -> DataFrame:
    """Per archive period, the paths that it brought, repeated or turned from numbers into text.

    Type and repetition hold for all archives up to the period; archives
    without a period come last. Reads the stored statistics only.
    """
    per_period = (_statistics(spark, store.rstrip("/")).where("path IS NOT NULL")
                  .groupBy(dates.archive_period("archive").alias("period"), "path")
                  .agg(F.max("max_per_entry").alias("most"), F.bool_and("all_numeric").alias("numeric")))
    in_order = Window.partitionBy("path").orderBy(F.asc_nulls_last("period"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = per_period.select("period", "path", paths.value_type(F.bool_and("numeric").over(so_far)).alias("new_type"),
                               (F.max("most").over(so_far) > 1).alias("new_multivalued"))
    states = states.withColumns({"old_type": F.lag("new_type").over(in_order), "old_multivalued": F.lag("new_multivalued").over(in_order)})
    return (states.where("old_type IS NULL OR old_type <> new_type OR old_multivalued <> new_multivalued")
            .select("period", "path", "old_type", "new_type", "old_multivalued", "new_multivalued"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed archive and tell what each period changed for readers of the wide tables."""
    store = scratch_dir(spark, "feed-paths")
    profile_archives(spark, store, feed.read_members(spark, f"{data_dir.rstrip('/')}/feed_members.parquet"))
    return path_changes(spark, store)
