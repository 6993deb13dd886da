"""Stored-snapshot jobs: batch build, incremental extension, deletion refresh, streaming.

Each writes its tables below a fresh folder of the session's checkpoint
directory (the shared folder named by ``spark.checkpoint.dir``) and returns
the published snapshot read back from there.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import dates
from tenderflow.plans import snapshot_store
from tenderflow.plans.feed_jobs import feed_records
from tenderflow.session import scratch_dir, stored
from tenderflow.sources import feed, landing
from tenderflow.streaming import snapshot_stream as stream

log = logging.getLogger(__name__)

# Snapshots stored before the incremental loads cover archives up to this period.
STORED_UNTIL = dt.date(2021, 12, 1)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_members(spark, f"{data_dir.rstrip('/')}/feed_members.parquet")


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed member folded into a new store: snapshot, tombstones, rejects, audit."""
    store = scratch_dir(spark, "snapshot")
    return snapshot_store.build(spark, store, _members(spark, data_dir))


def later_periods(members: DataFrame, after: dt.date) -> list[str | None]:
    """The distinct archive periods after ``after``: the schedule of incremental folds.

    None comes last if some archive's name tells no period.

    Only the period values reach the driver (one per archive month), never rows.
    """
    period = dates.archive_period("archive")
    rows = (members.select(period.alias("p")).filter((F.col("p") > F.lit(after)) | F.col("p").isNull())
            .distinct().orderBy(F.asc_nulls_last("p")).collect())
    return [r.p and str(r.p) for r in rows]


def _extended_store(spark: SparkSession, data_dir: str, stored_until: dt.date) -> str:
    """A new store with a version for the archives up to ``stored_until`` and one for each later period."""
    store = scratch_dir(spark, "snapshot")
    members = _members(spark, data_dir)
    period = dates.archive_period("archive")
    snapshot_store.fold(spark, store, members.filter(period <= F.lit(stored_until)), note=str(stored_until))
    snapshot_store.extend(spark, store, members, later_periods(members, stored_until), period.cast("string"))
    return store


def extend_snapshot(spark: SparkSession, data_dir: str, stored_until: dt.date = STORED_UNTIL) -> DataFrame:
    """A snapshot stored up to ``stored_until``, then extended one later archive period at a time."""
    return snapshot_store.read_snapshot(spark, _extended_store(spark, data_dir, stored_until))


def store_versions(spark: SparkSession, data_dir: str, stored_until: dt.date = STORED_UNTIL) -> DataFrame:
    """Every version of the extended store after compacting it, with what each fold added and changed."""
    store = _extended_store(spark, data_dir, stored_until)
    versions = snapshot_store.version_log(spark, store)
    snapshot_store.vacuum(spark, store)
    return versions.select("version_no", F.col("note").cast("date").alias("period"), "contracts", "deleted", "added", "changed")


def buyer_totals_refresh(spark: SparkSession, data_dir: str, stored_until: dt.date = STORED_UNTIL) -> DataFrame:
    """Each contracting body's contracts and spend after every fold, from changed contracts alone.

    The log is written as a table, to which readers of the totals can go back.
    """
    return stored(snapshot_store.buyer_totals_log(spark, _extended_store(spark, data_dir, stored_until)), "buyer-totals")


def update_from_archives(spark: SparkSession, folder: str, stores: str) -> dict[str, list[str]]:
    """Bring the stored snapshot of each dataset kind up to date from the zip archives in ``folder``.

    A kind's snapshot is the store ``<stores>/<kind>``. It takes the archives of
    periods later than the last one loaded, at first those after
    ``dates.FIRST_HIGH_WATER``; others aren't opened, nor those whose name tells
    no kind or period. Malformed members are set aside (``snapshot_store.rejects``).
    Returns the archives loaded now by kind; an empty list says that the
    snapshot was up to date. Only archive names reach the driver.
    """
    listed = (landing.archive_names(spark, folder)
              .select("archive", dates.archive_kind("archive").alias("kind"), dates.archive_period("archive").cast("string").alias("period"))
              .where("kind IS NOT NULL AND period IS NOT NULL").collect())
    loaded = {}
    for kind in dates.KIND_PREFIXES.values():
        store = f"{stores.rstrip('/')}/{kind}"
        last = max((v.note for v in snapshot_store.published_versions(spark, store)), default=dates.FIRST_HIGH_WATER)
        new = sorted((a.period, a.archive) for a in listed if a.kind == kind and a.period > last)
        loaded[kind] = [name for _, name in new]
        if new:
            snapshot_store.fold(spark, store, landing.read_archives(spark, folder, names=loaded[kind]), note=new[-1][0])
        log.info("%s: %s", kind, f"{len(new)} archives loaded" if new else "up to date")
    return loaded


def read_snapshots(spark: SparkSession, stores: str) -> DataFrame:
    """The stored snapshots of all dataset kinds below ``stores``, told apart by ``kind``."""
    found = {kind: f"{stores.rstrip('/')}/{kind}" for kind in dates.KIND_PREFIXES.values()}
    tables = [snapshot_store.read_snapshot(spark, store).select(F.lit(kind).alias("kind"), "*")
              for kind, store in found.items() if snapshot_store.published_versions(spark, store)]
    return reduce(DataFrame.unionByName, tables, spark.createDataFrame([], f"kind string, {snapshot_store.SNAPSHOT_SCHEMA}"))


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives loaded in order up to the first malformed one of each dataset kind: the log of the load."""
    return snapshot_store.load_archives(spark, scratch_dir(spark, "snapshot"), _members(spark, data_dir), stop=False)


def snapshot_changes(spark: SparkSession, data_dir: str, stored_until: dt.date = STORED_UNTIL) -> DataFrame:
    """What all later archives changed in the snapshot stored up to ``stored_until``.

    For consumers that refresh incrementally: two published versions are
    compared, before and after one fold of everything else.
    """
    store = scratch_dir(spark, "snapshot")
    members = _members(spark, data_dir)
    early = F.coalesce(dates.archive_period("archive") <= F.lit(stored_until), F.lit(False))
    older = snapshot_store.fold(spark, store, members.filter(early))
    newer = snapshot_store.fold(spark, store, members.filter(~early))
    return snapshot_store.changes(spark, store, older, newer)


def refresh_deleted(spark: SparkSession, data_dir: str, stored_until: dt.date = STORED_UNTIL) -> DataFrame:
    """Missing deletion times of the stored snapshot filled from tombstones of later archives.

    One aggregate by id splits records into stored (period up to
    ``stored_until``) and new ones; an existing deletion time always wins.
    """
    recs = feed_records(spark, data_dir).filter(F.col("id").isNotNull())
    period = dates.archive_period("archive")
    old = period <= F.lit(stored_until)
    new = period > F.lit(stored_until)
    is_entry = F.col("kind") == "entry"
    per_id = recs.groupBy("id").agg(
        F.max(is_entry & old).alias("stored"),
        F.min(F.when(~is_entry & old, F.col("deleted_on"))).alias("old_deleted_on"),
        F.min(F.when(~is_entry & new, F.col("deleted_on"))).alias("new_deleted_on"))
    return (per_id.filter("stored")
            .select("id", "old_deleted_on",
                    F.coalesce("old_deleted_on", "new_deleted_on").alias("deleted_on")))


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing consumed as a stream into a new store; the final stored snapshot."""
    root = scratch_dir(spark, "snapshot-stream")
    # A glob naming the member table inside the data folder: the file stream
    # source watches a folder, here restricted to that one table.
    landing = f"{data_dir.rstrip('/')}/feed_members.parque[t]"
    return stream.run_until_caught_up(spark, landing, f"{root}/store", f"{root}/checkpoint")
