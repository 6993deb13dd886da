"""Jobs over the landed feed members: scans, the snapshot and its checks.

Each public function takes a session and the folder holding the landed
tables and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.operators import snapshot as snap
from tenderflow.session import checkpointed, stored
from tenderflow.sources import feed, landing


def parsed_feed(spark: SparkSession, data_dir: str, paths: Iterable[str] | None = None) -> DataFrame:
    """Every landed member of ``data_dir`` parsed once; entries hold only what lies at ``paths``, if given."""
    return feed.parse_members(feed.read_members(spark, f"{data_dir.rstrip('/')}/feed_members.parquet"), paths=paths)


def feed_entries(spark: SparkSession, data_dir: str, malformed: str = "quarantine",
                 paths: Iterable[str] | None = None) -> DataFrame:
    """One row per landed entry; its ``fields`` hold only what lies at ``paths`` and the common columns, if given."""
    wanted = None if paths is None else (*feed.ENTRY_PATHS, *paths)
    return feed.entries(parsed_feed(spark, data_dir, wanted), malformed)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed entries and tombstones as one stream of id-keyed rows."""
    return feed.records(parsed_feed(spark, data_dir, feed.RECORD_PATHS))


def archive_scan(spark: SparkSession, data_dir: str, malformed: str = "quarantine") -> DataFrame:
    """One row per entry of every well-formed member, with its position.

    With ``malformed="fail"`` a member that isn't well-formed stops the job.
    """
    return feed_entries(spark, data_dir, malformed, paths=()).select(
        "archive", "member", "entry_no", "id", "updated", "status", "title")


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Land the zip archives below ``folder`` and return one row per entry, with its member's encoding."""
    members = stored(landing.read_archives(spark, folder), "feed-members")
    entries = feed.entries(feed.parse_members(members, paths=feed.ENTRY_PATHS)).select(
        "archive", "member", "entry_no", "id", "updated", "status", "title")
    return entries.join(members.select("archive", "member", "encoding").distinct(), ["archive", "member"])


def tombstone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deletion notice as id and UTC time, duplicates and provenance kept."""
    return feed.tombstones(parsed_feed(spark, data_dir, paths=())).select(
        "archive", "member", "tomb_no", "id", "deleted_on")


def malformed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose body is not well-formed XML, written to a table of their own with the parse error."""
    return stored(feed.rejects(parsed_feed(spark, data_dir, paths=())), "member-rejects")


def xml_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-to-value pairs of every entry, with per-level sibling positions."""
    return feed.pairs(feed_entries(spark, data_dir)).select(
        "member", "entry_no", "path", "pos", "value")


def member_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: well-formed or not, and counts of entries, tombstones,
    entries without id and entries whose (id, updated) occurs more than once.

    The copies of each (id, updated) are counted with a map-side combined
    aggregate and joined back, so a pair repeated very many times is a skewed
    join key that adaptive execution splits, never a single window partition.
    The small per-entry key rows are checkpointed so the landing is parsed once.
    """
    parsed = parsed_feed(spark, data_dir, paths=(feed.ID, feed.UPDATED))
    keys = F.transform("entries", lambda f: F.struct(
        feed.field(feed.ID, f).alias("id"), feed.utc_time(feed.field(feed.UPDATED, f)).alias("updated")))
    rows = checkpointed(parsed.select("member", "archive", "well_formed",
                                      F.size("tombstones").alias("n_tombs"),
                                      F.size("entries").alias("n_entries"),
                                      F.explode_outer(keys).alias("e"))
                        .select("member", "archive", "well_formed", "n_tombs", "n_entries",
                                F.col("e.id").alias("id"), F.col("e.updated").alias("updated"),
                                F.col("e").isNotNull().alias("is_entry")))
    copies = (rows.filter(F.col("id").isNotNull()).groupBy("id", "updated")
              .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
              .select(F.col("id").alias("r_id"), F.col("updated").alias("r_updated"), F.lit(True).alias("repeat")))
    flagged = rows.join(copies, (rows["id"] == copies["r_id"]) & rows["updated"].eqNullSafe(copies["r_updated"]),
                        "left")
    return (flagged.groupBy("member", "archive")
            .agg(F.first("well_formed").alias("well_formed"),
                 F.first("n_entries").cast("bigint").alias("entries"),
                 F.first("n_tombs").cast("bigint").alias("tombstones"),
                 F.count_if(F.col("is_entry") & F.col("id").isNull()).alias("without_id"),
                 F.count_if(F.coalesce(F.col("repeat"), F.lit(False))).alias("repeated")))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole latest entry of each contract id, with provenance and version count."""
    rows = feed_entries(spark, data_dir, paths=(feed.BUDGET,)).select(
        "id", "updated", "status", "title",
        snap.amount(feed.field(feed.BUDGET)).alias("budget"),
        "archive", "member", "entry_no")
    return snap.latest_version(rows, rows.columns)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (updated, status) of each contract, oldest first, repeats kept."""
    rows = feed_entries(spark, data_dir, paths=()).select(
        "id", "updated", "status", "archive", "member", "entry_no")
    return snap.version_history(rows)


def earliest_tombstone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest deletion time per contract id and where it was published."""
    return snap.earliest_tombstone(feed.tombstones(parsed_feed(spark, data_dir, paths=())))


def version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per contract id, and which ids are updated most."""
    return snap.version_counts(feed_entries(spark, data_dir, paths=()).select("id", "updated"))


def _by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and tombstones of each id folded together in one aggregate."""
    recs = feed_records(spark, data_dir).filter(F.col("id").isNotNull())
    is_entry = F.col("kind") == "entry"
    order = F.when(is_entry, F.struct("updated", "archive", "member", "seq"))
    return recs.groupBy("id").agg(
        F.max_by(F.struct("updated", "status"), order).alias("w"),
        F.max(is_entry).alias("has_entry"),
        F.max(~is_entry).alias("has_tombstone"),
        F.min(F.when(~is_entry, F.col("deleted_on"))).alias("deleted_on"))


def flag_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each contract with its earliest deletion time; no row removed."""
    return (_by_id(spark, data_dir).filter("has_entry")
            .select("id", F.col("w.updated").alias("updated"), F.col("w.status").alias("status"),
                    "deleted_on",
                    F.when(F.col("deleted_on").isNotNull(),
                           F.coalesce(F.col("w.updated") > F.col("deleted_on"), F.lit(False)))
                    .alias("updated_after_deletion")))


def deletion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: flagged contracts against ids present in both entries and tombstones."""
    per_id = _by_id(spark, data_dir)
    return (per_id.agg(
        F.count_if("has_entry").alias("snapshot_rows"),
        F.count_if(F.col("has_entry") & F.col("deleted_on").isNotNull()).alias("flagged"),
        F.count_if(F.col("has_entry") & F.col("has_tombstone")).alias("ids_in_both"),
        F.count_if(~F.col("has_entry")).alias("tombstone_only_ids"))
        .withColumn("consistent", F.col("flagged") == F.col("ids_in_both")))


def snapshot_frame(recs: DataFrame) -> DataFrame:
    """The snapshot of a stream of id-keyed records, in one aggregate."""
    recs = recs.filter(F.col("id").isNotNull())
    is_entry = F.col("kind") == "entry"
    payload = F.struct("updated", "status", "folder_id", "buyer_name", "budget",
                       "archive", "member", F.col("seq").alias("entry_no"))
    order = F.when(is_entry, F.struct("updated", "archive", "member", "seq"))
    return (recs.groupBy("id")
            .agg(F.max_by(payload, order).alias("w"),
                 F.array_sort(F.collect_set(F.when(is_entry, F.struct("updated", "status"))))
                 .alias("history"),
                 F.min(F.when(~is_entry, F.col("deleted_on"))).alias("deleted_on"))
            .filter(F.col("w").isNotNull())
            .select("id", "w.*", "history", "deleted_on"))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row, distinct status history and earliest deletion of every contract."""
    return snapshot_frame(feed_records(spark, data_dir))


def member_rejects_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive and landing month: members landed, how many were malformed, and the share.

    Shows when the landing process started or stopped producing unreadable
    members. One map-side combined aggregate over the parsed members.
    """
    return (parsed_feed(spark, data_dir, paths=())
            .groupBy("archive", F.to_date(F.date_trunc("month", "landed_at")).alias("landed_month"))
            .agg(F.count(F.lit(1)).alias("members"), F.count_if(~F.col("well_formed")).alias("malformed"))
            .withColumn("malformed_share", F.col("malformed") / F.col("members")))
